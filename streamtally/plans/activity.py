"""Source activity jobs: bursts, silences, late landings, latency and sampling.

Ordering work per source would send a whole source to one task, and one
gateway may carry a large share of all lines. These jobs first reduce lines
to fixed time buckets per source — two lines inside one bucket are always
closer than the bucket length — so ordered windows only ever see one row per
bucket, however hot the source is.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions import clock as CK
from streamtally.functions.text import ctl_trim, split_spaces
from streamtally.operators import records as R
from streamtally.operators import windows as W
from streamtally.operators.counts import merge_copies
from streamtally.operators.sequences import running_max
from streamtally.plans import duck_sql as D
from streamtally.plans.streams import redelivery_dedup
from streamtally.sources.sinks import materialize, new_run_dir
from streamtally.sources.tables import read_table
from streamtally.streaming import runner as S

MINSEC_PATTERN = r"^\[([0-5][0-9])\]\[([0-5][0-9])\.([0-9])\]$"


def _distinct_lines(spark: SparkSession, folder: str, cols: tuple[str, ...]) -> DataFrame:
    """Distinct landed lines (copies share line_id) projected to ``cols``."""
    return merge_copies(read_table(spark, folder, "record_lines").select(*cols), ["line_id"])


def time_bucket(ts: str, micros: int) -> Column:
    """Number of the span of ``micros`` microseconds since the epoch that holds ``ts``."""
    us = F.unix_micros(F.col(ts))
    return ((us - F.pmod(us, F.lit(micros))) / F.lit(micros)).cast("long")


def bucket_sessions(lines: DataFrame, gap_seconds: int = 30) -> DataFrame:
    """Per source and ``gap_seconds`` bucket: first and last arrival, counts, and session number.

    ``lines`` holds ``source, arrival_ts`` and a boolean ``has_payload``. No
    session break can fall inside a bucket, so chaining the buckets of a
    source (one row each) finds every break: a bucket opens a session when
    its first arrival is more than ``gap_seconds`` after the previous
    bucket's last.
    """
    gap = gap_seconds * 1_000_000
    per_bucket = (
        lines.withColumn("bucket", time_bucket("arrival_ts", gap))
        .groupBy("source", "bucket")
        .agg(
            F.min("arrival_ts").alias("first"),
            F.max("arrival_ts").alias("last"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(F.col("has_payload"), 1)).alias("n_payload"),
        )
    )
    w = Window.partitionBy("source").orderBy("bucket")
    prev_last = F.lag("last").over(w)
    starts = (F.unix_micros("first") - F.unix_micros(prev_last) > gap) | prev_last.isNull()
    return per_bucket.withColumn("new", starts.cast("int")).withColumn(
        "session", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


def burst_sessions(lines: DataFrame, gap_seconds: int = 30) -> DataFrame:
    """Sessions of each source's lines separated by more than ``gap_seconds`` of silence."""
    numbered = bucket_sessions(lines, gap_seconds)
    return numbered.groupBy("source", "session").agg(
        F.min("first").alias("session_start"),
        (F.max("last") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.sum("n_payload").cast("long").alias("n_payload"),
    ).drop("session")


def sessions_of_lines(lines: DataFrame, gap_seconds: int = 30) -> DataFrame:
    """Burst sessions of distinct landed lines (``line_id, source, arrival_ts, line``)."""
    parsed = R.parse_records(lines.select("line_id", "source", "arrival_ts", "line"))
    flagged = parsed.select("source", "arrival_ts", F.coalesce(F.map_contains_key("attrs", F.lit("data")),
                                                                 F.lit(False)).alias("has_payload"))
    return burst_sessions(flagged, gap_seconds)


def source_burst_sessions(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each gateway's bursts of lines separated by more than 30 s of silence, fed by a stream.

    Lines land through the checkpointed dedup stream (copies dropped once,
    whatever the restarts); sessions are then computed over everything
    landed, so a late line joins or splits the sessions around it.
    """
    landed = redelivery_dedup(spark, folder, work=work, max_files_per_trigger=max_files_per_trigger)
    return sessions_of_lines(landed)


def session_word_count(spark: SparkSession, folder: str, gap_seconds: int = 30) -> DataFrame:
    """Payload word counts per source burst session (sessions as in ``source_burst_sessions``).

    Each (source, bucket) is mapped to its session's start; tokens join that
    map on (source, bucket), so a hot source spreads over its buckets.
    """
    lines = R.parse_records(_distinct_lines(spark, folder, ("line_id", "source", "arrival_ts", "line")))
    flagged = lines.select("line_id", "source", "arrival_ts", "attrs",
                           F.coalesce(F.map_contains_key("attrs", F.lit("data")), F.lit(False)).alias("has_payload"))
    numbered = bucket_sessions(flagged, gap_seconds)
    starts = numbered.groupBy("source", "session").agg(F.min("first").alias("session_start"))
    bucket_map = numbered.join(starts, ["source", "session"]).select("source", "bucket", "session_start")
    toks = flagged.select(
        "source", time_bucket("arrival_ts", gap_seconds * 1_000_000).alias("bucket"),
        F.explode(F.transform(split_spaces(R.attribute("attrs", "data")), ctl_trim)).alias("word"),
    )
    return toks.join(bucket_map, ["source", "bucket"]).groupBy("source", "session_start", "word").agg(
        F.count(F.lit(1)).alias("n")
    )


def source_silence_gaps(spark: SparkSession, folder: str, gap_seconds: int = 3600) -> DataFrame:
    """Silences longer than ``gap_seconds`` between consecutive lines of a source."""
    gap = gap_seconds * 1_000_000
    per_bucket = (
        read_table(spark, folder, "record_lines")
        .select("source", "arrival_ts")
        .withColumn("bucket", time_bucket("arrival_ts", gap))
        .groupBy("source", "bucket")
        .agg(F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last"))
    )
    w = Window.partitionBy("source").orderBy("bucket")
    prev_last = F.lag("last").over(w)
    diff = F.unix_micros("first") - F.unix_micros(prev_last)
    gaps = per_bucket.select("source", prev_last.alias("gap_start"), F.col("first").alias("gap_end"), diff.alias("d"))
    return gaps.where(F.col("d") > gap).select(
        "source", "gap_start", "gap_end", ((F.col("d") - F.pmod("d", F.lit(1_000_000))) / 1_000_000).cast("long")
        .alias("gap_s")
    )


def with_landing_high(lines: DataFrame) -> DataFrame:
    """Add ``high``: the newest arrival among lines landed before (smaller line_id)."""
    return running_max(lines, [], ["line_id"], "line_id", "arrival_ts", "high")


def late_line_audit(spark: SparkSession, folder: str, lateness_seconds: int = 600) -> DataFrame:
    """Lines landing more than ``lateness_seconds`` behind the newest arrival already landed.

    The late lines are written to a quarantine table.
    """
    lines = with_landing_high(_distinct_lines(spark, folder, ("line_id", "source", "arrival_ts")))
    lag = F.unix_micros("high") - F.unix_micros("arrival_ts")
    late = lines.where(lag > lateness_seconds * 1_000_000).select("line_id", "source", "arrival_ts",
                                                                   lag.alias("lag_us"))
    return materialize(spark, late, "late_line_audit")


def late_row_drops(
    spark: SparkSession,
    folder: str,
    size: str = "16 seconds",
    slide: str = "8 seconds",
    delay: str = "10 seconds",
    work: str | None = None,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Per sliding window, the landed rows and how many of them a watermarked stream dropped.

    A stream counts the rows of each window and forgets the window once the
    watermark, ``delay`` behind the newest arrival, has passed its end. Rows
    that land later are missing from its count. The watermark moves between
    micro-batches, so nothing is dropped from a table landed as one file.
    """
    run = work or new_run_dir(spark, "late_row_drops")
    lines = S.stream_table(spark, folder, "record_lines", max_files_per_trigger).select("arrival_ts")
    window = F.window("arrival_ts", size, slide).alias("w")
    counts = lines.withWatermark("arrival_ts", delay).groupBy(window).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")
    newest = lambda df: df.groupBy("window_start", "window_end").agg(F.max("n").alias("n"))  # counts only grow
    out = os.path.join(run, "output")
    S.run_partials(
        counts, lambda batch, _: batch, out, os.path.join(run, "checkpoint"), merge=newest, output_mode="update"
    )
    landed = W.with_window(read_table(spark, folder, "record_lines").select("arrival_ts"), "arrival_ts", size, slide)
    landed = landed.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("n_rows"))
    # There are about as many windows as the time that the lines span, so none of the two is broadcast.
    counted = newest(S.read_partials(spark, out)).hint("merge")
    return landed.join(counted, ["window_start", "window_end"], "left").select(
        "window_start", "window_end", "n_rows", (F.col("n_rows") - F.coalesce("n", F.lit(0))).alias("n_dropped")
    )


def send_lag_us(arrival_ts: str, label: str) -> Column:
    """Microseconds from the latest instant matching ``[MM][SS.t]`` up to the arrival."""
    mm = F.regexp_extract(label, MINSEC_PATTERN, 1).cast("long")
    ss = F.regexp_extract(label, MINSEC_PATTERN, 2).cast("long")
    t = F.regexp_extract(label, MINSEC_PATTERN, 3).cast("long")
    start = (mm * 60 + ss) * 1_000_000 + t * 100_000
    last = start + 99_999
    in_hour = F.pmod(F.unix_micros(arrival_ts), F.lit(CK.MICROS_PER_HOUR))
    return (
        F.when((in_hour >= start) & (in_hour <= last), F.lit(0))
        .when(in_hour > last, in_hour - last)
        .otherwise(in_hour + CK.MICROS_PER_HOUR - last)
    )


def counter_latency_profile(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per source, approximate quantiles of the lag between a line's minsec stamp and its arrival."""
    recs = R.parse_records(_distinct_lines(spark, folder, ("line_id", "source", "arrival_ts", "line")))
    stamped = recs.select("source", "arrival_ts", R.attribute("attrs", "minsec").alias("minsec")).where(
        F.col("minsec").rlike(MINSEC_PATTERN)
    )
    lags = stamped.select("source", (send_lag_us("arrival_ts", "minsec") / 1e6).alias("lag_s"))
    q = F.percentile_approx("lag_s", [0.5, 0.9, 0.99], accuracy)
    agg = lags.groupBy("source").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("source", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["lag_p50", "lag_p90", "lag_p99"])])


def source_stratified_sample(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42, bucket_lines: int = 4096
) -> DataFrame:
    """Exactly ``max(1, round(m * fraction))`` distinct lines of every source of ``m`` lines.

    Lines are ordered within their source by a hash of their id (repeatable,
    and unrelated to content). The hash also picks one of the source's
    buckets, of about ``bucket_lines`` lines each; counting lines per source and bucket and chaining those counts
    per source (one row per bucket) shows which buckets are taken whole and
    which single bucket per source is cut, and only that bucket is ranked.
    A hot source is therefore never sorted whole.
    """
    lines = merge_copies(
        read_table(spark, folder, "record_lines").select("line_id", "source", "arrival_ts", "line"), ["line_id"]
    )
    lines = materialize(spark, lines.withColumn("h", F.xxhash64(F.col("line_id"), F.lit(seed))), "distinct_lines")
    buckets = lines.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / bucket_lines).alias("buckets"))
    hashed = lines.join(buckets, "source").withColumn("bucket", F.pmod("h", "buckets")).drop("buckets")
    per_bucket = hashed.groupBy("source", "bucket").agg(F.count(F.lit(1)).alias("n_bucket"))
    chain = Window.partitionBy("source").orderBy("bucket")
    per_bucket = per_bucket.select(
        "source", "bucket", "n_bucket",
        F.coalesce(F.sum("n_bucket").over(chain.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("n_bucket").over(Window.partitionBy("source")).alias("m"),
    )
    want = F.greatest(F.lit(1), F.round(F.col("m") * F.lit(fraction)).cast("long"))
    taken = per_bucket.where(F.col("before") < want).select(
        "source", "bucket", "n_bucket", F.least(F.col("n_bucket"), want - F.col("before")).alias("take")
    )
    joined = hashed.join(taken, ["source", "bucket"])
    whole = joined.where(F.col("take") == F.col("n_bucket"))
    cut = joined.where(F.col("take") < F.col("n_bucket"))
    ranked = cut.withColumn(
        "rank", F.row_number().over(Window.partitionBy("source", "bucket").orderBy("h", "line_id"))
    ).where(F.col("rank") <= F.col("take"))
    cols = ["line_id", "source", "arrival_ts", "line"]
    return whole.select(*cols).unionByName(ranked.select(*cols))


# Reference SQL (DuckDB).
SOURCE_SILENCE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT source, arrival_ts FROM record_lines),
g AS (SELECT source, lag(arrival_ts) OVER (PARTITION BY source ORDER BY arrival_ts) AS gap_start, arrival_ts AS gap_end
      FROM t)
SELECT source, gap_start, gap_end, ((epoch_us(gap_end) - epoch_us(gap_start)) // 1000000)::BIGINT AS gap_s
FROM g WHERE epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
"""

SOURCE_BURST_SESSIONS_SQL = f"""
WITH l AS (SELECT DISTINCT ON (line_id) * FROM record_lines),
p AS (SELECT source, arrival_ts, coalesce(line IS NOT NULL AND {D.has_key(D.entries('line'), 'data')}, false) AS hp
      FROM l),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(arrival_ts) - epoch_us(prev) > 30000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY source ORDER BY arrival_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM (SELECT *, lag(arrival_ts) OVER (PARTITION BY source ORDER BY arrival_ts) AS prev FROM p))
SELECT source, min(arrival_ts) AS session_start, max(arrival_ts) + INTERVAL 30 SECOND AS session_end,
       count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE hp)::BIGINT AS n_payload
FROM s GROUP BY source, sid
"""

LATE_LINE_AUDIT_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM record_lines),
h AS (SELECT *, max(arrival_ts) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM l)
SELECT line_id, source, arrival_ts, (epoch_us(high) - epoch_us(arrival_ts))::BIGINT AS lag_us
FROM h WHERE epoch_us(high) - epoch_us(arrival_ts) > 600000000
"""

SESSION_WORD_COUNT_SQL = f"""
WITH l AS (SELECT DISTINCT ON (line_id) * FROM record_lines),
p AS (SELECT line_id, source, arrival_ts, {D.entries('line')} AS ent FROM l),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(arrival_ts) - epoch_us(prev) > 30000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY source ORDER BY arrival_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM (SELECT *, lag(arrival_ts) OVER (PARTITION BY source ORDER BY arrival_ts) AS prev FROM p)),
st AS (SELECT *, min(arrival_ts) OVER (PARTITION BY source, sid) AS session_start FROM s)
SELECT source, session_start, word, count(*)::BIGINT AS n
FROM (SELECT source, session_start, unnest({D.trimmed_tokens(D.value_of('ent', 'data'))}) AS word
      FROM st WHERE {D.has_key('ent', 'data')})
GROUP BY 1, 2, 3
"""
