"""Word counting jobs over plain lines, record payloads and documents.

Plain lines are tokenised at single spaces and counted as typed; payload
words are the trimmed tokens of the ``data`` attribute of parsed records.
Counts aggregate partially before the shuffle, so each count costs one
exchange keyed by the grouping columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions import clock as CK
from streamtally.operators import counts as C
from streamtally.operators import records as R
from streamtally.operators import tokens as TK
from streamtally.operators import windows as W
from streamtally.plans import duck_sql as D
from streamtally.sources.sinks import materialize, new_run_dir, write_text
from streamtally.sources.tables import read_table


def payload_tokens(
    lines: DataFrame, tag_key: str | None = "secondscounter", require_payload: bool = True
) -> DataFrame:
    """Trimmed payload tokens of records holding ``data``.

    Columns: the input's ``line_id, source, arrival_ts``, then ``pos, word``
    and, with ``tag_key``, ``tag`` (the record's value of that key or ``''``).
    Without ``require_payload`` a record lacking ``data`` counts once as the
    empty word.
    """
    recs = R.with_payload(lines.select("line_id", "source", "arrival_ts", "line"), require_payload=require_payload)
    if tag_key:
        recs = R.with_attribute(recs, tag_key, "tag")
    return TK.tokenize_trimmed(recs.drop("attrs", "line"), "payload", "word", "pos")


def plain_tokens(lines: DataFrame) -> DataFrame:
    """Untrimmed space-separated tokens of plain lines (``pos, token``)."""
    return TK.tokenize(lines, "line", "token", "pos")


def _record_tokens(spark: SparkSession, folder: str, tag_key: str | None = "secondscounter") -> DataFrame:
    return payload_tokens(read_table(spark, folder, "record_lines"), tag_key)


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per untrimmed token of every plain line."""
    lines = read_table(spark, folder, "text_lines").select("line_id", "line")
    return plain_tokens(lines).select("line_id", F.col("pos").cast("int").alias("pos"), "token")


def tokenize_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trimmed payload token, tagged with the record's secondscounter."""
    return _record_tokens(spark, folder).select(
        "line_id", "arrival_ts", F.col("pos").cast("int").alias("pos"), "word", "tag"
    )


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every plain word over the whole table."""
    lines = read_table(spark, folder, "text_lines").select("line")
    return C.count_by(plain_tokens(lines).withColumnRenamed("token", "word"), ["word"])


def document_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over document texts split into lines, then at spaces."""
    docs = read_table(spark, folder, "documents").select("text")
    lines = docs.select(F.explode(F.split("text", "\n", -1)).alias("line"))
    return C.count_by(plain_tokens(lines).withColumnRenamed("token", "word"), ["word"])


def source_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Payload word counts per sending gateway."""
    return C.count_by(_record_tokens(spark, folder, None), ["source", "word"])


def tagged_payload_counts(lines: DataFrame, tag_key: str = "key1", require_payload: bool = True) -> DataFrame:
    """Whole-table payload word counts with the ``tag_key`` tag of every occurrence."""
    toks = payload_tokens(lines, tag_key, require_payload)
    return C.count_with_tags(toks, ["word"], "tag", ("line_id", "pos"))


def tagged_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Payload word counts keeping the key1 tag of every occurrence; result written."""
    out = tagged_payload_counts(read_table(spark, folder, "record_lines"), "key1")
    return materialize(spark, out, "tagged_word_count")


def render_tuple_text(df: DataFrame) -> DataFrame:
    """``(word,(n,List(tag1, tag2)))`` for each tagged count row."""
    text = F.concat(
        F.lit("("), F.col("word"), F.lit(",("), F.col("n").cast("string"), F.lit(",List("),
        F.array_join("tags", ", "), F.lit(")))"),
    )
    return df.select("word", text.alias("text"))


def render_count_text(df: DataFrame) -> DataFrame:
    """``(word,n)`` for each plain count row."""
    return df.select("word", F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("n").cast("string"), F.lit(")"))
                     .alias("text"))


def render_result_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged word counts rendered as tuple text and written as a text folder."""
    rendered = render_tuple_text(tagged_payload_counts(read_table(spark, folder, "record_lines"), "key1"))
    table = materialize(spark, rendered, "render_result_lines")
    write_text(table, "text", new_run_dir(spark, "render_result_lines_text"))
    return table


def top_words_per_window(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-empty payload words of each arrival hour.

    Ranking uses ``row_number`` with a limit, which Spark applies per
    partition before the shuffle as well as after it.
    """
    toks = _record_tokens(spark, folder, None).where(F.col("word") != "")
    counts = C.count_by(toks.withColumn("window_start", CK.hour_start("arrival_ts")), ["window_start", "word"])
    w = Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col("word").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("window_start", F.col("rank").cast("int"), "word", "n")
    )


def distinct_words_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct payload words and tokens per arrival hour.

    Words are first counted per hour (one shuffle on hour and word, with
    map-side combining); the second aggregate sees one row per distinct word.
    """
    toks = _record_tokens(spark, folder, None).withColumn("window_start", CK.hour_start("arrival_ts"))
    per_word = C.count_by(toks, ["window_start", "word"])
    return per_word.groupBy("window_start").agg(
        F.sum("n").cast("long").alias("n_tokens"), F.count(F.lit(1)).alias("n_distinct")
    )


def heavy_hitter_words(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Payload words holding at least ``share`` of all tokens, with their counts.

    Counts are exact (a partial aggregate per word) and written once; the
    total is one scalar aggregate over them.
    """
    counts = materialize(spark, C.count_by(_record_tokens(spark, folder, None), ["word"]), "heavy_hitter_words")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(share * total)).select("word", F.col("n").alias("n_est"))


def word_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First and last arrival, count and number of sources of every payload word."""
    toks = _record_tokens(spark, folder, None)
    per_source = toks.groupBy("word", "source").agg(
        F.count(F.lit(1)).alias("n"), F.min("arrival_ts").alias("first_ts"), F.max("arrival_ts").alias("last_ts")
    )
    return per_source.groupBy("word").agg(
        F.sum("n").cast("long").alias("n"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count("source").alias("n_sources"),
    )


def hourly_word_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly count per plain word and the change from the preceding hour.

    The lag runs over each word's hours only, so a window partition holds
    at most one row per hour of the covered span, however hot the word.
    """
    lines = read_table(spark, folder, "text_lines").select("arrival_ts", "line")
    toks = plain_tokens(lines).where(F.col("token") != "")
    counts = C.count_by(toks.withColumn("hour_start", CK.hour_start("arrival_ts")), ["hour_start", "token"])
    w = Window.partitionBy("token").orderBy("hour_start")
    prev_hour = F.lag("hour_start").over(w)
    prev_n = F.when(prev_hour == F.col("hour_start") - F.expr("INTERVAL 1 HOUR"), F.lag("n").over(w)).otherwise(0)
    return counts.select(
        "hour_start", F.col("token").alias("word"), "n", prev_n.cast("long").alias("prev_n")
    ).withColumn("delta", F.col("n") - F.col("prev_n"))


def tag_summary_per_word(spark: SparkSession, folder: str) -> DataFrame:
    """Bounded summary of each payload word's secondscounter tags."""
    toks = _record_tokens(spark, folder)
    per_tag = toks.groupBy("word", "tag").agg(F.count(F.lit(1)).alias("n"))
    return per_tag.groupBy("word").agg(
        F.sum("n").cast("long").alias("n"),
        F.count(F.lit(1)).alias("n_tags"),
        F.min("tag").alias("min_tag"),
        F.max("tag").alias("max_tag"),
    )


def tag_sample_per_word(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Exact count and at most ``k`` example tags per payload word and hour.

    The sample keeps the first ``k`` occurrences by line and position; the
    ranking limit is applied before the shuffle, so no group is collected
    whole.
    """
    toks = _record_tokens(spark, folder).withColumn("hour_start", CK.hour_start("arrival_ts"))
    counts = C.count_by(toks, ["hour_start", "word"])
    w = Window.partitionBy("hour_start", "word").orderBy("line_id", "pos")
    first_k = toks.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
    samples = C.count_with_tags(first_k, ["hour_start", "word"], "tag", ("line_id", "pos"), "n_sample", "sample")
    return counts.join(samples, ["hour_start", "word"]).select("hour_start", "word", "n", "sample")


def line_length_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of tokens per plain line, per source."""
    lines = read_table(spark, folder, "text_lines").where(F.col("line").isNotNull())
    lens = lines.select("source", TK.count_tokens("line").cast("long").alias("len"))
    q = F.percentile_approx("len", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = lens.groupBy("source").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "source", "n", *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])]
    )


def events_as_lines(events: DataFrame) -> DataFrame:
    """Render shared events as key/value record lines.

    Every tenth event gets an empty ``data=`` field, which the parse rules
    drop, so those records carry no payload.
    """
    payload = F.when(F.col("event_id") % 10 == 0, F.lit("")).otherwise(
        F.concat(F.col("event_type"), F.lit(" u"), (F.col("user_id") % 7).cast("string"))
    )
    line = F.concat(
        F.lit("data="), payload, F.lit(" || secondscounter="), F.col("event_id").cast("string"), F.lit(" || note=")
    )
    return events.select(
        F.col("event_id").alias("line_id"), F.lit("events").alias("source"), F.col("ts").alias("arrival_ts"),
        line.alias("line"),
    )


def events_sliding_tagged_count(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: event payload words in 16-hour windows every 8 hours, tagged by event id."""
    toks = payload_tokens(events_as_lines(read_table(spark, folder, "events")), "secondscounter")
    return W.windowed_tagged_counts(toks, "arrival_ts", "16 hours", "8 hours", ("word",), "tag", ("line_id", "pos"))


# Reference SQL (DuckDB) for the word counts.
_PLAIN_TOKENS = f"""
  SELECT line_id, source, arrival_ts, unnest(toks) AS token, generate_subscripts(toks, 1) - 1 AS pos
  FROM (SELECT *, {D.split_spaces('line')} AS toks FROM text_lines WHERE line IS NOT NULL)"""

TOKENIZE_LINES_SQL = f"SELECT line_id, pos::INTEGER AS pos, token FROM ({_PLAIN_TOKENS})"

WORD_COUNT_SQL = f"SELECT token AS word, count(*)::BIGINT AS n FROM ({_PLAIN_TOKENS}) GROUP BY 1"

DOCUMENT_WORD_COUNT_SQL = f"""
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL)
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({D.split_spaces('line')}) AS word FROM l) GROUP BY 1
"""

TOKENIZE_PAYLOADS_SQL = f"""
SELECT line_id, arrival_ts, pos::INTEGER AS pos, word, tag FROM ({D.payload_tokens_cte()})
"""

SOURCE_WORD_COUNT_SQL = f"""
SELECT source, word, count(*)::BIGINT AS n FROM ({D.payload_tokens_cte(tag_key=None)}) GROUP BY 1, 2
"""

TAGGED_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n, list(tag ORDER BY line_id, pos, tag) AS tags
FROM ({D.payload_tokens_cte(tag_key='key1')}) GROUP BY 1
"""

RENDER_RESULT_LINES_SQL = f"""
SELECT word, '(' || word || ',(' || count(*) || ',List(' || array_to_string(list(tag ORDER BY line_id, pos, tag), ', ')
       || ')))' AS text
FROM ({D.payload_tokens_cte(tag_key='key1')}) GROUP BY 1
"""

TOP_WORDS_PER_WINDOW_SQL = f"""
WITH c AS (SELECT {D.hour('arrival_ts')} AS window_start, word, count(*)::BIGINT AS n
           FROM ({D.payload_tokens_cte(tag_key=None)}) WHERE word <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word ASC) AS rank FROM c)
SELECT window_start, rank::INTEGER AS rank, word, n FROM r WHERE rank <= 10
"""

DISTINCT_WORDS_PER_WINDOW_SQL = f"""
SELECT {D.hour('arrival_ts')} AS window_start, count(*)::BIGINT AS n_tokens, count(DISTINCT word)::BIGINT AS n_distinct
FROM ({D.payload_tokens_cte(tag_key=None)}) GROUP BY 1
"""

WORD_FIRST_LAST_SEEN_SQL = f"""
SELECT word, count(*)::BIGINT AS n, min(arrival_ts) AS first_ts, max(arrival_ts) AS last_ts,
       count(DISTINCT source)::BIGINT AS n_sources
FROM ({D.payload_tokens_cte(tag_key=None)}) GROUP BY 1
"""

HOURLY_WORD_TREND_SQL = f"""
WITH c AS (SELECT {D.hour('arrival_ts')} AS hour_start, token AS word, count(*)::BIGINT AS n
           FROM ({_PLAIN_TOKENS}) WHERE token <> '' GROUP BY 1, 2)
SELECT c.hour_start, c.word, c.n, coalesce(p.n, 0)::BIGINT AS prev_n, (c.n - coalesce(p.n, 0))::BIGINT AS delta
FROM c LEFT JOIN c p ON p.word = c.word AND p.hour_start = c.hour_start - INTERVAL 1 HOUR
"""

TAG_SUMMARY_PER_WORD_SQL = f"""
SELECT word, count(*)::BIGINT AS n, count(DISTINCT tag)::BIGINT AS n_tags, min(tag) AS min_tag, max(tag) AS max_tag
FROM ({D.payload_tokens_cte()}) GROUP BY 1
"""

HEAVY_HITTER_WORDS_SQL = f"""
WITH c AS (SELECT word, count(*)::BIGINT AS n FROM ({D.payload_tokens_cte(tag_key=None)}) GROUP BY 1)
SELECT word, n AS n_est FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""

EVENTS_SLIDING_TAGGED_COUNT_SQL = """
WITH tok AS (
  SELECT event_id, ts, unnest([event_type, 'u' || (user_id % 7)]) AS word
  FROM events WHERE event_id % 10 <> 0 AND ts IS NOT NULL AND event_type IS NOT NULL AND user_id IS NOT NULL)
SELECT to_timestamp(((epoch_us(ts) // 28800000000 + k - 1) * 28800) - 28800) AS window_start,
       to_timestamp(((epoch_us(ts) // 28800000000 + k) * 28800)) AS window_end,
       word, count(*)::BIGINT AS n, list(event_id::VARCHAR ORDER BY event_id) AS tags
FROM tok, range(1, 3) r(k) GROUP BY 1, 2, 3
"""
