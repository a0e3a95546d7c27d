"""Feeder scripts made from recorded traffic, so that real bursts can be replayed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.operators import records as R
from streamtally.operators import timeline as TL
from streamtally.operators.counts import merge_copies
from streamtally.plans.activity import bucket_sessions, time_bucket
from streamtally.sources.sinks import materialize, new_run_dir, write_table
from streamtally.sources.tables import read_table, table_path


def delay_text(micros: Column) -> Column:
    """Microseconds as seconds without needless zeros, such as ``0s``, ``10s`` and ``1.75s``."""
    seconds = (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(26,6)")
    return F.concat(F.regexp_replace(seconds.cast("string"), r"\.?0+$", ""), F.lit("s"))


def script_steps(records: DataFrame, silence_seconds: int = 30) -> DataFrame:
    """``source, started_at, seq, data, delay`` for each of the records ``source, line_id, arrival_ts, data``.

    A source's script ends where its next record comes more than
    ``silence_seconds`` later. No script can end inside a span of that
    length, so each span is ordered alone and takes the script's start, the
    number of steps before it and the record before it from the chain of
    spans, which has one row for each. A busy source is never sorted whole.
    """
    spans = bucket_sessions(records.withColumn("has_payload", F.lit(True)), silence_seconds)
    chain = Window.partitionBy("source", "session").orderBy("bucket")
    spans = spans.select(
        "source", "bucket",
        F.first("first").over(chain).alias("started_at"),
        F.lag("last").over(chain).alias("last_before"),
        F.coalesce(F.sum("n_lines").over(chain.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("steps_before"),
    )
    inside = Window.partitionBy("source", "bucket").orderBy("arrival_ts", "line_id")
    placed = records.withColumn("bucket", time_bucket("arrival_ts", silence_seconds * 1_000_000)).join(spans, ["source", "bucket"])
    before = F.coalesce(F.lag("arrival_ts").over(inside), "last_before", "arrival_ts")
    return placed.select(
        "source", "started_at",
        (F.col("steps_before") + F.row_number().over(inside)).cast("long").alias("seq"),
        "data",
        delay_text(F.unix_micros("arrival_ts") - F.unix_micros(before)).alias("delay"),
    )


def write_scripts(steps: DataFrame, folder: str) -> None:
    """Write ``steps`` as the tables ``feeder_scripts`` and ``feeder_steps``, which the replay jobs read.

    Scripts run in a single pass and add both kinds of metadata to each line.
    """
    script_id = F.concat("source", F.lit("@"), F.unix_micros("started_at").cast("string")).alias("script_id")
    names = F.array(*[F.lit(name) for name in TL.METADATA_NAMES])
    headers = steps.where("seq = 1").select(
        script_id, F.lit("simple").alias("kind"), names.alias("addtodata"), F.lit("singlepassmode").alias("mode"), "started_at"
    )
    write_table(headers, table_path(folder, "feeder_scripts"))
    write_table(steps.select(script_id, "seq", "data", "delay"), table_path(folder, "feeder_steps"))


def capture_feeder_scripts(
    spark: SparkSession, folder: str, silence_seconds: int = 30, out: str | None = None
) -> DataFrame:
    """Each gateway's recorded payloads as delay-coded scripts, one for each burst.

    The scripts are also written to ``out`` (by default a new folder in the
    work folder) as tables for the replay jobs. The payload that tells a
    feeder to pause is left out, since no feeder ever sends it. ``started_at`` plus
    all delays up to a step is the arrival time of its record.
    """
    lines = read_table(spark, folder, "record_lines").select("line_id", "source", "arrival_ts", "line")
    records = R.payload_records(merge_copies(lines, ["line_id"])).select(
        "source", "line_id", "arrival_ts", F.col("payload").alias("data")
    )
    records = materialize(spark, records.where(F.col("data") != TL.PAUSE_MARK), "captured-records")
    steps = materialize(spark, script_steps(records, silence_seconds), "capture_feeder_scripts")
    write_scripts(steps, out or new_run_dir(spark, "captured-scripts"))
    return steps
