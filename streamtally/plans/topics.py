"""How long messages take from their producer to the topic's log, and which never arrive there."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions import clock as CK
from streamtally.operators.counts import merge_copies
from streamtally.plans.messages import MESSAGE_ID
from streamtally.sources.sinks import materialize, new_run_dir
from streamtally.sources.tables import read_table
from streamtally.streaming import runner as S
from streamtally.streaming.totals import TotalsJob, read_totals

# Size of a quantile sketch. Ranks are then off by less than half a percent, with a chance of far below one in a million
# of more than one percent.
SKETCH_SIZE = 2000

QUANTILES = {"lag_p50": 0.5, "lag_p90": 0.9, "lag_p99": 0.99}


def created_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Id and create time of the messages of both tables that carry their producer's time, copies merged."""
    tables = [read_table(spark, folder, name) for name in ("string_messages", "avro_messages")]
    both = tables[0].unionByName(tables[1]).where("timestampType = 0")
    return merge_copies(both.select(*MESSAGE_ID, F.col("timestamp").alias("created_at")), MESSAGE_ID)


def append_lags(created: DataFrame, appends: DataFrame) -> DataFrame:
    """``topic, partition, appended_at, lag_us`` of the messages whose append time is known."""
    known = merge_copies(appends.where("appended_at IS NOT NULL"), MESSAGE_ID)
    lag = F.unix_micros("appended_at") - F.unix_micros("created_at")
    return created.join(known, MESSAGE_ID).select("topic", "partition", "appended_at", lag.alias("lag_us"))


def lag_sketches(lags: DataFrame) -> DataFrame:
    """Count, greatest lag and a quantile sketch per topic partition and hour."""
    return lags.groupBy("topic", "partition", CK.hour_start("appended_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), F.max("lag_us").alias("max_us"),
        F.kll_sketch_agg_bigint("lag_us", SKETCH_SIZE).alias("sketch"),
    )


def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Sketches of :func:`lag_sketches` merged to coarser ``keys``, such as whole topics, without the messages."""
    return sketches.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("n"), F.max("max_us").alias("max_us"),
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"),
    )


def lag_profile(sketches: DataFrame) -> DataFrame:
    """Sketches with their quantiles and greatest lag in seconds."""
    seconds = lambda micros: micros / F.lit(1e6)
    quantiles = [
        seconds(F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))).alias(name) for name, q in QUANTILES.items()
    ]
    keys = [c for c in sketches.columns if c not in ("n", "max_us", "sketch")]
    return sketches.select(*keys, "n", *quantiles, seconds(F.col("max_us")).alias("lag_max"))


def topic_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of the seconds between creation and append, per topic partition and hour of the append.

    The sketches behind them are written to the work folder, so that days or
    topics can be summed up later with :func:`merge_sketches`.
    """
    appends = read_table(spark, folder, "topic_appends").withColumn("partition", F.col("partition").cast("int"))
    lags = append_lags(created_messages(spark, folder), appends)
    return lag_profile(materialize(spark, lag_sketches(lags), "topic-lag-sketches"))


# --- messages that are never appended, or late -------------------------------


def _life_of_messages(spark: SparkSession, feeds: str | Mapping[str, str | DataFrame]) -> DataFrame:
    """One stream with the creation of each message and each append, as rows of the same columns."""
    source = lambda name: S.stream_table(spark, feeds if isinstance(feeds, str) else feeds[name], name)
    created = source("string_messages").unionByName(source("avro_messages")).where("timestampType = 0")
    never = F.lit(None).cast("timestamp")
    appended = source("topic_appends").withColumn("partition", F.col("partition").cast("int"))
    return created.select(*MESSAGE_ID, F.col("timestamp").alias("created_at"), never.alias("appended_at"), F.lit(False).alias("appended")).union(
        appended.select(*MESSAGE_ID, never, "appended_at", F.lit(True))
    )


def merge_lives(rows: DataFrame) -> DataFrame:
    """What is known of each message so far."""
    return rows.groupBy(*MESSAGE_ID).agg(*[F.max(c).alias(c) for c in ("created_at", "appended_at", "appended")])


def start_append_watch(
    spark: SparkSession, feeds: str | Mapping[str, str | DataFrame], work: str, every: str = "2 seconds", **options
) -> TotalsJob:
    """Match messages with the broker's journal every ``every`` until the returned job is stopped.

    ``feeds`` is the folder of the landed tables, or names for each of
    ``string_messages``, ``avro_messages`` and ``topic_appends`` a folder or a
    live stream. Any session can read the alarms meanwhile with
    :func:`read_alarms`. All messages are remembered, in a table in ``work``,
    so that a copy that comes again raises no alarm; the table grows with them.
    """
    known, checkpoint = os.path.join(work, "known"), os.path.join(work, "checkpoint")
    return TotalsJob(_life_of_messages(spark, feeds), merge_lives, merge_lives, known, checkpoint, every, **options)


def alarms(known: DataFrame, wait: str = "10 minutes") -> DataFrame:
    """Messages of ``known`` that were not appended within ``wait`` of their creation.

    A message is due once the journal's newest append is later than that.
    ``appended_at`` is null until its append comes. An append without a time
    counts as in time.
    """
    newest = known.agg(F.max("appended_at").alias("newest"))  # one row
    due = F.col("created_at") + F.expr(f"INTERVAL {wait}")
    in_time = F.col("appended") & (F.col("appended_at").isNull() | (F.col("appended_at") <= due))
    late = known.where(F.col("created_at").isNotNull() & ~in_time)
    return late.join(F.broadcast(newest), due < F.col("newest")).select(*MESSAGE_ID, "created_at", "appended_at")


def read_alarms(spark: SparkSession, work: str, wait: str = "10 minutes") -> DataFrame:
    """The alarms as of the last finished batch of the job that runs in ``work``."""
    return alarms(read_totals(spark, os.path.join(work, "known"), merge_lives), wait)


def unappended_messages(
    spark: SparkSession, folder: str, wait: str = "10 minutes", work: str | None = None, every: str = "2 seconds"
) -> DataFrame:
    """Messages that the broker's journal shows late or not at all.

    Runs the live job until everything that has landed is matched, then stops
    it. Columns: topic, partition, offset, created_at, appended_at.
    """
    job = start_append_watch(spark, folder, work or new_run_dir(spark, "unappended_messages"), every)
    try:
        job.catch_up()
    finally:
        job.stop()
    return alarms(job.totals(), wait)


# Reference SQL (DuckDB).
UNAPPENDED_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", timestamp AS created_at
           FROM (SELECT topic, partition, "offset", timestamp, timestampType FROM string_messages
                 UNION ALL SELECT topic, partition, "offset", timestamp, timestampType FROM avro_messages)
           WHERE timestampType = 0),
a AS (SELECT DISTINCT topic, partition, "offset", appended_at, true AS found FROM topic_appends)
SELECT m.topic, m.partition, m."offset", created_at, appended_at
FROM m LEFT JOIN a ON m.topic = a.topic AND m.partition = a.partition AND m."offset" = a."offset"
WHERE created_at + INTERVAL 10 MINUTE < (SELECT max(appended_at) FROM topic_appends)
  AND (found IS NULL OR appended_at > created_at + INTERVAL 10 MINUTE)
"""
