"""One live board of word counts over plain lines, gateway records and message topics."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import ctl_trim, split_spaces, utf8_text
from streamtally.operators import records as R
from streamtally.plans import duck_sql as D
from streamtally.plans.words import payload_tokens, plain_tokens
from streamtally.sources.sinks import new_run_dir
from streamtally.streaming import runner as S
from streamtally.streaming.totals import TotalsJob, read_totals

# Columns of the board, one for each feed.
COUNTS = ("n_plain", "n_record", "n_gateway", "n_audit")


def message_words(messages: DataFrame) -> DataFrame:
    """``word, feed, ts`` of string messages: payload words of gateway lines, plain words of audit texts."""
    of_gateway = F.col("topic") == "gateway-lines"
    texts = messages.where("topic IN ('gateway-lines', 'audit-trail') AND value IS NOT NULL").select(
        "topic", "timestamp", utf8_text("value").alias("text")
    )
    parsed = R.with_payload(texts.withColumn("line", F.when(of_gateway, F.col("text"))))
    found = F.when(of_gateway, F.transform(split_spaces("payload"), ctl_trim)).otherwise(split_spaces("text"))
    feed = F.when(of_gateway, F.lit("n_gateway")).otherwise(F.lit("n_audit"))
    return parsed.select(F.explode(found).alias("word"), feed.alias("feed"), F.col("timestamp").alias("ts"))


def live_words(spark: SparkSession, feeds: str | Mapping[str, str | DataFrame]) -> DataFrame:
    """The words of all feeds as one stream of ``word, feed, ts``."""
    source = lambda name: S.stream_table(spark, feeds if isinstance(feeds, str) else feeds[name], name)
    plain = plain_tokens(source("text_lines")).select(F.col("token").alias("word"), F.lit("n_plain").alias("feed"), "arrival_ts")
    record = payload_tokens(source("record_lines"), None).select("word", F.lit("n_record").alias("feed"), "arrival_ts")
    return plain.union(record).union(message_words(source("string_messages"))).withColumnRenamed("arrival_ts", "ts")


def count_words(words: DataFrame) -> DataFrame:
    """One board row for each word of ``words`` (word, feed, ts)."""
    counts = [F.count(F.when(F.col("feed") == name, 1)).alias(name) for name in COUNTS]
    return words.groupBy("word").agg(*counts, F.max("ts").alias("last_ts"))


def merge_boards(rows: DataFrame) -> DataFrame:
    """Board rows of several batches as one board."""
    counts = [F.sum(name).cast("long").alias(name) for name in COUNTS]
    return rows.groupBy("word").agg(*counts, F.max("last_ts").alias("last_ts"))


def start_word_board(
    spark: SparkSession, feeds: str | Mapping[str, str | DataFrame], work: str, every: str = "2 seconds", **options
) -> TotalsJob:
    """Count the words of all feeds every ``every`` until the returned job is stopped.

    ``feeds`` is the folder of the landed tables, or names for each of
    ``text_lines``, ``record_lines`` and ``string_messages`` a folder or a
    live stream with the table's columns, such as a topic. A job started
    again with the same ``work`` folder goes on where the last one stopped.
    Any session can read the board meanwhile with :func:`read_word_board`.
    """
    board, checkpoint = os.path.join(work, "board"), os.path.join(work, "checkpoint")
    return TotalsJob(live_words(spark, feeds), count_words, merge_boards, board, checkpoint, every, **options)


def read_word_board(spark: SparkSession, work: str) -> DataFrame:
    """The board as of the last finished batch of the job that runs in ``work``."""
    return read_totals(spark, os.path.join(work, "board"), merge_boards)


def live_word_board(
    spark: SparkSession, folder: str, work: str | None = None, every: str = "2 seconds"
) -> DataFrame:
    """Word counts of plain lines, gateway records and string topics, side by side.

    Runs the live job until everything that has landed is counted, then
    stops it. Columns: word, n_plain, n_record, n_gateway, n_audit, last_ts.
    """
    job = start_word_board(spark, folder, work or new_run_dir(spark, "live_word_board"), every)
    try:
        job.catch_up()
    finally:
        job.stop()
    return job.totals()


# Reference SQL (DuckDB) for the two feeds of lines.
LINE_FEEDS_SQL = f"""
WITH w AS (
  SELECT unnest({D.split_spaces('line')}) AS word, 1 AS plain, arrival_ts AS ts FROM text_lines WHERE line IS NOT NULL
  UNION ALL SELECT word, 0, arrival_ts FROM ({D.payload_tokens_cte(tag_key=None)}))
SELECT word, sum(plain)::BIGINT AS n_plain, sum(1 - plain)::BIGINT AS n_record FROM w GROUP BY 1
"""
