"""Live sources: Kafka topics and TCP text sockets.

Both give the same columns as the landed tables. Stream jobs that need one
table take such a source in place of the folder. The Kafka source needs Spark's Kafka connector on the
classpath. The socket source keeps no offsets and cannot replay after a
failure; it serves demonstrations, not production ingestion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str],
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to ``topics``; rows carry ``key, value, topic, partition, offset, timestamp, timestampType``."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def stream_socket_lines(spark: SparkSession, host: str = "localhost", port: int = 9999) -> DataFrame:
    """Text lines from a TCP socket, stamped with their arrival time.

    Returns ``line_id`` (null: a socket gives no landing sequence),
    ``source`` (``host:port``), ``arrival_ts`` and ``line``, the columns of
    ``text_lines`` and ``record_lines``.
    """
    raw = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
    )
    return raw.select(
        F.lit(None).cast("long").alias("line_id"),
        F.lit(f"{host}:{port}").alias("source"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").alias("line"),
    )
