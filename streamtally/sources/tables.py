"""Declared schemas and readers for the landed tables.

Every reader passes an explicit schema, so nothing is inferred from data and
a stream over the same folder sees the same columns. Parquet column pruning
and filter pushdown apply because the readers return the scan unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    # Key/value text records landed from line feeders (largest table).
    "record_lines": LINE_SCHEMA,
    # Plain space-separated lines typed at terminals.
    "text_lines": LINE_SCHEMA,
    # Kafka records as Spark's Kafka source gives them.
    "string_messages": MESSAGE_SCHEMA,
    "avro_messages": MESSAGE_SCHEMA,
    # When the broker appended each record to its log.
    "topic_appends": T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.LongType()),
            T.StructField("offset", T.LongType()),
            T.StructField("appended_at", T.TimestampType()),
        ]
    ),
    "avro_schemas": T.StructType(
        [
            T.StructField("schema_id", T.IntegerType()),
            T.StructField("subject", T.StringType()),
            T.StructField("version", T.IntegerType()),
            T.StructField("schema_json", T.StringType()),
            T.StructField("registered_at", T.TimestampType()),
        ]
    ),
    "feeder_scripts": T.StructType(
        [
            T.StructField("script_id", T.StringType()),
            T.StructField("kind", T.StringType()),
            T.StructField("addtodata", T.ArrayType(T.StringType())),
            T.StructField("mode", T.StringType()),
            T.StructField("started_at", T.TimestampType()),
        ]
    ),
    "feeder_steps": T.StructType(
        [
            T.StructField("script_id", T.StringType()),
            T.StructField("seq", T.LongType()),
            T.StructField("data", T.StringType()),
            T.StructField("delay", T.StringType()),
        ]
    ),
    # Shared tables used as extra inputs.  ``events.ts`` is stored without a
    # zone; reading it as TIMESTAMP takes the stored value as UTC.
    "events": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("props", T.StringType()),
        ]
    ),
    "documents": T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("text", T.StringType()),
            T.StructField("lang", T.StringType()),
            T.StructField("source", T.StringType()),
            T.StructField("n_chars", T.LongType()),
        ]
    ),
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet file or directory)."""
    return os.path.join(folder, f"{name}.parquet")


# Session setting with the number of partitions that CPU-heavy steps get; unset, they keep those of their input.
SPREAD_PARTITIONS = "streamtally.spreadPartitions"


def spread(df: DataFrame) -> DataFrame:
    """``df`` round-robin over the partitions that the session asks for, if it does.

    A table landed as one Parquet row group scans as a single task, which
    would run parsing, tokenising and decoding on one core. Operators call
    this right before such steps. Large tables scan in parallel as they are,
    so the setting is for small files on one machine.
    """
    partitions = df.sparkSession.conf.get(SPREAD_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions and not df.isStreaming else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
