"""Plain text files as line tables, bounded or streamed.

A folder of text files stands in for a line feeder: each file line becomes a
row. Streamed lines are stamped with their arrival (the processing time of
their micro-batch), which is the time the windowed counts use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path``: ``source`` (the file) and ``line``."""
    return spark.read.text(path).select(F.input_file_name().alias("source"), F.col("value").alias("line"))


def stream_text_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they land under ``path``, stamped with their arrival.

    Columns: ``source`` (the file), ``arrival_ts`` (processing time of the
    micro-batch) and ``line``.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(path)
    return raw.select(
        F.input_file_name().alias("source"), F.current_timestamp().alias("arrival_ts"), F.col("value").alias("line")
    )
