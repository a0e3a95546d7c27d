"""Reading corpus tables and passing text columns to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEXT_ROWS = 1000


def read_columns(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Columns of table ``name`` in ``folder``; only these are read from storage."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(*columns)


def limit_batches(spark: SparkSession) -> None:
    """Pass at most ``TEXT_ROWS`` rows to Python at once, since whole texts can be long.

    A lower limit of the session stays.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= TEXT_ROWS:
        spark.conf.set(key, str(TEXT_ROWS))
