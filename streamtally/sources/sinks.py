"""Sinks: tables and text folders in the shared work folder.

Jobs that must land a result write it under the folder named by the
session's ``spark.checkpoint.dir`` (a shared, fault-tolerant location on a
cluster), each run in its own fresh sub-folder, and read it back. The read
cuts the lineage, so later steps restart from the written table instead of
recomputing from the source after an executor loss.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return base


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the work folder."""
    return os.path.join(work_root(spark), "streamtally", job, f"run-{uuid.uuid4().hex[:16]}")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table, optionally partitioned."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_text(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row of the string ``column``."""
    df.select(column).write.mode("overwrite").text(path)


def materialize(
    spark: SparkSession, df: DataFrame, job: str, partition_by: Sequence[str] = (), columns: Sequence[str] | None = None
) -> DataFrame:
    """Write ``df`` to a fresh table for ``job`` and return the table read back.

    Partition columns come back last from a partitioned table, so the
    original column order is restored.
    """
    path = os.path.join(new_run_dir(spark, job), "table")
    write_table(df, path, partition_by)
    cols = list(columns or df.columns)
    return spark.read.schema(df.schema).parquet(path).select(*cols)
