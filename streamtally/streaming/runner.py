"""Running Structured Streaming jobs with checkpoints and exactly-once sinks.

Three sink patterns cover the stream jobs:

* **append** — Spark's file sink: each micro-batch's rows are committed once
  through the sink's own log, so a restart never writes a batch twice.
* **partials** — ``foreachBatch`` reduces each micro-batch to a partial
  result and overwrites the folder ``batch_id=<id>``; a replayed batch
  rewrites the same folder, so the partial table is exact after any restart.
  The job's result is a roll-up over all partials. Because no streaming
  state is kept, rows count however late they arrive and nothing grows in
  the state store.
* **foreach** — a per-record writer runs on the executors.

Every run is bounded by ``availableNow`` (process what has landed, then
stop) unless a processing-time trigger is given.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.sources.tables import SCHEMAS, table_path

# Batches between compactions of a partial table.
COMPACT_EVERY = 100


def _store(spark: SparkSession, path: str) -> tuple:
    """File system and location of ``path``, which may be a URI of any file system Spark knows."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def _is_file(spark: SparkSession, path: str) -> bool:
    store, at = _store(spark, path)
    return store.exists(at) and store.getFileStatus(at).isFile()


def stream_table(
    spark: SparkSession, folder: str | DataFrame, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read landed table ``name`` under ``folder`` as a stream with its declared schema.

    In place of a folder this takes a streaming frame with the table's
    columns, such as a live topic, and returns those columns.

    A table stored as a folder of files is streamed directly; a table stored
    as a single file is streamed from ``folder`` with a file-name filter.
    """
    if isinstance(folder, DataFrame):
        return folder.select(*SCHEMAS[name].names)
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).load(folder)
    return reader.load(path)


def land_in_slices(spark: SparkSession, folder: str, name: str, order: str, slices: int, dest: str) -> DataFrame:
    """Table ``name`` of ``folder`` as a stream of several files that land one after another, by the number ``order``.

    A stream takes a file whole, so a table stored as one file would come in
    a single batch. Such a table is first copied to ``dest`` in slices; a
    restart copies only those that are missing. A table of several files is
    streamed as it is, file by file.
    """
    path = table_path(folder, name)
    if not _is_file(spark, path):
        return stream_table(spark, folder, name, 1)
    table = spark.read.schema(SCHEMAS[name]).parquet(path)
    cuts = [i / slices for i in range(1, slices)]
    bounds = table.agg(F.percentile_approx(order, cuts, 10_000)).first()[0] or []
    ranges = zip([None, *sorted(set(bounds))], [*sorted(set(bounds)), None], strict=True)
    landed = complete_folders(spark, dest, "slice")
    for i, (above, upto) in enumerate(ranges):
        if i not in landed:
            rows = table if above is None else table.where(F.col(order) > above)
            rows = rows if upto is None else rows.where(F.col(order) <= upto)
            rows.repartition(1).write.mode("overwrite").parquet(os.path.join(dest, f"slice={i}"))
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1)
    return reader.parquet(os.path.join(dest, "slice=*"))


def _trigger(writer, processing_time: str | None):
    return writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)


def _await(query: StreamingQuery, processing_time: str | None) -> StreamingQuery:
    if processing_time is None:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def run_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: tuple[str, ...] = (),
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table through the exactly-once file sink."""
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    w = w.outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _await(_trigger(w, processing_time).start(), processing_time)


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite the folder of one micro-batch, so a replay leaves the same content."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def run_partials(
    df: DataFrame,
    per_batch: Callable[[DataFrame, int], DataFrame],
    path: str,
    checkpoint: str,
    processing_time: str | None = None,
    extra: Callable[[DataFrame, int], None] | None = None,
    merge: Callable[[DataFrame], DataFrame] | None = None,
    compact_every: int = COMPACT_EVERY,
    output_mode: str = "append",
) -> StreamingQuery:
    """Reduce each micro-batch with ``per_batch`` and store it under ``batch_id=<id>``.

    ``extra`` runs after the partial is stored (e.g. a preview or a
    quarantine table) and must itself be idempotent per batch id.

    With ``merge`` (partials in, partials of the same schema out, e.g. summing
    counts per key) every ``compact_every``-th batch also merges the batches
    since the last merge into a segment, ``compacted/upto=<id>``. Each batch
    is merged once, and readers open the segments and the batches after them.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(per_batch(batch, batch_id), path, batch_id)
        if extra is not None:
            extra(batch, batch_id)
        if merge is not None and (batch_id + 1) % compact_every == 0:
            spark = batch.sparkSession
            earlier = [upto for upto in complete_folders(spark, os.path.join(path, "compacted"), "upto") if upto < batch_id]
            since = max(earlier, default=-1)
            own = _batches(spark, path).where((F.col("batch_id") <= batch_id) & (F.col("batch_id") > since))
            merged = merge(own.drop("batch_id"))
            merged.write.mode("overwrite").parquet(os.path.join(path, "compacted", f"upto={batch_id}"))

    w = df.writeStream.foreachBatch(handle).outputMode(output_mode).option("checkpointLocation", checkpoint)
    return _await(_trigger(w, processing_time).start(), processing_time)


def complete_folders(spark: SparkSession, path: str, key: str) -> dict[int, str]:
    """Fully written folders ``<key>=<number>`` under ``path``, by number.

    A missing ``path`` holds none. Any other fault of the file system is
    raised, so a failed look-up never passes for an empty folder.
    """
    store, at = _store(spark, path)
    if not store.exists(at):
        return {}
    found = {str(f.getPath().getName()): str(f.getPath()) for f in store.listStatus(at)}
    found = {int(name[len(key) + 1 :]): folder for name, folder in found.items() if name.startswith(f"{key}=")}
    return {number: folder for number, folder in sorted(found.items()) if _is_file(spark, os.path.join(folder, "_SUCCESS"))}


def _batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("basePath", path).parquet(os.path.join(path, "batch_id=*"))


def read_partials(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Stored partials (with ``batch_id``): every merged segment, then the batches after them.

    Rows of a segment carry the id of its last batch.
    """
    batches = _batches(spark, path, schema)
    folder = os.path.join(path, "compacted")
    merged = complete_folders(spark, folder, "upto")
    if not merged:
        return batches
    segments = spark.read.schema(batches.drop("batch_id").schema).option("basePath", folder).parquet(*merged.values())
    segments = segments.withColumn("batch_id", F.col("upto").cast(batches.schema["batch_id"].dataType)).drop("upto")
    return segments.unionByName(batches.where(F.col("batch_id") > max(merged)))


def publish(result: DataFrame, path: str) -> DataFrame:
    """Write the current result of a stream job beside its partials at ``path`` and return the written table.

    Each call writes a new version, so :func:`read_published` always finds a
    complete one, also while the job runs again.
    """
    version = os.path.join(path, "result", f"version={time.time_ns()}")
    result.write.parquet(version)
    return result.sparkSession.read.schema(result.schema).parquet(version)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result of the stream job whose partials are at ``path``."""
    versions = complete_folders(spark, os.path.join(path, "result"), "version")
    return spark.read.parquet(versions[max(versions)])


def run_foreach(
    df: DataFrame,
    writer,
    checkpoint: str,
    output_mode: str = "update",
    processing_time: str | None = None,
) -> StreamingQuery:
    """Hand every output row to ``writer`` (an object with open/process/close) on executors."""
    w = df.writeStream.foreach(writer).outputMode(output_mode).option("checkpointLocation", checkpoint)
    return _await(_trigger(w, processing_time).start(), processing_time)


def run_console_preview(df: DataFrame, rows: int = 10, processing_time: str | None = "2 seconds",
                        output_mode: str = "append") -> StreamingQuery:
    """Print the first ``rows`` records of every micro-batch to the driver's console.

    Meant for watching a live stream; the query keeps running until stopped.
    """
    w = df.writeStream.format("console").option("numRows", rows).option("truncate", False).outputMode(output_mode)
    return _trigger(w, processing_time).start()


def with_arrival_time(df: DataFrame, name: str = "arrival") -> DataFrame:
    """Stamp rows with the processing time of their micro-batch (constant within a batch)."""
    return df.withColumn(name, F.current_timestamp())
