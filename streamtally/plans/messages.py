"""Jobs over Kafka-shaped message tables: string topics and Avro process metrics.

Bounded jobs read the landed message tables; stream jobs read them as file
streams, which behave like a topic read from its earliest offset (the
Kafka source, where available, gives the same columns — see
:func:`streamtally.sources.kafka.stream_kafka`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions import clock as CK
from streamtally.functions.text import ctl_trim, split_spaces, utf8_text
from streamtally.operators import counts as C
from streamtally.operators.counts import merge_copies
from streamtally.operators import messages as M
from streamtally.operators import records as R
from streamtally.operators import tokens as TK
from streamtally.sources.sinks import materialize, new_run_dir
from streamtally.sources.tables import read_table
from streamtally.streaming import runner as S

MESSAGE_ID = ["topic", "partition", "offset"]


def _run_paths(spark: SparkSession, job: str, work: str | None) -> tuple[str, str, str]:
    run = work or new_run_dir(spark, job)
    return run, os.path.join(run, "output"), os.path.join(run, "checkpoint")


def _registry(spark: SparkSession, folder: str) -> dict[int, str]:
    return M.load_registry(spark, read_table(spark, folder, "avro_schemas"))


# --- string topics ----------------------------------------------------------


def decoded_strings(df: DataFrame) -> DataFrame:
    """Message ids, time and the key and value decoded as text."""
    return df.select("topic", "partition", "offset", "timestamp", utf8_text("key").alias("key"),
                     utf8_text("value").alias("value"))


def string_topic_reader(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Decode string topics as a stream: every record, with ten previewed per batch.

    Each micro-batch is stored under its batch id (replays rewrite the same
    folder) and its first ten records go to the preview table.
    """
    run, out, ckpt = _run_paths(spark, "string_topic_reader", work)
    msgs = decoded_strings(S.stream_table(spark, folder, "string_messages", max_files_per_trigger))
    preview_path = os.path.join(run, "preview")

    def preview(batch: DataFrame, batch_id: int) -> None:
        S.write_batch(batch.limit(10), preview_path, batch_id)

    S.run_partials(msgs, lambda b, _: b, out, ckpt, extra=preview)
    return S.read_partials(spark, out, _with_batch(msgs.schema)).drop("batch_id")


def batch_preview(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """The first ten decoded records of each micro-batch, for watching a live topic."""
    run, out, ckpt = _run_paths(spark, "batch_preview", work)
    msgs = decoded_strings(S.stream_table(spark, folder, "string_messages", max_files_per_trigger))
    S.run_partials(msgs, lambda b, _: b.limit(10), out, ckpt)
    return S.read_partials(spark, out, _with_batch(msgs.schema))


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])


def string_topic_archive(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Archive decoded string records keyed by topic, partition and offset.

    Redeliveries merge in the checkpointed dedup state; the archive is
    appended through the exactly-once file sink, partitioned by topic and
    UTC event date.
    """
    _, out, ckpt = _run_paths(spark, "string_topic_archive", work)
    msgs = S.stream_table(spark, folder, "string_messages", max_files_per_trigger)
    rows = decoded_strings(msgs.dropDuplicates(MESSAGE_ID)).withColumn("event_date", CK.utc_date("timestamp"))
    S.run_append(rows, out, ckpt, ("topic", "event_date"))
    cols = ["topic", "partition", "offset", "timestamp", "event_date", "key", "value"]
    return spark.read.schema(rows.schema).parquet(out).select(*cols)


def device_key_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and key: records, tombstones and first and last time."""
    msgs = merge_copies(read_table(spark, folder, "string_messages").select(*MESSAGE_ID, "key", "value", "timestamp"),
                        MESSAGE_ID)
    return msgs.groupBy("topic", utf8_text("key").alias("key")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_values"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def audit_trail_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Daily word counts of the free-text audit topic."""
    audit = read_table(spark, folder, "string_messages").where(
        (F.col("topic") == "audit-trail") & F.col("value").isNotNull()
    )
    msgs = merge_copies(audit.select("partition", "offset", "timestamp", "value"), ["partition", "offset"])
    lines = msgs.select(CK.utc_date("timestamp").alias("day"), utf8_text("value").alias("line"))
    return C.count_by(TK.tokenize(lines, "line", "word", "pos"), ["day", "word"])


def topic_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Offset range, distinct and redelivered records and gaps per topic partition."""
    cols = ["topic", "partition", "offset", "timestamp"]
    both = read_table(spark, folder, "string_messages").select(cols).unionByName(
        read_table(spark, folder, "avro_messages").select(cols)
    )
    per_offset = both.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")
    )
    agg = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min("t0").alias("first_ts"),
        F.max("t1").alias("last_ts"),
    )
    return agg.select(
        "topic", "partition", "min_offset", "max_offset", "n_rows", "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_redelivered"),
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_distinct")).alias("n_missing"),
        "first_ts", "last_ts",
    )


def _gateway_tokens(msgs: DataFrame) -> DataFrame:
    recs = R.with_payload(msgs.select("partition", "offset", "timestamp", utf8_text("value").alias("line")))
    recs = R.with_attribute(recs, "secondscounter", "tag").drop("attrs", "line")
    return recs.select(
        "partition", "offset", "timestamp", "tag",
        F.posexplode(F.transform(split_spaces(F.col("payload")), ctl_trim)).alias("pos", "word"),
    )


def topic_tagged_word_count(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Hourly payload word counts with secondscounter tags from the gateway-lines topic, as a stream.

    Redeliveries are dropped in the checkpointed dedup state; each batch's
    partial counts and tag occurrences are stored by batch id and rolled up.
    """
    _, out, ckpt = _run_paths(spark, "topic_tagged_word_count", work)
    msgs = S.stream_table(spark, folder, "string_messages", max_files_per_trigger)
    msgs = msgs.where((F.col("topic") == "gateway-lines") & F.col("value").isNotNull()).dropDuplicates(
        ["partition", "offset"]
    )

    def per_batch(batch: DataFrame, _: int) -> DataFrame:
        toks = _gateway_tokens(batch).withColumn("window_start", CK.hour_start("timestamp"))
        occ = F.struct(F.col("partition").alias("o0"), F.col("offset").alias("o1"), F.col("pos").alias("o2"),
                       F.col("tag").alias("tag"))
        return toks.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n"), F.collect_list(occ).alias("occ"))

    def merge(partials: DataFrame) -> DataFrame:
        return partials.groupBy("window_start", "word").agg(
            F.sum("n").cast("long").alias("n"), F.flatten(F.collect_list("occ")).alias("occ")
        )

    S.run_partials(msgs, per_batch, out, ckpt, merge=merge)
    return merge(S.read_partials(spark, out)).select(
        "window_start", "word", "n", F.sort_array("occ").getField("tag").alias("tags")
    )


def device_status_latest(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Latest parsed status per device from the device-status topic, upserted by device.

    Each batch keeps its latest record per device (greatest timestamp, then
    partition, then offset); the state table is the latest over all batches.
    """
    _, out, ckpt = _run_paths(spark, "device_status_latest", work)
    msgs = S.stream_table(spark, folder, "string_messages", max_files_per_trigger).where(
        (F.col("topic") == "device-status") & F.col("key").isNotNull() & F.col("value").isNotNull()
    )
    order = F.struct("timestamp", "partition", "offset")

    def per_batch(batch: DataFrame, _: int) -> DataFrame:
        recs = R.parse_records(batch.select(utf8_text("key").alias("device"), "timestamp", "partition", "offset",
                                            utf8_text("value").alias("line")))
        for k in ("status", "temp", "fw"):
            recs = R.with_attribute(recs, k)
        row = F.struct("timestamp", "partition", "offset", "status", "temp", "fw")
        return recs.groupBy("device").agg(F.max_by(row, order).alias("r"))

    def merge(partials: DataFrame) -> DataFrame:
        latest = F.max_by("r", F.struct("r.timestamp", "r.partition", "r.offset"))
        return partials.groupBy("device").agg(latest.alias("r"))

    S.run_partials(msgs, per_batch, out, ckpt, merge=merge)
    latest = merge(S.read_partials(spark, out))
    return S.publish(latest.select("device", F.col("r.timestamp").alias("last_ts"), "r.status", "r.temp", "r.fw"), out)


# --- Avro process metrics ---------------------------------------------------


def decoded_metrics(
    spark: SparkSession, folder: str, msgs: DataFrame | None = None, with_key: bool = True
) -> DataFrame:
    """Every metric record decoded by its framed writer schema (``reason`` null when complete).

    Without ``with_key`` the keys are not decoded (``key_name`` is null),
    which halves the decoding work for jobs that ignore them.
    """
    msgs = read_table(spark, folder, "avro_messages") if msgs is None else msgs
    return M.decode_avro(msgs, _registry(spark, folder), key="key" if with_key else None)


def avro_decode_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed metric rows of every completely decodable record."""
    d = decoded_metrics(spark, folder).where(F.col("reason").isNull())
    return d.select("partition", "offset", "schema_id", "key_name", "javaprocessname", "processid", "cpuconsumed",
                    "memoryconsumed", "hostname", "threads", "collected_at", "note")


def avro_decode_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose value cannot be decoded, with the reason; written as a quarantine table."""
    q = decoded_metrics(spark, folder, with_key=False).where(F.col("reason").isNotNull()).select(
        "partition", "offset", "schema_id", "reason"
    )
    return materialize(spark, q, "avro_decode_quarantine")


def avro_key_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose framed key names another process than the value."""
    d = decoded_metrics(spark, folder)
    return d.where(
        F.col("reason").isNull() & F.col("key_name").isNotNull() & (F.col("key_name") != F.col("javaprocessname"))
    ).select("partition", "offset", "key_name", "javaprocessname")


# The process-metric fields shown as text, in output order.
METRIC_TEXT_FIELDS = ("javaprocessname", "processid", "cpuconsumed", "memoryconsumed")


def metric_strings(d: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The four metric fields as text, null for undecodable records."""
    out = M.project_as_strings(d, METRIC_TEXT_FIELDS, keep=("partition", "offset", *extra))
    return out.select("partition", "offset", *METRIC_TEXT_FIELDS, *extra)


def avro_process_metrics(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Decode metric records as a stream and project the four fields as text.

    Writer schemas are loaded by id once; each batch's rows are stored by
    batch id with the decode reason, and undecodable records are written to
    a quarantine table with that reason.
    """
    run, out, ckpt = _run_paths(spark, "avro_process_metrics", work)
    registry = _registry(spark, folder)
    msgs = S.stream_table(spark, folder, "avro_messages", max_files_per_trigger)

    def per_batch(batch: DataFrame, _: int) -> DataFrame:
        d = M.decode_avro(batch, registry, key=None)
        return metric_strings(d, ("schema_id", "reason"))

    S.run_partials(msgs, per_batch, out, ckpt)
    stored = S.read_partials(spark, out)
    materialize(spark, stored.where(F.col("reason").isNotNull()).select("partition", "offset", "schema_id", "reason"),
                "avro_process_metrics_quarantine")
    return stored.select("partition", "offset", "javaprocessname", "processid", "cpuconsumed", "memoryconsumed")


def avro_string_rendering_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the metric text of each decodable record reads back to its typed value."""
    d = decoded_metrics(spark, folder, with_key=False).where(F.col("reason").isNull())
    t = d.select("partition", "offset", "cpuconsumed", "memoryconsumed",
                 M.render_double("cpuconsumed").alias("cpu_text"),
                 F.col("memoryconsumed").cast("string").alias("mem_text"))
    ok = F.col("cpu_text").try_cast("double").eqNullSafe(F.col("cpuconsumed")) & F.col("mem_text").try_cast(
        "bigint"
    ).eqNullSafe(F.col("memoryconsumed"))
    return t.select("partition", "offset", "cpu_text", "mem_text", ok.alias("round_trip"))


def process_metric_latest(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Latest decoded metric per process, upserted as records arrive.

    Each batch keeps its latest record and record count per process; the
    current-state table takes the latest and sums the counts over batches.
    """
    _, out, ckpt = _run_paths(spark, "process_metric_latest", work)
    registry = _registry(spark, folder)
    msgs = S.stream_table(spark, folder, "avro_messages", max_files_per_trigger)
    row = F.struct("timestamp", "partition", "offset", "processid", "cpuconsumed", "memoryconsumed")
    order = F.struct("timestamp", "partition", "offset")

    def per_batch(batch: DataFrame, _: int) -> DataFrame:
        d = M.decode_avro(batch, registry, key=None).where(F.col("reason").isNull())
        return d.groupBy("javaprocessname").agg(F.max_by(row, order).alias("r"), F.count(F.lit(1)).alias("n"))

    def merge(partials: DataFrame) -> DataFrame:
        return partials.groupBy("javaprocessname").agg(
            F.max_by("r", F.struct("r.timestamp", "r.partition", "r.offset")).alias("r"),
            F.sum("n").cast("long").alias("n"),
        )

    S.run_partials(msgs, per_batch, out, ckpt, merge=merge)
    latest = merge(S.read_partials(spark, out))
    return S.publish(latest.select(
        "javaprocessname", F.col("r.timestamp").alias("last_ts"), "r.processid", "r.cpuconsumed",
        "r.memoryconsumed", F.col("n").alias("n_records"),
    ), out)


def process_metric_minutely(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per process and minute: records and average, least and greatest cpu and memory, as a stream.

    Redeliveries are dropped in the checkpointed dedup state; batches store
    sums, counts and extremes, which roll up exactly.
    """
    _, out, ckpt = _run_paths(spark, "process_metric_minutely", work)
    registry = _registry(spark, folder)
    msgs = S.stream_table(spark, folder, "avro_messages", max_files_per_trigger).dropDuplicates(
        ["partition", "offset"]
    )

    def per_batch(batch: DataFrame, _: int) -> DataFrame:
        d = M.decode_avro(batch, registry, key=None).where(F.col("reason").isNull())
        d = d.withColumn("window_start", CK.truncate_micros("timestamp", 60_000_000))
        return d.groupBy("window_start", "javaprocessname").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("cpuconsumed").alias("cpu_sum"),
            F.count("cpuconsumed").alias("cpu_n"),
            F.min("cpuconsumed").alias("cpu_min"),
            F.max("cpuconsumed").alias("cpu_max"),
            F.sum("memoryconsumed").cast("double").alias("mem_sum"),
            F.count("memoryconsumed").alias("mem_n"),
            F.max("memoryconsumed").alias("mem_max"),
        )

    def merge(partials: DataFrame) -> DataFrame:
        return partials.groupBy("window_start", "javaprocessname").agg(
            F.sum("n").cast("long").alias("n"),
            F.sum("cpu_sum").alias("cpu_sum"),
            F.sum("cpu_n").cast("long").alias("cpu_n"),
            F.min("cpu_min").alias("cpu_min"),
            F.max("cpu_max").alias("cpu_max"),
            F.sum("mem_sum").alias("mem_sum"),
            F.sum("mem_n").cast("long").alias("mem_n"),
            F.max("mem_max").alias("mem_max"),
        )

    S.run_partials(msgs, per_batch, out, ckpt, merge=merge)
    p = merge(S.read_partials(spark, out))
    return p.select(
        "window_start", "javaprocessname", "n",
        F.when(F.col("cpu_n") > 0, F.col("cpu_sum") / F.col("cpu_n")).alias("cpu_avg"),
        "cpu_min", "cpu_max",
        F.when(F.col("mem_n") > 0, F.col("mem_sum") / F.col("mem_n")).alias("mem_avg"),
        "mem_max",
    )


# Reference SQL (DuckDB) for the bounded message jobs.
DEVICE_KEY_ACTIVITY_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM string_messages)
SELECT topic, key_text AS key, count(*)::BIGINT AS n, count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_null_values,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM (SELECT *, CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key_text FROM m)
GROUP BY 1, 2
"""

TOPIC_OFFSET_AUDIT_SQL = """
WITH b AS (SELECT topic, partition, "offset", timestamp FROM string_messages
           UNION ALL SELECT topic, partition, "offset", timestamp FROM avro_messages)
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset, count(*)::BIGINT AS n_rows,
       count(DISTINCT "offset")::BIGINT AS n_distinct, (count(*) - count(DISTINCT "offset"))::BIGINT AS n_redelivered,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS n_missing,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM b GROUP BY 1, 2
"""
