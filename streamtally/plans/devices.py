"""Outages of devices, from the status reports they send to a message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import utf8_text
from streamtally.operators import records as R
from streamtally.operators.counts import merge_copies
from streamtally.operators.sequences import running_sum
from streamtally.plans.messages import MESSAGE_ID
from streamtally.sources.sinks import materialize
from streamtally.sources.tables import read_table

STATUS_TOPIC = "device-status"

# Records of one device are ordered within blocks of this many microseconds, so a busy one is spread over many tasks.
BLOCK_MICROS = 60_000_000

# Stands for the end of an outage that is still going on: the year 10000.
_NEVER = 253_402_300_800_000_000


def status_reports(messages: DataFrame) -> DataFrame:
    """``device, us, partition, offset, down`` of the status messages that hold a status."""
    texts = messages.where(F.col("topic") == STATUS_TOPIC).select(
        "device", F.unix_micros("timestamp").alias("us"), "partition", "offset", utf8_text("value").alias("line")
    )
    parsed = R.require_key(R.parse_records(texts), "status")
    down = F.lower(R.attribute("attrs", "status")) == "down"
    return parsed.select("device", "us", "partition", "offset", down.alias("down"))


def outages(reports: DataFrame) -> DataFrame:
    """Unbroken runs of down reports: ``device, partition, offset, down_us, up_us, n_reports``.

    All down reports of a run have the same number of up reports before them,
    and so has the up report that ends it. That number is a running sum, and
    grouping by it gives each run with its end.
    """
    order = [F.col("us"), F.col("partition"), F.col("offset")]
    flagged = reports.withColumn("up", (~F.col("down")).cast("long"))
    numbered = running_sum(flagged, ["device"], order, "us", "up", "ups_before", BLOCK_MICROS, include_current=False)
    runs = numbered.groupBy("device", "ups_before").agg(
        F.min(F.when(F.col("down"), F.struct("us", "partition", "offset"))).alias("first"),
        F.count(F.when(F.col("down"), 1)).alias("n_reports"),
        F.min(F.when(~F.col("down"), F.col("us"))).alias("up_us"),
    )
    return runs.where("n_reports > 0").select(
        "device", "first.partition", "first.offset", F.col("first.us").alias("down_us"), "up_us", "n_reports"
    )


def records_between(spans: DataFrame, records: DataFrame) -> DataFrame:
    """``partition, offset, n_sent`` for each span of ``spans``: the device's ``records`` from ``down_us`` until before ``up_us``.

    Both ends of a span take their place among the records in time order. The
    running number of records at the ends gives the count, without a join of
    spans with records.
    """
    ends = spans.select("device", "partition", "offset", F.explode(F.array(
        F.struct(F.col("down_us").alias("us"), F.lit(-1).cast("long").alias("sign")),
        F.struct(F.coalesce("up_us", F.lit(_NEVER)).alias("us"), F.lit(1).cast("long").alias("sign")),
    )).alias("end")).select("device", "partition", "offset", "end.us", "end.sign", F.lit(0).cast("long").alias("n"))
    sent = records.groupBy("device", "us").agg(F.count(F.lit(1)).alias("n"))
    line = ends.unionByName(sent, allowMissingColumns=True)
    order = [F.col("us"), F.col("sign").desc_nulls_last()]
    counted = running_sum(line, ["device"], order, "us", "n", "before", BLOCK_MICROS, include_current=False)
    return counted.where("sign IS NOT NULL").groupBy("partition", "offset").agg(
        F.sum(F.col("sign") * F.col("before")).cast("long").alias("n_sent")
    )


def device_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's outages, with what it still sent to other topics meanwhile.

    An outage runs from the first of several down reports to the device's
    next report of another status; ``up_at`` is null if none has come yet.
    Columns: device, partition, offset, down_from, up_at, n_reports, n_sent.
    """
    messages = read_table(spark, folder, "string_messages").where("key IS NOT NULL")
    messages = merge_copies(messages.select(*MESSAGE_ID, "key", "value", "timestamp"), MESSAGE_ID)
    messages = messages.withColumn("device", utf8_text("key"))
    reports = materialize(spark, status_reports(messages), "device-reports")
    found = materialize(spark, outages(reports), "device-outages")
    others = messages.where(F.col("topic") != STATUS_TOPIC).select("device", F.unix_micros("timestamp").alias("us"))
    return found.join(records_between(found, others), ["partition", "offset"]).select(
        "device", "partition", "offset", F.timestamp_micros("down_us").alias("down_from"),
        F.timestamp_micros("up_us").alias("up_at"), "n_reports", "n_sent",
    )
