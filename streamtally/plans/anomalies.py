"""Baselines and outliers: process workload groups, metric anomalies, word-rate jumps.

Baselines are per-key aggregates (per process, per word) joined back to
the rows they judge; the aggregate side has one row per key, so adaptive
execution broadcasts it when its measured size allows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions import clock as CK
from streamtally.operators.counts import merge_copies
from streamtally.plans.messages import decoded_metrics
from streamtally.plans.words import payload_tokens
from streamtally.sources.sinks import materialize
from streamtally.sources.tables import read_table

# Least deviation of a metric, as a part of its median.
LEAST_SPREAD = 0.05

# Scale factor turning a median absolute deviation into a normal standard deviation.
MAD_TO_SIGMA = 1.4826


def _valid_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable metric records, redeliveries counted once; written, since the jobs read them several times."""
    d = decoded_metrics(spark, folder, with_key=False).where(F.col("reason").isNull())
    d = d.select("topic", "partition", "offset", "timestamp", "javaprocessname", "cpuconsumed", "memoryconsumed")
    return materialize(spark, merge_copies(d, ["topic", "partition", "offset"]), "valid_metrics")


def process_metric_clusters(spark: SparkSession, folder: str, k: int = 3, seed: int = 7) -> DataFrame:
    """Group processes into ``k`` workload clusters by their typical cpu and memory use.

    A process's typical use is the median of its non-negative readings
    (negative values are sentinels, not measurements); memory is compared on
    a log scale. Features are standardised and clustered with k-means.
    """
    d = _valid_metrics(spark, folder)
    per_proc = d.groupBy("javaprocessname").agg(
        F.percentile_approx(F.when(F.col("cpuconsumed") >= 0, F.col("cpuconsumed")), 0.5).alias("cpu_typical"),
        F.percentile_approx(F.when(F.col("memoryconsumed") >= 0, F.col("memoryconsumed")), 0.5).alias("mem_typical"),
        F.count(F.lit(1)).alias("n_records"),
    ).where(F.col("cpu_typical").isNotNull() & F.col("mem_typical").isNotNull())
    feats = per_proc.withColumn("log_mem", F.log10(F.col("mem_typical") + 1))
    n = feats.count()
    if n == 0:
        return feats.select("javaprocessname", F.lit(None).cast("int").alias("cluster"), "cpu_typical",
                            "mem_typical", "n_records")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["cpu_typical", "log_mem"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "javaprocessname", F.col("cluster").cast("int"), "cpu_typical", "mem_typical", "n_records"
    )


def metric_anomaly_flags(spark: SparkSession, folder: str, threshold: float = 6.0) -> DataFrame:
    """Metric records far outside their process's normal cpu or memory range.

    The normal range is the process's median and median absolute deviation
    (robust to the outliers being looked for); a reading is flagged when it
    lies more than ``threshold`` scaled deviations from the median. The
    deviation counts as at least a twentieth of the median, so a process whose
    readings are nearly constant isn't flagged for a small change.
    """
    d = _valid_metrics(spark, folder)
    med = d.groupBy("javaprocessname").agg(
        F.percentile_approx("cpuconsumed", 0.5).alias("cpu_med"),
        F.percentile_approx("memoryconsumed", 0.5).alias("mem_med"),
    )
    dev = d.join(med, "javaprocessname").groupBy("javaprocessname").agg(
        F.percentile_approx(F.abs(F.col("cpuconsumed") - F.col("cpu_med")), 0.5).alias("cpu_mad"),
        F.percentile_approx(F.abs(F.col("memoryconsumed") - F.col("mem_med")), 0.5).alias("mem_mad"),
    )
    base = med.join(dev, "javaprocessname")

    def score(x: str, m: str, mad: str):
        scale = F.greatest(F.col(mad) * MAD_TO_SIGMA, F.abs(F.col(m)) * LEAST_SPREAD, F.lit(1e-9))
        return F.abs(F.col(x) - F.col(m)) / scale

    scored = d.join(base, "javaprocessname").select(
        "partition", "offset", "timestamp", "javaprocessname", "cpuconsumed", "memoryconsumed",
        score("cpuconsumed", "cpu_med", "cpu_mad").alias("cpu_score"),
        score("memoryconsumed", "mem_med", "mem_mad").alias("mem_score"),
    )
    flagged = (F.coalesce(F.col("cpu_score"), F.lit(0.0)) > threshold) | (
        F.coalesce(F.col("mem_score"), F.lit(0.0)) > threshold
    )
    return scored.withColumn("flagged", flagged).where(F.col("flagged"))


def rate_jumps(toks: DataFrame, baseline_hours: int = 24, z: float = 4.0, min_count: int = 5) -> DataFrame:
    """Hours in which a word makes up far more of the tokens (word, arrival_ts) than before.

    The baseline is the count to expect in the hour if the word had the share
    of tokens that it had over the ``baseline_hours`` hours before; an hour
    without earlier tokens has none and is not judged. An hour is flagged when
    its count is at least ``min_count`` and exceeds the baseline by more than
    ``z`` Poisson standard deviations. The windows run over hours, so their
    size is bounded by the covered time span.
    """
    hourly = toks.groupBy(CK.hour_start("arrival_ts").alias("hour_start"), "word").agg(F.count(F.lit(1)).alias("n"))
    before = lambda w: w.orderBy(F.unix_seconds("hour_start")).rangeBetween(-baseline_hours * 3600, -1)
    hours = hourly.groupBy("hour_start").agg(F.sum("n").alias("hour_n"))
    hours = hours.withColumn("before_n", F.sum("hour_n").over(before(Window.partitionBy())))
    own = hourly.withColumn("own_n", F.coalesce(F.sum("n").over(before(Window.partitionBy("word"))), F.lit(0)))
    rated = own.join(hours, "hour_start").withColumn("baseline", F.col("own_n") / F.col("before_n") * F.col("hour_n"))
    rated = rated.withColumn("z", (F.col("n") - F.col("baseline")) / F.sqrt(F.col("baseline") + 1.0))
    return rated.where((F.col("n") >= min_count) & (F.col("z") > z)).select("hour_start", "word", "n", "baseline", "z")


def word_rate_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a payload word's share of all words jumps far above its recent baseline."""
    return rate_jumps(payload_tokens(read_table(spark, folder, "record_lines"), None).where(F.col("word") != ""))
