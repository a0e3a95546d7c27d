"""Connected components of an edge list, by repeated label passes."""

from __future__ import annotations

import os
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.sources.sinks import new_run_dir

# Tasks over which the rows of one busy node or label are spread.
SALTS = 64


def look_up(rows: DataFrame, key: str, labels: DataFrame, name: str) -> DataFrame:
    """``rows`` with the label (``node, component``) of the node in column ``key`` as column ``name``.

    Rows of one key are spread over several tasks, and each of these gets the
    label once, so a node that most rows name does not fill one task.
    """
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)))
    wanted = salted.select(key, "salt").distinct()
    found = wanted.join(labels.select(F.col("node").alias(key), F.col("component").alias(name)), key)
    return salted.join(found, [key, "salt"]).drop("salt")


def connected_components(spark: SparkSession, edges: DataFrame, job: str) -> DataFrame:
    """``node, component``: the least node reachable from each node of the edges ``a, b``.

    Each pass gives every node the least of its own label, its label's label
    (a pointer jump, which shortens long chains) and its neighbours' labels.
    Passes are written to the work folder under ``job``, so the lineage stays
    one pass long and a lost executor recomputes only the current pass. They
    end when no label has changed. Nodes without an edge are not returned.
    """
    work = new_run_dir(spark, job)
    edges_path = os.path.join(work, "edges")
    edges.select(F.explode(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                                   F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))).alias("e")
                 ).select("e.*").write.parquet(edges_path)
    both = spark.read.parquet(edges_path)
    labels = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("dst")).select(
        "node", F.least("node", "dst").alias("component")
    )
    for i in count():
        jumps = look_up(labels, "component", labels, "label").select("node", "component", "label")
        offers = look_up(both, "dst", labels, "label").select(F.col("src").alias("node"), "label")
        path = os.path.join(work, f"pass-{i:05d}")
        jumps.unionByName(offers, allowMissingColumns=True).groupBy("node").agg(
            F.min("component").alias("before"), F.min("label").alias("component")
        ).select("node", "component", (F.col("component") < F.col("before")).alias("changed")).write.parquet(path)
        written = spark.read.parquet(path)
        labels = written.select("node", "component")
        if written.where("changed").isEmpty():
            return labels
