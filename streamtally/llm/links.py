"""Groups of linked sets, found without comparing all pairs of a group of copies.

Sets that may be linked share a bucket. First the members of each bucket are
compared with its leader, each pair once over all buckets. That connects
groups of copies. Only buckets whose members are still apart go further: the
members outside the largest group of a bucket are compared with all its
members, in blocks, and a block gives nothing but links that connect groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.operators.components import connected_components, look_up
from streamtally.sources.sinks import materialize

# Members and shingles on each side of a block, about.
BLOCK_MEMBERS = 256
BLOCK_SHINGLES = 1_000_000


def distinct_buckets(members: DataFrame) -> DataFrame:
    """``members`` (bucket, rep) of buckets with several members, leaving one of the buckets that hold the same ones."""
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("rep").alias("least"), F.max("rep").alias("greatest"),
        F.bit_xor(F.xxhash64("rep")).alias("one"), F.sum(F.xxhash64("rep", F.lit(1)).cast("decimal(38,0)")).alias("other"),
    ).where("n > 1")
    kept = buckets.groupBy("n", "least", "greatest", "one", "other").agg(F.min("bucket").alias("bucket")).select("bucket")
    return members.join(kept, "bucket")


def connecting_links(
    sets: list[np.ndarray], groups: np.ndarray, probes: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Places of similar ``sets`` that connect different ``groups``; each compared pair holds a probe.

    Groups are joined as links are found, and pairs inside one are skipped.
    """
    groups = groups.copy()
    sizes = np.array([len(s) for s in sets])
    shingles, place = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.r_[0, np.cumsum(sizes)]
    marked = np.zeros(len(shingles), dtype=np.int32)
    links = []
    for i in np.flatnonzero(probes):
        if (groups == groups[i]).all():
            continue
        own = place[starts[i] : starts[i + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[place], starts[:-1])
        marked[own] = 0
        similar = 100 * shared >= percent * (sizes + sizes[i] - shared)
        for j in np.flatnonzero(similar & (groups != groups[i])):
            if groups[j] != groups[i]:
                links.append((int(i), int(j)))
                groups[groups == groups[j]] = groups[i]
    return links


def _block_links(percent: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Links within each run of rows of one ``block``; rows come sorted by block."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        names = rows["component"].tolist()
        groups = np.unique(rows["component"], return_inverse=True)[1]
        found = connecting_links(rows["shingles"].tolist(), groups, rows["probe"].to_numpy(), percent)
        return pd.DataFrame([sorted((names[i], names[j])) for i, j in found], columns=["a", "b"])

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            for block, rows in frame.groupby("block", sort=False):
                if held and held[0]["block"].iloc[0] != block:
                    yield compare(pd.concat(held, ignore_index=True))
                    held = []
                held.append(rows)
        if held:
            yield compare(pd.concat(held, ignore_index=True))

    return find


def _blocks(count: Column, shingles: Column) -> Column:
    return F.greatest(F.ceil(count / BLOCK_MEMBERS), F.ceil(shingles / BLOCK_SHINGLES))


def remaining_links(waiting: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different components that a link between members of one bucket connects.

    ``waiting`` holds bucket, rep, n, component.
    """
    parts = waiting.groupBy("bucket", "component").agg(F.count("*").alias("size"), F.sum("n").alias("n"))
    largest = F.max(F.struct("size", "component", "n"))
    buckets = parts.groupBy("bucket").agg(largest.alias("main"), F.sum("size").alias("size"), F.sum("n").alias("n"), F.count("*").alias("apart"))
    buckets = buckets.where("apart > 1").select(
        "bucket", F.col("main.component").alias("main"), _blocks(F.col("size"), F.col("n")).alias("rows"),
        _blocks(F.col("size") - F.col("main.size"), F.col("n") - F.col("main.n")).alias("columns"),
    )
    placed = waiting.join(buckets, "bucket").withColumn("probe", F.col("component") != F.col("main"))
    own = lambda sides: F.array(F.pmod(F.xxhash64("rep"), F.col(sides)))
    every = lambda sides: F.sequence(F.lit(0).cast("long"), F.col(sides) - 1)
    as_member = placed.withColumn("i", F.explode(own("rows"))).withColumn("j", F.explode(every("columns"))).withColumn("probe", F.lit(False))
    as_probe = placed.where("probe").withColumn("i", F.explode(every("rows"))).withColumn("j", F.explode(own("columns")))
    blocks = as_member.unionByName(as_probe).groupBy(F.xxhash64("bucket", "i", "j").alias("block"), "rep", "component").agg(F.max("probe").alias("probe"))
    rows = blocks.join(sets.select(F.col("set_key").alias("rep"), "shingles"), "rep").repartition("block").sortWithinPartitions("block", "rep")
    kind = dict(waiting.dtypes)["rep"]
    return rows.select("block", "rep", "component", "probe", "shingles").mapInPandas(_block_links(percent), f"a {kind}, b {kind}").distinct()


def linked_groups(
    members: DataFrame, compare: Callable[[DataFrame], DataFrame], sets: DataFrame, percent: int, job: str
) -> DataFrame:
    """``node, component`` for each rep with a link; components are named by their least rep.

    ``members`` holds ``bucket, rep, n``, each pair once, ``n`` being the size
    of the set. ``compare`` takes distinct pairs ``a, b`` with ``a < b`` and
    returns those that are linked. ``sets`` holds ``set_key, shingles``, and
    ``percent`` is the least similarity of a link.
    """
    spark = members.sparkSession
    leaders = members.groupBy("bucket").agg(F.min("rep").alias("a"))
    pairs = members.join(leaders, "bucket").where("rep <> a").select("a", F.col("rep").alias("b")).distinct()
    links = materialize(spark, compare(pairs), f"{job}-links")
    groups = connected_components(spark, links, f"{job}-groups")
    # The leader has met every member, so it needs no further comparison.
    followers = members.join(leaders, "bucket").where("rep <> a").drop("a")
    grouped = followers.join(groups.withColumnRenamed("node", "rep"), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    apart = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    waiting = distinct_buckets(grouped.join(apart.select("bucket"), "bucket"))
    waiting = materialize(spark, waiting.select("bucket", "rep", "n", "component"), f"{job}-apart")
    more = materialize(spark, remaining_links(waiting, sets, percent), f"{job}-more-links")
    return groups if more.isEmpty() else connected_components(spark, links.unionByName(more), f"{job}-groups")


def name_groups(classes: DataFrame, groups: DataFrame) -> DataFrame:
    """``node, component`` for each of ``classes`` (set_key, rep): the least rep among the sets of its group."""
    grouped = classes.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "set_key", "rep", F.coalesce("component", "set_key").alias("group")
    )
    least = grouped.groupBy(F.col("group").alias("node")).agg(F.min("rep").alias("component"))
    return look_up(grouped, "group", least, "component").select(F.col("set_key").alias("node"), "component")
