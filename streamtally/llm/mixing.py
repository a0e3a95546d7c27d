"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

Each source's documents form blocks, and the mix is a row of slots, one block
each. If slots could be shared, each source would get its weight's part of
every slot, and when a source ran out, the others would go on by their
weights among themselves. A source may place its i-th block once it would
have finished i - 1 blocks that way (release), and must have placed it when it
would have finished i (deadline). Taking the released block with the earliest
deadline in every slot meets all deadlines, so no source is ever a whole block
away from its share. Every document is placed exactly once.

Both times are worked out from the exact weights over the whole mix. One task
deals the slots, since each depends on those before it; it reads one row per
source, not the documents. These get their place from their number within
their source, which Spark computes in even buckets, however large a source is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from streamtally.llm.tables import read_columns
from streamtally.sources.sinks import materialize

BLOCK_DOCS = 64

# Documents that are numbered together, at most (on average).
BUCKET_DOCS = 1024

# Slots that are dealt before they are passed on.
BATCH_SLOTS = 100_000


def pfair_order(blocks: Sequence[int], weights: Sequence[float] | None = None) -> Iterator[np.ndarray]:
    """Which source takes each of ``sum(blocks)`` slots, in batches. Weights are the numbers of blocks by default.

    Time is counted in blocks per weight: at time t, a source of weight w has
    had w * t blocks of its share, or all it has.
    """
    count = np.asarray(blocks, dtype=np.int64)
    weight = np.asarray(blocks if weights is None else weights, dtype=np.float64)
    sources = np.flatnonzero(count)
    ends = count[sources] / weight[sources]
    by_end = np.argsort(ends, kind="stable")
    going_on = np.r_[np.cumsum(weight[sources][by_end][::-1])[::-1][1:], 0.0] if len(sources) else np.zeros(0)
    ends = ends[by_end]
    filled = np.cumsum(count[sources][by_end]) + ends * going_on
    of, size = weight.tolist(), count.tolist()
    ready = [(1 / of[s], s, 1) for s in sources.tolist()]
    heapq.heapify(ready)
    waiting: list[tuple[float, int, int]] = []
    total = sum(size)
    for start in range(0, total, BATCH_SLOTS):
        slots = np.arange(start + 1, min(start + BATCH_SLOTS, total) + 1)
        order = []
        # A release at the very end of a slot belongs to the next one, also when it is rounded down.
        for until in (np.interp(slots, np.r_[0, filled], np.r_[0, ends]) * (1 - 1e-12)).tolist():
            while waiting and (waiting[0][0] < until or not ready):
                _, s, i = heapq.heappop(waiting)
                heapq.heappush(ready, (i / of[s], s, i))
            _, s, i = heapq.heappop(ready)
            order.append(s)
            if i < size[s]:
                heapq.heappush(waiting, (i / of[s], s, i + 1))
        yield np.array(order)


def deal_slots(sizes: DataFrame, block_docs: int) -> DataFrame:
    """``slot`` of each numbered ``block`` of each ``mix_source`` of ``sizes``, which has n (documents) and weight."""

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = pd.concat([pd.DataFrame({"mix_source": [], "n": [], "weight": []}), *frames]).sort_values("mix_source")
        names = found["mix_source"].to_numpy()
        done, start = np.zeros(len(found), dtype=np.int64), 0
        for order in pfair_order(-(-found["n"].to_numpy(dtype=np.int64) // block_docs), found["weight"].to_numpy()):
            dealt = pd.DataFrame({"source": order})
            block = done[order] + dealt.groupby("source").cumcount().to_numpy()
            yield pd.DataFrame({"mix_source": names[order], "block": block, "slot": np.arange(start, start + len(order))})
            np.add.at(done, order, 1)
            start += len(order)

    return sizes.select("mix_source", "n", "weight").coalesce(1).mapInPandas(deal, "mix_source string, block long, slot long")


def with_weights(sizes: DataFrame, weights: dict[str, float] | None) -> DataFrame:
    """``sizes`` with the ``weight`` of each source.

    By default that is the square root of its size, which lifts small sources.
    """
    if not weights:
        return sizes.withColumn("weight", F.sqrt("n"))
    if min(weights.values()) <= 0:
        raise ValueError("weights must be above 0")
    given = sizes.sparkSession.createDataFrame([(k, float(w)) for k, w in weights.items()], "mix_source string, weight double")
    mean = sum(weights.values()) / len(weights)
    return sizes.join(given, "mix_source", "left").fillna(mean, "weight")


def mix(docs: DataFrame, weights: dict[str, float] | None = None, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``docs`` with ``mix_slot`` and ``mix_position``; sorting by the latter gives the mix.

    ``docs`` needs doc_id and source. ``weights`` maps sources to weights
    above 0; each source it doesn't name has the mean weight. A null source
    counts as the source "". Documents of a source are ordered by a hash of
    their id; repeated rows are placed each on their own. Columns of ``docs``
    that have the new columns' names are replaced.
    """
    group = F.coalesce("source", F.lit("")).alias("mix_source")
    sizes = materialize(docs.sparkSession, docs.groupBy(group).agg(F.count("*").alias("n")), "mix-sizes")
    buckets = -(-(sizes.agg(F.sum("n")).first()[0] or 1) // BUCKET_DOCS)
    slots = deal_slots(with_weights(sizes, weights), block_docs)

    place = F.xxhash64(F.coalesce("doc_id", F.lit(-1)))
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("mix_slot", "mix_position")])
    dealt = docs.select(own.alias("row"), place.alias("place"), group).withColumn("mix_bucket", F.pmod("place", F.lit(buckets)))
    key = ["mix_source", "mix_bucket"]
    before = Window.partitionBy("mix_source").orderBy("mix_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*key).agg(F.count("*").alias("n")).withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    block = F.explode(F.sequence(F.expr(f"start div {block_docs}"), F.expr(f"(start + n - 1) div {block_docs}")))
    # A source's later blocks have later slots.
    starts = starts.select(*key, "start", block.alias("block")).join(slots, ["mix_source", "block"]).groupBy(*key, "start").agg(
        F.sort_array(F.collect_list("slot")).alias("slots")
    )
    within = Window.partitionBy(*key).orderBy("place", "row.doc_id")
    numbered = dealt.join(starts, key).withColumn("number", F.col("start") + F.row_number().over(within) - 1)
    slot = F.expr(f"slots[int(number div {block_docs} - start div {block_docs})]")
    return numbered.withColumn("slot", slot).select(
        "row.*", F.col("slot").alias("mix_slot"), (F.col("slot") * block_docs + F.col("number") % block_docs).alias("mix_position")
    )


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """The documents of a mix in files that follow each other in its order, without the mix's own columns."""
    parts = int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return mixed.repartitionByRange(parts, "mix_position").sortWithinPartitions("mix_position").drop("mix_slot", "mix_position")


def with_stored_position(stored: DataFrame) -> DataFrame:
    """``stored`` with ``mix_position``, its rows' places from 0 in the order in which they were written.

    Spark reads files by size, so the order of :func:`in_mix_order` is lost
    when its table is read. It is taken back from the numbers of the files and
    the rows in them. ``stored`` must be a table as read from Parquet files.
    """
    placed = stored.select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    files = placed.groupBy("__file").agg(F.count("*").alias("n"))
    number = F.regexp_extract("__file", r"part-(\d+)", 1).cast("long")
    before = Window.orderBy(number, "__file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = files.select("__file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start"))
    position = (F.col("__start") + F.col("__row")).alias("mix_position")
    return placed.join(starts, "__file").select(*[f"`{c}`" for c in stored.columns if c != "mix_position"], position)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mix of the sources.

    Columns: doc_id, source, mix_slot (of its block), mix_position.
    """
    return mix(read_columns(spark, folder, "documents", "doc_id", "source"))
