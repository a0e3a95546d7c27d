"""Exact n-gram Jaccard join of documents by vertical partitioning.

The n-grams of all documents have one global order, rare ones first. It is cut
into fragments, and a document's set into one segment for each. What two sets
share is counted fragment by fragment and summed.

1. A first round counts, for each document, the n-grams that any other
   document holds too. Each fragment is counted alone and the counts are
   summed for each document. A document with fewer than 85 percent of shared
   n-grams has no partner, so its set goes no further. The round also finds
   the frequent n-grams, for the order.
2. Two similar sets share one of their first n-grams in the global order.
   Those put the remaining sets into buckets. Each member is compared with the
   bucket's leader, so copies are not compared in all pairs: the overlap of a
   pair is counted for each fragment and summed.
3. Members that are still apart are compared in blocks (see ``links``).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.links import distinct_buckets, linked_groups, name_groups
from streamtally.llm.near_duplicates import may_be_among, shingle_set
from streamtally.llm.tables import limit_batches, read_columns
from streamtally.operators.components import look_up
from streamtally.sources.sinks import materialize

GRAM_WORDS = 4

# Least similarity (shared n-grams over all n-grams, in percent) of a link.
SIMILAR_PERCENT = 85

# Bytes of text whose n-grams make up one fragment of the first round, about.
FRAGMENT_BYTES = 16_000_000

# Rare n-grams fill fragments by their hashes: 2 to this power. Frequent ones follow, with a fragment for each power of 2
# of their frequency.
SEGMENT_BITS = 3

# An n-gram counts as frequent from so many occurrences on, about.
FREQUENT = 8

# Frequencies are kept for groups of n-grams, so that they fit any executor: 2 to this power. Two n-grams that share a
# group take the place of the more frequent one, in all documents alike.
FREQUENCY_BITS = 20

# N-grams and documents that a task sorts together.
BLOCK_GRAMS = 2_000_000
BLOCK_DOCS = 60_000

# Stands for an n-gram that several documents of one block hold.
_SEVERAL = 65_535

# Marks rows that hold no document but a group of n-grams (in place of the text's hash) and its frequency.
_FREQUENCY = -1

_DOCS = pa.struct([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n", pa.int64()), ("shared", pa.int64())])
_CUT = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("grams", pa.binary()), ("owners", pa.binary()), ("docs", pa.list_(_DOCS))])
_CUT_SQL = "part long, block long, grams binary, owners binary, docs array<struct<doc_id: long, text_hash: long, n: long, shared: long>>"


def _cut(batches: Iterator[pa.RecordBatch], size: int, fragments: int) -> Iterator[pa.RecordBatch]:
    """Blocks of documents as one row for each fragment, with the block's n-grams there and the documents that hold them.

    One more row lists the documents. N-grams that several documents of the
    block hold are counted here and sent on once.
    """
    docs: list[tuple] = []
    sets: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        sizes = np.array([len(s) for s in sets])
        grams, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(grams, kind="stable")
        grams, owners = grams[order], owners[order]
        equal = np.r_[False, grams[1:] == grams[:-1], False]
        several = equal[1:] | equal[:-1]
        shared = np.bincount(owners[several], minlength=len(sets))
        names = np.where(several, _SEVERAL, owners).astype(np.uint16)
        first = ~equal[:-1]
        grams, names = grams[first], names[first]
        block = xxhash.xxh3_64_intdigest(repr(docs).encode()) >> 1
        fragment = (grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)
        cuts = np.r_[0, np.flatnonzero(fragment[1:] != fragment[:-1]) + 1, len(grams)]
        low = grams.astype(np.uint32)
        listed = [dict(doc_id=i, text_hash=h, n=int(n), shared=int(c)) for (i, h), n, c in zip(docs, sizes, shared, strict=True)]
        rows = [{"part": -1 - block % 4096, "block": block, "docs": listed}]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a < b:
                rows.append({"part": int(fragment[a]), "block": block, "grams": low[a:b].tobytes(), "owners": names[a:b].tobytes()})
        docs.clear()
        sets.clear()
        return pa.RecordBatch.from_pylist(rows, _CUT)

    held = 0
    for batch in batches:
        for doc_id, text_hash, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            docs.append((doc_id, text_hash))
            sets.append(shingle_set(text, size))
            held += len(sets[-1])
            if held >= BLOCK_GRAMS or len(docs) >= BLOCK_DOCS:
                yield flush()
                held = 0
    if docs:
        yield flush()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _count_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, the owners of the n-grams of a fragment that other documents hold too; rows come sorted by fragment."""
    for part, rows in groupby(_rows(batches), key=lambda r: r["part"]):
        if part < 0:
            for row in rows:
                yield pa.RecordBatch.from_pylist([row], _CUT)
            continue
        held = [(r["block"], np.frombuffer(r["grams"], np.uint32), np.frombuffer(r["owners"], np.uint16)) for r in rows]
        _, place, counts = np.unique(np.concatenate([g for _, g, _ in held]), return_inverse=True, return_counts=True)
        shared, at, found = counts[place] > 1, 0, []
        for block, grams, owners in held:
            own = owners[shared[at : at + len(grams)] & (owners != _SEVERAL)]
            at += len(grams)
            if len(own):
                found.append({"part": part, "block": block, "owners": own.tobytes()})
        grams = np.concatenate([g for _, g, _ in held])
        often = np.flatnonzero(counts[place] >= FREQUENT)
        levels = pd.Series(counts[place[often]]).groupby(grams[often] >> np.uint32(32 - FREQUENCY_BITS)).max()
        listed = [dict(doc_id=None, text_hash=int(g), n=int(n), shared=_FREQUENCY) for g, n in levels.items()]
        found.append({"part": part, "block": -1 - part, "docs": listed})
        yield pa.RecordBatch.from_pylist(found, _CUT)


_COUNTED = pa.schema([*_DOCS])


def _sum_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with their n-grams and those shared, summed over all fragments; rows come sorted by block.

    A table that repeats itself has equal blocks, which share their counts.
    """
    for _, rows in groupby(_rows(batches), key=lambda r: r["block"]):
        lists, shared = [], np.zeros(_SEVERAL, dtype=np.int64)
        for row in rows:
            if row["docs"] is None:
                shared += np.bincount(np.frombuffer(row["owners"], np.uint16), minlength=_SEVERAL)
            else:
                lists.append(row["docs"])
        for docs in lists:
            counted = [doc | {"shared": doc["shared"] + int(more)} for doc, more in zip(docs, shared)]
            yield pa.RecordBatch.from_pylist(counted, _COUNTED)


def shared_grams(texts: DataFrame, size: int = GRAM_WORDS) -> DataFrame:
    """``doc_id, text_hash, n, shared`` for each row of ``texts`` (doc_id, text_hash, text).

    ``n`` is the number of distinct n-grams, ``shared`` the number of those
    that other rows hold too, or slightly more, since 32 bits tell the n-grams
    of a fragment apart. Rows with ``shared`` -1 hold the frequency ``n`` of a
    group of n-grams.
    """
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = 1 + total // FRAGMENT_BYTES
    cut = texts.select("doc_id", "text_hash", "text").mapInArrow(lambda batches: _cut(batches, size, fragments), _CUT_SQL)
    counted = cut.repartition("part").sortWithinPartitions("part").mapInArrow(_count_fragments, _CUT_SQL)
    return counted.repartition("block").sortWithinPartitions("block").mapInArrow(
        _sum_fragments, "doc_id long, text_hash long, n long, shared long"
    )


_SEGMENTS = pa.schema([
    ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("set_key", pa.binary()), ("n", pa.int64()), ("before", pa.int64()),
    ("part", pa.int64()), ("grams", pa.list_(pa.int64())),
])


def frequency_levels(counted: DataFrame) -> np.ndarray:
    """Level of each group of n-grams: 0 for rare ones, else one more for each power of 2 of its frequency."""
    found = counted.where(F.col("shared") == _FREQUENCY).groupBy("text_hash").agg(F.max("n").alias("n")).toPandas()
    levels = np.zeros(1 << FREQUENCY_BITS, dtype=np.uint8)
    levels[found["text_hash"].to_numpy(dtype=np.int64)] = np.log2(found["n"].to_numpy(dtype=np.float64) / FREQUENT) + 1
    return levels


def segments(texts: DataFrame, size: int, levels: np.ndarray) -> DataFrame:
    """The set of each row of ``texts`` (doc_id, text_hash, text) as one row for each segment, in the global order.

    ``set_key`` names the set, ``n`` is its size and ``before`` the number of
    its n-grams in earlier segments.
    """
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                grams = shingle_set(text, size)
                key = xxhash.xxh3_128_digest(grams.tobytes())
                level = shared.value[grams.astype(np.uint32) >> np.uint32(32 - FREQUENCY_BITS)].astype(np.int64)
                parts = np.where(level > 0, level + (1 << SEGMENT_BITS), (grams >> np.uint64(64 - SEGMENT_BITS)).astype(np.int64))
                order = np.argsort(parts, kind="stable")
                grams, parts = grams[order], parts[order]
                cuts = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1).tolist(), len(grams)]
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    rows.append((doc_id, text_hash, key, len(grams), a, int(parts[a]), grams[a:b].view(np.int64)))
            columns = list(zip(*rows, strict=True)) or [[]] * len(_SEGMENTS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), f.type) for c, f in zip(columns, _SEGMENTS, strict=True)], schema=_SEGMENTS
            )

    return texts.select("doc_id", "text_hash", "text").mapInArrow(
        cut, "doc_id long, text_hash long, set_key binary, n long, before long, part long, grams array<long>"
    )


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of similar sets, by their overlaps in each fragment; ``sets`` holds segments with set_key, n, part, grams."""
    sizes = sets.groupBy("set_key").agg(F.first("n").alias("n"))
    for side in "ab":
        pairs = look_up(pairs, side, sizes.select(F.col("set_key").alias("node"), F.col("n").alias("component")), f"n_{side}")
    near = pairs.where(100 * F.least("n_a", "n_b") >= SIMILAR_PERCENT * F.greatest("n_a", "n_b"))
    segment = lambda side: sets.select(F.col("set_key").alias(side), "part", F.col("grams").alias(f"grams_{side}"))
    partial = near.join(segment("b"), "b").join(segment("a"), ["a", "part"]).select(
        "a", "b", "n_a", "n_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("both")
    )
    overlap = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("both").alias("both"))
    return overlap.where(100 * F.col("both") >= SIMILAR_PERCENT * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def similar_groups(docs: DataFrame, size: int = GRAM_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id reachable over links of at least 85
    percent similarity. A text of fewer than ``size`` words is one n-gram. A
    document without words is linked with nothing. Rows that repeat an id and
    text repeat the result; of an id with several texts each is a document of
    its own. Rows without an id are linked with nothing and have no component.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    counted = materialize(spark, shared_grams(texts, size), "jaccard-shared")
    hopeful = counted.where(f"doc_id IS NOT NULL AND n > 0 AND 100 * shared >= {SIMILAR_PERCENT} * n")
    hopeful = hopeful.select("doc_id", "text_hash").distinct()
    kept = texts.where(may_be_among(hopeful.select("doc_id"))("doc_id")).join(hopeful, ["doc_id", "text_hash"], "left_semi")
    found = materialize(spark, segments(kept, size, frequency_levels(counted)), "jaccard-segments")
    sets = materialize(spark, found.select("set_key", "n", "before", "part", "grams").dropDuplicates(["set_key", "part"]), "jaccard-sets")

    first = 1 + F.floor(F.col("n") * (100 - SIMILAR_PERCENT) / 100) - F.col("before")
    ahead = sets.where(first > 0).select(
        F.explode(F.slice("grams", F.lit(1), first.cast("int"))).alias("bucket"), F.col("set_key").alias("rep"), "n"
    )
    ahead = materialize(spark, distinct_buckets(ahead), "jaccard-first-grams")
    whole = sets.groupBy("set_key").agg(F.flatten(F.collect_list("grams")).alias("shingles"))
    linked = linked_groups(ahead, lambda pairs: similar_pairs(pairs, sets), whole, SIMILAR_PERCENT, "jaccard")

    owners = found.select("doc_id", "text_hash", "set_key").distinct()
    named = name_groups(owners.groupBy("set_key").agg(F.min("doc_id").alias("rep")), linked)
    named = look_up(owners, "set_key", named, "component")
    return counted.where(F.col("shared") != _FREQUENCY).join(named.select("doc_id", "text_hash", "component"), ["doc_id", "text_hash"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def document_jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their n-grams of four words.

    Columns: doc_id, n_shingles, component_id.
    """
    return similar_groups(read_columns(spark, folder, "documents", "doc_id", "text"))
