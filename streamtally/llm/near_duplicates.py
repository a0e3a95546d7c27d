"""Near-duplicate documents by min-max hashing of word shingles.

1. Each document becomes the set of its distinct word shingles. Documents of
   equal sets form a class and go on as one.
2. Every permutation of the shingles gives two signature values, the smallest
   and the largest image, so a signature needs half the hash evaluations of
   plain MinHash. Bands of four values put similar sets into common buckets:
   two sets of similarity 0.8 miss each other in all 32 bands once in 20
   million.
3. The members of the buckets are compared by their full sets (see ``links``).
   Members that are already known to be connected are not compared again, so
   copies are not compared in all pairs.
4. Connected components of the links are the groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.links import distinct_buckets, linked_groups, name_groups
from streamtally.llm.tables import limit_batches, read_columns
from streamtally.operators.components import look_up
from streamtally.sources.sinks import materialize

SHINGLE_WORDS = 5

# Least similarity (shared shingles over all shingles, in percent) of a link.
SIMILAR_PERCENT = 80

PERMUTATIONS = 64
BAND_VALUES = 4
BANDS = 2 * PERMUTATIONS // BAND_VALUES

# Words of the filter for ids: 2 to this power.
FILTER_WORDS = 20

_FACTORS = np.random.default_rng(1).integers(0, 1 << 63, (2, PERMUTATIONS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``size`` words; A-Z count as a-z.

    A text of fewer words is one shingle; one without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split() if isinstance(text, str) else []
    if not words:
        return np.zeros(0, dtype=np.uint64)
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(size, len(own))
    n = len(own) - size + 1
    runs = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        runs = (runs ^ own[i : i + n]) * _MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Bucket of each band, from the least and the greatest image of the set under each permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(PERMUTATIONS, dtype=np.uint64)
    for at in range(0, len(shingles), 1 << 13):
        images = np.multiply.outer(_FACTORS[0], shingles[at : at + (1 << 13)]) + _FACTORS[1][:, None]
        low, high = np.minimum(low, images.min(axis=1)), np.maximum(high, images.max(axis=1))
    values = np.stack([low, high], axis=1).reshape(BANDS, BAND_VALUES)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_VALUES):
        keys = (keys ^ values[:, i]) * _MIX
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def similar_pairs(pairs: DataFrame, sizes: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of similar sets; ``sizes`` holds set_key, n_shingles and ``sets`` set_key, shingles."""
    for side in "ab":
        labels = sizes.select(F.col("set_key").alias("node"), F.col("n_shingles").alias("component"))
        pairs = look_up(pairs, side, labels, f"n_{side}")
    near = pairs.where(100 * F.least("n_a", "n_b") >= SIMILAR_PERCENT * F.greatest("n_a", "n_b"))
    for side in "ba":
        near = near.join(sets.select(F.col("set_key").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    shared = near.select("a", "b", "n_a", "n_b", F.size(F.array_intersect("set_a", "set_b")).alias("both"))
    return shared.where(100 * F.col("both") >= SIMILAR_PERCENT * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def may_be_among(ids: DataFrame) -> Callable[[str], Column]:
    """Function from an id column to whether the id may be in the one column of ``ids``; it is never false for one that is.

    A Bloom filter of fixed size, for leaving out rows before a join that decides.
    """
    spark = ids.sparkSession
    places = lambda value: [F.pmod(F.xxhash64(value, F.lit(i)), F.lit(64 << FILTER_WORDS)) for i in range(2)]
    place = ids.select(F.explode(F.array(*places(F.col(ids.columns[0])))).alias("place"))
    word, bit = F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, cast(place & 63 as int))")
    found = place.select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    words = np.zeros(1 << FILTER_WORDS, dtype=np.uint64)
    words[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    shared = spark.sparkContext.broadcast(words)

    @F.pandas_udf("boolean")
    def test(one: pd.Series, other: pd.Series) -> pd.Series:
        hit = np.uint64(1)
        for place in (one.to_numpy(), other.to_numpy()):
            hit = hit & (shared.value[place >> 6] >> (place & 63).astype(np.uint64))
        return pd.Series(hit == 1)

    return lambda column: test(*places(F.coalesce(column, F.lit(0))))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, text_hash`` for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id reachable over links of at least 80
    percent similarity, ``kept`` marks the document of that id. A document
    without words is linked with nothing. Rows that repeat an id and text
    repeat the result; of an id with several texts each is a document of its own.
    Rows without an id are linked with nothing and have no component.
    """
    spark = docs.sparkSession
    limit_batches(spark)

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingle_set(t, shingle_words) for t in frame["text"]]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"],
                "text_hash": frame["text_hash"],
                "n_shingles": [len(s) for s in sets],
                "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [band_keys(s) if len(s) else None for s in sets],
            })

    def shingle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingle_set(t, shingle_words) for t in frame["text"]]
            keys = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            yield pd.DataFrame({"set_key": keys, "shingles": [s.view(np.int64) for s in sets]})

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    schema = "doc_id long, text_hash long, n_shingles long, set_key binary, bands array<long>"
    signed = materialize(spark, texts.mapInPandas(sign, schema), "near-duplicate-signatures")
    first = F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first")
    classes = signed.where("doc_id is not null and set_key is not null").groupBy("set_key").agg(first)
    classes = materialize(
        spark, classes.select("set_key", F.col("first.doc_id").alias("rep"), "first.n_shingles", "first.bands"), "near-duplicate-classes"
    )

    placed = distinct_buckets(classes.select(F.col("set_key").alias("rep"), F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket")))
    members = materialize(spark, placed, "near-duplicate-members")
    wanted = members.select(F.col("rep").alias("set_key")).distinct().join(classes.select("set_key", F.col("rep").alias("doc_id")), "set_key")
    chosen = texts.where(may_be_among(wanted.select("doc_id"))("doc_id")).join(wanted.select("doc_id"), "doc_id", "left_semi")
    sets = chosen.select("text").mapInPandas(shingle, "set_key binary, shingles array<long>")
    sets = materialize(spark, sets.dropDuplicates(["set_key"]), "near-duplicate-sets")
    groups = linked_groups(members, lambda pairs: similar_pairs(pairs, classes, sets), sets, SIMILAR_PERCENT, "near-duplicate")
    named = name_groups(classes.select("set_key", "rep"), groups)

    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    keyed = signed.select("doc_id", "text_hash", "n_shingles", "set_key")
    known = look_up(keyed.where("set_key IS NOT NULL"), "set_key", named, "component")
    return known.unionByName(keyed.where("set_key IS NULL"), allowMissingColumns=True).select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"), "text_hash",
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group, that of the smallest id.

    Of rows that repeat an id and text one stays. Rows without an id can't be
    told apart by the result, so they all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words)
    kept = groups.where("kept").select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
    named = docs.where("doc_id is not null").withColumns({"__id": F.col("doc_id"), "__hash": F.xxhash64("text")})
    once = named.join(kept, ["__id", "__hash"], "left_semi").dropDuplicates(["__id", "__hash"]).drop("__id", "__hash")
    return once.unionByName(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by shingles of four words.

    Columns: doc_id, n_shingles, component_id, kept.
    """
    return near_duplicate_groups(read_columns(spark, folder, "documents", "doc_id", "text"), shingle_words=4)
