"""Word counts, with or without the tag of every occurrence.

Counts run as a partial aggregate before the shuffle (map-side combine) and
a final aggregate after it, so one shuffle per count. Tag lists keep one
entry per occurrence, ordered by the caller's sequence columns: the list is
the result's meaning, so its size grows with the word's count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Occurrences per key combination as BIGINT ``out``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def ordered_tags(tag: str, order_by: Sequence[str]):
    """Aggregate expression: the tags of a group, ordered by ``order_by``."""
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)]
    collected = F.collect_list(F.struct(*fields, F.coalesce(F.col(tag), F.lit("")).alias("tag")))
    return F.sort_array(collected).getField("tag")


def count_with_tags(
    df: DataFrame,
    keys: Sequence[str],
    tag: str = "tag",
    order_by: Sequence[str] = ("line_id", "pos"),
    out: str = "n",
    tags_out: str = "tags",
) -> DataFrame:
    """Occurrences per key and the tag of each occurrence in ``order_by`` order.

    A missing tag is ``''``; so ``n == size(tags)`` always holds.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out), ordered_tags(tag, order_by).alias(tags_out))


def merge_copies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per ``key`` where rows sharing a key are full copies.

    Only the key is hashed and compared (``dropDuplicates``); hashing whole
    rows would compare long lines and payloads, which measured slower.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"merge_copies needs the key columns {missing}")
    return df.dropDuplicates(list(key))
