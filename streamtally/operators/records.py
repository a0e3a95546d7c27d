"""Parsing of ``key=value || key=value`` record lines.

The rules, applied in order:

1. split the line at ``||``, dropping trailing empty pieces;
2. trim each field of U+0000..U+0020;
3. keep a field only if a character other than ``=`` follows its first
   ``=``; its key is the text before the first ``=``, its value the text up
   to the second ``=``;
4. the last kept field of a repeated key wins.

Each step is a separate transform so callers can stop at fields or entries,
and the full parse is bound once per row (the entries are materialised in
their own projection) so pushed-down filters do not repeat it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions import text as TX
from streamtally.functions.common import as_col
from streamtally.sources.tables import spread


def split_fields(df: DataFrame, line: str = "line", out: str = "fields") -> DataFrame:
    """Add ``out``: the trimmed fields of ``line`` (null for a null line)."""
    return spread(df).withColumn(out, TX.split_fields(line))


def extract_entries(df: DataFrame, line: str = "line", out: str = "entries") -> DataFrame:
    """Add ``out``: ordered ``struct<key, value>`` entries of the valid fields."""
    return spread(df).withColumn(out, TX.entries_of_fields(TX.split_fields(line)))


def parse_records(df: DataFrame, line: str = "line", out: str = "attrs") -> DataFrame:
    """Add ``out``: the attribute map of each line, last repeated key winning.

    The map comes out of a one-element ``explode``: a filter on a generated
    column cannot be pushed below the generator, so later filters on the map
    (such as requiring a key) never copy the parse into a second place.
    """
    keep = [c for c in df.columns if c != out]
    return spread(df).select(*keep, F.explode(F.array(TX.parse_line(line))).alias(out))


def attribute(attrs, key: str) -> Column:
    """Value of ``key`` in the map, null when absent."""
    return F.try_element_at(as_col(attrs), F.lit(key))


def require_key(df: DataFrame, key: str = "data", attrs: str = "attrs") -> DataFrame:
    """Keep records whose map holds ``key`` (case-sensitive; empty values pass)."""
    return df.where(F.map_contains_key(F.col(attrs), F.lit(key)))


def with_attribute(
    df: DataFrame, key: str, name: str | None = None, default: str | None = "", attrs: str = "attrs"
) -> DataFrame:
    """Lift ``key`` into column ``name`` (defaults to the key), ``default`` when absent."""
    value = attribute(attrs, key)
    if default is not None:
        value = F.coalesce(value, F.lit(default))
    return df.withColumn(name or key, value)


def with_attributes(df: DataFrame, keys: Sequence[str], attrs: str = "attrs") -> DataFrame:
    """Lift several keys at once into same-named columns, null when absent."""
    return df.select("*", *[attribute(attrs, k).alias(k) for k in keys])


def payload_records(
    df: DataFrame, line: str = "line", payload_key: str = "data", require_payload: bool = True
) -> DataFrame:
    """Parse ``line`` into ``attrs`` and lift the payload into ``payload``.

    With ``require_payload`` records without the payload key are dropped;
    otherwise their payload is ``''``. Null lines give no row either way.
    """
    parsed = parse_records(df.where(F.col(line).isNotNull()), line)
    if require_payload:
        return with_attribute(require_key(parsed, payload_key), payload_key, "payload", default=None)
    return with_attribute(parsed, payload_key, "payload", default="")


def with_payload(
    df: DataFrame, line: str = "line", payload_key: str = "data", require_payload: bool = True
) -> DataFrame:
    """Parse ``line`` into ``attrs`` and add ``payload`` without filtering rows.

    With ``require_payload`` a record without the key gets a null payload
    (exploding its tokens then yields no row); otherwise ``''``. A null line
    gets a null payload either way. Skipping the filter keeps the parse from
    being copied into a pushed-down predicate.
    """
    parsed = parse_records(df, line)
    value = attribute("attrs", payload_key)
    if not require_payload:
        value = F.when(F.col(line).isNotNull(), F.coalesce(value, F.lit("")))
    return parsed.withColumn("payload", value)
