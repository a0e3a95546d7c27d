"""Row expansion of lines and payloads into tokens.

Plain lines are split at single spaces and their tokens kept as they are;
payload tokens are additionally trimmed of U+0000..U+0020. Splitting drops
trailing empty pieces only, so leading and inner empty tokens count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions import text as TX
from streamtally.sources.tables import spread


def tokenize(df: DataFrame, col: str = "line", out: str = "token", pos: str = "pos") -> DataFrame:
    """One row per space-separated token of ``col``, untrimmed, with its 0-based ``pos``.

    All input columns but ``col`` are kept. A null line gives no row.
    """
    keep = [c for c in df.columns if c != col]
    return spread(df).select(*keep, F.posexplode(TX.split_spaces(col)).alias(pos, out))


def tokenize_trimmed(df: DataFrame, col: str = "payload", out: str = "word", pos: str = "pos") -> DataFrame:
    """One row per space-separated token of ``col``, each trimmed, with ``pos``."""
    keep = [c for c in df.columns if c != col]
    return spread(df).select(*keep, F.posexplode(F.transform(TX.split_spaces(col), TX.ctl_trim)).alias(pos, out))


def count_tokens(col: str = "line") -> F.Column:
    """Number of space-separated tokens of a line, without expanding it."""
    return F.size(TX.split_spaces(col))


def tokenize_tagged(
    df: DataFrame, payload: str = "payload", tag: str = "tag", out: str = "word", pos: str = "pos"
) -> DataFrame:
    """One row per trimmed payload token, carrying the record's ``tag`` (``''`` when null).

    A null payload gives no row, so records without a payload drop out here.
    """
    tagged = df.withColumn(tag, F.coalesce(F.col(tag), F.lit("")))
    return tokenize_trimmed(tagged, payload, out, pos)
