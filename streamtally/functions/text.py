"""Column expressions for the text rules of key/value records.

All rules follow the JVM's ``String.split`` and ``String.trim`` semantics,
which differ from Spark's ``split`` and ``trim`` defaults:

* splitting drops *trailing* empty pieces but keeps leading and inner ones,
  and an empty input gives one empty piece;
* trimming removes every character from U+0000 to U+0020 at both ends.

Everything here is a JVM-side expression, so it stays inside whole-stage
code generation (higher-order functions run interpreted but never leave the
JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamtally.functions.common import as_col

# Characters removed by trimming: U+0000 through U+0020 (control characters and space).
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Field separator of a record line (a regular expression for ``split``).
FIELD_SEPARATOR = r"\|\|"


def ctl_trim(c) -> Column:
    """Trim every character U+0000..U+0020 from both ends of a string."""
    return F.trim(as_col(c), F.lit(CONTROL_AND_SPACE))


def split_drop_trailing(c, pattern: str) -> Column:
    """Split ``c`` at regex ``pattern``, dropping trailing empty pieces.

    ``''`` gives ``['']``; input made only of separators gives ``[]``;
    a null input gives null. The pieces are bound once through a lambda
    variable so the split runs once per row.
    """
    s = as_col(c)

    def keep_until_last_nonempty(pieces: Column) -> Column:
        # 1-based position, counted from the end, of the last non-empty piece; 0 if none.
        from_end = F.array_position(F.reverse(F.transform(pieces, lambda p: p != F.lit(""))), True)
        return F.when(from_end == 0, F.array().cast("array<string>")).otherwise(
            F.slice(pieces, F.lit(1), F.size(pieces) - from_end + 1)
        )

    trimmed = F.transform(F.array(F.split(s, pattern, -1)), keep_until_last_nonempty)[0]
    return F.when(s == F.lit(""), F.array(F.lit(""))).otherwise(trimmed)


def split_spaces(c) -> Column:
    """Split at single spaces, dropping trailing empty pieces.

    ``''`` gives ``['']``, an all-space string ``[]``, ``'a  b '`` gives
    ``['a', '', 'b']``. Tabs are not separators.
    """
    s = as_col(c)
    # Trailing empty pieces come only from trailing spaces, so strip those first.
    stripped = F.rtrim(s)
    return (
        F.when(s == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def split_fields(c, pattern: str = FIELD_SEPARATOR) -> Column:
    """Split a record line into fields at ``||`` and trim each field."""
    return F.transform(split_drop_trailing(c, pattern), ctl_trim)


def field_is_valid(field: Column) -> Column:
    """A field is kept when some non-'=' character follows its first '='."""
    return field.rlike("=[^=]")


def field_entry(field: Column) -> Column:
    """Key is the text before the first '='; value runs to the second '='."""
    return F.struct(
        F.split_part(field, F.lit("="), F.lit(1)).alias("key"),
        F.split_part(field, F.lit("="), F.lit(2)).alias("value"),
    )


def entries_of_fields(fields) -> Column:
    """Ordered key/value entries of the valid fields, repeats kept."""
    return F.transform(F.filter(as_col(fields), field_is_valid), field_entry)


def entries_to_map(entries) -> Column:
    """Build a map from entries where the last repeated key wins."""
    e = as_col(entries)
    last_only = F.filter(
        e,
        lambda x, i: ~F.array_contains(F.slice(e.getField("key"), i + 2, F.size(e)), x.getField("key")),
    )
    return F.map_from_entries(last_only)


def parse_line(c, pattern: str = FIELD_SEPARATOR) -> Column:
    """Parse one record line into its attribute map (null for a null line).

    The entries are bound once through a lambda variable: building the map
    refers to them twice, and an inlined copy would re-parse the line for
    every field when the optimizer pushes a filter on the map down.
    """
    return F.transform(F.array(entries_of_fields(split_fields(c, pattern))), entries_to_map)[0]


def utf8_text(c) -> Column:
    """Decode bytes as UTF-8, replacing each ill-formed subsequence by U+FFFD."""
    return F.make_valid_utf8(as_col(c).cast("string"))
