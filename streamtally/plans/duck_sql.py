"""DuckDB SQL fragments that restate the parse rules independently.

The reference SQL of several jobs is composed from these fragments; tests
run it in DuckDB over the same tables to check the Spark plans. They take
a SQL expression and return a SQL expression.
"""

from __future__ import annotations

# Regular expression for the characters U+0000..U+0020 at either end of a string.
_TRIM_RE = r"'^[\x00-\x20]+|[\x00-\x20]+$'"


def trim(x: str) -> str:
    return f"regexp_replace({x}, {_TRIM_RE}, '', 'g')"


def split_drop_trailing(x: str, sep: str) -> str:
    pieces = f"string_split({x}, '{sep}')"
    nonempty = f"list_transform({pieces}, lambda p: p <> '')"
    last = f"coalesce(list_position(list_reverse({nonempty}), true), len({pieces}) + 1)"
    return f"(CASE WHEN {x} = '' THEN [''] ELSE {pieces}[1 : len({pieces}) - {last} + 1] END)"


def split_spaces(x: str) -> str:
    stripped = f"rtrim({x}, ' ')"
    return f"(CASE WHEN {x} = '' THEN [''] WHEN {stripped} = '' THEN [] ELSE string_split({stripped}, ' ') END)"


def fields(x: str) -> str:
    return f"list_transform({split_drop_trailing(x, '||')}, lambda f: {trim('f')})"


def entries(x: str) -> str:
    return (
        f"list_transform(list_filter({fields(x)}, lambda g: regexp_matches(g, '=[^=]')), "
        "lambda g: {'key': split_part(g, '=', 1), 'value': split_part(g, '=', 2)})"
    )


def has_key(entries_expr: str, key: str) -> str:
    return f"(len(list_filter({entries_expr}, lambda e: e.key = '{key}')) > 0)"


def value_of(entries_expr: str, key: str) -> str:
    """Value of the last entry with ``key``; NULL when absent."""
    return f"(list_filter({entries_expr}, lambda e: e.key = '{key}')[-1]).value"


def trimmed_tokens(x: str) -> str:
    return f"list_transform({split_spaces(x)}, lambda t: {trim('t')})"


def payload_tokens_cte(table: str = "record_lines", tag_key: str | None = "secondscounter", extra: str = "") -> str:
    """CTE body: one row per trimmed payload token of records holding 'data'."""
    tag = f", coalesce({value_of('ent', tag_key)}, '') AS tag" if tag_key else ""
    return f"""
      SELECT line_id, source, arrival_ts{extra}{tag},
             unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS pos
      FROM (
        SELECT *, {trimmed_tokens(value_of('ent', 'data'))} AS toks
        FROM (SELECT *, {entries('line')} AS ent FROM {table} WHERE line IS NOT NULL)
        WHERE {has_key('ent', 'data')}
      )"""


def hour(ts: str) -> str:
    """Start of the UTC hour holding ``ts`` as TIMESTAMPTZ."""
    return f"to_timestamp((epoch_us({ts}) // 3600000000) * 3600)"


def bucket(ts: str, seconds: int) -> str:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    return f"to_timestamp((epoch_us({ts}) // {seconds * 1_000_000}) * {seconds})"
