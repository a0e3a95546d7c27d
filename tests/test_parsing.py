"""Parse and tokenise rules: edge cases, a plain Python model, and round trips."""

from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st

from streamtally.functions import text as TX
from streamtally.operators import records as R
from streamtally.operators import tokens as TK


def jvm_split(s: str, sep: str) -> list[str]:
    """Model of the JVM's String.split: trailing empty pieces dropped."""
    if s == "":
        return [""]
    pieces = s.split(sep)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def jvm_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 32:
        i += 1
    while j > i and ord(s[j - 1]) <= 32:
        j -= 1
    return s[i:j]


def model_fields(line: str) -> list[str]:
    return [jvm_trim(f) for f in jvm_split(line, "||")]


def model_map(line: str) -> dict[str, str]:
    out: dict[str, str] = {}
    for f in model_fields(line):
        kv = jvm_split(f, "=")
        if len(kv) >= 2:
            out[kv[0]] = kv[1]
    return out


EDGE_MAPS = [
    ("", {}),
    ("k", {}),
    ("k=", {}),
    ("k==", {}),
    ("=v", {"": "v"}),
    ("a=b=c", {"a": "b"}),
    ("a==b", {"a": ""}),
    ("a = b", {"a ": " b"}),
    ("\ta=b\t", {"a": "b"}),
    ("a=1||a=2", {"a": "2"}),
    ("a=1||a=", {"a": "1"}),
    ("a=1|||b=2", {"a": "1", "|b": "2"}),
]

EDGE_TOKENS = [
    ("", [""]),
    (" ", []),
    ("a ", ["a"]),
    (" a", ["", "a"]),
    ("a  b", ["a", "", "b"]),
    ("a\tb", ["a\tb"]),
    ("a\t b", ["a\t", "b"]),
]


def test_edge_case_maps(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(EDGE_MAPS)] + [(99, None)], "id long, line string")
    got = {r.id: r.attrs for r in R.parse_records(df).collect()}
    for i, (_, expected) in enumerate(EDGE_MAPS):
        assert dict(got[i]) == expected
    assert got[99] is None


def test_edge_case_tokens(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(EDGE_TOKENS)] + [(99, None)], "id long, line string")
    rows = TK.tokenize(df).collect()
    by_id: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.id, r.pos)):
        by_id.setdefault(r.id, []).append(r.token)
    for i, (_, expected) in enumerate(EDGE_TOKENS):
        assert by_id.get(i, []) == expected
    assert 99 not in by_id
    trimmed = TK.tokenize_trimmed(df.where("id = 6"), "line").collect()
    assert [r.word for r in sorted(trimmed, key=lambda r: r.pos)] == ["a", "b"]


# Lines built from the characters that matter to the rules (made up for the test).
_ALPHABET = "ab=| \t\x00Zé"
lines = st.text(alphabet=_ALPHABET, max_size=24)


@settings(max_examples=40, deadline=None)
@given(st.lists(lines, min_size=1, max_size=40))
def test_parse_matches_model(spark, batch):
    df = spark.createDataFrame(list(enumerate(batch)), "id long, line string")
    out = df.select("id", "line", TX.split_fields("line").alias("f"), TX.parse_line("line").alias("m"),
                    TX.split_spaces("line").alias("t")).collect()
    for r in out:
        assert list(r.f) == model_fields(r.line)
        assert dict(r.m) == model_map(r.line)
        assert list(r.t) == jvm_split(r.line, " ")


safe = st.text(alphabet=string.ascii_letters + string.digits + " _.-", min_size=1, max_size=8).filter(
    lambda s: s.strip() == s and s != ""
)


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(safe, safe, min_size=1, max_size=5))
def test_key_value_round_trip(spark, attrs):
    line = " || ".join(f"{k}={v}" for k, v in attrs.items())
    got = spark.createDataFrame([(line,)], "line string").select(TX.parse_line("line").alias("m")).first().m
    assert dict(got) == attrs


def test_real_lines_match_model(spark, odd):
    df = spark.read.parquet(f"{odd}/record_lines.parquet").select("line")
    rows = df.select("line", TX.parse_line("line").alias("m"), TX.split_fields("line").alias("f")).collect()
    for r in rows:
        if r.line is None:
            assert r.m is None and r.f is None
        else:
            assert dict(r.m) == model_map(r.line)
            assert list(r.f) == model_fields(r.line)


def test_control_trim_keeps_inner_spaces(spark):
    r = spark.createDataFrame([("\x01 a b \x1f",)], "s string").select(TX.ctl_trim("s").alias("t")).first()
    assert r.t == "a b"


def test_utf8_replacement_matches_python(spark, odd):
    # Invalid byte sequences made up for the test, plus the landed message values.
    extra = [b"a\xff", b"\xe2\x82", b"\xf0\x9f\x98", b"\xed\xa0\x80x", b"\xc0\xafz", b"ok\xe2\x82\xacok"]
    df = spark.read.parquet(f"{odd}/string_messages.parquet").select("value").unionByName(
        spark.createDataFrame([(b,) for b in extra], "value binary")
    )
    for r in df.select("value", TX.utf8_text("value").alias("t")).collect():
        expected = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        assert r.t == expected
