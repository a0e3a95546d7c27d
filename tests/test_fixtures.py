"""Small hand-built inputs with known answers: records, batches, windows, feeder scripts."""

from __future__ import annotations

import datetime as dt
from streamtally.plans import words

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _records(spark, lines):
    rows = [(i, "test", T0, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, source string, arrival_ts timestamp, line string")


def test_tagged_count_of_three_records(spark):
    # Three key/value records, one without a payload.
    df = _records(spark, ["data=first data || key1=r1v1 || key2=", "data=second data || key1=r2v1 || key2=r2v2",
                          "key1=r3v1"])
    got = {r.word: (r.n, list(r.tags)) for r in words.tagged_payload_counts(df, "key1").collect()}
    assert got == {"data": (2, ["r1v1", "r2v1"]), "first": (1, ["r1v1"]), "second": (1, ["r2v1"])}
    keep_all = {r.word: (r.n, list(r.tags)) for r in words.tagged_payload_counts(df, "key1", False).collect()}
    assert keep_all[""] == (1, ["r3v1"])
    assert len(keep_all) == 4


def _feeder(spark):
    # A six-step script and a one-step script.
    scripts = spark.createDataFrame(
        [("s1", "simple", ["minsec", "secondscounter"], "loopmode", T0),
         ("s2", "simple", ["secondscounter"], "loopmode", T0)],
        "script_id string, kind string, addtodata array<string>, mode string, started_at timestamp",
    )
    steps = spark.createDataFrame(
        [("s1", 1, "First line", "0.5s"), ("s1", 2, "None", "1.5s"), ("s1", 3, "Second line", "0.6s"),
         ("s1", 4, "Third line", "0.7s"), ("s1", 5, "Fourth Line", "1.75s"), ("s1", 6, "Fifth Line", "2.5s"),
         ("s2", 1, "lion", "0.9s")],
        "script_id string, seq long, data string, delay string",
    )
    return steps, scripts


def test_text_files_and_tuple_text(spark, scratch):
    import os

    path = os.path.join(scratch, "lines")
    os.makedirs(path)
    with open(os.path.join(path, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("This is a test\nThis is anothet test\n")
    from streamtally.sources.text import read_text_lines

    lines = read_text_lines(spark, path)
    counts = words.C.count_by(words.plain_tokens(lines).withColumnRenamed("token", "word"), ["word"])
    text = {r.text for r in words.render_count_text(counts).collect()}
    assert text == {"(This,2)", "(is,2)", "(test,2)", "(a,1)", "(anothet,1)"}
