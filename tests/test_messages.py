"""Avro frames and metric text: an independent encoder, the fixture record, bad frames."""

from __future__ import annotations

import json
import math
import struct
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtally.operators import messages as M
from streamtally.plans import messages as MP

V1 = {"type": "record", "name": "M", "fields": [
    {"name": "javaprocessname", "type": "string"}, {"name": "processid", "type": "int"},
    {"name": "cpuconsumed", "type": "double"}, {"name": "memoryconsumed", "type": "long"}]}
V3 = {"type": "record", "name": "M", "fields": [
    {"name": "javaprocessname", "type": "string"}, {"name": "processid", "type": ["null", "int"]},
    {"name": "cpuconsumed", "type": ["null", "double"]}, {"name": "memoryconsumed", "type": ["null", "long"]},
    {"name": "note", "type": ["null", "string"]}]}
SCHEMAS = {1: json.dumps(V1), 3: json.dumps(V3), 10: json.dumps("string")}


def zigzag(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def enc_str(s: str) -> bytes:
    raw = s.encode("utf-8")
    return zigzag(len(raw)) + raw


def frame(sid: int, body: bytes) -> bytes:
    return b"\x00" + sid.to_bytes(4, "big", signed=True) + body


def enc_v1(name, pid, cpu, mem) -> bytes:
    return enc_str(name) + zigzag(pid) + struct.pack("<d", cpu) + zigzag(mem)


def enc_v3(name, pid, cpu, mem, note) -> bytes:
    def opt(v, f):
        return b"\x00" if v is None else b"\x02" + f(v)
    return enc_str(name) + opt(pid, zigzag) + opt(cpu, lambda x: struct.pack("<d", x)) + opt(mem, zigzag) + opt(
        note, enc_str)


def _messages(spark, values, keys=None):
    keys = keys or [None] * len(values)
    rows = [(k, v, "proc-metrics", 0, i) for i, (k, v) in enumerate(zip(keys, values))]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    return df.withColumn("timestamp", F.current_timestamp())


def test_fixture_record(spark):
    value = bytes.fromhex("00" "00000001" "0c776f726b65725400000000000029408020")
    d = M.decode_avro(_messages(spark, [value]), SCHEMAS)
    r = MP.metric_strings(d).first()
    assert (r.javaprocessname, r.processid, r.cpuconsumed, r.memoryconsumed) == ("worker", "42", "12.5", "2048")


def test_bad_frames_have_reasons(spark):
    good = frame(1, enc_v1("a", 1, 1.0, 1))
    values = [None, b"", b"\x00\x00\x00", b"\x01" + good[1:], frame(999, b""), good[:-1], good + b"\x00", good]
    d = M.decode_avro(_messages(spark, values), SCHEMAS).orderBy("offset").collect()
    assert [r.reason for r in d] == ["null_value", "short_frame", "short_frame", "bad_magic", "unknown_schema",
                                     "bad_body", "bad_body", None]
    assert [r.schema_id for r in d] == [None, None, None, 1, 999, 1, 1, 1]


# Process names and metric values made up for the test.
names = st.text(min_size=0, max_size=12)
ints = st.integers(-(2**31), 2**31 - 1)
longs = st.integers(-(2**63), 2**63 - 1)
doubles = st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(names, st.one_of(st.none(), ints), st.one_of(st.none(), doubles),
                          st.one_of(st.none(), longs), st.one_of(st.none(), names)), min_size=1, max_size=20))
def test_round_trip_by_field_name(spark, recs):
    values = [frame(3, enc_v3(*r)) for r in recs]
    keys = [frame(10, enc_str(r[0])) for r in recs]
    d = M.decode_avro(_messages(spark, values, keys), SCHEMAS).orderBy("offset").collect()
    for r, (name, pid, cpu, mem, note) in zip(d, recs):
        assert r.reason is None
        assert (r.javaprocessname, r.processid, r.memoryconsumed, r.note, r.key_name) == (name, pid, mem, note, name)
        assert r.cpuconsumed == cpu or (cpu is None and r.cpuconsumed is None)
        assert r.hostname is None and r.threads is None


def jvm_double_text(d: float) -> str:
    """Shortest round-trip digits, plain in [1e-3, 1e7), else d.dddE<n>."""
    if d == 0:
        return "-0.0" if math.copysign(1, d) < 0 else "0.0"
    sign, digits, exp = Decimal(repr(d)).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    exp += len("".join(map(str, digits))) - len(ds)
    point = len(ds) + exp
    s = "-" if sign else ""
    if 1e-3 <= abs(d) < 1e7:
        if point <= 0:
            return s + "0." + "0" * (-point) + ds
        if point >= len(ds):
            return s + ds + "0" * (point - len(ds)) + ".0"
        return s + ds[:point] + "." + ds[point:]
    return f"{s}{ds[0]}.{ds[1:] or '0'}E{point - 1}"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(doubles, st.sampled_from([1e23, 8.41e21, 2e22, 1e7, 0.001, 9999999.999, -0.5])),
                min_size=1, max_size=50))
def test_double_text_is_shortest(spark, xs):
    xs = [x for x in xs if abs(x) >= 1e-300 or x == 0]
    if not xs:
        return
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    for r in df.select("x", M.render_double("x").alias("t")).collect():
        assert r.t == jvm_double_text(r.x)
        assert float(r.t) == r.x


def test_metric_jobs_on_landed_tables(spark, odd):
    typed = MP.avro_decode_typed(spark, odd)
    quarantine = MP.avro_decode_quarantine(spark, odd)
    total = spark.read.parquet(f"{odd}/avro_messages.parquet").count()
    assert typed.count() + quarantine.count() == total
    check = MP.avro_string_rendering_check(spark, odd)
    assert check.where("NOT round_trip").count() == 0
    text = MP.avro_process_metrics(spark, odd)
    assert text.count() == total


def test_recursive_writer_schema(spark):
    # A self-referencing record (a linked list of names) made up for the test.
    node = {"type": "record", "name": "Node", "fields": [
        {"name": "javaprocessname", "type": "string"}, {"name": "next", "type": ["null", "Node"]}]}
    body = enc_str("a") + b"\x02" + enc_str("b") + b"\x00"
    schemas = dict(SCHEMAS)
    schemas[7] = json.dumps(node)
    d = M.decode_avro(_messages(spark, [frame(7, body)]), schemas).first()
    assert d.reason is None and d.javaprocessname == "a"


def test_rarer_field_types_and_broken_text(spark):
    # A schema with an enum, an array and a mixed union, made up for the test.
    schema = {"type": "record", "name": "R", "fields": [
        {"name": "note", "type": {"type": "enum", "name": "E", "symbols": ["low", "high"]}},
        {"name": "tags", "type": {"type": "array", "items": "string"}},
        {"name": "cpuconsumed", "type": ["null", "int", "double"]},
        {"name": "javaprocessname", "type": "string"}]}
    tags = b"\x04" + enc_str("a") + enc_str("b") + b"\x00"
    values = [
        frame(5, b"\x02" + tags + b"\x02" + zigzag(-7) + enc_str("é")),
        frame(5, b"\x00" + tags + b"\x04" + struct.pack("<d", 0.5) + enc_str("")),
        frame(5, b"\x00" + tags + b"\x06" + enc_str("no such branch")),
        frame(5, b"\x00" + tags + b"\x00" + b"\x04\xc3\x28"),
    ]
    d = M.decode_avro(_messages(spark, values), SCHEMAS | {5: json.dumps(schema)}).orderBy("offset").collect()
    assert [(r.reason, r.note, r.cpuconsumed, r.javaprocessname) for r in d] == [
        (None, "high", -7.0, "é"), (None, "low", 0.5, ""), ("bad_body", None, None, None), ("bad_body", None, None, None)]
