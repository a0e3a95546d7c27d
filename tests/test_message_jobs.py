"""Message jobs row by row against plain Python, on tables with nulls, repeats and broken bytes."""

from __future__ import annotations

import datetime as dt
import json
import struct
from collections import Counter, defaultdict

import pytest

from streamtally.plans import messages
from tests.test_messages import SCHEMAS, enc_str, enc_v1, frame
from tests.test_parsing import jvm_split, jvm_trim, model_map


def text(raw: bytes | None) -> str | None:
    return None if raw is None else bytes(raw).decode("utf-8", "replace")


def order(r) -> tuple:
    """Newest record last; a missing time counts as the oldest."""
    return (r.timestamp is not None, r.timestamp or dt.datetime.min, r.partition, r.offset)


def once(rows: list) -> list:
    return list({(r.partition, r.offset): r for r in rows}.values())


def read_value(schema, buf: bytes) -> tuple[object, bytes]:
    """Value of a string, number, union or record at the start of ``buf``, and the rest."""
    if isinstance(schema, dict) and schema["type"] == "record":
        out = {}
        for f in schema["fields"]:
            out[f["name"]], buf = read_value(f["type"], buf)
        return out, buf
    kind = schema["type"] if isinstance(schema, dict) else schema
    if kind == "null":
        return None, buf
    if kind == "double":
        return struct.unpack("<d", buf[:8])[0], buf[8:]
    n = next(i for i, b in enumerate(buf) if b < 128) + 1
    number = sum((b & 127) << (7 * i) for i, b in enumerate(buf[:n]))
    number, buf = (number >> 1) ^ -(number & 1), buf[n:]
    if isinstance(kind, list):
        return read_value(kind[number], buf)
    if kind == "string":
        if len(buf) < number:
            raise IndexError
        return buf[:number].decode(), buf[number:]
    return number, buf


@pytest.fixture(scope="module")
def texts(spark, odd):
    return spark.read.parquet(f"{odd}/string_messages.parquet").collect()


@pytest.fixture(scope="module")
def metrics(spark, odd):
    """(message, decoded value) of every message whose value is complete."""
    schemas = {r.schema_id: json.loads(r.schema_json) for r in spark.read.parquet(f"{odd}/avro_schemas.parquet").collect()}
    found = []
    for r in spark.read.parquet(f"{odd}/avro_messages.parquet").collect():
        raw = bytes(r.value or b"")
        if len(raw) < 5 or raw[0] or int.from_bytes(raw[1:5], "big") not in schemas:
            continue
        try:
            value, rest = read_value(schemas[int.from_bytes(raw[1:5], "big")], raw[5:])
        except (StopIteration, struct.error, IndexError, UnicodeDecodeError):
            continue
        if not rest:
            found.append((r, value))
    return found


def test_string_topic_reader(spark, odd, texts):
    got = Counter(map(tuple, messages.string_topic_reader(spark, odd).collect()))
    assert got == Counter((r.topic, r.partition, r.offset, r.timestamp, text(r.key), text(r.value)) for r in texts)


def test_audit_trail_word_count(spark, odd, texts):
    want = Counter()
    for r in once([r for r in texts if r.topic == "audit-trail"]):
        if r.value is not None:
            want.update((r.timestamp and r.timestamp.date(), w) for w in jvm_split(text(r.value), " "))
    assert {(r.day, r.word): r.n for r in messages.audit_trail_word_count(spark, odd).collect()} == want


def test_topic_tagged_word_count(spark, odd, texts):
    want = defaultdict(list)
    for r in sorted(once([r for r in texts if r.topic == "gateway-lines"]), key=lambda r: (r.partition, r.offset)):
        attrs = {} if r.value is None else model_map(text(r.value))
        for word in jvm_split(attrs["data"], " ") if "data" in attrs else []:
            hour = r.timestamp and r.timestamp.replace(minute=0, second=0, microsecond=0)
            want[hour, jvm_trim(word)].append(attrs.get("secondscounter", ""))
    got = messages.topic_tagged_word_count(spark, odd).collect()
    assert {(r.window_start, r.word): r.tags for r in got} == want
    assert all(r.n == len(r.tags) for r in got)


def test_device_status_latest(spark, odd, texts):
    want = {}
    for r in sorted((r for r in texts if r.topic == "device-status" and r.key is not None and r.value is not None), key=order):
        attrs = model_map(text(r.value))
        want[text(r.key)] = (r.timestamp, *[attrs.get(k, "") for k in ("status", "temp", "fw")])
    got = messages.device_status_latest(spark, odd).collect()
    assert len(got) == len(want) and {r.device: tuple(r)[1:] for r in got} == want


def test_process_metric_latest(spark, odd, metrics):
    want, n = {}, Counter(v["javaprocessname"] for _, v in metrics)
    for r, v in sorted(metrics, key=lambda m: order(m[0])):
        name = v["javaprocessname"]
        want[name] = (r.timestamp, v["processid"], v["cpuconsumed"], v["memoryconsumed"], n[name])
    got = messages.process_metric_latest(spark, odd).collect()
    assert len(got) == len(want) and {r.javaprocessname: tuple(r)[1:] for r in got} == want


def test_process_metric_minutely(spark, odd, metrics):
    groups = defaultdict(list)
    for r, v in {(r.partition, r.offset): (r, v) for r, v in metrics}.values():
        groups[r.timestamp and r.timestamp.replace(second=0, microsecond=0), v["javaprocessname"]].append(v)
    got = {(r.window_start, r.javaprocessname): tuple(r)[2:] for r in messages.process_metric_minutely(spark, odd).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        cpu, mem = ([v[k] for v in values if v[k] is not None] for k in ("cpuconsumed", "memoryconsumed"))
        want = (
            len(values), sum(cpu) / len(cpu) if cpu else None, min(cpu, default=None), max(cpu, default=None),
            sum(mem) / len(mem) if mem else None, max(mem, default=None),
        )
        assert got[key] == pytest.approx(want), key


def test_avro_key_mismatch(spark, scratch):
    # Messages made up for the test: an equal key, another name, another case, no key, a broken key, a broken value.
    key = lambda name: frame(10, enc_str(name))
    value = frame(1, enc_v1("svc", 1, 0.5, 2))
    pairs = [(key("svc"), value), (key("other"), value), (key("Svc"), value), (None, value), (key("other")[:-1], value), (key("other"), value[:-1])]
    rows = [(k, v, "proc-metrics", 0, i, dt.datetime(2026, 3, 1), 0) for i, (k, v) in enumerate(pairs)]
    spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    ).write.parquet(f"{scratch}/avro_messages.parquet")
    registry = [(i, "s", 1, s, dt.datetime(2026, 3, 1)) for i, s in SCHEMAS.items()]
    spark.createDataFrame(
        registry, "schema_id int, subject string, version int, schema_json string, registered_at timestamp"
    ).write.parquet(f"{scratch}/avro_schemas.parquet")
    got = sorted(map(tuple, messages.avro_key_mismatch(spark, scratch).collect()))
    assert got == [(0, 1, "other", "svc"), (0, 2, "Svc", "svc")]
