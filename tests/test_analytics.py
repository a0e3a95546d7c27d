"""Jobs without reference SQL, checked against brute-force computations in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from streamtally.plans import activity, anomalies, words
from tests.test_parsing import jvm_split


def _us(ts: dt.datetime) -> int:
    """Microseconds since the epoch of a UTC wall-clock datetime from Spark."""
    return round(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def _lines(spark, folder, table="text_lines"):
    return spark.read.parquet(f"{folder}/{table}.parquet").collect()


def _rank_ok(values: list[float], q: float, got: float) -> bool:
    """Some position of ``got`` among the sorted values lies within 1% of n of q*n."""
    xs = sorted(values)
    n = len(xs)
    lo = sum(1 for x in xs if x < got)
    hi = sum(1 for x in xs if x <= got)
    target = q * n
    return hi > 0 and lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_line_length_quantiles_rank_bounds(spark, odd):
    lengths = defaultdict(list)
    for r in _lines(spark, odd):
        if r.line is not None:
            lengths[r.source].append(len(jvm_split(r.line, " ")))
    got = {r.source: r for r in words.line_length_quantiles(spark, odd).collect()}
    assert set(got) == set(lengths)
    for src, vals in lengths.items():
        assert got[src].n == len(vals)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            assert _rank_ok(vals, q, got[src][name]), (src, name)


def test_stratified_sample_bounds(spark, odd):
    per_source = defaultdict(set)
    for r in _lines(spark, odd, "record_lines"):
        per_source[r.source].add(r.line_id)
    sample = activity.source_stratified_sample(spark, odd).collect()
    again = activity.source_stratified_sample(spark, odd).collect()
    assert sorted(r.line_id for r in sample) == sorted(r.line_id for r in again)
    ids = [r.line_id for r in sample]
    assert len(ids) == len(set(ids))
    got = Counter(r.source for r in sample)
    for src, members in per_source.items():
        m, f = len(members), 0.01
        assert got[src] == max(1, math.floor(m * f + 0.5))
        assert abs(got[src] - m * f) <= max(3, 3 * math.sqrt(m * f))


def test_heavy_hitters_bounds(spark, odd):
    toks = words.payload_tokens(spark.read.parquet(f"{odd}/record_lines.parquet"), None).select("word").collect()
    counts = Counter(r.word for r in toks)
    total = sum(counts.values())
    got = {r.word: r.n_est for r in words.heavy_hitter_words(spark, odd).collect()}
    for w, c in counts.items():
        if c >= 0.01 * total:
            assert w in got
    for w, est in got.items():
        assert counts[w] >= 0.009 * total
        assert counts[w] <= est <= counts[w] + 0.001 * total


def test_tag_sample_sizes_and_members(spark, odd):
    toks = words.tokenize_payloads(spark, odd).collect()
    tags = defaultdict(list)
    for r in toks:
        hour = r.arrival_ts.replace(minute=0, second=0, microsecond=0)
        tags[(hour, r.word)].append(r.tag)
    got = words.tag_sample_per_word(spark, odd).collect()
    assert len(got) == len(tags)
    for r in got:
        pool = tags[(r.hour_start, r.word)]
        assert r.n == len(pool)
        assert len(r.sample) == min(5, r.n)
        assert not (Counter(r.sample) - Counter(pool))


def test_late_row_drops(spark, scratch):
    # Made-up lines, one per file; the fourth lands when the watermark has long passed its windows.
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    folder = os.path.join(scratch, "record_lines.parquet")
    os.makedirs(folder)
    for i, second in enumerate([0, 100, 200, 0, 201]):
        row = {"line_id": [i], "source": ["s"], "arrival_ts": [t0 + dt.timedelta(seconds=second)], "line": ["data=x"]}
        schema = pa.schema({"line_id": pa.int64(), "source": pa.string(), "arrival_ts": pa.timestamp("us", "UTC"), "line": pa.string()})
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(pa.table(row, schema=schema), path)
        os.utime(path, (1_700_000_000 + 10 * i,) * 2)
    got = {_us(r.window_start) // 1_000_000 - int(t0.timestamp()): (r.n_rows, r.n_dropped) for r in activity.late_row_drops(spark, scratch).collect()}
    assert got == {-8: (2, 1), 0: (2, 1), 88: (1, 0), 96: (1, 0), 192: (2, 0), 200: (2, 0)}


def test_late_row_drops_broadcasts_no_windows(spark, scratch):
    rows = spark.range(3).selectExpr("id AS line_id", "'s' AS source", "timestamp_seconds(1700000000 + 60 * id) AS arrival_ts", "'data=x' AS line")
    rows.coalesce(1).write.parquet(os.path.join(scratch, "record_lines.parquet"))
    assert "Broadcast" not in activity.late_row_drops(spark, scratch)._jdf.queryExecution().executedPlan().toString()


def test_metric_flags_are_outliers(spark, odd):
    flagged = anomalies.metric_anomaly_flags(spark, odd).collect()
    assert all(r.flagged and ((r.cpu_score or 0) > 6 or (r.mem_score or 0) > 6) for r in flagged)
    clusters = anomalies.process_metric_clusters(spark, odd).collect()
    assert len({r.javaprocessname for r in clusters}) == len(clusters)
    assert {r.cluster for r in clusters} <= {0, 1, 2}


def test_word_rate_flags_jumps_but_not_busy_hours(spark):
    # Made-up traffic: 30 hours of four words, one hour ten times as busy, and one in which "d" jumps.
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for hour in range(30):
        for word in "abcd":
            n = 10 * (10 if hour == 25 else 1) * (9 if (hour, word) == (28, "d") else 1)
            rows += [(word, t0 + dt.timedelta(hours=hour, minutes=i % 60)) for i in range(n)]
    got = anomalies.rate_jumps(spark.createDataFrame(rows, "word string, arrival_ts timestamp")).collect()
    assert [(r.word, r.hour_start.astimezone(dt.timezone.utc).hour) for r in got] == [("d", 4)]


def test_counter_latency_rank_bounds(spark, odd):
    import re

    from tests.test_parsing import model_map

    lags = defaultdict(list)
    seen = set()
    for r in _lines(spark, odd, "record_lines"):
        if r.line is None or r.line_id in seen:
            continue
        seen.add(r.line_id)
        label = model_map(r.line).get("minsec")
        m = re.fullmatch(r"\[([0-5][0-9])\]\[([0-5][0-9])\.([0-9])\]", label or "")
        if not m:
            continue
        start = (int(m[1]) * 60 + int(m[2])) * 1_000_000 + int(m[3]) * 100_000
        in_hour = _us(r.arrival_ts) % 3_600_000_000
        if start <= in_hour < start + 100_000:
            lag = 0
        elif in_hour >= start + 100_000:
            lag = in_hour - (start + 99_999)
        else:
            lag = in_hour + 3_600_000_000 - (start + 99_999)
        lags[r.source].append(lag / 1e6)
    got = {r.source: r for r in activity.counter_latency_profile(spark, odd).collect()}
    assert set(got) == set(lags)
    for src, vals in lags.items():
        assert got[src].n == len(vals)
        assert all(0 <= v <= 3600 for v in vals)
        for q, name in [(0.5, "lag_p50"), (0.9, "lag_p90"), (0.99, "lag_p99")]:
            assert _rank_ok(vals, q, got[src][name]), (src, name)
