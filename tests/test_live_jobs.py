"""Live board, outages, captured scripts, topic lags and closing windows against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamtally.functions.text import utf8_text
from streamtally.operators import records as R
from streamtally.plans import board, capture, devices, gateways, topics, words
from streamtally.sources.tables import read_table
from streamtally.streaming import runner as S
from tests.compare import assert_same, duck

SECOND = dt.timedelta(seconds=1)


def land(source: str, name: str, parts: int, number: int, folder: str) -> None:
    """Put slice ``number`` of ``parts`` of a table into ``folder`` as a file of its own."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    os.makedirs(os.path.join(folder, f"{name}.parquet"), exist_ok=True)
    low, high = (table.num_rows * i // parts for i in (number, number + 1))
    hidden = os.path.join(folder, f"{name}.parquet", f".part-{number}")
    pq.write_table(table.slice(low, high - low), hidden)
    os.rename(hidden, hidden.replace("/.part", "/part") + ".parquet")


def expected_board(spark, folder: str) -> dict:
    sent = read_table(spark, folder, "string_messages")
    texts = lambda topic: sent.where((F.col("topic") == topic) & F.col("value").isNotNull()).select(
        F.lit(0).alias("line_id"), F.lit("").alias("source"), F.col("timestamp").alias("arrival_ts"), utf8_text("value").alias("line")
    )
    feeds = {
        "n_plain": words.plain_tokens(read_table(spark, folder, "text_lines")).withColumnRenamed("token", "word"),
        "n_record": words.payload_tokens(read_table(spark, folder, "record_lines")),
        "n_gateway": words.payload_tokens(texts("gateway-lines")),
        "n_audit": words.plain_tokens(texts("audit-trail")).withColumnRenamed("token", "word"),
    }
    found: dict = defaultdict(lambda: [0, 0, 0, 0, None])
    for i, feed in enumerate(feeds.values()):
        for word, n, last in feed.groupBy("word").agg(F.count("*"), F.max("arrival_ts")).collect():
            found[word][i] = n
            found[word][4] = max(last, found[word][4] or last)
    return {word: tuple(row) for word, row in found.items()}


def rows_of(frame) -> dict:
    rows = frame.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.n_plain, r.n_record, r.n_gateway, r.n_audit, r.last_ts) for r in rows}


def test_board_counts_lines_that_land_while_it_runs(spark, odd, scratch):
    feeds, work = os.path.join(scratch, "feeds"), os.path.join(scratch, "work")
    names = ("text_lines", "record_lines", "string_messages")
    for name in names:
        land(odd, name, 4, 0, feeds)
    job = board.start_word_board(spark, feeds, work, "1 second", fold_every=2)
    job.catch_up()
    before = rows_of(board.read_word_board(spark, work))
    for name in names:
        land(odd, name, 4, 1, feeds)
    job.catch_up()
    during = rows_of(board.read_word_board(spark, work))
    assert sum(r[1] for r in during.values()) > sum(r[1] for r in before.values())
    job.stop()
    assert not job.query.isActive
    for number in (2, 3):
        for name in names:
            land(odd, name, 4, number, feeds)
    again = board.start_word_board(spark, feeds, work, "1 second", fold_every=2)
    again.catch_up()
    again.stop()
    assert rows_of(board.read_word_board(spark, work)) == expected_board(spark, odd)


def test_board_survives_a_replayed_batch(spark, odd, scratch):
    for i in range(3):
        land(odd, "text_lines", 3, i, scratch)
    live = {"text_lines": S.stream_table(spark, scratch, "text_lines", 1)}
    live |= {name: S.stream_table(spark, odd, name) for name in ("record_lines", "string_messages")}
    work = os.path.join(scratch, "work")
    job = board.start_word_board(spark, live, work, "0 seconds", fold_every=1)
    job.catch_up()
    job.stop()
    commits = os.path.join(work, "checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    job = board.start_word_board(spark, live, work, "0 seconds", fold_every=1)
    job.catch_up()
    job.stop()
    assert rows_of(job.totals()) == expected_board(spark, odd)


def test_line_feeds_of_the_board_equal_reference_sql(spark, odd):
    got = {w: r[:2] for w, r in rows_of(board.live_word_board(spark, odd)).items() if any(r[:2])}
    assert got == {w: (a, b) for w, a, b in duck(odd).execute(board.LINE_FEEDS_SQL).fetchall()}


def test_failed_look_up_stops_the_merge(spark, scratch, monkeypatch):
    """A fault while the merged batches are listed must not count batches twice."""
    landed, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    spark.range(9).repartition(9).write.parquet(landed)
    source = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(landed)
    total = lambda df: df.groupBy().agg(F.sum("id").alias("id"))
    run = lambda: S.run_partials(source, lambda b, _: total(b), out, os.path.join(scratch, "c"), merge=total, compact_every=3)
    look_up, calls = S.complete_folders, []

    def fail_once(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("the file system does not answer")
        return look_up(*args)

    monkeypatch.setattr(S, "complete_folders", fail_once)
    with pytest.raises(Exception, match="does not answer"):
        run()
    run()
    assert total(S.read_partials(spark, out)).first()[0] == 36


def outages_by_definition(spark, folder: str) -> dict:
    decoded = spark.read.parquet(f"{folder}/string_messages.parquet").where("key IS NOT NULL")
    parsed = R.parse_records(decoded.select("topic", "partition", "offset", "timestamp", utf8_text("key").alias("device"), utf8_text("value").alias("line")))
    rows = {(r.topic, r.partition, r.offset): r for r in parsed.collect()}
    devices_of = defaultdict(list)
    for r in rows.values():
        devices_of[r.device].append(r)
    found = {}
    for device, own in devices_of.items():
        reports = [r for r in own if r.topic == "device-status" and r.attrs and "status" in r.attrs]
        reports.sort(key=lambda r: (r.timestamp, r.partition, r.offset))
        runs = [(down, list(run)) for down, run in groupby(reports, key=lambda r: r.attrs["status"].lower() == "down")]
        for i, (down, run) in enumerate(runs):
            if down:
                first, up = run[0], runs[i + 1][1][0].timestamp if i + 1 < len(runs) else None
                sent = sum(r.topic != "device-status" and first.timestamp <= r.timestamp and (up is None or r.timestamp < up) for r in own)
                found[first.partition, first.offset] = (device, first.timestamp, up, len(run), sent)
    return found


@pytest.mark.parametrize("block", [60_000_000, 86_400_000_000])
def test_outages_equal_their_definition(spark, odd, sf0001, monkeypatch, block):
    monkeypatch.setattr(devices, "BLOCK_MICROS", block)
    for folder in (odd, sf0001):
        rows = devices.device_outages(spark, folder).collect()
        got = {(r.partition, r.offset): (r.device, r.down_from, r.up_at, r.n_reports, r.n_sent) for r in rows}
        assert len(rows) == len(got) > 0
        assert got == outages_by_definition(spark, folder)


def scripts_by_definition(spark, folder: str) -> set:
    lines = R.payload_records(read_table(spark, folder, "record_lines")).where("payload <> 'None'").collect()
    found, last, start, seq = set(), {}, {}, {}
    for r in sorted({r.line_id: r for r in lines}.values(), key=lambda r: (r.source, r.arrival_ts, r.line_id)):
        gap = r.arrival_ts - last.get(r.source, r.arrival_ts)
        if r.source not in last or gap > 30 * SECOND:
            start[r.source], seq[r.source], gap = r.arrival_ts, 0, 0 * SECOND
        seq[r.source] += 1
        last[r.source] = r.arrival_ts
        found.add((r.source, start[r.source], seq[r.source], r.payload, gap))
    return found


@pytest.mark.parametrize("micros,text", [(0, "0s"), (10_000_000, "10s"), (500_000, "0.5s"), (1_750_000, "1.75s"), (1, "0.000001s"), (100, "0.0001s")])
def test_delays_have_no_needless_zeros(spark, micros, text):
    assert spark.range(1).select(capture.delay_text(F.lit(micros).cast("long"))).first()[0] == text


def lags_by_definition(spark, folder: str) -> dict:
    appended = {(r.topic, r.partition, r.offset): r.appended_at for r in read_table(spark, folder, "topic_appends").collect()}
    created = {(r.topic, r.partition, r.offset): r.created_at for r in topics.created_messages(spark, folder).collect()}
    lags = defaultdict(list)
    for key, at in created.items():
        if appended.get(key) is not None:
            hour = appended[key].replace(minute=0, second=0, microsecond=0)
            lags[key[0], key[1], hour].append((appended[key] - at) / SECOND)
    return lags


def test_lag_quantiles_stay_within_one_percent_of_their_rank(spark, odd, sf0001):
    for folder in (odd, sf0001):
        rows = topics.topic_lag_profile(spark, folder).collect()
        want = lags_by_definition(spark, folder)
        assert {(r.topic, r.partition, r.hour_start): (r.n, r.lag_max) for r in rows} == {k: (len(v), max(v)) for k, v in want.items()}
        for r in rows:
            check_ranks(want[r.topic, r.partition, r.hour_start], r)


def check_ranks(lags: list, row) -> None:
    for name, q in topics.QUANTILES.items():
        value = row[name]
        assert value in lags
        assert sum(v <= value for v in lags) >= (q - 0.01) * len(lags) and sum(v < value for v in lags) <= (q + 0.01) * len(lags)


def test_merged_sketches_of_many_lags(spark):
    made = spark.range(400_000).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.timestamp_seconds(F.col("id") % 7 * 3600).alias("appended_at"),
        (F.pmod(F.xxhash64("id"), F.lit(1_000_003)) - 500).alias("lag_us"),
    )
    row = topics.lag_profile(topics.merge_sketches(topics.lag_sketches(made), "topic")).first()
    lags = sorted(r.lag_us / 1e6 for r in made.select("lag_us").collect())
    assert row.n == len(lags) and row.lag_max == lags[-1]
    check_ranks(lags, row)


def test_alarms_do_not_depend_on_which_stream_runs_ahead(spark, odd, scratch):
    """The journal lands after the messages, so that alarms are raised, then completed or withdrawn."""
    feeds, work = os.path.join(scratch, "feeds"), os.path.join(scratch, "work")
    for name in ("string_messages", "avro_messages"):
        land(odd, name, 1, 0, feeds)
    land(odd, "topic_appends", 3, 0, feeds)
    topics.unappended_messages(spark, feeds, work=work, every="0 seconds")
    early = topics.read_alarms(spark, work).count()
    for number in (1, 2):
        land(odd, "topic_appends", 3, number, feeds)
    found = topics.unappended_messages(spark, feeds, work=work, every="0 seconds")
    assert_same(found, duck(odd), topics.UNAPPENDED_MESSAGES_SQL)
    assert early > found.count() > 0
    assert found.where("appended_at IS NOT NULL").count() > 0


def test_gateway_windows_equal_reference_sql(spark, odd, sf0001):
    for folder in (odd, sf0001):
        found = gateways.gateway_pulse(spark, folder)
        assert_same(found, duck(folder), gateways.GATEWAY_PULSE_SQL)
        lines = read_table(spark, folder, "record_lines").select("line_id").distinct().count()
        assert found.agg(F.sum("n_lines")).first()[0] == 2 * lines


def test_gateway_windows_survive_late_lines_and_a_restart(spark, odd, scratch):
    """The last slice lands first; copies of lines come again after the restart."""
    feeds, work = os.path.join(scratch, "feeds"), os.path.join(scratch, "work")
    land(odd, "record_lines", 3, 2, feeds)
    job = gateways.start_gateway_pulse(spark, feeds, work, "0 seconds", fold_every=2)
    job.catch_up()
    before = gateways.read_gateway_pulse(spark, work).agg(F.sum("n_lines")).first()[0]
    land(odd, "record_lines", 3, 0, feeds)
    job.catch_up()
    assert gateways.read_gateway_pulse(spark, work).agg(F.sum("n_lines")).first()[0] > before > 0
    job.stop()
    land(odd, "record_lines", 3, 1, feeds)
    land(odd, "record_lines", 1, 0, feeds + "-again")
    os.rename(f"{feeds}-again/record_lines.parquet/part-0.parquet", f"{feeds}/record_lines.parquet/part-again.parquet")
    assert_same(gateways.gateway_pulse(spark, feeds, work, "0 seconds"), duck(odd), gateways.GATEWAY_PULSE_SQL)


def test_gateway_windows_close_while_nothing_arrives(spark):
    """One line at second 20: its windows start at 8 and 16, the silent one at 24."""
    at = lambda second: dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc) + second * SECOND
    lines = spark.createDataFrame([(1, "gate", at(20))], "line_id long, source string, arrival_ts timestamp")
    slices = gateways.count_slices(lines)
    seen = lambda second: sorted(
        (r.start, r.n_lines) for r in gateways.closed_windows(slices, at(second)).select(
            (F.unix_seconds("window_start") - int(at(0).timestamp())).alias("start"), "n_lines"
        ).collect()
    )
    assert [seen(s) for s in (23, 24, 32, 39, 40, 4000)] == [[], [(8, 1)], [(8, 1), (16, 1)], [(8, 1), (16, 1)]] + 2 * [[(8, 1), (16, 1), (24, 0)]]
