"""Stream jobs: results equal the bounded computation across batches, restarts and replays."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from streamtally.plans import messages
from streamtally.streaming import runner as S
from tests.compare import assert_same, duck


def _split_table(src_folder: str, name: str, parts: int, dest: str, upto: int | None = None) -> None:
    """Write the first ``upto`` of ``parts`` row slices of a table as separate files."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    out = os.path.join(dest, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    n = table.num_rows
    for i in range(upto if upto is not None else parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        pq.write_table(table.slice(lo, hi - lo), os.path.join(out, f"part-{i:03d}.parquet"))


def _drop_last_commit(work: str) -> None:
    """Forget the last committed batch so a restart replays it."""
    commits = os.path.join(work, "checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_string_archive_merges_redeliveries(spark, odd):
    src = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-run-")
    _split_table(odd, "string_messages", 3, src)
    out = messages.string_topic_archive(spark, src, work=work, max_files_per_trigger=1)
    again = messages.string_topic_archive(spark, src, work=work, max_files_per_trigger=1)
    keys = out.select("topic", "partition", "offset")
    assert keys.count() == keys.distinct().count()
    assert again.count() == out.count()
    expected = spark.read.parquet(os.path.join(odd, "string_messages.parquet")).select(
        "topic", "partition", "offset").distinct().count()
    assert out.count() == expected


def test_preview_keeps_ten_per_batch(spark, odd):
    src = tempfile.mkdtemp(prefix="stream-src-")
    _split_table(odd, "string_messages", 3, src)
    out = messages.batch_preview(spark, src, max_files_per_trigger=1)
    per_batch = {r.batch_id: r["count"] for r in out.groupBy("batch_id").count().collect()}
    assert per_batch == {0: 10, 1: 10, 2: 10}


def test_text_file_stream_stamps_arrival(spark, scratch):
    from streamtally.sources.text import stream_text_lines
    from streamtally.streaming import runner as S

    landing = os.path.join(scratch, "text")
    os.makedirs(landing)
    # Two small text files made up for the test.
    for i, body in enumerate(["a b\nc\n", "d  e\n\n"]):
        with open(os.path.join(landing, f"f{i}.txt"), "w", encoding="utf-8") as fh:
            fh.write(body)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    S.run_append(stream_text_lines(spark, landing, max_files_per_trigger=1), out, ckpt)
    rows = spark.read.parquet(out).collect()
    assert sorted(r.line for r in rows) == ["", "a b", "c", "d  e"]
    assert all(r.arrival_ts is not None and r.source.endswith(".txt") for r in rows)


def test_each_batch_is_merged_once(spark, scratch):
    from pyspark.sql import functions as F

    landed, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    spark.range(9).repartition(9).write.parquet(landed)
    source = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(landed)
    total = lambda df: df.groupBy().agg(F.sum("id").alias("id"))
    S.run_partials(source, lambda b, _: total(b), out, os.path.join(scratch, "c"), merge=total, compact_every=3)
    segments = spark.read.parquet(os.path.join(out, "compacted"))
    assert segments.count() == spark.read.parquet(out + "/batch_id=*").count() // 3
    assert total(S.read_partials(spark, out)).first()[0] == 36


def _write_lines(spark, folder, name, lines):
    """Lines made up for the test, five seconds apart."""
    rows = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    rows = rows.selectExpr("line_id", "'s' AS source", "timestamp_seconds(1700000000 + 5 * line_id) AS arrival_ts", "line")
    rows.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
