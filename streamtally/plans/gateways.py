"""Traffic of each gateway in sliding windows that close by the clock, down to the window in which it fell silent.

The running job keeps one total per gateway and slice of eight seconds. The
windows are put together from these slices when the table is read, up to the
time of reading. So they go on closing while no line arrives, a late line
corrects the windows it belongs to, and a busy gateway is spread over its
slices.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions import clock as CK
from streamtally.plans import duck_sql as D
from streamtally.sources.sinks import new_run_dir
from streamtally.streaming import runner as S
from streamtally.streaming.totals import TotalsJob, read_totals

# A window is two slices long and starts with every slice.
SLICE_SECONDS = 8


def count_slices(lines: DataFrame) -> DataFrame:
    """Lines and last arrival of each source in each slice."""
    start = CK.truncate_micros("arrival_ts", SLICE_SECONDS * CK.MICROS_PER_SECOND)
    return lines.where("arrival_ts IS NOT NULL").groupBy("source", start.alias("slice_start")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.max("arrival_ts").alias("last_ts")
    )


def merge_slices(rows: DataFrame) -> DataFrame:
    """Slices of several batches, one row for each."""
    return rows.groupBy("source", "slice_start").agg(
        F.sum("n_lines").cast("long").alias("n_lines"), F.max("last_ts").alias("last_ts")
    )


def closed_windows(slices: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Windows that have ended by ``at`` (by default now), with their lines and the source's last arrival.

    A slice counts in the two windows that hold it. It also gives no lines to
    the window after them, which thus appears, empty, if nothing followed.
    """
    step = F.expr(f"INTERVAL {SLICE_SECONDS} SECONDS")
    start, n = F.col("slice_start"), F.col("n_lines")
    parts = F.array(*[F.struct(s.alias("window_start"), c.alias("n")) for s, c in ((start - step, n), (start, n), (start + step, F.lit(0).cast("long")))])
    end = F.col("window_start") + step + step
    windows = slices.select("source", "last_ts", F.inline(parts)).where(end <= (F.current_timestamp() if at is None else F.lit(at)))
    counted = windows.groupBy("source", "window_start").agg(F.sum("n").alias("n_lines"), F.max("last_ts").alias("last_ts"))
    return counted.select("source", "window_start", end.alias("window_end"), "n_lines", "last_ts")


def start_gateway_pulse(
    spark: SparkSession, feed: str | DataFrame, work: str, every: str = "2 seconds", **options
) -> TotalsJob:
    """Count the lines of every source until the returned job is stopped.

    ``feed`` is the folder of the landed ``record_lines`` or a live stream
    with their columns. Copies of a line count once; the ids seen are kept in
    the state store. A job started again with the same ``work`` folder goes
    on where the last one stopped. Any session can read the windows meanwhile
    with :func:`read_gateway_pulse`.
    """
    lines = S.stream_table(spark, feed, "record_lines").select("line_id", "source", "arrival_ts").dropDuplicates(["line_id"])
    slices, checkpoint = os.path.join(work, "slices"), os.path.join(work, "checkpoint")
    return TotalsJob(lines, count_slices, merge_slices, slices, checkpoint, every, **options)


def read_gateway_pulse(spark: SparkSession, work: str, at: dt.datetime | None = None) -> DataFrame:
    """The windows closed by ``at`` (by default now), from all finished batches of the job that runs in ``work``."""
    return closed_windows(read_totals(spark, os.path.join(work, "slices"), merge_slices), at)


def gateway_pulse(spark: SparkSession, folder: str, work: str | None = None, every: str = "2 seconds") -> DataFrame:
    """Lines of each source in 16-second windows every 8 seconds, and one empty window whenever it falls silent.

    Runs the live job until everything that has landed is counted, then stops
    it. Columns: source, window_start, window_end, n_lines, last_ts.
    """
    job = start_gateway_pulse(spark, folder, work or new_run_dir(spark, "gateway_pulse"), every)
    try:
        job.catch_up()
    finally:
        job.stop()
    return closed_windows(job.totals())


# Reference SQL (DuckDB).
GATEWAY_PULSE_SQL = f"""
WITH lines AS (SELECT DISTINCT line_id, source, arrival_ts FROM record_lines),
held AS (SELECT source, {D.bucket('arrival_ts', 8)} - to_seconds(8 * k) AS window_start, arrival_ts FROM lines, range(0, 2) r(k)),
filled AS (SELECT source, window_start, count(*)::BIGINT AS n_lines, max(arrival_ts) AS last_ts FROM held GROUP BY 1, 2),
silent AS (
  SELECT f.source, f.window_start + to_seconds(8) AS window_start, 0::BIGINT AS n_lines, f.last_ts FROM filled f
  WHERE NOT EXISTS (SELECT 1 FROM filled g WHERE g.source = f.source AND g.window_start = f.window_start + to_seconds(8)))
SELECT source, window_start, window_start + to_seconds(16) AS window_end, n_lines, last_ts
FROM (SELECT * FROM filled UNION ALL SELECT * FROM silent)
"""
