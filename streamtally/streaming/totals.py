"""Totals per key that a job keeps up to date until it is stopped.

Every micro-batch is reduced to one partial row per key and stored by batch
id. Every few batches the totals so far and the batches since are folded into
a new version of the totals. Readers take the newest version and the batches
after it, so they see every finished batch while the job runs.

A batch that is replayed after a fault writes the same folders again, so no
row is lost or counted twice.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streamtally.streaming.runner import _store, batch_folder, complete_folders, write_batch

Merge = Callable[[DataFrame], DataFrame]

# Batches between two versions of the totals.
FOLD_EVERY = 30

# Versions that stay on disk, for readers that opened one before the next was written.
KEEP_VERSIONS = 3


class _StopRequested(Exception):
    """Ends the stream before a batch begins; the batch is taken after the next start."""


def read_totals(spark: SparkSession, path: str, merge: Merge, before: int | None = None) -> DataFrame:
    """Totals over all finished batches (those ``before`` a batch id, if given) of the job that writes to ``path``."""
    known = lambda folder, key: {
        i: f for i, f in complete_folders(spark, folder, key).items() if before is None or i < before
    }
    versions = known(os.path.join(path, "totals"), "upto")
    last = max(versions, default=-1)
    parts = [versions[last]] if versions else []
    parts += [folder for i, folder in known(path, "batch_id").items() if i > last]
    if not parts:
        raise FileNotFoundError(f"no finished batch in {path}")
    return merge(spark.read.parquet(*parts))


class TotalsJob:
    """A running stream whose totals others can read.

    ``per_batch`` reduces a micro-batch to partial rows; ``merge`` turns
    partial rows into one row per key, of the same columns.
    """

    def __init__(
        self,
        stream: DataFrame,
        per_batch: Merge,
        merge: Merge,
        path: str,
        checkpoint: str,
        every: str = "2 seconds",
        fold_every: int = FOLD_EVERY,
    ) -> None:
        self.path, self.merge = path, merge
        self._spark = stream.sparkSession
        self._per_batch, self._fold_every = per_batch, fold_every
        self._in_hand, self._stopping = threading.Lock(), False
        self._batches: list[int] = []
        self._versions: list[int] = []
        writer = stream.writeStream.foreachBatch(self._take).option("checkpointLocation", checkpoint)
        self.query = writer.trigger(processingTime=every).start()

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        with self._in_hand:
            if self._stopping:
                raise _StopRequested
            write_batch(self._per_batch(batch), self.path, batch_id)
            self._batches.append(batch_id)
            if (batch_id + 1) % self._fold_every == 0:
                self._fold(batch.sparkSession, batch_id)

    def _fold(self, spark: SparkSession, batch_id: int) -> None:
        if batch_id in complete_folders(spark, os.path.join(self.path, "totals"), "upto"):
            return  # replayed after its totals were written
        totals = read_totals(spark, self.path, self.merge, before=batch_id + 1)
        totals.write.mode("overwrite").parquet(self._version(batch_id))
        self._versions.append(batch_id)
        self._drop_folded(spark)

    def _version(self, batch_id: int) -> str:
        return os.path.join(self.path, "totals", f"upto={batch_id}")

    def _drop_folded(self, spark: SparkSession) -> None:
        """Remove what this run wrote and later versions hold."""
        if len(self._versions) <= KEEP_VERSIONS:
            return
        oldest = self._versions[-KEEP_VERSIONS]
        gone = [self._version(i) for i in self._versions if i < oldest]
        gone += [batch_folder(self.path, i) for i in self._batches if i <= oldest]
        for folder in gone:
            store, at = _store(spark, folder)
            store.delete(at, True)
        self._versions = [i for i in self._versions if i >= oldest]
        self._batches = [i for i in self._batches if i > oldest]

    def totals(self) -> DataFrame:
        """Totals over the batches finished so far."""
        return read_totals(self._spark, self.path, self.merge)

    def catch_up(self) -> None:
        """Wait until everything that has landed by now is counted."""
        self.query.processAllAvailable()

    def stop(self) -> None:
        """Finish the batch in hand, then end the job; a new one on the same folders goes on from there."""
        self._stopping = True
        with self._in_hand:
            pass
        self.query.stop()
