"""Per-record writers for ``writeStream.foreach``.

Writers run on the executors. Their module travels with the task by value,
so executors need not have this package installed.
"""

from __future__ import annotations

import json

from pyarrow.fs import FileSystem
from pyspark import cloudpickle


class JsonLinesWriter:
    """Per-record writer: appends each row as JSON to one file per partition and epoch.

    The file name holds the partition and epoch, so a replayed epoch rewrites
    the same file instead of adding to it. ``path`` is a folder that all
    executors share, as a path or as a URI of a file system that pyarrow opens.
    """

    def __init__(self, path: str):
        self.path = path
        self._fh = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        store, root = FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        self._fh = store.open_output_stream(f"{root}/epoch={epoch_id:012d}-part={partition_id:05d}.jsonl")
        self._epoch = epoch_id
        return True

    def process(self, row) -> None:
        rec = row.asDict()
        rec = {k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in rec.items()}
        rec["epoch"] = self._epoch
        self._fh.write((json.dumps(rec, ensure_ascii=False) + "\n").encode())

    def close(self, error) -> None:
        if self._fh is not None:
            self._fh.close()


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["JsonLinesWriter"]))
