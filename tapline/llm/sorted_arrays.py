"""Large lookup tables as sorted arrays in files that Spark writes and workers memory-map."""

from __future__ import annotations

import fcntl
import hashlib
import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tapline.session import fresh_dir


@dataclass(frozen=True)
class SortedArrays:
    """Where the files of one table lie, with the first key and the number of rows of each, in ascending order.

    Keys and values lie in a file each, as 64-bit integers; ``files`` has their common name.
    """

    firsts: tuple[int, ...]
    files: tuple[str, ...]
    rows: tuple[int, ...]

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Values of the sorted ``keys``; 0 for those that the table does not have."""
        return self.find(keys)[1]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the whole table and values of the sorted ``keys``; -1 and 0 for those that it does not have."""
        places, values = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
        edges = [*np.searchsorted(keys, self.firsts), len(keys)]
        offset = 0
        for file, rows, start, end in zip(self.files, self.rows, edges, edges[1:]):
            if start < end:
                stored, counts = mapped(file + ".keys"), mapped(file + ".values")
                at = np.minimum(np.searchsorted(stored, keys[start:end]), rows - 1)
                known = stored[at] == keys[start:end]
                places[start:end] = np.where(known, offset + at, -1)
                values[start:end] = np.where(known, counts[at], 0)
            offset += rows
        return places, values


def write_sorted_arrays(table: DataFrame, label: str) -> SortedArrays:
    """Write ``table`` (a unique bigint ``key`` and a bigint ``value``) to the shared checkpoint folder.

    Every task writes the files of its key range, batch by batch; only the ranges reach the driver, one for each
    task.  A task that runs twice writes twice, and what its successful run reports is used.
    """
    folder = fresh_dir(table.sparkSession, label)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = (batch for batch in batches if batch.num_rows)
        if (batch := next(filled, None)) is None:
            return
        first, rows = batch.column("key")[0].as_py(), 0
        file = f"{_uri(folder)}/{uuid.uuid4().hex}"
        store, path = fs.FileSystem.from_uri(file)
        store.create_dir(os.path.dirname(path))
        with store.open_output_stream(path + ".keys") as keys, store.open_output_stream(path + ".values") as values:
            for batch in chain([batch], filled):
                keys.write(batch.column("key").to_numpy().tobytes())
                values.write(batch.column("value").to_numpy().tobytes())
                rows += batch.num_rows
        yield pa.RecordBatch.from_pydict({"first": [first], "file": [file], "rows": [rows]})

    ranges = table.select("key", "value").repartitionByRange("key").sortWithinPartitions("key")
    written = sorted(tuple(row) for row in ranges.mapInArrow(write, "first bigint, file string, rows bigint").collect())
    return SortedArrays(*(tuple(row[i] for row in written) for i in range(3)))


def _uri(folder: str) -> str:
    """``folder`` as a URI; without a scheme it is a mounted folder."""
    return folder if "://" in folder else "file://" + folder.removeprefix("file:")


@lru_cache(maxsize=None)
def mapped(file: str) -> np.ndarray:
    """The integers of a file, memory-mapped; files of remote stores are copied once for each executor."""
    store, path = fs.FileSystem.from_uri(file)
    if not isinstance(store, fs.LocalFileSystem):
        path = _local_copy(store, path, os.path.join(SparkFiles.getRootDirectory(), hashlib.sha256(file.encode()).hexdigest()))
    return np.memmap(path, np.int64, "r")


def _local_copy(store: fs.FileSystem, path: str, copy: str) -> str:
    """Copy a file to ``copy`` unless another worker has; the folder is the executor's own, which Spark removes with it."""
    with open(copy + ".lock", "w") as lock:
        fcntl.flock(lock, fcntl.LOCK_EX)
        if not os.path.exists(copy):
            fs.copy_files(path, copy + ".part", source_filesystem=store, destination_filesystem=fs.LocalFileSystem())
            os.replace(copy + ".part", copy)
    return copy
