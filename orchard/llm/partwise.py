"""Finding what partitions have in common without shuffling their rows.

Rows are written once with the number of the part they belong to.  Tasks send one
row for each distinct hash of a part.  What is found to be shared is written to one
folder per part, and the next pass reads the folder of each part it meets.  A hash
that a third of all rows have costs one row per part, not one per row.

Parts are stored, not taken from the partitions of a read: Spark cuts files by the
cores it has at that moment, so two passes may cut the same files differently.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.text import open_folder, written
from orchard.session import run_folder

HELD_HASHES = 4_000_000
HELD_FIELDS = "hash long, low long, high long, n long, part int"
#: The part of a row: monotonically_increasing_id has the partition above bit 33.
PART = "cast(shiftright(row, 33) AS int) AS part"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, written once, with a number of its own for each ``row`` and its ``part``."""
    return written(docs.withColumn("row", F.monotonically_increasing_id()), "texts").selectExpr("*", PART)


def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """The rows of each part in turn.  A task may read several parts, or some rows of one."""

    def cut() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = np.flatnonzero(np.diff(batch.column("part").to_numpy(), prepend=-1, append=-1)).tolist()
            for begin, end in zip(edges[:-1], edges[1:]):
                yield batch.slice(begin, end - begin)

    return groupby(cut(), key=lambda batch: batch.column("part")[0].as_py())


def own_part(folder: str, part: int) -> pa.Table | None:
    """What the level before found for one part."""
    files, path = open_folder(f"{folder}/part={part}")
    if files.get_file_info(path).type == pafs.FileType.NotFound:
        return None
    names = [f for f in files.get_file_info(pafs.FileSelector(path)) if f.path.endswith(".parquet")]
    return pa.concat_tables([pq.ParquetFile(files.open_input_file(f.path)).read() for f in names])


def write_parts(rows: DataFrame, job: str) -> str:
    folder = run_folder(rows.sparkSession, job)
    rows.repartition("part").write.partitionBy("part").parquet(folder)
    return folder


def member(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in the sorted array ``among``, and where."""
    if not len(among):
        return np.zeros(len(values), bool), np.zeros(len(values), int)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return among[at] == values, at


class Held:
    """Distinct hashes of a part with the lowest and highest id and the number of
    documents that have them, merged until ``HELD_HASHES`` are held."""

    def __init__(self, part: int) -> None:
        self.part, self.rows, self.size = part, [], 0

    def add(self, hashes: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.rows.append((hashes, ids, ids, np.ones(len(ids), np.int64)))
        self.size += len(hashes)
        if self.size > HELD_HASHES:
            self._merge()
            if self.size > HELD_HASHES // 2:
                yield from self.flush()

    def _merge(self) -> None:
        hashes, low, high, n = (np.concatenate(c) for c in zip(*self.rows))
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, int)
        if len(starts):
            low, high, n = (f.reduceat(c[order], starts) for f, c in ((np.minimum, low), (np.maximum, high), (np.add, n)))
        self.rows, self.size = [(hashes[starts], low, high, n)], len(starts)

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            self._merge()
            hashes, low, high, n = self.rows[0]
            for at in range(0, len(hashes), 100_000):
                cut = slice(at, at + 100_000)
                columns = {"hash": hashes[cut], "low": low[cut], "high": high[cut], "n": n[cut]}
                yield pa.RecordBatch.from_pydict(columns | {"part": np.full(len(hashes[cut]), self.part, np.int32)})
        self.rows, self.size = [], 0
