"""Words and word shingles of whole Arrow text batches, as numpy arrays.

Tasks get their rows in Arrow batches.  ``text_slices`` cuts each batch into
slices of a few MB, so working memory follows the slice (or one long text),
never the partition.  A word is a run of bytes outside space and tab to
carriage return; null texts have no words.

Words are told apart by 64-bit hashes of their bytes.  Two given words collide
with a chance of about 2^-60, so a collision is not expected below about a
billion distinct words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from orchard.session import run_folder

SLICE_BYTES = 2 << 20
_POSITIONS = 1 << 16

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Separators when words are runs of ASCII letters, digits and anything beyond ASCII.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_PLACE_VALUE = mix(np.arange(1001, 1001 + _POSITIONS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


@dataclass
class Words:
    """All words of a slice: document ``d`` has words ``first[d]`` to
    ``first[d + 1]``; word ``w`` is ``data[start[w]:end[w]]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The document (row of the slice) of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def text(self, w: int) -> str:
        return self.data[self.start[w] : self.end[w]].tobytes().decode()


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``SLICE_BYTES`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, begin = np.cumsum(sizes), 0
        while begin < len(sizes):
            before = ends[begin - 1] if begin else 0
            stop = max(begin + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(begin, stop - begin)
            begin = stop


def split_bytes(texts: pa.Array, fold: np.ndarray = AS_IS) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each text starts, with the end last."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = fold[np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, fold: np.ndarray = AS_IS, separators: np.ndarray = SPACE) -> Words:
    """The words of a text column; ``fold`` maps bytes first (``LOWER``: A-Z to a-z)."""
    data, offsets = split_bytes(texts, fold)
    space, edge = separators[data], np.zeros(len(data) + 1, bool)
    edge[offsets] = edge[0] = edge[-1] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    start, end = np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), _hash_spans(data, space, start))


def _hash_spans(data: np.ndarray, space: np.ndarray, start: np.ndarray) -> np.ndarray:
    if not len(start):
        return np.zeros(0, np.uint64)
    opens = np.zeros(len(data), np.int64)
    opens[start] = np.diff(start, prepend=0)
    place = np.arange(len(data)) - np.cumsum(opens)
    value = _BYTE_VALUE[data] * _PLACE_VALUE[place & (_POSITIONS - 1)]
    far = place >= _POSITIONS
    if far.any():
        value[far] *= (place[far] // _POSITIONS * 2 + 1).astype(np.uint64)
    value[space] = 0
    return mix(np.add.reduceat(value, start))


def openings(words: Words, size: int) -> np.ndarray:
    """Hash of the first ``size`` bytes of each word (of all, if it has fewer)."""
    out = np.full(len(words.start), size, np.uint64)
    for k in range(size):
        at = words.start + k
        out += np.where(at < words.end, _BYTE_VALUE[words.data[np.minimum(at, len(words.data) - 1)]], np.uint64(0)) * _PLACE_VALUE[k]
    return mix(out)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they lie in one document."""
    n = len(words.hash)
    out, inside = np.zeros(n, np.uint64), np.zeros(n, bool)
    if n >= size:
        for k in range(size):
            out[: n - size + 1] = out[: n - size + 1] * np.uint64(0xD6E8FEB86659FD93) + words.hash[k : n - size + 1 + k]
        inside = np.arange(n) + size <= np.repeat(words.first[1:], words.counts)
    return mix(out), inside


def signed(hashes: np.ndarray) -> np.ndarray:
    """Unsigned hashes as Spark's signed longs."""
    return hashes.view(np.int64)


def lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """A list column: row ``d`` holds ``values[first[d]:first[d + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it back: this cuts the
    lineage, and a lost executor costs no recomputing."""
    spark: SparkSession = df.sparkSession
    path = os.path.join(run_folder(spark, job), "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a shared folder and the path in it, for use in tasks.
    Spark's name for S3 folders, ``s3a``, is ``s3`` here."""
    if folder.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    scheme, colon, rest = folder.partition(":")
    return pafs.FileSystem.from_uri("s3:" + rest if colon and scheme == "s3a" else folder)


def id_bucket(column: str, buckets: int) -> str:
    """SQL for crc32 of an id as text, modulo ``buckets``: a fixed fold (null ids: fold 0)."""
    return f"coalesce(crc32(cast(cast(`{column}` AS string) AS binary)) % {buckets}, 0)"
