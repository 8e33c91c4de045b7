"""Removing passages that an earlier document already has.

A window of words can only be repeated if its parts are, so lengths double:
half windows come first, and only where one is repeated is it extended to the
whole window.  Half windows are sampled by content.  Each window is stood for by
the smallest hash among its half windows, which equal windows share, so no
repeated window is missed and about a quarter of all places are compared.

Texts are never shuffled.  They are written once, in parts.  Each level sends
hashes, one per distinct window and part; what is found to be repeated is written
to one folder per part, which the next level reads along with the part's texts.
A passage that a third of all documents have costs one row per part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.llm.partwise import HELD_FIELDS, Held, by_part, member, numbered, own_part, write_parts
from orchard.llm.text import shingles, signed, split_words, text_slices

LAST = (1 << 63) - 1


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove from each row of ``docs`` (doc_id, text) every word inside a run of
    ``window`` words that also starts in a document with a smaller id.

    Windows are judged on the input.  Returns doc_id, n_words, n_removed and
    ``kept``, the words left, joined by one space.  Null texts have no words; a
    null id counts as the last; rows that share an id don't affect each other."""
    half = -(-window // 2)
    rows = numbered(docs.select(F.col("doc_id").cast("long"), "text")).select("doc_id", "text", "part")

    def windows(part: pa.RecordBatch):
        words = split_words(part.column("text"))
        hashes, inside = shingles(words, window)
        ids = part.column("doc_id").fill_null(LAST).to_numpy()[words.owner]
        return words, signed(hashes), np.flatnonzero(inside), ids

    def seeds(words) -> np.ndarray:
        """The smallest hash among the half windows of the window at each word."""
        hashes = signed(shingles(words, half)[0])
        lowest = hashes.copy()
        for k in range(1, window - half + 1):
            np.minimum(lowest[:-k], hashes[k:], out=lowest[:-k])
        return lowest

    def half_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, texts in by_part(batches):
            held = Held(number)
            for part in text_slices(texts):
                words, _, at, ids = windows(part)
                # Once per document: neighbours share a seed, the rest is sorted out.
                pairs = np.unique(np.rec.fromarrays([words.owner[at], seeds(words)[at], ids[at]], names="row,hash,id"))
                yield from held.add(pairs["hash"], pairs["id"])
            yield from held.flush()

    def whole_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, texts in by_part(batches):
            held, found = Held(number), own_part(repeated_halves, number)
            found = np.sort(found.column("hash").to_numpy()) if found else np.zeros(0, np.int64)
            for part in text_slices(texts):
                words, hashes, at, ids = windows(part)
                at = at[member(seeds(words)[at], found)[0]]
                yield from held.add(hashes[at], ids[at])
            yield from held.flush()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, texts in by_part(batches):
            table = own_part(repeated, number)
            found = table.sort_by("hash") if table else pa.table({"hash": np.zeros(0, np.int64), "first": np.zeros(0, np.int64)})
            known, first = found.column("hash").to_numpy(), found.column("first").to_numpy()
            for part in text_slices(texts):
                words, hashes, at, ids = windows(part)
                hit, where = member(hashes[at], known)
                at = at[hit][first[where[hit]] < ids[at[hit]]]
                edges = np.zeros(len(ids) + 1, np.int64)
                edges[at] += 1
                edges[at + window] -= 1
                removed = np.cumsum(edges)[:-1] > 0
                kept, gone = _joined(words, ~removed), np.bincount(words.owner[removed], minlength=part.num_rows)
                columns = [part.column("doc_id"), pa.array(words.counts), pa.array(gone), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    each = Window.partitionBy("hash")  # few rows per part
    halves = rows.mapInArrow(half_windows, HELD_FIELDS).select("hash", "part", "n").withColumn("n", F.sum("n").over(each))
    repeated_halves = write_parts(halves.where("n > 1").select("hash", "part").distinct(), "half-windows")
    whole = rows.mapInArrow(whole_windows, HELD_FIELDS).select("hash", "part", "low", "high")
    whole = whole.withColumn("first", F.min("low").over(each)).where("first < high")
    repeated = write_parts(whole.select("hash", "first", "part").distinct(), "windows")
    return rows.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def _joined(words, keep: np.ndarray) -> list[str]:
    """The kept words of each document, joined by one space."""
    start, size = words.start[keep], (words.end - words.start)[keep] + 1
    ends = np.cumsum(size)
    data = np.append(words.data, np.uint8(0x20))[np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
    data[ends - 1] = 0x20
    data, ends = data.tobytes(), np.append(0, ends)
    edges = ends[np.append(0, np.cumsum(keep))[words.first]]
    return [data[a : max(a, b - 1)].decode() for a, b in zip(edges[:-1], edges[1:])]
