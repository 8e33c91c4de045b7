"""Packing tokenized documents into training sequences of equal length and cost.

Attention within a document costs in proportion to the square of its length, so
sequences of equal length can differ in cost.  Documents are taken in descending
length, and each goes to the cheapest sequence that still has room for it.  When no
sequence has, the document is cut and fills the cheapest one up.

Every task packs its own documents, in groups of about ``GROUP`` sequences, and
nothing is shuffled.  A group is laid out in full sequences; what is left over fills
shorter ones whose lengths are powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.text import text_slices
from orchard.llm.token_files import word_tokenizer

GROUP = 512
#: Cost of a token, and of a pair of tokens that attend to each other.
LINEAR, QUADRATIC = 1.0, 1 / 1024
FIELDS = "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, tokens binary"


def rooms(total: int, size: int) -> list[int]:
    """Sequence lengths for ``total`` tokens: full ones, then falling powers of two."""
    left = total % size
    return [size] * (total // size) + [1 << k for k in reversed(range(left.bit_length())) if left >> k & 1]


def cost(length: int) -> float:
    return LINEAR * length + QUADRATIC * length * length


def pack(lengths: list[int], size: int) -> list[list[tuple[int, int, int]]]:
    """Lay out documents of these ``lengths`` in sequences of at most ``size`` tokens.
    Each sequence is a list of pieces (document, start in it, length) that fills it."""
    room = np.array(rooms(sum(lengths), size), np.int64)
    costs, sequences = np.zeros(len(room)), [[] for _ in room]
    # Longest first; what is left of a cut document queues again by its length.
    waiting = [(-n, d, 0) for d, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    while waiting:
        left, d, start = heapq.heappop(waiting)
        fits = room >= min(-left, size)
        at = int(np.where(fits if fits.any() else room > 0, costs, np.inf).argmin())
        length = min(-left, int(room[at]))
        sequences[at].append((d, start, length))
        room[at] -= length
        costs[at] += cost(length)
        if length < -left:
            heapq.heappush(waiting, (left + length, d, start + length))
    return sequences


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Encode ``docs`` (doc_id, text), each followed by ``end_id``, and pack the ids
    into sequences of at most ``size`` tokens, a power of two.

    Returns one row per piece of a document: sequence_id, ``offset`` (its place in the
    sequence), doc_id, ``start`` (its place in the document), length, doc_tokens (the
    document's length) and ``tokens`` (its ids, little-endian, 4 bytes each).  A
    sequence's rows stay together, in order.

    A null text is an empty one: its end id alone.  Ids may be null or repeat; each row
    is a document of its own.  Very long texts span as many sequences as they need.
    Other columns are ignored, and no rows give no sequences."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, tokenizer = np.array([end_id], "<u4").tobytes(), word_tokenizer(tokenizer_file)
        sequence, ids, tokens, held = TaskContext.get().partitionId() << 33, [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows, held = [], 0
            for pieces in pack([len(t) // 4 for t in tokens], size):
                offset = 0
                for d, start, length in pieces:
                    part = tokens[d][4 * start : 4 * (start + length)]
                    rows.append((sequence, offset, ids[d], start, length, len(tokens[d]) // 4, part))
                    offset += length
                sequence, held = sequence + 1, held + offset
                if held >= 1 << 18:
                    yield batch(rows)
                    rows, held = [], 0
            if rows:
                yield batch(rows)

        for part in text_slices(batches):
            texts = [t or "" for t in part.column("text").to_pylist()]
            for doc_id, encoded in zip(part.column("doc_id").to_pylist(), tokenizer.encode(texts)):
                ids.append(doc_id)
                tokens.append(encoded + end)
                held += len(encoded) // 4 + 1
                if held >= GROUP * size:
                    yield from packed()
                    ids, tokens, held = [], [], 0
        yield from packed()

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 6 + [pa.binary()]
        names = [f.split()[0] for f in FIELDS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(write, FIELDS)
