"""Fill-in-the-middle training texts: cut a text in three and put the middle last.

A unit is a word with the white space before it; white space at the end of a text
is a unit of its own.  A Fenwick tree over blocks of ``BLOCK`` bytes holds how many
units end in each block and how many code points begin there.  Each cut descends
the tree by halving steps to the block where its unit ends, and only that block
is searched for the exact place.  All cuts of a slice of texts descend together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.text import SPACE, split_bytes, text_slices

BLOCK = 256
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FIELDS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class BlockTree:
    """Running counts over blocks of bytes: ``ends`` marks the last byte of each
    unit, ``points`` the first byte of each code point."""

    def __init__(self, ends: np.ndarray, points: np.ndarray) -> None:
        blocks = max(1, -(-len(ends) // BLOCK))
        self.marks = np.zeros((2, blocks * BLOCK), bool)
        self.marks[:, : len(ends)] = ends, points
        self.marks = self.marks.reshape(2, blocks, BLOCK)
        # Node k holds the sum of the blocks k - (k & -k) to k - 1.
        total = np.concatenate([np.zeros((2, 1), np.int64), self.marks.sum(2).cumsum(1)], 1)
        node = np.arange(blocks + 1)
        self.nodes = total - total[:, node - (node & -node)]

    def after(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes and code points up to the end of each ``units``-th unit (0: none)."""
        block, left, points = np.zeros(len(units), np.int64), units.astype(np.int64), np.zeros(len(units), np.int64)
        last = self.nodes.shape[1] - 1
        for step in (1 << k for k in reversed(range(last.bit_length()))):
            node = np.minimum(block + step, last)
            go = (block + step <= last) & (self.nodes[0, node] < left)
            left -= np.where(go, self.nodes[0, node], 0)
            points += np.where(go, self.nodes[1, node], 0)
            block += np.where(go, step, 0)
        ends, begins = self.marks[:, np.minimum(block, last - 1)]
        size = np.where(left > 0, (ends.cumsum(1, dtype=np.int32) >= left[:, None]).argmax(1) + 1, 0)
        return block * BLOCK + size, points + (begins & (np.arange(BLOCK) < size[:, None])).sum(1)


def unit_ends(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which bytes end a unit: the last of each word and the last of each text."""
    space, ends = SPACE[data], np.zeros(len(data), bool)
    ends[:-1] = ~space[:-1] & space[1:]
    ends[first[1:][np.diff(first) > 0] - 1] = True
    return ends


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Rearrange ``percent`` of the texts of ``docs`` (doc_id, text).

    Returns doc_id, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` (code
    points) and ``output``.  Forms are ``plain`` (the text as it is; no sizes), ``psm``
    (prefix, suffix, middle) and, for ``suffix_first_percent`` of the others, ``spm``.
    Form and cuts follow from ``seed`` and doc_id alone, so a run can be repeated.

    A null text is an empty one.  Empty texts and those that contain a marker stay
    plain.  A null id counts as an id without digits; rows that share an id share
    its random numbers; other columns are ignored.  A very long text is cut whole."""

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids = part.column("doc_id").to_pylist()
            seeds = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
            drawn = np.frombuffer(seeds, ">u4").reshape(-1, 4).astype(np.int64)
            data, first = split_bytes(part.column("text"))
            ends = unit_ends(data, first)
            before = np.append(0, np.cumsum(ends))[first]
            n = np.diff(before)
            cuts = np.sort(drawn[:, :2] % (n + 1)[:, None], 1)
            wanted = before[:-1, None] + np.concatenate([np.zeros((len(n), 1), np.int64), cuts], 1)
            at, points = (x.reshape(-1, 3) for x in BlockTree(ends, data & 0xC0 != 0x80).after(wanted.ravel()))
            chars, whole = np.diff(points, axis=1), data.tobytes()
            forms, outputs = [], []
            for (a, b), begin, end, (_, _, rearranged, order) in zip(at[:, 1:].tolist(), first[:-1].tolist(), first[1:].tolist(), drawn.tolist()):
                text = whole[begin:end]
                if not text or rearranged % 100 >= percent or PREFIX in text or SUFFIX in text or MIDDLE in text:
                    forms.append("plain")
                    outputs.append(text)
                    continue
                prefix, middle, suffix = PREFIX + whole[begin:a], MIDDLE + whole[a:b], SUFFIX + whole[b:end]
                forms.append("spm" if order % 100 < suffix_first_percent else "psm")
                outputs.append((suffix + prefix if forms[-1] == "spm" else prefix + suffix) + middle)
            plain = np.array([f == "plain" for f in forms], bool)
            sizes = [pa.array(chars[:, k], mask=plain) for k in (0, 1)]
            columns = [part.column("doc_id"), pa.array(n), pa.array(forms), *sizes, pa.array(outputs, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rearrange, FIELDS)


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that ``output`` was made from.  No text holds a marker unless it is plain."""
    return F.expr(f"""
        CASE {form}
        WHEN 'plain' THEN {output}
        WHEN 'psm' THEN transform(array(split({output}, '<[PSM]>')), p -> concat(p[1], p[3], p[2]))[0]
        WHEN 'spm' THEN transform(array(split({output}, '<[PSM]>')), p -> concat(p[2], p[3], p[1]))[0]
        END""")
