"""Text quality by a vote of the most similar labelled documents.

Documents become latent-semantic vectors: weighted counts of terms, projected
onto the main directions of the labelled sample.  Terms are byte triples, hashed,
so that markup and odd symbols count like letters, and a few more for words that
repeat the word before them.  The vectors of that sample are broadcast; each
document's cosine with all of them is computed in blocks, and its nearest
neighbours vote with weights by similarity.  Where several are equally near at the
edge, all of them vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from orchard.llm.labelled import labelled_sample
from orchard.llm.text import split_bytes, split_words, text_slices

LABELLED = 6_000
TRIPLES = 4096
REPEATS = 8  # terms for repeated words, all with the same count
TERMS = TRIPLES + REPEATS
CLOSE = 1 << 18  # cosines are told apart in steps of 1 / CLOSE
DIRECTIONS = 64
NEIGHBOURS = 25
BLOCK = 512


@dataclass
class QualityModel:
    """``weights`` of the terms, their ``directions``, and the labelled vectors."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Similarity-weighted share of good neighbours of every whole text."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        out, most = [], min(NEIGHBOURS, len(self.labels))
        good = min(max(self.labels.mean(), 0.01), 0.99)
        weight = np.where(self.labels == 1, 1 - good, good) ** 0.5  # the rarer label counts for more
        for counts in _counts(texts):
            near = _unit(weighted(counts, self.weights) @ self.directions) @ self.vectors.T
            near = np.round(near * CLOSE) / CLOSE
            edge = -np.partition(-near, most - 1, axis=1)[:, most - 1 : most]
            row, voter = np.nonzero(near >= edge)
            vote = np.clip(near[row, voter], 1e-3, 1) ** 4 * weight[voter]
            out.append(np.bincount(row, vote * self.labels[voter], len(near)) / np.bincount(row, vote, len(near)))
        return np.clip(np.concatenate(out), 0, 1).astype(float) if out else np.zeros(0)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Term counts, ``BLOCK`` texts at a time."""
    for begin in range(0, len(texts), BLOCK):
        part = texts.slice(begin, BLOCK)
        data, first = split_bytes(part)
        rows, data = len(first) - 1, data.astype(np.uint32)
        flat = np.zeros(0, np.int64)
        if len(data) > 2:
            triples = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
            terms = (triples * np.uint32(0x9E3779B1)) >> np.uint32(32 - TRIPLES.bit_length() + 1)
            owner = np.repeat(np.arange(rows), np.diff(first))
            flat = (owner[:-2] * TRIPLES + terms)[owner[:-2] == owner[2:]]
        counts = np.bincount(flat, minlength=rows * TRIPLES).reshape(rows, TRIPLES)
        words = split_words(part)
        again = words.owner[1:][(words.hash[1:] == words.hash[:-1]) & (words.owner[1:] == words.owner[:-1])]
        repeats = np.repeat(np.bincount(again, minlength=rows)[:, None], REPEATS, 1)
        yield np.concatenate([counts, repeats], 1)


def weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts.astype(np.float32)) * weights)


def _term_weights(docs: DataFrame) -> np.ndarray:
    """Rarity of each term over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(TERMS, np.int64), 0
        for part in text_slices(batches):
            rows += part.num_rows
            for counts in _counts(part.column("text")):
                total += (counts > 0).sum(0)
        yield pa.RecordBatch.from_pydict({"term": np.arange(-1, TERMS), "n": np.append(rows, total)})

    counts = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n"))
    found = dict(map(tuple, counts.collect()))
    n = np.array([found.get(k, 0) for k in range(-1, TERMS)], float)
    return np.log((n[0] + 1) / (n[1:] + 1)).astype(np.float32) + 0.05


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on at most ``LABELLED`` documents of ``labels`` (doc_id, quality 0 or 1);
    term weights cover all of ``docs``.  A repeated id counts once, with its highest
    label.  Without labels every text scores 0.5."""
    weights = _term_weights(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = [np.minimum(r, 65535).astype(np.uint16).tobytes() for c in _counts(part.column("text")) for r in c]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.binary()), part.column("label")], ["doc_id", "counts", "label"])

    sample = labelled_sample(docs, labels, "quality", LABELLED).selectExpr("cast(doc_id AS long) AS doc_id", "text", "label")
    rows = sample.mapInArrow(run, "doc_id long, counts binary, label int").toArrow().sort_by("doc_id")
    if not rows.num_rows:
        return QualityModel(weights, np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.uint16).reshape(-1, TERMS)
    terms = weighted(counts, weights)
    # Main directions by subspace iteration from a fixed start.
    basis = np.random.default_rng(7).standard_normal((TERMS, DIRECTIONS)).astype(np.float32)
    for _ in range(6):
        basis = np.linalg.qr(terms.T @ (terms @ basis))[0]
    return QualityModel(weights, basis, _unit(terms @ basis), rows.column("label").to_numpy().astype(np.float32))


def score(docs: DataFrame, model: QualityModel, column: str = "quality") -> DataFrame:
    """``docs`` with the quality of each whole text in ``column``; null texts count
    as empty, very long texts as a whole, and repeated rows are scored each.  An
    existing column of that name is replaced."""
    rest, shared = docs.drop(column), docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield part.append_column(column, pa.array(shared.value.scores(part.column("text"))))

    return rest.mapInArrow(run, StructType([*rest.schema.fields, StructField(column, DoubleType())]))
