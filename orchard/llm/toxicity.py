"""Toxicity from confirmed toxic examples and unlabelled text.

A linear classifier over the presence of words and word openings (so that it
knows other forms of a word, too) is trained by non-negative
positive-unlabelled learning.  Unlabelled text holds some toxic documents, so
calling all of it harmless would be wrong; with ``prior`` as the share of toxic
documents, the risk on harmless text is the risk on unlabelled text less what
its toxic share adds.  That estimate can't be negative for true data, so it is
held at zero, which keeps the model from fitting single examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from orchard.llm.labelled import labelled_sample, text_sample
from orchard.llm.text import LOWER, PUNCTUATION, lists, openings, signed, split_words, text_slices

POSITIVES = 8_000
UNLABELLED = 16_000
CANDIDATE_WORDS = 50_000
WORDS = 600
LEAST_EXCESS = 5.0  # standard deviations
OPENINGS = (5,)  # bytes


@dataclass
class ToxicityModel:
    """Sorted word hashes with their weights; ``bias`` is the score of no word."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of being toxic for every whole text."""
        present, owner = _present(texts, self.words)
        total = np.bincount(owner, self.weights[present], len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and their openings, each with its text's position."""
    found = split_words(texts, LOWER, PUNCTUATION)
    hashes = [found.hash, *(openings(found, size) for size in OPENINGS)]
    return np.tile(found.owner, len(hashes)), signed(np.concatenate(hashes))


def _present(texts: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``words`` (sorted) occur in each text: pairs of word and text position."""
    if not len(words):
        return np.zeros(0, int), np.zeros(0, int)
    owner, hashes = _terms(texts)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    pairs = np.unique((owner * len(words) + at)[words[at] == hashes])
    return pairs % len(words), pairs // len(words)


def _document_counts(docs: DataFrame, words: np.ndarray | None) -> DataFrame:
    """In how many documents each word occurs (only ``words``, if given)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            if words is None:
                each = np.unique(np.rec.fromarrays(_terms(part.column("text")), names="doc,word"))["word"]
            else:
                each = words[_present(part.column("text"), words)[0]]
            word, n = np.unique(each, return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": word, "n": n})

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _features(sample: DataFrame, words: np.ndarray) -> np.ndarray:
    """Word presence of a bounded sample as a matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            present, owner = _present(part.column("text"), words)
            first = np.searchsorted(owner, np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_arrays([lists(present.astype(np.int32), first)], ["present"])

    rows = sample.select("text").mapInArrow(run, "present array<int>").toArrow().column("present").combine_chunks()
    out = np.zeros((len(rows), len(words)), np.float32)
    out[np.repeat(np.arange(len(rows)), rows.value_lengths()), rows.flatten()] = 1
    return out


def train_weights(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, decay: float = 5e-4) -> np.ndarray:
    """Weights and, last, the bias that minimise the non-negative risk (logistic loss, Adam)."""
    weights = np.zeros(toxic.shape[1] + 1, np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1]))) for x in (toxic, unlabelled))
        negative = -np.log1p(-np.minimum(u, 1 - 1e-6)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-6)).mean()
        # Slopes of the loss in each score: p - 1 as toxic, p as harmless.
        on_toxic, on_unlabelled = prior * (p - 1) / len(p), np.zeros_like(u)
        if negative > 0:
            on_toxic, on_unlabelled = on_toxic - prior * p / len(p), u / len(u)
        slope = np.append(on_toxic @ toxic + on_unlabelled @ unlabelled, on_toxic.sum() + on_unlabelled.sum())
        slope[:-1] += decay * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights


def fit(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> ToxicityModel:
    """Fit on at most ``POSITIVES`` documents that ``labels`` (doc_id, toxic)
    confirms and about ``UNLABELLED`` others; word counts cover all of ``docs``.

    ``prior`` is the toxic share; left out, it is that of the labels.  Without a
    confirmed example every text scores 0."""
    share = labels.selectExpr("avg(toxic)").first()[0]
    confirmed = labelled_sample(docs, labels.where("toxic = 1"), "toxic", POSITIVES)
    toxic_words = _document_counts(confirmed, None).where("n >= 3").orderBy(F.desc("n"), "word").limit(CANDIDATE_WORDS)
    counts = dict(map(tuple, toxic_words.collect()))
    prior = min(max(prior if prior is not None else share or 0.0, 1e-4), 0.5)
    if not counts:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -500.0)
    candidates, n_docs, n_toxic = np.array(sorted(counts)), docs.count(), confirmed.count()
    overall = dict(map(tuple, _document_counts(docs, candidates).collect()))
    # Words that toxic documents have more often than chance explains.
    among = np.array([counts[w] for w in candidates.tolist()]) / n_toxic
    common = np.array([overall.get(w, 0) + 1 for w in candidates.tolist()]) / (n_docs + 2)
    excess = (among - common) / np.sqrt(common * (1 - common) / n_toxic + 1e-12)
    excess[excess < LEAST_EXCESS] = 0
    words = np.sort(candidates[np.argsort(-excess, kind="stable")[: min(WORDS, np.count_nonzero(excess))]])
    weights = train_weights(_features(confirmed, words), _features(text_sample(docs, UNLABELLED), words), prior)
    # Without any of the words a text is no likelier to be toxic than any other.
    bias = min(float(weights[-1]), float(np.log(prior / (1 - prior))))
    return ToxicityModel(words, weights[:-1].astype(float), bias)


def score(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity of each whole text in ``column``; null texts count
    as empty, and an existing column of that name is replaced."""
    rest = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield part.append_column(column, pa.array(model.scores(part.column("text"))))

    return rest.mapInArrow(run, StructType([*rest.schema.fields, StructField(column, DoubleType())]))
