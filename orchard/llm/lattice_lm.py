"""Log-probability of texts under a subword lattice.

The pieces of an existing subword vocabulary form a lattice over each word: every
way to cut the word into pieces is a path, and the probability of the word is the sum
over all paths, found by forward recursion in log space.  No word has an entry of its
own, so words the corpus has and words it lacks are scored alike.

Pieces start with the vocabulary's own weights.  These are fitted to the corpus by
expectation-maximisation: forward and backward sums tell how often each piece is
expected in the training words, and the expected counts, added to a small share of the
vocabulary's own, are the next weights.

Spaces start a new piece, so a text's probability is the product over its words
and one end.  Word counts cover every training text.  Each distinct word is
scored once.  The most frequent words, a bounded table, are looked up in the
tasks that read the texts; the rest, of which a text has few, are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.text import LOWER, Words, signed, split_words, text_slices, written

MARK = "▁".encode()
FREQUENT_WORDS = 200_000
BYTE_SHARE = 0.001
LONG_WORD = 64
FITTING_ROUNDS = 2
#: Pieces' worth of the vocabulary's own weights among the expected counts.
PRIOR_PIECES = 10_000


class PieceLattice:
    """Pieces of a SentencePiece model with shares that sum to one.

    Scores of a unigram model are log-probabilities.  Where they are ranks
    (0, -1, -2, ...), Zipf's law turns them into frequencies.  Single bytes
    share ``BYTE_SHARE``, so every word has a path.

    The pieces form a trie: ``step[node, byte]`` is the next node or -1, ``piece[node]``
    the piece that ends there or -1.  Nodes from ``len(step)`` on have no next ones."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_file=model_file)
        plain = [i for i in range(len(sp)) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i))]
        scores = np.array([sp.get_score(i) for i in plain])
        shares = 1 / (3 - scores) if (scores == np.round(scores)).all() else np.exp(scores)
        own = dict.fromkeys((bytes([b]) for b in range(256)), BYTE_SHARE / 256)
        for i, share in zip(plain, (shares / shares.sum() * (1 - BYTE_SHARE)).tolist()):
            text = sp.id_to_piece(i).encode()
            own[text] = own.get(text, 0.0) + share
        self.pieces, self.shares = list(own), np.array(list(own.values()))
        starts = {text[:k] for text in own for k in range(len(text))}
        nodes = sorted(starts) + sorted(set(own) - starts)  # the empty start comes first
        number = {text: k for k, text in enumerate(nodes)}
        self.step = np.full((len(starts), 256), -1, np.int32)
        for text, k in number.items():
            if text:
                self.step[number[text[:-1]], text[-1]] = k
        self.piece = np.full(len(nodes), -1, np.int32)
        self.piece[[number[text] for text in own]] = np.arange(len(own))

    def log10(self, words: list[bytes], shares: np.ndarray) -> np.ndarray:
        """Sum over all segmentations of each word with its space mark, as log10."""
        return self._each(words, np.log(shares), None, None) / math.log(10)

    def expected(self, words: list[bytes], times: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur ``times`` times."""
        counts = np.zeros(len(self.pieces))
        self._each(words, np.log(shares), times, counts)
        return counts

    def _each(self, words: list[bytes], weights: np.ndarray, times: np.ndarray | None, counts: np.ndarray | None) -> np.ndarray:
        out, sizes = np.zeros(len(words)), np.array([len(w) for w in words])
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            if size > LONG_WORD:
                for r in rows:
                    out[r] = self._long(MARK + words[r], weights, 0 if counts is None else times[r], counts)
                continue
            texts = np.frombuffer(b"".join(MARK + words[r] for r in rows), np.uint8).reshape(len(rows), -1)
            total, arcs = self._forward(texts, weights)
            out[rows] = total[-1]
            if counts is not None:
                self._backward(total, arcs, weights, times[rows], counts)
        return out

    def _forward(self, texts: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
        """Log sums over all ways to each place of texts of one length, and the arcs used."""
        texts, arcs = np.ascontiguousarray(texts.T), []
        size, n = texts.shape
        total = np.full((size + 1, n), -np.inf)
        total[0] = 0
        for start in range(size):
            rows, node = np.arange(n), np.zeros(n, np.int32)
            for end in range(start + 1, size + 1):
                node = self.step[node, texts[end - 1, rows]]
                piece = np.where(node >= 0, self.piece[node], -1)
                hit = piece >= 0
                if hit.any():
                    at, piece = rows[hit], piece[hit]
                    total[end, at] = np.logaddexp(total[end, at], total[start, at] + weights[piece])
                    arcs.append((start, end, at, piece))
                on = (node >= 0) & (node < len(self.step))
                rows, node = rows[on], node[on]
                if not len(rows):
                    break
        return total, arcs

    def _backward(self, total: np.ndarray, arcs: list, weights: np.ndarray, times: np.ndarray, counts: np.ndarray) -> None:
        after = np.full(total.shape, -np.inf)
        after[-1] = 0
        pieces, expected = [], []
        for start, end, at, piece in reversed(arcs):
            rest = weights[piece] + after[end, at]
            after[start, at] = np.logaddexp(after[start, at], rest)
            pieces.append(piece)
            expected.append(np.exp(total[start, at] + rest - total[-1, at]) * times[at])
        counts += np.bincount(np.concatenate(pieces), np.concatenate(expected), len(counts))

    def _long(self, text: bytes, weights: np.ndarray, times: int, counts: np.ndarray | None) -> float:
        """The same for one long word, in memory that follows its length alone."""

        def arcs(start: int) -> Iterator[tuple[int, int]]:
            node = 0
            for end in range(start + 1, len(text) + 1):
                node = self.step[node, text[end - 1]]
                if node >= 0 and self.piece[node] >= 0:
                    yield end, self.piece[node]
                if not 0 <= node < len(self.step):
                    return

        def add(a: float, b: float) -> float:
            return max(a, b) + math.log1p(math.exp(-abs(a - b))) if a > -math.inf else b

        total = [0.0] + [-math.inf] * len(text)
        for start in range(len(text)):
            for end, piece in arcs(start):
                total[end] = add(total[end], total[start] + weights[piece])
        if counts is not None:
            after = [-math.inf] * len(text) + [0.0]
            for start in range(len(text) - 1, -1, -1):
                for end, piece in arcs(start):
                    rest = weights[piece] + after[end]
                    after[start] = add(after[start], rest)
                    counts[piece] += math.exp(total[start] + rest - total[-1]) * times
        return total[-1]


@lru_cache(maxsize=1)
def piece_lattice(model_file: str) -> PieceLattice:
    """The lattice of a model file, built once in each worker process."""
    return PieceLattice(model_file)


def fit_pieces(words: DataFrame, ends: int, model_file: str, rounds: int = FITTING_ROUNDS) -> tuple[np.ndarray, float]:
    """Shares of the pieces fitted to ``words`` (word, n) and ``ends`` ends of texts in one
    round or more, and the share of an end.  Only one number for each piece comes to the driver."""
    lattice = piece_lattice(model_file)
    own = shares = lattice.shares
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], shares: np.ndarray = shares) -> Iterator[pa.RecordBatch]:
            lattice = piece_lattice(model_file)
            counts = np.zeros(len(lattice.pieces))
            for batch in batches:
                counts += lattice.expected(batch.column("word").to_pylist(), batch.column("n").to_numpy(), shares)
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"piece": some, "n": counts[some]})

        found = words.where("n > 0").select("word", "n").mapInArrow(expect, "piece long, n double")
        found = found.groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(len(own))
        counts[found.column("piece").to_numpy()] = found.column("n").to_numpy()
        shares = (counts + PRIOR_PIECES * own) / (counts.sum() + PRIOR_PIECES)
    end = (ends + 0.5) / (counts.sum() + ends + 1)
    return shares * (1 - end), end


def _distinct_words(words: Words, at: np.ndarray) -> pa.Array:
    """The words at positions ``at`` as a binary column."""
    sizes = words.end[at] - words.start[at]
    ends = np.cumsum(sizes)
    data = words.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.start[at] - ends + sizes, sizes)]
    offsets = np.append(0, ends).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def score_texts(docs: DataFrame, learn: str, model_file: str, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text); rows for which the SQL condition
    ``learn`` holds supply the word counts.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that training
    texts have), train_tokens, ``base_score`` (log10 under add-a-half smoothed
    word counts) and ``score`` (log10 under the lattice model).  Case of A-Z
    doesn't matter.  Null texts are empty, repeated rows are scored each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = split_words(part.column("text"), LOWER)
            hashes, at, back = np.unique(words.hash, return_index=True, return_inverse=True)
            learnt = part.column("learn").to_numpy(zero_copy_only=False).astype(bool)
            n = np.bincount(back, learnt[words.owner], len(hashes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(signed(hashes)), _distinct_words(words, at), pa.array(n)], ["hash", "word", "n"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.expr(f"coalesce({learn}, false)").alias("learn"))
    words = rows.select("text", "learn").mapInArrow(count, "hash long, word binary, n long")
    words = words.groupBy("hash", "word").agg(F.sum("n").alias("n"))
    words = written(words, "words")

    ends = rows.where("learn").count()
    tokens, distinct = words.selectExpr("coalesce(sum(n), 0)", "count_if(n > 0)").first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    shares, end_share = fit_pieces(words, ends, model_file)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model_file)
        for batch in batches:
            columns = [batch.column("hash"), batch.column("n"), pa.array(lattice.log10(batch.column("word").to_pylist(), shares))]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "n", "score"])

    smoothed = tokens + 0.5 * (distinct + 1)
    weighed = written(words.mapInArrow(weigh, "hash long, n long, score double"), "word-scores")
    scored = weighed.selectExpr("hash", "cast(n > 0 AS long) AS known", f"log10((n + 0.5) / {smoothed!r}D) AS base", "score")
    end = {"known": int(ends > 0), "base": math.log10((ends + 0.5) / smoothed), "score": math.log10(end_share)}

    order = weighed.where("n > 0").orderBy(F.desc("n"), "hash").limit(frequent).select("hash")
    common = scored.join(F.broadcast(order), "hash").toArrow().sort_by("hash")
    common = {c: common.column(c).to_numpy() for c in common.column_names}
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row per text with the sums over frequent words, and one per other word.
        table = shared.value
        for part in text_slices(batches):
            words = split_words(part.column("text"), LOWER)
            hashes, owner, n = signed(words.hash), words.owner, part.num_rows
            at = np.minimum(np.searchsorted(table["hash"], hashes), max(len(table["hash"]) - 1, 0))
            hit = table["hash"][at] == hashes if len(table["hash"]) else np.zeros(len(hashes), bool)
            at, own = at[hit], owner[hit]
            sums = {c: np.bincount(own, table[c][at], n) + end[c] for c in ("known", "base", "score")}
            pairs, times = np.unique(np.rec.fromarrays([owner[~hit], hashes[~hit]], names="row,hash"), return_counts=True)
            ids, row = part.column("doc_id"), part.column("row")
            none = np.zeros(len(pairs))
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([x, x.take(pa.array(pairs["row"]))]) if k < 2 else pa.array(np.concatenate(x))
                for k, x in enumerate((
                    row, ids,
                    # The row of a text joins no word; its own number spreads it over the tasks.
                    (row.to_numpy(), pairs["hash"]), (np.zeros(n, np.int64), times), (words.counts + 1, none.astype(np.int64)),
                    (sums["known"].astype(np.int64), none.astype(np.int64)), (sums["base"], none), (sums["score"], none),
                ))
            ], ["row", "doc_id", "hash", "times", "n_tokens", "n_known", "base_score", "score"])

    fields = "row long, doc_id long, hash long, times long, n_tokens long, n_known long, base_score double, score double"
    parts = rows.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()).mapInArrow(add_up, fields)
    rare = scored.withColumnsRenamed({"base": "word_base", "score": "word_score"})
    total = parts.join(rare, "hash", "left").groupBy("row", "doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.expr("sum(n_known + if(times > 0, times * known, 0)) AS n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        F.expr("sum(base_score + if(times > 0, times * word_base, 0)) AS base_score"),
        F.expr("sum(score + if(times > 0, times * word_score, 0)) AS score"),
    )
    return total.drop("row")
