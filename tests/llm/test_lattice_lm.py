"""Lattice probabilities against listing every segmentation."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest

from orchard.llm import lattice_lm


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def lattice(model_file):
    return lattice_lm.PieceLattice(model_file)


def every_way(shares, text):
    """Each segmentation of a text with its probability."""
    if not text:
        return [(1.0, [])]
    return [
        (shares[text[:k]] * share, [text[:k], *rest])
        for k in range(1, len(text) + 1)
        if text[:k] in shares
        for share, rest in every_way(shares, text[k:])
    ]


def fitted(lattice, words, ends, rounds=lattice_lm.FITTING_ROUNDS):
    """Shares of pieces and of an end after fitting them to ``words``, by listing every way."""
    own = dict(zip(lattice.pieces, lattice.shares))
    shares = own
    for _ in range(rounds):
        counts = Counter()
        for word, n in words.items():
            ways = every_way(shares, ("▁" + word).encode())
            total = sum(share for share, _ in ways)
            for share, way in ways:
                for piece in way:
                    counts[piece] += n * share / total
        prior, all_pieces = lattice_lm.PRIOR_PIECES, sum(counts.values())
        shares = {p: (counts[p] + prior * own[p]) / (all_pieces + prior) for p in own}
    end = (ends + 0.5) / (all_pieces + ends + 1)
    return {p: share * (1 - end) for p, share in shares.items()}, end


def test_sum_over_all_segmentations(lattice):
    assert lattice.shares.sum() == pytest.approx(1)
    words, shares = ["the", "a", "éa", "thereon", "zq", "日x"], dict(zip(lattice.pieces, lattice.shares))
    want = [math.log10(sum(share for share, _ in every_way(shares, ("▁" + w).encode()))) for w in words]
    assert lattice.log10([w.encode() for w in words], lattice.shares) == pytest.approx(want)


def test_long_words_agree_with_short_ones(lattice, monkeypatch):
    words, times = [b"unthinkable" * k for k in (1, 4, 5)], np.array([3, 1, 2])
    want = lattice.log10(words, lattice.shares), lattice.expected(words, times, lattice.shares)
    monkeypatch.setattr(lattice_lm, "LONG_WORD", 2)
    assert lattice.log10(words, lattice.shares) == pytest.approx(want[0])
    assert lattice.expected(words, times, lattice.shares) == pytest.approx(want[1])
    assert math.isfinite(lattice.log10([b"q" * 20_000], lattice.shares)[0])


@pytest.mark.parametrize("frequent", [0, 2, 1000])
def test_scores(spark, lattice, model_file, frequent):
    rows = [(1, "The cat the\ndog"), (2, "the  CAT sat"), (3, "a bird sat"), (4, None), (4, ""), (5, "the " * 400), (None, "dog bird new"), (3, "a bird sat")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, hash string").repartition(3)
    got = lattice_lm.score_texts(docs, "doc_id != 3", model_file, frequent).collect()
    learnt = [(t or "").lower().split() for k, t in rows if k not in (3, None)]
    c = Counter(w for t in learnt for w in t)
    n = sum(c.values()) + len(learnt)
    smoothed = n + 0.5 * (len(c) + 2)
    shares, end = fitted(lattice, c, len(learnt))
    want = []
    for k, t in rows:
        words = (t or "").lower().split()
        base = sum(math.log10((c[w] + 0.5) / smoothed) for w in words) + math.log10((len(learnt) + 0.5) / smoothed)
        lattices = {w: sum(share for share, _ in every_way(shares, ("▁" + w).encode())) for w in set(words)}
        score = sum(math.log10(lattices[w]) for w in words) + math.log10(end)
        want.append((str(k), len(words) + 1, sum(w in c for w in words) + 1, n, base, score))
    key = lambda r: (r[0], round(r[4], 3))
    got = sorted(((str(r.doc_id), *r[1:]) for r in got), key=key)
    for a, b in zip(got, sorted(want, key=key), strict=True):
        assert a == pytest.approx(b)


def test_fitting_helps_on_texts_held_out(spark, lattice, model_file, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").selectExpr("doc_id % 5 = 1 AS held_out", "explode(split(lower(text), '\\\\s+')) AS word")
    counts = docs.where("word != ''").groupBy("held_out", "word").count()
    learnt = counts.where("NOT held_out").selectExpr("cast(word AS binary) AS word", "count AS n")
    held_out = counts.where("held_out").collect()
    words, n = [r.word.encode() for r in held_out], np.array([r["count"] for r in held_out])
    scores = [n @ lattice.log10(words, lattice.shares)]
    for rounds in (1, 2):
        shares, end = lattice_lm.fit_pieces(learnt, 0, model_file, rounds)
        scores.append(n @ lattice.log10(words, shares / (1 - end)))
    assert scores[0] < scores[1] < scores[2]


def test_nothing_to_learn_from(spark, model_file):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    got = lattice_lm.score_texts(docs, "false", model_file).collect()
    assert all(math.isfinite(r.score) and r.train_tokens == 0 and r.n_known == 0 for r in got) and len(got) == 2
    assert lattice_lm.score_texts(docs.where("false"), "true", model_file).collect() == []
