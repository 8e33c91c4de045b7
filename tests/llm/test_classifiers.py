"""Toxicity and quality models on texts built to be told apart."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from orchard.llm import quality, toxicity


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up documents; "grub" words are rude and "%%" marks junk in this test."""
    rng, rows, labels = random.Random(5), [], []
    for k in range(600):
        toxic, bad = k % 5 == 0, k % 7 == 0
        words = ["".join(rng.choices("abcdeionrst", k=rng.randint(2, 7))) for _ in range(rng.randint(5, 80))]
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["Grub!", "grubby,", "(GRUBS)"]))
        rows.append((k, " ".join(w + "%%" * bad for w in words), "x"))
        if k % 2 == 0:
            labels.append((k, int(not bad), int(toxic)))
    rows += [(None, "grub", "x"), (9001, None, "x"), (9002, "", "x"), (9003, "grub " * 50_000, "x"), (0, rows[0][1], "x")]
    labels += [(None, 1, 1), (9002, None, None), (0, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string").repartition(3)
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def check(scored, column, truth):
    rows = scored.collect()
    assert len(rows) == 605 and all(0 <= r[column] <= 1 for r in rows)
    held = [(r[column], truth(r.doc_id)) for r in rows if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 2]
    assert np.mean([(s >= 0.5) == t for s, t in held]) >= 0.97


def test_toxicity_of_unlabelled_documents(texts):
    docs, labels = texts
    model = toxicity.fit(docs, labels)
    check(toxicity.score(docs, model), "toxicity", lambda k: k % 5 == 0)
    assert toxicity.score(docs, model, "label").columns == ["doc_id", "text", "label"]


def test_quality_of_unlabelled_documents(texts):
    docs, labels = texts
    check(quality.score(docs, quality.fit(docs, labels)), "quality", lambda k: k % 7 != 0)


def test_without_labels_or_documents(texts):
    docs, labels = texts
    assert max(r.toxicity for r in toxicity.score(docs, toxicity.fit(docs, labels.where("false"))).collect()) < 1e-9
    assert {r.quality for r in quality.score(docs, quality.fit(docs, labels.where("false"))).collect()} == {0.5}
    none = docs.where("false")
    assert toxicity.score(none, toxicity.fit(none, labels)).collect() == quality.score(none, quality.fit(none, labels)).collect() == []


def test_risk_stays_non_negative():
    """With unlabelled rows that never look toxic, the corrected risk is held at zero."""
    toxic, unlabelled = np.eye(4, dtype=np.float32), np.zeros((50, 4), np.float32)
    weights = toxicity.train_weights(toxic, unlabelled, prior=0.3)
    assert np.isfinite(weights).all() and (weights[:4] > 0).all()


def test_votes_equal_a_plain_count_of_neighbours():
    """Scores against a loop over all labelled vectors, some of which are the same."""
    rng = np.random.default_rng(3)
    texts = pa.array([" ".join(rng.choice(["fine", "words", "here", "<br>", "buy", "buy", "now"], rng.integers(1, 30))) for _ in range(60)] + ["", None])
    counts = np.concatenate(list(quality._counts(texts)))
    weights, directions = rng.random(quality.TERMS, np.float32), rng.standard_normal((quality.TERMS, 8)).astype(np.float32)
    vectors = quality._unit(quality.weighted(counts, weights) @ directions)
    labelled = np.concatenate([vectors[:40]] + [vectors[:1]] * 30)  # many equally near copies of one
    labels = np.arange(len(labelled)) % 3 % 2.0
    model = quality.QualityModel(weights, directions, labelled, labels)
    good = labels.mean()
    for vector, got in zip(vectors, model.scores(texts)):
        near = sorted(((round(float(v @ vector) * quality.CLOSE) / quality.CLOSE, label) for v, label in zip(labelled, labels)), reverse=True)
        voters = [(max(c, 1e-3) ** 4 * (1 - good if label else good) ** 0.5, label) for c, label in near if c >= near[quality.NEIGHBOURS - 1][0]]
        assert got == pytest.approx(sum(w for w, label in voters if label) / sum(w for w, _ in voters), abs=1e-3)


def test_risk_falls_along_its_slope():
    """The trained weights have no higher non-negative risk than any small step from them."""
    rng = np.random.default_rng(5)
    toxic, others = (rng.random((n, 4)) < share for n, share in ((60, [0.9, 0.5, 0.2, 0.1]), (400, [0.1, 0.4, 0.2, 0.1])))
    toxic, others, prior, decay = toxic.astype(np.float32), others.astype(np.float32), 0.05, 5e-4

    def risk(w):
        loss = lambda x, sign: np.log1p(np.exp(-sign * (x @ w[:-1] + w[-1]))).mean()
        return prior * loss(toxic, 1) + max(0.0, loss(others, -1) - prior * loss(toxic, -1)) + decay / 2 * (w[:-1] ** 2).sum()

    weights = toxicity.train_weights(toxic, others, prior, steps=3000, decay=decay).astype(float)
    for step in np.concatenate([np.eye(5), -np.eye(5)]) * 0.2:
        assert risk(weights) <= risk(weights + step) + 1e-5
