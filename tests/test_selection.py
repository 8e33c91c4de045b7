"""Exact searches that start from sketches: leading words and quantiles."""

from __future__ import annotations

import random

import pytest

from orchard.operators import words as W
from orchard.operators.quantiles import exact_quantiles

POSTS = "line_no long, posts array<struct<post:string>>"


def _both(spark, rows, tracked):
    users = spark.createDataFrame([(k, [(p,) for p in posts]) for k, posts in rows], POSTS).repartition(4)
    counted = W.corpus_top_words(W.corpus_word_counts(W.user_word_counts(W.tokenize(W.by_user(users)))))
    return [sorted(map(tuple, d.collect())) for d in (W.most_frequent_words(users, tracked), counted)]


@pytest.mark.parametrize("tracked", [16, 8192])
def test_leading_words_equal_a_full_count(spark, tracked):
    """Three words tie for the lead among many rare ones."""
    rng = random.Random(2)
    words = ["tie1", "tie2", "tie3"] * 400 + ["close"] * 399 + [f"rare{rng.randint(0, 3000)}" for _ in range(3000)]
    rng.shuffle(words)
    rows = [(k, [" ".join(words[k * 50 : k * 50 + 25]), " ".join(words[k * 50 + 25 : k * 50 + 50])]) for k in range(95)]
    found, counted = _both(spark, rows, tracked)
    assert found == counted and [r[1] for r in found] == [400] * 3


def test_all_words_rare_or_none(spark):
    found, counted = _both(spark, [(k, [f"a{k} b{k}"]) for k in range(500)], 16)
    assert found == counted and len(found) == 1000
    assert _both(spark, [(1, []), (2, [" "])], 16) == [[], []]


@pytest.mark.parametrize("n", [1, 2, 1001, 6000])
def test_quantiles_equal_sorting(spark, n):
    """A third of all rows has one value; the search starts from a coarse sketch."""
    rng = random.Random(n)
    values = sorted(rng.choice([7.25, round(rng.lognormvariate(3, 2), 2), -float(rng.randint(0, 9))]) for _ in range(n))
    rows = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double").selectExpr("cast(v AS decimal(38,6)) AS v").repartition(3)
    qs = [0.0, 0.1, 0.5, 0.75, 0.999, 1.0]
    for q, got in zip(qs, exact_quantiles(rows, "v", qs, small=20, accuracy=50)):
        at = q * (n - 1)
        low, high = values[int(at)], values[min(n - 1, int(at) + (at % 1 > 0))]
        assert got == pytest.approx(low + (high - low) * (at % 1), abs=1e-9)


def test_no_values(spark):
    assert exact_quantiles(spark.createDataFrame([(None,)], "v double"), "v", [0.5]) == [None]
