"""Top-k search against scoring every pair in plain Python."""

from __future__ import annotations

import random

import pytest

from orchard.llm import top_k_search


def brute(vectors, queries, k):
    out = []
    for q, v in queries:
        scores = [(-sum(a * b for a, b in zip(v, w)), i) for i, w in vectors if i != q and len(w) == len(v)]
        out += [(q, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("largest", [3, 500, 1 << 28])
def test_equals_brute_force_with_many_ties(spark, monkeypatch, largest):
    monkeypatch.setattr(top_k_search, "QUERY_BLOCK", 4)
    rng = random.Random(largest)
    rows = [(i, [rng.randint(-largest, largest) for _ in range(3)]) for i in range(150)]
    rows += [(i, rows[5][1]) for i in range(200, 260)] + [(300, [1, 2]), (301, [2, 2])]
    odd = [(None, [1, 1, 1]), (400, None), (401, [1, None, 3]), rows[7], (500, [])]
    schema = "vec_id long, vector array<long>, score string"
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], schema).repartition(3)
    asked = [r for r in rows if r[0] % 10 == 0]
    got = top_k_search.top_k(table, table.where("vec_id % 10 = 0"), k=7)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute(rows + [(500, [])], asked + [(500, [])], 7)


def test_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_k_search.top_k(none, none).collect() == []
