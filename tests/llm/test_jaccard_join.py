"""The similarity join against comparing every pair of texts."""

from __future__ import annotations

import random
import re

import pytest

from orchard.llm import jaccard_join
from orchard.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows, size, percent):
    sets = []
    for _, text in rows:
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    links = [{j for j, b in enumerate(sets) if j != i and a & b and 100 * len(a & b) >= percent * len(a | b)} for i, a in enumerate(sets)]
    out = []
    for i, (doc_id, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        out.append((str(doc_id), len(sets[i]), str(min(ids, default=None)), len(links[i])))
    return sorted(out)


@pytest.mark.parametrize(("size", "percent", "common", "block"), [(4, 85, 64, 256), (2, 70, 5, 4), (1, 50, 3, 7), (5, 80, 2, 256)])
def test_equals_brute_force(spark, monkeypatch, size, percent, common, block):
    monkeypatch.setattr(jaccard_join, "COMMON", common)
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rng = random.Random(size)
    some = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyz") + rng.choice("aé") for _ in range(n)]
    seeds, line = [some(rng.randint(1, 60)) for _ in range(12)], some(9)
    rows = []
    for k in range(220):
        words = list(rng.choice(seeds[: 1 + k % 12]))
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            words[rng.randrange(len(words))] = rng.choice(some(2))
        rows.append((1000 - k, rng.choice([" ", "  ", "\n"]).join(words + line * (k % 5 == 0))))
    rows += [(5, None), (6, ""), (6, " "), (7, "one"), (8, "ONE"), (9, "one one"), (None, "one"), (None, "alone here"), rows[0], rows[1]]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string").repartition(4)
    got, want = jaccard_join.similar_documents(docs, size, percent).collect(), brute(rows, size, percent)
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.n_links) for r in got) == want
    monkeypatch.setattr(jaccard_join, "REPRESENTING_ROUNDS", 2)
    got = jaccard_join.similar_documents(docs, size, percent, count_links=False)
    assert "n_links" not in got.columns
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got.collect()) == [row[:3] for row in want]


@pytest.fixture()
def texts_moved(spark, monkeypatch):
    """How many texts each comparison of blocks gets, all blocks together."""
    moved, verified = [], jaccard_join._verified

    def count(rows, nodes, groups, size, percent, first_block_only=False):
        each = "if(own > 0, 1, blocks)" if first_block_only else "blocks"
        moved.append(groups.selectExpr(f"coalesce(sum({each}), 0)").first()[0])
        return verified(rows, nodes, groups, size, percent, first_block_only)

    monkeypatch.setattr(jaccard_join, "_verified", count)
    return moved


def test_work_follows_the_size_of_a_group_of_near_copies(spark, monkeypatch, texts_moved):
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)
    for copies in (400, 1600):
        docs = spark.range(copies).selectExpr(
            "id AS doc_id", "concat_ws(' ', transform(sequence(1, 60), k -> concat('w', k)), concat('end', id)) AS text"
        )
        got = jaccard_join.similar_documents(docs, 4, 85, count_links=False)
        assert got.where("component_id = 0").count() == copies
    assert len(texts_moved) == 2 and texts_moved[1] < 4.5 * texts_moved[0] < 12 * 400


def test_passes_may_cut_the_files_differently(spark, out_dir, changing_splits):
    rng = random.Random(4)
    seeds = [[rng.choice("abcdefghijklmnop") + rng.choice("xyz") for _ in range(30)] for _ in range(12)]
    rows = [(k, " ".join([*seeds[k * 5 % 12], f"end{k}"])) for k in range(48)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(8, "doc_id").write.parquet(f"{out_dir}/docs")
    changing_splits(jaccard_join)
    got = jaccard_join.similar_documents(spark.read.parquet(f"{out_dir}/docs"), 3, 80).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.n_links) for r in got) == brute(rows, 3, 80)


def test_no_documents(spark):
    assert jaccard_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(7, k) for k in range(20, 60)] + [(8, 7), (9, 9)]
    got = dict(map(tuple, components(spark.createDataFrame(chain + star, "a long, b long")).collect()))
    assert got == {**{k: 100 for k in range(100, 161)}, **{k: 7 for k in (7, 8, *range(20, 60))}}
