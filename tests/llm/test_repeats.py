"""Removing repeated passages against a plain search in Python."""

from __future__ import annotations

import random
import re

import pytest

from orchard.llm import partwise, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows, size):
    first = {}
    for doc_id, text in rows:
        w = WORD.findall(text or "")
        for i in range(len(w) - size + 1):
            key, own = tuple(w[i : i + size]), repeats.LAST if doc_id is None else doc_id
            first[key] = min(first.get(key, own), own)
    out = []
    for doc_id, text in rows:
        w, gone = WORD.findall(text or ""), set()
        for i in range(len(w) - size + 1):
            if first[tuple(w[i : i + size])] < (repeats.LAST if doc_id is None else doc_id):
                gone |= set(range(i, i + size))
        out.append((str(doc_id), len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


@pytest.mark.parametrize(("size", "held"), [(5, 10**6), (6, 40), (1, 10**6), (13, 500)])
def test_equals_brute_force(spark, monkeypatch, size, held):
    monkeypatch.setattr(partwise, "HELD_HASHES", held)
    rng = random.Random(size)
    some = lambda n, of: " ".join(rng.choice(["a", "B", "é,", "dd", "ee", "f.", "g"][:of]) for _ in range(n))
    shared = [some(rng.randint(3, 30), 7) for _ in range(6)]
    rows = [(rng.randrange(200), some(rng.randint(0, 9), 7) + "\n" + rng.choice(shared) + " " + some(rng.randint(0, 9), 3)) for _ in range(80)]
    rows += [(300, None), (301, ""), (302, " \n"), (None, shared[0]), (None, shared[0]), (303, "x " * 3000), (304, "x " * 3000), rows[0]]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, part string").repartition(5)
    got = sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(docs, size).collect())
    assert got == brute(rows, size)
    assert sum(r[2] > 0 for r in got) > 10


def test_passes_may_cut_the_files_differently(spark, out_dir, changing_splits):
    rng = random.Random(3)
    shared = [" ".join(rng.choice("abcdefgh") for _ in range(12)) for _ in range(8)]
    rows = [(k, f"own{k} {shared[k * 5 % 8]} {k}") for k in range(48)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(8, "doc_id").write.parquet(f"{out_dir}/docs")
    changing_splits(repeats)
    got = repeats.remove_repeats(spark.read.parquet(f"{out_dir}/docs"), 5).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in got) == brute(rows, 5)


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
