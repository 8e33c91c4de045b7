"""Benchmark windows against a plain search of every window at every place."""

from __future__ import annotations

import random
import re

import pytest

from orchard.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items, window):
    windows = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + window]), set()).add(str(item_id))
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for passage, ids in windows.items():
            for i in range(len(w) - len(passage) + 1):
                if tuple(w[i : i + len(passage)]) == passage:
                    hit |= set(range(i, i + len(passage)))
                    found |= ids
        out.append((str(doc_id), len(w), len(hit), sorted(found)))
    return sorted(out)


@pytest.mark.parametrize(("short_items", "broadcast"), [(False, 10**6), (True, 10**6), (True, 0)])
def test_equals_brute_force(spark, monkeypatch, short_items, broadcast):
    monkeypatch.setattr(decontaminate, "BROADCAST_SHINGLES", broadcast)
    rng = random.Random(3)
    some = lambda n, of=8: " ".join(rng.choice("abcdefghÉéßñ"[:of]) for _ in range(n))
    upper = {ord(c): c.upper() for c in "abcdefgh"}
    items = [(k, some(rng.randint(10, 16), 12)) for k in range(12)]
    items += [(100, items[0][1] + " more"), (100, items[0][1] + " more"), (101, None), (102, " .!")]
    if short_items:
        items += [(200, "Zz"), (201, "zz, yy"), (202, "b b b b b"), (203, "a b c")]
    docs = [(k, some(rng.randint(0, 60), 3)) for k in range(30)]
    for k in range(30, 90):
        text = items[rng.randrange(13)][1]
        cut = rng.randint(0, 3)
        docs.append((k, some(rng.randint(0, 5)) + "-" + text.translate(upper)[cut:] + "!! " + some(3)))
    docs += [(500, None), (501, ""), (502, "ZZ yy\x00zz"), (503, items[3][1] * 40), (None, items[4][1]), docs[40], docs[40]]
    docs += [(504, " ".join([items[1][1]] * 3)), (504, "one more text")]
    got = decontaminate.find_windows(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, words string").repartition(4),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, row int"),
    )
    rows = sorted((str(r.doc_id), r.n_words, r.n_hit, r.item_ids) for r in got.collect())
    assert rows == brute(docs, items, 10)
    assert sum(r[2] > 0 for r in rows) > 20


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in decontaminate.find_windows(docs, items).collect()] == [0]
    assert decontaminate.find_windows(docs.where("false"), items).collect() == []


def test_texts_are_read_without_python(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    plan = decontaminate.find_windows(docs, items)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
