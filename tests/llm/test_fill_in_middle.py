"""Rearranged texts against a plain version, and back to the texts they came from."""

from __future__ import annotations

import hashlib
import random
import re

from orchard.llm import fill_in_middle as M

UNIT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def plain_version(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    drawn = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return (doc_id, len(units), "plain", None, None, text, text)
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 80:
        return (doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text)
    return (doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text)


def test_all_kinds_of_texts(spark):
    rng = random.Random(5)
    some = lambda n: "".join(rng.choice(["a", "é", "語", "🙂", " ", "\n", "\t", "word ", "<", "S>", "\x1c", " "]) for _ in range(n))
    texts = [some(rng.choice([0, 1, 2, 5, 300, 3000])) for _ in range(400)]
    texts += [None, "", " ", " \n", "one", "one ", " one", "has <P> in it", "<M>", "x" * 5000, "long text " * 60_000, "é" * 300_000]
    rows = [(k, t, "clash") for k, t in enumerate(texts * 2)] + [(None, "no id at all", "x"), (3, "again", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(4)
    got = M.fill_in_middle(docs).withColumn("restored", M.restored()).collect()
    key = lambda row: tuple((v is None, v) for v in row)
    assert sorted(map(tuple, got), key=key) == sorted((plain_version(k, t) for k, t, _ in rows), key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_shares_can_be_chosen(spark):
    docs = spark.createDataFrame([(k, "some words here") for k in range(50)], "doc_id long, text string")
    assert {r.form for r in M.fill_in_middle(docs, percent=100, suffix_first_percent=0).collect()} == {"psm"}
    assert M.fill_in_middle(docs.limit(0)).collect() == []
