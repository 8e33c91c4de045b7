"""Packed sequences: every token once, no padding, costs close to each other."""

from __future__ import annotations

import os
import random
from itertools import groupby

import numpy as np

from orchard.llm import packing as P


def test_documents_come_back_whole(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["One two, three.", None, "", "same", "same", "é 語 \n", "long " * 20_000, "some more words to fill " * 30]
    rows = [(k, t, "clash") for k, t in enumerate(texts * 5)] + [(None, "no id", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    got = P.pack_documents(docs, path, size=1024).collect()

    for _, pieces in groupby(got, key=lambda r: r.sequence_id):  # rows of a sequence stay together
        offset = 0
        for piece in pieces:
            assert piece.offset == offset and len(piece.tokens) == 4 * piece.length > 0
            offset += piece.length
        assert offset <= 1024 and offset & (offset - 1) == 0
    assert len({(r.sequence_id, r.offset) for r in got}) == len(got)

    library = Tokenizer.from_file(path)
    want = sorted(library.encode(t or "", add_special_tokens=False).ids + [2] for _, t, _ in rows)
    whole, ids = [], []
    for piece in sorted(got, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.doc_tokens, r.start)):
        if piece.doc_id in (None, 3):
            continue  # ids that repeat or are missing: counted below
        ids = ids if piece.start else []
        assert piece.start == len(ids)
        ids = ids + np.frombuffer(piece.tokens, "<u4").tolist()
        if len(ids) == piece.doc_tokens:
            whole.append(ids)
    others = [library.encode(t, add_special_tokens=False).ids + [2] for t in ("same", "no id", "again")]
    assert sorted(whole + others) == want
    assert sum(r.length for r in got) == sum(map(len, want))


def test_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert P.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []


def test_sequences_cost_about_the_same():
    rng = random.Random(3)
    lengths = [min(1500, int(rng.lognormvariate(5.5, 1.2)) + 1) for _ in range(3000)]
    sequences = P.pack(lengths, 4096)
    full = [s for s in sequences if sum(n for *_, n in s) == 4096]
    costs = np.array([sum(P.cost(n) for *_, n in s) for s in full])

    def in_order():  # documents one after another, cut wherever a sequence is full
        room, total = 4096, 0.0
        for n in lengths:
            while n:
                part = min(n, room)
                total, n, room = total + P.cost(part), n - part, room - part
                if not room:
                    yield total
                    room, total = 4096, 0.0

    plain = np.array(list(in_order()))
    assert costs.std() < 0.2 * plain.std()
    assert sum(len(s) for s in sequences) < 1.1 * len(lengths)  # few documents are cut
    assert len(sequences) - len(full) <= 12
