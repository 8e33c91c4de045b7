"""The columns that queries derive from what their operators return."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest

from orchard.llm import queries
from tests.llm.test_fill_in_middle import plain_version

TEXTS = ["one two three four", None, "", "Some <P> text", "é 語 🙂 \n end ", "long words " * 3000]


@pytest.fixture(scope="module")
def tables_dir(spark, scratch_dir):
    rows = [(k, TEXTS[k % len(TEXTS)]) for k in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch_dir}/few/documents.parquet")
    return f"{scratch_dir}/few"


def test_digests_of_rearranged_texts(spark, tables_dir):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = [plain_version(k, TEXTS[k % len(TEXTS)]) for k in range(40)]
    got = sorted(map(tuple, queries.rearranged_texts(spark, tables_dir).collect()))
    assert got == [(*row[:5], sha(row[5]), sha(row[6])) for row in want]


def test_checksums_of_packed_pieces(spark, tables_dir):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {k: np.array(library.encode(TEXTS[k % len(TEXTS)] or "", add_special_tokens=False).ids + [2], "<u4") for k in range(40)}
    rows, reached = queries.packed_documents(spark, tables_dir).orderBy("doc_id", "start").collect(), dict.fromkeys(ids, 0)
    for r in rows:
        assert r.start == reached[r.doc_id] and r.doc_tokens == len(ids[r.doc_id]) and r.offset + r.length <= 4096
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        reached[r.doc_id] += r.length
    assert reached == {k: len(v) for k, v in ids.items()}
