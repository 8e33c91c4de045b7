"""Token files: exact round trip, random access and damage."""

from __future__ import annotations

import io
import os

import numpy as np
import pytest
import zstandard

from orchard.llm import token_files as F


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_files_hold_what_the_library_encodes(spark, out_dir, tokenizer_file):
    from tokenizers import Tokenizer

    texts = ["One two  THREE\n\n4,5\tsix's", None, "", " \n ", "é ́x y z <|endoftext|> a\x85b\x1cc", "long " * 30_000, "It's. Été., a.. ., .a, <|ENDOFTEXT|> ΣΑΣ, ΣΑΣ x\u0301. e\u0301, 3. 4,"]
    texts.append("GELD\u0130. \u0130, \u0915\u0958. \u095f, \u09dc. \u09df, \ufb2a. \ufb4b,")  # letters that normalising splits
    rows = [(k * 7 % 50, texts[k % len(texts)], "clash") for k in range(40)] + [(None, "no id", "x"), (7, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    manifest = F.write_token_files(docs, f"{out_dir}/files", tokenizer_file, end_id=2)
    got = F.read_token_files(manifest, f"{out_dir}/files").orderBy("start").collect()
    library = Tokenizer.from_file(tokenizer_file)
    want = sorted(((r[0] if r[0] is not None else -1, r[1] or "") for r in rows))
    assert [r.doc_id if r.doc_id is not None else -1 for r in got] == [w[0] for w in want]
    start = 0
    for row, (_, text) in zip(got, want):
        ids = library.encode(text, add_special_tokens=False).ids + [2]
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids
        assert row.start == start
        start += len(ids)


def test_no_documents(spark, out_dir, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    manifest = F.write_token_files(docs, f"{out_dir}/none", tokenizer_file)
    assert F.read_token_files(manifest, f"{out_dir}/none").collect() == []


def a_file():
    class Kept(io.BytesIO):
        def close(self):
            self.all = self.getvalue()

    writer = F.TokenFileWriter(out := Kept())
    for doc_id in (3, 5, 9):
        writer.add(doc_id, np.arange(doc_id * 100, dtype="<u4").tobytes())
    writer.close()
    return out.all


def test_random_access_reads_one_frame():
    data = a_file()
    source = io.BytesIO(data)
    reader = F.TokenFileReader(source)
    assert {k: v.tolist() for k, v in reader.find([5, 6]).items()} == {5: list(range(500))}
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert len(whole) == 4 * 1700


def test_damage_is_found_in_its_document_only():
    data = bytearray(a_file())
    at = int(F.TokenFileReader(io.BytesIO(bytes(data))).starts[1]) + 20
    data[at] ^= 0xFF  # deliberately corrupted for the test
    reader = F.TokenFileReader(io.BytesIO(bytes(data)))
    assert len(reader.tokens(0)) == 1200 and len(reader.tokens(2)) == 3600
    with pytest.raises(ValueError):
        reader.tokens(1)


def test_tokenizers_that_keep_spaces_are_refused():
    with pytest.raises(ValueError):
        F.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
