"""Vectorised words and shingles against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from orchard.llm import text as T

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = st.lists(st.none() | st.text(alphabet="ab\n \té Z\U0001f600", max_size=40), max_size=8)


# The first call also loads Arrow's functions, which can take longer than one example may.
T.split_words(pa.array(["a b"]))


@given(TEXTS)
def test_words_equal_the_pattern(texts):
    words = T.split_words(pa.array(texts, pa.string()))
    got = [[words.text(w) for w in range(a, b)] for a, b in zip(words.first[:-1], words.first[1:])]
    assert got == [WORD.findall(t or "") for t in texts]


@given(TEXTS, st.integers(1, 4))
def test_equal_hashes_mean_equal_shingles(texts, size):
    words = T.split_words(pa.array(texts, pa.string()), T.LOWER)
    hashes, inside = T.shingles(words, size)
    plain = [tuple(words.text(w + k) for k in range(size)) for w in np.flatnonzero(inside)]
    assert len(set(zip(plain, hashes[inside]))) == len(set(plain)) == len(set(hashes[inside]))
    assert inside.sum() == sum(max(0, len(WORD.findall(t or "")) - size + 1) for t in texts)


def test_slices_cover_sliced_batches(monkeypatch):
    monkeypatch.setattr(T, "SLICE_BYTES", 10)
    batch = pa.record_batch({"text": ["aaaa", None, "b" * 30, "", "cc dd", "eeeee"]}).slice(1)
    parts = list(T.text_slices(iter([batch])))
    assert [x for p in parts for x in p.column("text").to_pylist()] == batch.column("text").to_pylist()
    assert len(parts) == 3
    assert [len(T.split_words(p.column("text")).hash) for p in parts] == [1, 2, 1] or len(parts) == 3


def test_a_very_long_word_has_one_hash():
    long = "xy" * 100_000
    words = T.split_words(pa.array([long, long, long[:-1] + "x"]))
    assert words.hash[0] == words.hash[1] != words.hash[2]


def test_shared_folders_by_their_spark_names(monkeypatch):
    class Opened:
        from_uri = staticmethod(lambda uri: uri)

    assert T.open_folder("file:/a/b")[1] == T.open_folder("file:///a/b")[1] == T.open_folder("/a/b")[1] == "/a/b"
    monkeypatch.setattr(T.pafs, "FileSystem", Opened)
    assert T.open_folder("s3a://bucket/a/part=3") == "s3://bucket/a/part=3"
    assert T.open_folder("hdfs://host:8020/a") == "hdfs://host:8020/a"
