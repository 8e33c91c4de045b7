"""Token ids in compressed binary files that readers can open at any document.

A file holds one zstandard frame per document (its ids as little-endian
unsigned 32-bit integers), then a skippable frame with the document ids, then
the seek table of the zstandard seekable format: compressed size, plain size
and checksum of every frame.  Any zstandard tool can unpack a file, and a
reader fetches and unpacks only the frames it wants, each checked on its own.

Documents are range-partitioned by id, so files in name order of their
manifest hold ascending ids.  Every task writes its own new file and reports it
in the manifest; a task that runs again writes another file, and only files in
the manifest count.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.llm.text import open_folder, text_slices, written

# Magic numbers of the zstandard frame and seekable formats.
INDEX_MAGIC = 0x184D2A50
TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
NO_ID = -(1 << 63)

KNOWN_WORDS = 1_500_000
BETWEEN = "|"
MANIFEST = "file string, first_id long, documents long, tokens long"


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents to an open binary file; ``close`` adds ids and seek table."""

    def __init__(self, out, level: int = 3) -> None:
        self.out, self.packer = out, zstandard.ZstdCompressor(level=level)
        self.entries: list[tuple[int, int, int]] = []
        self.ids: list[int] = []

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        frame = self.packer.compress(tokens)
        self.out.write(frame)
        self.entries.append((len(frame), len(tokens), _checksum(tokens)))
        self.ids.append(NO_ID if doc_id is None else doc_id)

    def close(self) -> None:
        ids = np.array(self.ids, "<i8").tobytes()
        self.out.write(struct.pack("<II", INDEX_MAGIC, len(ids)) + ids)
        table = np.array([*self.entries, (len(ids) + 8, 0, 0)], ENTRY).tobytes()
        self.out.write(struct.pack("<II", TABLE_MAGIC, len(table) + FOOTER.size) + table)
        self.out.write(FOOTER.pack(len(self.entries) + 1, 0x80, SEEKABLE_MAGIC))
        self.out.close()


class TokenFileReader:
    """Random access to the documents of one file (a seekable binary file object)."""

    def __init__(self, source) -> None:
        self.source, self.unpacker = source, zstandard.ZstdDecompressor()
        end = source.seek(0, os.SEEK_END)
        frames, flags, magic = FOOTER.unpack(self._at(end - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE_MAGIC or not flags & 0x80:
            raise ValueError("not a token file: no seek table with checksums at its end")
        size = frames * ENTRY.itemsize
        table = np.frombuffer(self._at(end - FOOTER.size - size, size), ENTRY)
        self.table, stops = table[:-1], np.cumsum(table["packed"], dtype=np.int64)
        self.starts = stops - table["packed"]
        self.ids = np.frombuffer(self._at(int(self.starts[-1]) + 8, int(table["packed"][-1]) - 8), "<i8")

    def _at(self, offset: int, size: int) -> bytes:
        self.source.seek(offset)
        return self.source.read(size)

    def tokens(self, position: int) -> bytes:
        """The ids of the document at ``position``, as stored; raises when they are damaged."""
        entry = self.table[position]
        packed = self._at(int(self.starts[position]), int(entry["packed"]))
        try:
            plain = self.unpacker.decompress(packed) if entry["plain"] else b""
        except zstandard.ZstdError as error:
            raise ValueError(f"document {self.ids[position]}: damaged frame") from error
        if len(plain) != entry["plain"] or _checksum(plain) != entry["checksum"]:
            raise ValueError(f"document {self.ids[position]}: checksum differs")
        return plain

    def find(self, doc_ids: Iterable[int]) -> dict[int, np.ndarray]:
        """Token ids of the wanted documents that this file holds (of a repeated id: the first)."""
        found = {}
        for doc_id in doc_ids:
            at = int(np.searchsorted(self.ids, doc_id))
            if at < len(self.ids) and self.ids[at] == doc_id:
                found[doc_id] = np.frombuffer(self.tokens(at), "<u4")
        return found


class WordTokenizer:
    """Encodes texts word by word with a ``tokenizers`` file, keeping the ids of
    words already seen (``KNOWN_WORDS`` at most).  Only for tokenizers that
    split at white space and drop it; others are refused."""

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, bytes] = {"": b""}
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        ignores_case = self._ids(["THE Word"]) == self._ids(["the word"])
        (self.between,) = self._ids([BETWEEN])[0]
        self.fold = bytes.lower if ignores_case else bytes  # A-Z only
        apart = [x for t in ("one", "two,", "3") for x in self._ids([t])[0]]
        if self._ids([" one \n two,\t3"])[0] != apart:
            raise ValueError(f"{tokenizer_file} keeps white space, so words can't be encoded alone")

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, text: str) -> list[str]:
        plain = self.fold(text.encode()).decode()
        if any(t in plain for t in self.added):  # spelt with capitals, these are ordinary text
            plain = text
        return plain.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")

    def _learn(self, words: set[str]) -> None:
        # A full stop or comma after an ASCII letter is a token of its own.  Other letters
        # may be normalised to a letter and a mark, which joins what follows.
        ended = {w for w in words if w[-1] in ".," and w[-2:-1].isalpha() and w[-2].isascii()}
        new = list({w[:-1] for w in ended} | {w[-1] for w in ended} | words - ended)
        new = [w for w in new if w not in self.known]
        # Many words at a time, told apart by the token between them.
        alone = [w for w in new if BETWEEN in w]
        self.known.update(zip(alone, (np.array(ids, "<u4").tobytes() for ids in self._ids(alone))))
        new = [w for w in new if BETWEEN not in w]
        groups = [new[k : k + 50] for k in range(0, len(new), 50)]
        for group, ids in zip(groups, self._ids([f" {BETWEEN} ".join([*g, ""]) for g in groups])):
            ids = np.array(ids, "<u4")
            ends, data = (4 * np.flatnonzero(ids == self.between)).tolist(), ids.tobytes()
            self.known.update(zip(group, map(data.__getitem__, map(slice, [0, *(e + 4 for e in ends)], ends))))
        self.known.update({w: self.known[w[:-1]] + self.known[w[-1]] for w in ended})

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        split = [self._words(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {"": b""}
        self._learn({w for w in set().union(*split) if w not in self.known})
        return (b"".join(map(self.known.__getitem__, words)) for words in split)


@lru_cache(maxsize=2)
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    return WordTokenizer(tokenizer_file)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files under ``folder``, a new shared
    folder of any file system pyarrow can open, and return the manifest.

    Each document's ids are followed by ``end_id``.  A null text is an empty
    one, a null id comes first, and repeated ids are kept one after another.
    Other columns are ignored; no rows give no files."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, tokenizer, writer, tokens = np.array([end_id], "<u4").tobytes(), word_tokenizer(tokenizer_file), None, 0
        for part in text_slices(batches):
            texts = [t or "" for t in part.column("text").to_pylist()]
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), tokenizer.encode(texts)):
                if writer is None:
                    files, path = open_folder(folder)
                    files.create_dir(path)
                    name = f"{uuid.uuid4().hex}.tokens.zst"
                    writer = TokenFileWriter(files.open_output_stream(f"{path}/{name}", compression=None))
                writer.add(doc_id, ids + end)
                tokens += len(ids) // 4 + 1
        if writer is not None:
            writer.close()
            row = {"file": [name], "first_id": [writer.ids[0]], "documents": [len(writer.ids)], "tokens": [tokens]}
            yield pa.RecordBatch.from_pydict(row)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    return written(ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, MANIFEST), "token-files")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document of the files in ``manifest``: doc_id, ``start`` (ids of all
    documents before it) and ``tokens`` (its ids, little-endian, 4 bytes each)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            with files.open_input_file(f"{path}/{row['file']}") as source:
                reader, start, rows, size = TokenFileReader(source), row["start"], [], 0
                for k, doc_id in enumerate(reader.ids.tolist()):
                    tokens = reader.tokens(k)
                    rows.append({"doc_id": None if doc_id == NO_ID else doc_id, "start": start, "tokens": tokens})
                    start, size = start + len(tokens) // 4, size + len(tokens)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("tokens", pa.binary())])
    # One row per file, so the single-partition window stays small.
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    return placed.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, tokens binary")
