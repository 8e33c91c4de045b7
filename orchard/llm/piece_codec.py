"""SentencePiece BPE encoding in one pass per word, and decoding.

Merging pieces by score gives each text exactly one tokenisation, in which any
two neighbours also stay apart when merged on their own; no other tokenisation
has this property.  So each prefix of a text has one last token: the only piece
that ends there and is compatible with the last token of the prefix before it.
An automaton finds the pieces that end at each place, a table keeps the last
token of each prefix, and walking it backwards gives the ids.  The time is
linear in the text, however long it is.

No piece has a space mark after another character, so merges never cross the
start of a word, and words are encoded one by one and remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orchard.llm.text import text_slices

MARK = "▁"
# Space marks belong to the word after them; no piece holds a line feed.
WORD = re.compile(f"\n|{MARK}*[^{MARK}\n]+|{MARK}+")
KNOWN_WORDS = 200_000
KNOWN_PAIRS = 250_000


class PieceCodec:
    """Encodes and decodes with the vocabulary of a SentencePiece BPE model file
    that has byte fallback and no text normalisation."""

    def __init__(self, model_file: str) -> None:
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.library = sp = SentencePieceProcessor(model_file=model_file)
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i) for i in range(len(sp))]
        self.ids = {sp.id_to_piece(i): i for i in range(len(sp)) if not special[i]}
        self.scores = {piece: sp.get_score(i) for piece, i in self.ids.items()}
        alone = {c for piece in self.ids for c in piece} <= set(self.ids) - {"\n"}
        if not alone or any(MARK in piece.lstrip(MARK) for piece in self.ids) or sp.normalize("  Aﬁ ") != f"{MARK * 3}Aﬁ{MARK}":
            raise ValueError(f"{model_file}: needs pieces that end before spaces and line feeds, and no normalising")
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Merge neighbours by score, the leftmost of equals first; for short texts."""
        parts = list(text)
        while True:
            joined = [(self.scores.get(a + b), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            best = max((x for x in joined if x[0] is not None), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens stay as they are (``left`` may be empty)."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= KNOWN_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merged(left + right) == [x for x in (left, right) if x]
        return known

    def tokens(self, text: str) -> list[str]:
        """Tokens of a text in which spaces are already marks."""
        last: list[str | None] = [""] + [None] * len(text)
        pairs, compatible = self.pairs, self.compatible
        for end, piece in self.automaton.iter(text):
            if last[end + 1] is None:
                start = end + 1 - len(piece)
                left = last[start]
                if left is None:  # a character without a piece stands alone
                    left = last[start] = text[start - 1]
                fits = pairs.get((left, piece))
                if fits or fits is None and compatible(left, piece):
                    last[end + 1] = piece
        end, out = len(text), []
        while end:
            token = last[end] or text[end - 1]
            out.append(token)
            end -= len(token)
        return out[::-1]

    def _word(self, word: str) -> bytes:
        ids: list[int] = []
        for token in self.tokens(word):
            if (known := self.ids.get(token)) is not None:
                ids.append(known)
            else:
                ids += [self.bytes[b] for b in token.encode()]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, without control ids."""
        known, out = self.words, []
        for word in WORD.findall(MARK + text.replace(" ", MARK)) if text else ():
            if (ids := known.get(word)) is None:
                ids = self._word(word)
                if len(word) < 100:
                    if len(known) >= KNOWN_WORDS:
                        known.clear()
                    known[word] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=2)
def piece_codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``ids`` of the whole text with an end id,
    and ``decoded``, the text they stand for.  A null text counts as empty; other
    columns are ignored and repeated rows kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_file)
        end = np.array([codec.library.eos_id()], np.int32)
        for part in text_slices(batches):
            ids = [np.concatenate([codec.encode(t or ""), end]) for t in part.column("text").to_pylist()]
            first = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(first), pa.array(np.concatenate(ids)))
            decoded = pa.array([codec.decode(x) for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), column, decoded], ["doc_id", "ids", "decoded"])

    rows = docs.selectExpr("cast(doc_id AS long) AS doc_id", "text")
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded string")
