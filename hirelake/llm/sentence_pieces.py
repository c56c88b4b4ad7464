"""Encoding and decoding texts with a SentencePiece model.

Texts are split into words marked by their leading space. The distinct words
are sorted, which is the depth-first order of their trie: what a word shares
with its predecessor has been solved already. For each prefix the forward pass
keeps the last piece of the prefix's best segmentation and goes on from there.

What is best depends on the model. A unigram model wants the largest sum of
piece scores. In a merge (BPE) model scores rank the merges; there the last
piece is the one that stays apart from the last piece before it when the two
are merged alone. The ids are those of the SentencePiece library either way.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from hirelake.llm.common import slices
from hirelake.llm.word_cache import WordCache

_SLICE = 1 << 20
# Pairs of pieces remembered by each worker, about 100 bytes each.
_PAIRS = 400_000
_SPACE = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _USER, _BYTE = 1, 2, 3, 4, 6
_UNIGRAM, _BPE = 1, 2
# What an unknown character costs a unigram model more than its worst piece.
_UNKNOWN_COST = 10.0


def _lengths(lists: pa.ListArray) -> list[int]:
    return pc.fill_null(pc.list_value_length(lists), 0).to_pylist()


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


class PieceModel:
    """A model's pieces with the two directions. Models that rewrite texts
    before splitting them are refused, as are those with pieces across words."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, trainer = proto.normalizer_spec, proto.trainer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("the model normalizes texts; only models that keep them as they are can be used")
        if trainer.model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models can be used")
        self.first_space = rules.add_dummy_prefix
        self.merges = trainer.model_type == _BPE
        self.scores = {p.piece: p.score for p in proto.pieces if p.type in (_NORMAL, _USER)}
        if any(re.search(f"[^{_SPACE}]{_SPACE}", p) for p in self.scores):
            raise ValueError("the model has pieces that span several words")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.piece in self.scores}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.unknown = next((i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN), 0)
        self.unknown_score = min(self.scores.values(), default=0.0) - _UNKNOWN_COST
        text = {_CONTROL: "", _UNKNOWN: " ⁇ "}
        texts = [text.get(p.type, p.piece.replace(_SPACE, " ")).encode() for p in proto.pieces]
        for value, i in self.bytes.items():
            texts[i] = bytes([value])
        self.text = pa.array(texts, pa.binary())
        # Pieces by number from 1; 0 stands for an unknown character and for the start of a word.
        self._pieces = ["", *self.scores]
        self._sizes = [1, *map(len, self.scores)]
        self._values = [self.unknown_score, *self.scores.values()]
        self._codes = [b"", *(np.array(self.ids[p], "<i4").tobytes() for p in self.scores)]
        self._endings = self._find_endings()
        self._apart: dict[int, bool] = {}
        self._cached = WordCache(self.encode_words, limit=200_000)

    def _merged(self, text: str) -> list[str]:
        """The pieces left when the best-ranked neighbours are joined, the
        leftmost first, as long as their union is a piece."""
        parts = list(text)
        while len(parts) > 1:
            unions = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(unions)
            if best == -np.inf:
                break
            i = unions.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _find_endings(self) -> dict[str, tuple[int, ...]]:
        """For each beginning of a piece the pieces that it ends with, the longest first."""
        numbers = {piece: i for i, piece in enumerate(self._pieces) if i}
        endings: dict[str, tuple[int, ...]] = {"": ()}
        for piece in self.scores:
            for size in range(len(piece), 0, -1):
                part = piece[:size]
                if part in endings:
                    break
                endings[part] = tuple(numbers[part[i:]] for i in range(size) if part[i:] in numbers)
        return endings

    def _stay_apart(self, left: int, right: int) -> bool:
        pair = left * len(self._pieces) + right
        known = self._apart.get(pair)
        if known is None:
            if len(self._apart) >= _PAIRS:
                self._apart.clear()
            parts = [self._pieces[i] for i in (left, right) if i]
            known = self._apart[pair] = self._merged("".join(parts)) == parts
        return known

    def _last_merged(self, endings: tuple[int, ...], last: list[int], totals: list[float]) -> tuple[int, float]:
        """The last piece of a prefix in a merge model; it has no total."""
        for piece in endings:
            if self._stay_apart(last[-self._sizes[piece]], piece):
                return piece, 0.0
        return 0, 0.0

    def _last_scored(self, endings: tuple[int, ...], last: list[int], totals: list[float]) -> tuple[int, float]:
        """The last piece and the total of the best way to split a prefix."""
        if not endings or self._sizes[endings[-1]] > 1:
            endings = (*endings, 0)  # its last character alone is no piece
        best = (0, -np.inf)
        for piece in endings:
            total = totals[-self._sizes[piece]] + self._values[piece]
            if total > best[1]:
                best = (piece, total)
        return best

    def _unknown_code(self, character: str) -> bytes:
        ids = [self.bytes[b] for b in character.encode()] if self.bytes else [self.unknown]
        return np.array(ids, "<i4").tobytes()

    def encode_words(self, words: list[str]) -> Iterable[bytes]:
        """The ids of each word, as little-endian 32-bit numbers."""
        marked = [w.replace(" ", _SPACE) for w in words]
        out: dict[str, bytes] = {}
        choose = self._last_merged if self.merges else self._last_scored
        endings, sizes, codes = self._endings, self._sizes, self._codes
        # For each prefix of the word: its last piece, its total, and its longest end with
        # which a piece begins. Every piece that the prefix ends with lies in that end.
        last, totals, ends = [0], [0.0], [""]
        before = ""
        for word in sorted(set(marked)):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            for forward in (last, totals, ends):
                del forward[shared + 1 :]
            end = ends[-1]
            for character in word[shared:]:
                end += character
                while end not in endings:
                    end = end[1:]
                piece, total = choose(endings[end], last, totals)
                last.append(piece)
                totals.append(total)
                ends.append(end)
            found = []
            at = len(word)
            while at:
                piece = last[at]
                found.append(codes[piece] if piece else self._unknown_code(word[at - 1]))
                at -= sizes[piece]
            out[word] = b"".join(reversed(found))
            before = word
        return [out[w] for w in marked]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts, in the same form."""
        return self._cached([" " + t if self.first_space and t else t for t in texts])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; NULL for a NULL list and for one holding NULL."""
        ends = np.cumsum([0, *_lengths(ids)], dtype=np.int32)
        parts = pa.ListArray.from_arrays(pa.array(ends), self.text.take(ids.flatten()), mask=ids.is_null())
        texts = pc.binary_join(parts, b"")
        if self.first_space:
            texts = pc.replace_substring_regex(texts, "^ ", "")
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # ids that cut a character apart
            return pa.array([None if t is None else t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> PieceModel:
    """One model per Python worker, with the words it has seen."""
    return PieceModel(model)


def _type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): the piece ids of each whole text. A NULL text has NULL ids, an
    empty one an empty list. One row for each row of ``docs``, repeats included;
    nothing is shuffled."""
    model = read_model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(model)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for low, high in slices([len(t or "") for t in texts], _SLICE):
                found = pieces.encode([t or "" for t in texts[low:high]])
                ends = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")),
                    mask=pa.array([t is None for t in texts[low:high]]),
                )
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), ids], [id_col, "ids"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {_type(docs, id_col)}, ids array<int>")


def decode(encoded: DataFrame, model_path: str, ids_col: str = "ids", out_col: str = "text") -> DataFrame:
    """``encoded`` with the text of its ids in ``out_col``; NULL ids give NULL."""
    model = read_model(model_path)
    kept = [c for c in encoded.columns if c != out_col]
    at = kept.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(model)
        for batch in batches:
            for low, high in slices(_lengths(batch.column(at)), _SLICE // 4):
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([*part.columns, pieces.decode(part.column(at))], [*kept, out_col])

    schema = ", ".join(f"`{c}` {_type(encoded, c)}" for c in kept)
    return encoded.select(*kept).mapInArrow(run, f"{schema}, `{out_col}` string")
