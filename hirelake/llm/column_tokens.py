"""Tokenizing a column of texts with a byte-level tokenizer.

As in ``word_cache``, a text is split at single spaces between non-blank characters.
Arrow splits the texts, finds the distinct words and puts the ids together, so no
word becomes an object of its own. A call of the tokenizer costs more than a short
word, so it gets many words at once: in its ids, the next word begins where a token
begins with a space.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirelake.llm.word_cache import GAP

# Words encoded by one call of the tokenizer, and calls made at once.
_JOINED, _CALLS = 32, 1000
# Arrow's own \s knows only ASCII.
_BLANKS = r"\s\pZ\x0b\x1c-\x1f\x{85}"
# Where a text has none of these, it can be split at every space.
_ODD_BLANKS = f"[{_BLANKS}][{_BLANKS}]|^[{_BLANKS}]|[{_BLANKS}]$"


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all texts, the bounds of each text among them, and the order in
    which the texts were taken."""
    odd = pc.match_substring_regex(texts, _ODD_BLANKS)
    words = pa.concat_arrays([
        pc.split_pattern(texts.filter(pc.invert(odd)), " "),
        pa.array([GAP.split(t) for t in texts.filter(odd).to_pylist()], pa.list_(pa.string())),
    ])
    bounds = np.r_[0, np.cumsum(pc.list_value_length(words).to_numpy())]
    return words.flatten(), bounds, np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable")


class ColumnTokenizer:
    """Ids of texts as little-endian 32-bit numbers, by way of their distinct words.
    ``definition`` is the JSON of a byte-level tokenizer of the tokenizers library."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level vocabularies write a space as this letter.
        self._begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self._begins[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; none may be NULL."""
        if not len(texts):
            return []
        words, bounds, order = _split(texts)
        # The first word of a text has no space before it.
        is_first = np.zeros(len(words), bool)
        is_first[bounds[:-1]] = True
        others = words.filter(pa.array(~is_first)).dictionary_encode()
        distinct = pa.concat_arrays([pc.binary_join_element_wise("", others.dictionary, " "), words.filter(pa.array(is_first))])
        numbers = np.empty(len(words), np.int64)
        numbers[~is_first] = others.indices.to_numpy()
        numbers[is_first] = np.arange(len(others.dictionary), len(distinct))

        ids = self._encode(distinct).take(pa.array(numbers))
        ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)[bounds].tolist()
        content = memoryview(ids.buffers()[2])
        found = [b""] * len(texts)
        for text, low, high in zip(order.tolist(), ends, ends[1:]):
            found[text] = bytes(content[low:high])
        return found

    def _encode(self, words: pa.Array) -> pa.Array:
        """The ids of each word, as binary values."""
        joinable = pc.match_substring_regex(words, f"^ [^{_BLANKS}]+$")
        several = words.filter(joinable)
        bounds = pa.array(np.r_[np.arange(0, len(several), _JOINED), len(several)], pa.int32())
        ids = self._ids(pc.binary_join(pa.ListArray.from_arrays(bounds, several), "").to_pylist())
        ids = np.concatenate([np.empty(0, "<u4"), *ids])
        starts = np.flatnonzero(self._begins[ids])
        if len(starts) != len(several):  # a token of the vocabulary goes beyond a word
            joinable, ids, starts = pa.array(np.zeros(len(words), bool)), ids[:0], starts[:0]
        single = self._ids(words.filter(pc.invert(joinable)).to_pylist())
        ends = len(ids) + np.cumsum([len(i) for i in single], dtype=np.int64)
        # Each word's ids go on to where the next word's begin.
        offsets = 4 * np.r_[starts, len(ids), ends].astype(np.int64)
        values = pa.py_buffer(np.concatenate([ids, *single]).tobytes())
        encoded = pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(offsets.tobytes()), values])
        place = np.empty(len(words), np.int64)
        place[np.argsort(~joinable.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(words))
        return encoded.take(pa.array(place))

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        parts = (texts[i : i + _CALLS] for i in range(0, len(texts), _CALLS))
        return [np.array(e.ids, "<u4") for part in parts for e in self._tokenizer.encode_batch_fast(part, add_special_tokens=False)]
