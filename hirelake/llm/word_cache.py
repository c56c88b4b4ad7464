"""Tokenizing by distinct words.

Tokenizers never join a letter, digit or sign across a single space that
stands between two non-blank characters: such a space starts a new token. So a
text can be split there, each distinct word tokenized once, and the ids of its
words put together again, with the same result as for the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import chain

GAP = re.compile(r"(?<=\S) (?=\S)")
# Where a text has none of these, it can be split at every space.
_ODD_BLANKS = re.compile(r"\s\s|^\s|\s$")
_LONGEST = 64


def _split(text: str) -> list:
    return GAP.split(text) if _ODD_BLANKS.search(text) else text.split(" ")


class WordCache:
    """Ids of texts as little-endian 32-bit numbers, by way of their words.

    ``encode`` tokenizes a list of distinct strings. Words are remembered in two
    generations: once ``limit`` words were in use, those not needed since the last
    such moment are forgotten. So frequent words stay, and memory is bounded.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = 300_000):
        self._encode = encode
        self._limit = limit
        self._used: dict = {}
        self._older: dict = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        words = [_split(t) for t in texts]
        for w in words:
            w[0] = (w[0],)  # the first word has no space before it
        used, older = self._used, self._older
        unused = set(chain.from_iterable(words)).difference(used)
        used.update((x, older[x]) for x in unused if x in older)
        new = [x for x in unused if x not in used]
        used.update(zip(new, self._encode([x[0] if isinstance(x, tuple) else " " + x for x in new])))
        found = [b"".join(map(used.__getitem__, w)) for w in words]
        for x in new:
            if len(x) > _LONGEST or len(used[x]) > 4 * _LONGEST:
                del used[x]
        if len(used) > self._limit:
            self._used, self._older = {}, used
        return found
