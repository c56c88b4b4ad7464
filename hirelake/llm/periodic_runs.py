"""Runs: stretches of a text in which the same words come again and again.

A run is a stretch of words that repeats with a period, at least twice, and that
no neighbouring word continues. Its period is the smallest one.

If a run has period p, then on a grid with steps of p words one grid point and the
word p places on both lie in it. So all runs are found by comparing the text with
itself at (i, i + p) for every period p and every grid point i, which are about
n log n pairs for n words: how far do both places agree to the right, and how far
to the left? Few pairs agree at all. For those left over, agreement is looked up
in ``CommonPrefixes``, in a number of steps that does not depend on its length.

Texts are joined into one array, several at a time, and handled together.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.llm.common import slices

SHORTEST = 12
# Positions with these remainders are a difference cover: every difference
# between two positions occurs between two members.
MODULUS, COVER = 31, (1, 5, 11, 24, 25, 27)
# Text split into words at a time, in bytes, and pairs compared at a time.
_SLICE = 1 << 20
_PAIRS = 1 << 20
_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def _steps_to_cover() -> np.ndarray:
    """For remainders (a, b) the fewest places to go on until both are in the cover."""
    steps = np.full((MODULUS, MODULUS), MODULUS)
    for step in reversed(range(MODULUS)):
        both = (np.array(COVER) - step) % MODULUS
        steps[np.ix_(both, both)] = step
    return steps


_STEPS = _steps_to_cover()


def _numbered(n: int, keys: list[Callable[[np.ndarray], np.ndarray]]) -> np.ndarray:
    """Dense numbers of ``n`` rows in the order of their ``keys``, the first of
    which counts most. A key gives its values for rows in a given order."""
    order = np.arange(n)
    for key in reversed(keys):
        order = order[np.argsort(key(order), kind="stable")]
    new = np.zeros(n, bool)
    for key in keys:
        own = key(order)
        new[1:] |= own[1:] != own[:-1]
    numbers = np.empty(n, np.int64)
    numbers[order] = np.cumsum(new)
    return numbers


class CommonPrefixes:
    """How many numbers two suffixes of an array have in common.

    Only suffixes at positions of the difference cover are sorted. From any two
    positions, the same few steps lead to two such suffixes; what these have in
    common is the smallest of the neighbours' common lengths between them.
    """

    def __init__(self, values: np.ndarray):
        """Each suffix of ``values`` must differ from every other before its end,
        as it does where the last number is unique."""
        n = len(values)
        self._values = np.concatenate([values, np.full(2 * MODULUS, -1)]).astype(np.int32)
        self._slot = np.full(MODULUS, -1)
        self._slot[list(COVER)] = np.arange(len(COVER))
        # Places behind the end stand for an empty suffix.
        at = np.minimum((np.arange(0, n + 1, MODULUS)[:, None] + np.array(COVER)).ravel(), n)
        suffixes = np.count_nonzero(at < n) + int(at[-1] == n)

        # Numbers of ever longer blocks: equal for equal ones, and in their order.
        numbers = [_numbered(len(at), [lambda order, step=step: self._values[at[order] + step] for step in range(MODULUS)])]
        width = len(COVER)
        while width < len(at) and numbers[-1].max() + 1 < suffixes:
            later = np.concatenate([numbers[-1][width:], np.full(width, -1)])
            numbers.append(_numbered(len(at), [numbers[-1].__getitem__, later.__getitem__]))
            width *= 2
        order = np.argsort(numbers[-1], kind="stable")
        self._rank = np.empty(len(at), np.int64)
        self._rank[order] = np.arange(len(at))

        # What neighbours in this order share, in blocks and then in words.
        left, right, shared = order[:-1], order[1:], np.zeros(len(at) - 1, np.int64)
        for level in reversed(range(len(numbers))):
            known = np.flatnonzero(np.maximum(left, right) + (shared // MODULUS * len(COVER)) < len(at))
            gone = shared[known] // MODULUS * len(COVER)
            same = known[numbers[level][left[known] + gone] == numbers[level][right[known] + gone]]
            shared[same] += MODULUS << level
        live = np.flatnonzero(np.maximum(at[left], at[right]) + shared < n)
        while len(live):
            live = live[self._values[at[left[live]] + shared[live]] == self._values[at[right[live]] + shared[live]]]
            shared[live] += 1
        self._smallest = [shared]
        while 2 << (len(self._smallest) - 1) <= len(shared):
            last, half = self._smallest[-1], 1 << (len(self._smallest) - 1)
            self._smallest.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Common lengths of the suffixes at ``left`` and at ``right``, never the same."""
        steps = _STEPS[left % MODULUS, right % MODULUS]
        shared = steps.copy()
        live = np.arange(len(left))
        for step in range(MODULUS):
            live = live[steps[live] > step]
            differ = self._values[left[live] + step] != self._values[right[live] + step]
            shared[live[differ]] = step
            live = live[~differ]
        reached = np.flatnonzero(shared == steps)
        ranks = [self._rank[at // MODULUS * len(COVER) + self._slot[at % MODULUS]] for at in (left[reached] + steps[reached], right[reached] + steps[reached])]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            own = np.flatnonzero(level == k)
            table = self._smallest[k]
            shared[reached[own]] += np.minimum(table[low[own]], table[high[own] - (1 << k)])
        return shared


def _grid(sizes: np.ndarray, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, place, period) of all pairs to compare, some at a time."""
    periods = sizes // 2 * (sizes >= shortest)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    # A run of a short period holds more than two of them, so the grid is wider.
    step = np.maximum(period, shortest - period)
    points = -(-(sizes[text] - period) // step)
    ends = np.cumsum(points)
    cuts = np.searchsorted(ends, np.arange(_PAIRS, ends[-1] if len(ends) else 0, _PAIRS))
    for part in np.split(np.arange(len(text)), np.unique(cuts)):
        n = points[part]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(text[part], n), nth * np.repeat(step[part], n), np.repeat(period[part], n)


def _joined(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one array with a unique number before, between and behind
    them, and each text's first place."""
    starts = np.cumsum(sizes + 1) - sizes
    out = np.arange(len(words) + len(sizes) + 1) + (words.max() + 1 if len(words) else 0)
    out[np.arange(len(words)) + np.repeat(np.arange(1, len(sizes) + 1), sizes)] = words
    return out, starts


def _promising(values: np.ndarray, at: np.ndarray, period: np.ndarray, shortest: int) -> np.ndarray:
    """Which pairs agree, around their own place, in as many words as any run must."""
    live = np.flatnonzero(values[at] == values[at + period])
    need = (shortest + 1) // 2
    shared, left = np.ones(len(live), np.int64), np.arange(len(live))
    for step in range(1, need):
        a = at[live[left]] + step
        left = left[values[a] == values[a + period[live[left]]]]
        shared[left] += 1
    left = np.flatnonzero(shared < need)
    for step in range(1, need):
        a = at[live[left]] - step
        left = left[values[a] == values[a + period[live[left]]]]
        shared[left] += 1
    return live[shared >= need]


def find_runs(words: np.ndarray, sizes: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs of at least ``shortest`` words (and two periods) in texts given as
    word numbers one after the other: rows (text, start, length, period) by text,
    start and period."""
    def promising(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        for text, place, period in _grid(sizes, shortest):
            own = _promising(values, starts[text] + place, period, shortest)
            yield text[own], place[own], period[own]

    # Only texts with such pairs are indexed.
    kept = np.zeros(len(sizes), bool)
    for text, _, _ in promising(*_joined(words, sizes), sizes):
        kept[text] = True
    if not kept.any():
        return np.zeros((0, 4), np.int64)
    names = np.flatnonzero(kept)
    values, starts = _joined(words[np.repeat(kept, sizes)], sizes[kept])
    forward, backward = CommonPrefixes(values), CommonPrefixes(values[::-1])
    found = []
    for text, place, period in promising(values, starts, sizes[kept]):
        at = starts[text] + place
        before = backward(len(values) - at, len(values) - at - period)
        length = before + forward(at, at + period) + period
        runs = np.stack([names[text], place - before, length, period], 1)
        found.append(np.unique(runs[length >= np.maximum(shortest, 2 * period)], axis=0))
    runs = np.concatenate(found)
    # A run shows with every multiple of its period; the smallest is its own.
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.any(runs[:, :3] != np.roll(runs[:, :3], 1, axis=0), axis=1) | (np.arange(len(runs)) == 0)]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _repeats(runs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which words stand in a run after its first period."""
    first = (np.cumsum(sizes) - sizes)[runs[:, 0]] + runs[:, 1]
    change = np.bincount(first + runs[:, 3], minlength=sizes.sum() + 1) - np.bincount(first + runs[:, 2], minlength=sizes.sum() + 1)
    return np.cumsum(change)[:-1] > 0


def _collapsed(texts: list[bytes], shortest: int) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Runs, texts without their repeats, and numbers of words."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    split = [_WORDS.findall(t) for t in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    words = np.fromiter((numbers[w] for own in split for w in own), np.int64, sizes.sum())
    runs = find_runs(words, sizes, shortest)
    repeats = _repeats(runs, sizes) if len(runs) else None
    starts = np.cumsum(sizes) - sizes
    for text in np.unique(runs[:, 0]):
        kept = np.flatnonzero(~repeats[starts[text] : starts[text] + sizes[text]])
        split[text] = [split[text][i] for i in kept]
    return runs, [b" ".join(w) for w in split], sizes


def periodic_runs(text: Column | str, shortest: int = SHORTEST) -> Column:
    """A struct of ``n_words``, ``runs`` (start, length and period in words, by start
    and then period) and ``collapsed``, the text without the repeats: of each run only
    its first period stays. Kept words are joined by single spaces.

    A run has at least ``shortest`` words and two periods. Words are parted by spaces, tabs and line breaks. NULL is taken for
    an empty text, which has no runs and collapses to an empty one.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("n_words long, runs array<struct<start:long, length:long, period:long>>, collapsed string")
    def find(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        parts, kept, n_words, n_runs = [np.zeros((0, 3), np.int64)], [], [], []
        for low, high in slices(pc.binary_length(texts).to_pylist(), _SLICE):
            own = texts[low:high].cast(pa.large_binary()).to_pylist()
            runs, collapsed, sizes = _collapsed(own, shortest)
            parts.append(runs[:, 1:])
            kept.append(pa.array(collapsed, pa.binary()))
            n_words.append(sizes)
            n_runs.append(np.bincount(runs[:, 0], minlength=len(own)))
        if not kept:
            return pa.array([], pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())]))
        columns = np.concatenate(parts)
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(n_runs))]).astype(np.int32)
        runs = pa.StructArray.from_arrays([pa.array(c) for c in columns.T], fields=list(run))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(n_words)), pa.ListArray.from_arrays(offsets, runs), pa.concat_arrays(kept).cast(pa.string())],
            names=["n_words", "runs", "collapsed"],
        )

    return find(text)
