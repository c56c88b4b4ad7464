"""Removal of passages that occur more than once in a corpus.

A window is ``window`` consecutive words of one document. Every word covered
by a window that also starts anywhere else is removed, wherever it stands.

A suffix tree over all texts would show such passages as its internal nodes
at a depth of ``window`` words or more. It is built here in parts, and only
where such nodes can exist:

1. Suffixes are grouped by a prefix of PREFIX words. So that neighbouring
   suffixes fall into the same group and need not be shipped one by one, the
   prefix is taken where its hash is smallest within the suffix's first
   ``window`` words. Equal windows pick the same prefix. Neighbours that
   picked the same occurrence form a *stretch*; on average it holds 14
   suffixes.
2. A prefix that occurs once has no internal node below it and is dropped.
   That leaves the repeated parts of the corpus, as narrow rows.
3. Equal stretches are merged into one, however many copies there are. Where
   a prefix has a single distinct stretch, all of it is repeated.
4. For the others, the words of each distinct stretch are fetched and the
   group's subtree is built down to ``window`` words. A node there with a
   second leaf marks its leaves as repeated. Groups above a size are split by
   a longer prefix, so each fits into memory.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.common import slices, stored

PREFIX = 8
# Text split into words at a time, in bytes.
_SLICE = 1 << 20
_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
# Odd multipliers of the rolling hashes.
_GRAM, _ROLL = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit numbers over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


def smallest_in_windows(values: np.ndarray, span: int) -> np.ndarray:
    """For each window of ``span`` values the position of its smallest, the leftmost of equal ones."""
    at = np.arange(len(values))
    width = 1
    while width < span:
        step = min(width, span - width)
        right = values[step:] < values[:-step]
        at = np.where(right, at[step:], at[:-step])
        values = np.where(right, values[step:], values[:-step])
        width += step
    return at


def stretches(texts: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """The stretches of some documents as arrays (document, prefix hash, hash
    of all words, first suffix, number of suffixes)."""
    words = [t.split() for t in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    n = int(lengths.sum())
    span = window - PREFIX + 1
    if n < window:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, itertools.chain.from_iterable(words))), np.uint64)
    grams = np.zeros(n - PREFIX + 1, np.uint64)
    for j, power in enumerate(_powers(_GRAM, PREFIX - 1)):
        grams += hashes[j : n - PREFIX + 1 + j] * power
    grams = _mixed(grams)
    least = smallest_in_windows(grams, span)
    document = np.repeat(np.arange(len(texts)), lengths)[: len(least)]
    inside = np.flatnonzero(np.arange(len(least)) + window <= ends[document])
    if not len(inside):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    anchor = least[inside]
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    count = np.diff(np.r_[first, len(inside)])
    start = inside[first]
    total = np.r_[np.uint64(0), np.cumsum(hashes * _powers(_ROLL, n - 1))]
    inverse = _powers(pow(_ROLL, -1, 1 << 64), n)
    body = _mixed((total[start + count + window - 1] - total[start]) * inverse[start])
    doc = document[start]
    return doc, grams[anchor[first]].view(np.int64), body.view(np.int64), start - (ends - lengths)[doc], count


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _stretch_rows(docs: DataFrame, window: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _texts(batch.column("text"))
            for low, high in slices([len(t) for t in texts], _SLICE):
                doc, prefix, body, start, count = stretches(texts[low:high], window)
                rows = pa.array(doc + low)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(rows), batch.column("text_hash").take(rows), pa.array(prefix),
                     pa.array(body), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int16))],
                    ["id", "text_hash", "prefix", "body", "start", "count"],
                )

    schema = f"id {docs.schema['id'].dataType.simpleString()}, text_hash int, prefix long, body long, start int, count short"
    return docs.mapInArrow(find, schema)


def _suffix_text(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """The words of the wanted stretches: rows (prefix, branch, body, many,
    suffixes, words), once for each branch that one of its suffixes is in."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text, stretch_list in zip(_texts(batch.column(text_col)), batch.column("_wanted").to_pylist()):
                words = text.split()
                for s in stretch_list:
                    own = words[s["start"] : s["start"] + s["count"] + window - 1]
                    branches = {0: (1 << s["count"]) - 1}
                    if s["branches"] > 1:
                        branches = {}
                        for i in range(s["count"]):
                            b = xxhash.xxh3_64_intdigest(b" ".join(own[i : i + window])) % s["branches"]
                            branches[b] = branches.get(b, 0) | 1 << i
                    joined = b" ".join(own)
                    out += [(s["prefix"], b, s["body"], s["many"], mask, joined) for b, mask in branches.items()]
            columns = list(zip(*out)) or [()] * 6
            types = [pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["prefix", "branch", "body", "many", "suffixes", "words"],
            )

    return docs.join(wanted, docs[id_col].eqNullSafe(wanted["_id"]) & (docs["_text_hash"] == wanted["_hash"])).mapInArrow(
        cut, "prefix long, branch int, body long, many boolean, suffixes long, words binary"
    )


def _repeated_suffixes(rows: Iterator[tuple], window: int) -> Iterator[tuple[int, int, int]]:
    """(prefix, body, mask of repeated suffixes), possibly several for one
    stretch, from rows sorted by (prefix, branch)."""
    for (prefix, _), group in itertools.groupby(rows, lambda r: r[:2]):
        # Path of ``window`` words -> its first leaf, or None once it has two.
        nodes: dict[bytes, tuple[int, int] | None] = {}
        for _, _, body, many, suffixes, joined in group:
            offsets = [0, *(m.end() + 1 for m in _WORDS.finditer(joined))]
            mask = 0
            for i in range(len(offsets) - window):
                if not suffixes >> i & 1:
                    continue
                path = joined[offsets[i] : offsets[i + window] - 1]
                if path not in nodes:
                    nodes[path] = (body, i)
                    continue
                mask |= 1 << i
                if leaf := nodes[path]:
                    yield prefix, leaf[0], 1 << leaf[1]
                    nodes[path] = None
            yield prefix, body, -1 if many else mask


def _subtrees(text: DataFrame, window: int) -> DataFrame:
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        found = _repeated_suffixes(rows, window)
        while part := list(itertools.islice(found, 100_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part)], ["prefix", "body", "mask"])

    groups = text.repartition("prefix", "branch").sortWithinPartitions("prefix", "branch")
    return groups.mapInArrow(walk, "prefix long, body long, mask long").groupBy("prefix", "body").agg(
        F.bit_or("mask").alias("mask")
    )


def without_passages(text: str | None, starts, counts, masks, window: int) -> tuple[int, int, str | None]:
    """(words, removed words, text without them) of one document, whose
    repeated suffixes are given by stretch. Kept words keep their spacing; a
    removed passage between two of them leaves one space."""
    raw = (text or "").encode()
    if starts is None or not len(starts):
        return len(raw.split()), 0, text
    spans = [m.span() for m in _WORDS.finditer(raw)]
    edge = np.zeros(len(spans) + 1, np.int64)
    for start, count, mask in zip(starts, counts, masks):
        for i in range(count):
            if mask >> i & 1:
                edge[start + i] += 1
                edge[start + i + window] -= 1
    kept = np.flatnonzero(np.cumsum(edge)[:-1] == 0)
    breaks = np.flatnonzero(np.diff(kept) > 1) + 1
    runs = [r for r in np.split(kept, breaks) if len(r)]
    return len(spans), len(spans) - len(kept), b" ".join(raw[spans[r[0]][0] : spans[r[-1]][1]] for r in runs).decode()


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35, group_size: int = 20_000
) -> DataFrame:
    """``docs`` with ``text_col`` replaced by what is left of it, and columns
    ``n_words`` and ``n_removed`` (words before, words removed).

    Rows are judged on the input, all at once. A NULL text has no words and
    stays NULL; a text that is removed whole becomes empty. Ids may be NULL or
    repeated: equal rows are copies of each other. ``group_size`` is the number
    of distinct stretches up to which one subtree is built in one piece.
    """
    if not PREFIX <= window <= PREFIX + 61:
        raise ValueError(f"window must be {PREFIX} to {PREFIX + 61} words")
    # The hash tells rows with the same id, or none, apart.
    keyed = docs.drop("n_words", "n_removed").withColumn("_text_hash", F.hash(text_col))
    narrow = keyed.select(F.col(id_col).alias("id"), F.col("_text_hash").alias("text_hash"), F.col(text_col).alias("text"))
    found = stored(_stretch_rows(narrow, window), "stretches")
    twice = found.groupBy("prefix").count().filter("count > 1").select("prefix")
    found = stored(found.join(twice, "prefix"), "repeated-stretches")

    distinct = found.groupBy("prefix", "body").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "text_hash", "start", "count")).alias("at")
    )
    mixed = distinct.groupBy("prefix").count().filter("count > 1")
    wanted = (
        distinct.join(mixed, "prefix")
        .groupBy(F.col("at.id").alias("_id"), F.col("at.text_hash").alias("_hash"))
        .agg(
            F.collect_list(
                F.struct(
                    "prefix", "body", "at.start", F.col("at.count").alias("count"), (F.col("copies") > 1).alias("many"),
                    (F.lit(1) + F.floor(F.col("count") / F.lit(group_size))).cast("int").alias("branches"),
                )
            ).alias("_wanted")
        )
    )
    # This join and the last one deal out the texts in the same way, so Spark
    # shuffles them once.
    masks = _subtrees(_suffix_text(keyed, wanted, id_col, text_col, window), window)
    # A prefix without masks has one distinct stretch, which is repeated whole.
    repeated = found.join(masks, ["prefix", "body"], "left").withColumn("mask", F.coalesce("mask", F.lit(-1)))
    by_doc = (
        repeated.filter("mask <> 0")
        .groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.collect_list(F.struct("start", "count", "mask")).alias("_cuts"))
    )

    @F.pandas_udf("n_words long, n_removed long, text string")
    def cut(text: pd.Series, starts: pd.Series, counts: pd.Series, bits: pd.Series) -> pd.DataFrame:
        rows = [without_passages(t, s, c, [int(x) for x in m] if m is not None else (), window)
                for t, s, c, m in zip(text, starts, counts, bits)]
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    same = keyed[id_col].eqNullSafe(by_doc["_id"]) & (keyed["_text_hash"] == by_doc["_hash"])
    joined = keyed.join(by_doc, same, "left").withColumn(
        "_kept", cut(F.col(text_col), F.col("_cuts.start"), F.col("_cuts.count"), F.col("_cuts.mask"))
    )
    out = [F.col("_kept.text").alias(c) if c == text_col else F.col(c) for c in keyed.columns if c != "_text_hash"]
    return joined.select(*out, "_kept.n_words", "_kept.n_removed")
