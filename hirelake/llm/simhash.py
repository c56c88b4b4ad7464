"""Near-duplicate documents by SimHash and multi-index hashing.

A document's 64-bit fingerprint has a bit set where more than half of its
shingle hashes have it. Copies with small edits differ in a few bits only.

Finding the fingerprints within two bits of each other would need every
pair. Instead each fingerprint is split into two 32-bit segments, and the
small Hamming ball around either segment (the segment itself and its 32
one-bit neighbours) is looked up together with the untouched segment. Two
fingerprints within two bits meet under at least one such key, whether both
bits lie in one segment or one in each. As a key holds both segments, at
most 65 fingerprints can meet there, however many documents are alike: no
bucket can grow hot, and nothing needs a cap. Each is then linked to one
fingerprint of its bucket after its whole distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hirelake.llm.common import stored
from hirelake.llm.components import connected_components

SEED = 42
# Shingles of one text hashed at a time.
_PART = 1 << 16
# For each byte value, which of its bits are set, highest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles as an unsigned number.

    ASCII letters count as lower case. A text of fewer words than a shingle
    is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    count = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for low in range(0, count, _PART):  # a very long text has millions of shingles
        part = words[low : low + _PART + size - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(g, SEED) for g in grams]), np.uint8).reshape(-1, 8)
        ones += np.concatenate([np.bincount(hashes[:, i], minlength=256) @ _BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text_col: str, out_col: str, shingle: int = 3) -> DataFrame:
    """Add the fingerprint as a signed 64-bit number; only the text column
    travels to Python."""

    @F.arrow_udf(LongType())
    def of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            # One text at a time becomes a string of its own.
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch), np.uint64, len(batch))
            yield pa.array(prints.view(np.int64))

    return docs.withColumn(out_col, of(text_col))


def near_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``prints`` (one column,
    distinct values) which differ in at most ``max_distance`` (0 to 2) bits."""
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    (name,) = prints.columns
    flips = [-1, *range(64)] if max_distance else [-1]
    keys = prints.select(F.col(name).alias("a"), F.explode(F.array(*map(F.lit, flips))).alias("flip"))
    mask = F.when(F.col("flip") < 0, F.lit(0).cast("long")).otherwise(F.expr("shiftleft(1L, flip)"))
    keys = keys.select("a", F.col("a").bitwiseXOR(mask).alias("key"))
    bucket = Window.partitionBy("key")
    if max_distance == 2:
        # All fingerprints of a bucket lie within two bits of each other.
        center = F.min("a").over(bucket)
    else:
        # Within one bit of each other are only the key itself and the rest.
        center = F.max(F.when(F.col("a") == F.col("key"), F.col("a"))).over(bucket)
    linked = keys.select("a", center.alias("b")).filter("a <> b")
    return linked.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= F.lit(max_distance)).distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_distance: int) -> DataFrame:
    """The rows of ``near_duplicates`` with ``_part``, a label that no two
    groups share: ids may be missing or stand in several groups."""
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    rows = with_fingerprint(rows, "_text", "fingerprint", shingle)
    rows = stored(rows.select("_id", F.xxhash64("_text").alias("text_hash"), "fingerprint"), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("_id").alias("_first")), "distinct-fingerprints")
    parts = connected_components(near_links(prints.select("fingerprint"), max_distance))
    parts = prints.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_part")
    )
    named = parts.groupBy("_part").agg(F.min("_first").alias("component_id"))
    of_print = parts.join(named, "_part").select("fingerprint", "component_id", "_part")
    return rows.join(of_print, "fingerprint").select(
        F.col("_id").alias(id_col), "text_hash", "fingerprint", "component_id", "_part"
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """One row per document: id, ``text_hash`` (of its text), ``fingerprint``
    (signed) and ``component_id``, the smallest id reachable over links
    between fingerprints at most ``max_distance`` bits apart.

    NULL and blank texts share fingerprint 0 and are linked like any other.
    A document with a NULL id takes part; it never names a component unless
    all its members have NULL ids. Repeated rows are members like others.
    """
    return _grouped(docs, id_col, text_col, shingle, max_distance).drop("_part")


def keep_one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """``docs`` with one document of every group of near duplicates: the one
    with the smallest id (of equal ids, that with the smallest text hash; of
    equal rows, one). All columns are kept."""
    found = _grouped(docs, id_col, text_col, shingle, max_distance)
    best = found.groupBy("_part").agg(
        F.min(F.struct(F.col(id_col).isNull(), F.col(id_col).alias("id"), "text_hash")).alias("best")
    )
    best = best.select(F.col("best.id").alias("_keep_id"), F.col("best.text_hash").alias("_keep_hash")).distinct()
    keyed = docs.withColumn("_keep_hash", F.xxhash64(text_col))
    same = keyed[id_col].eqNullSafe(best["_keep_id"]) & (keyed["_keep_hash"] == best["_keep_hash"])
    kept = keyed.join(best, same, "left_semi")
    return kept.dropDuplicates([id_col, "_keep_hash"]).drop("_keep_hash")
