"""Exact nearest binary codes by incremental multi-index hashing.

The codes are dealt into blocks. Each block indexes its codes by each of four
16-bit segments. A query searches a block by looking up segment values at
distance 0, then 1, 2 and so on from its own. After radius r, every code within
4 (r + 1) - 1 bits has been seen, as one of its segments must differ in r bits
or fewer. The search of the block ends when its k-th best distance is covered
that way. The best of all blocks are the answer, with no approximation.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.common import smallest_ids
from hirelake.session import ensure_checkpoint_dir

SEGMENTS, BITS = 4, 16
# Codes, and queries, that are searched in one piece at most.
BLOCK = 1 << 18


def sign_code(vector: str) -> Column:
    """A 64-bit code of a vector: a bit for each of the first 64 components, set
    where it is positive. NULL for a NULL vector."""
    bit = "shiftleft(code, 1) | if(coalesce(x, 0) > 0, 1L, 0L)"
    return F.expr(f"aggregate(slice({vector}, 1, 64), 0L, (code, x) -> {bit})")


@lru_cache(maxsize=1)
def _balls() -> list[np.ndarray]:
    """The 16-bit masks by their number of set bits."""
    masks = np.arange(1 << BITS, dtype=np.uint16)
    return [masks[np.bitwise_count(masks) == r] for r in range(BITS + 1)]


class CodeIndex:
    """The segment tables of one block of distinct codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = []
        for s in range(SEGMENTS):
            values = self._segment(codes, s)
            order = np.argsort(values, kind="stable")
            starts = np.searchsorted(values[order], np.arange((1 << BITS) + 1))
            self.tables.append((order, starts))

    @staticmethod
    def _segment(codes: np.ndarray, s: int) -> np.ndarray:
        return (codes >> np.uint64(BITS * s)) & np.uint64((1 << BITS) - 1)

    def search(self, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of the ``k`` nearest codes, ties to the smaller position."""
        seen = np.zeros(0, np.int64)
        distances = np.zeros(0, np.int64)
        for radius, ball in enumerate(_balls()):
            for s, (order, starts) in enumerate(self.tables):
                values = ball ^ np.uint16(self._segment(query, s))
                low, count = starts[values], starts[values.astype(np.int64) + 1] - starts[values]
                low, count = low[count > 0], count[count > 0]
                at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                seen = np.concatenate([seen, order[at]])
            seen = np.unique(seen)
            distances = np.bitwise_count(self.codes[seen] ^ query).astype(np.int64)
            if len(seen) == len(self.codes):
                break
            if len(seen) >= k and np.partition(distances, k - 1)[k - 1] <= SEGMENTS * (radius + 1) - 1:
                break
        best = np.lexsort((seen, distances))[:k]
        return seen[best], distances[best]


def nearest_codes(codes: DataFrame, is_query, k: int = 10, id_col: str = "vec_id", code_col: str = "code") -> DataFrame:
    """(query_id, rank, id, distance) of the ``k`` codes with the fewest
    differing bits, for every row that ``is_query`` (a condition) holds for, among
    all rows but those with the query's own id. Ties go to the smaller id.

    Codes are 64-bit numbers. Rows with a NULL id or code take no part; repeated
    rows count once. With fewer other rows than ``k``, all are returned.
    """
    spark = codes.sparkSession
    ensure_checkpoint_dir(spark)
    rows = codes.select(F.col(id_col).alias("id"), F.col(code_col).alias("code"), is_query.alias("_asks"))
    rows = rows.dropna(subset=["id", "code"]).checkpoint()
    # Equal codes are one, known by its smallest ids: one more than wanted, as
    # the query may be among them.
    stored = smallest_ids(rows, "code", "id", k + 1).checkpoint()
    queries = rows.filter("_asks").select("id", "code").distinct()
    asked = queries.select("code").distinct().checkpoint()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks, query_blocks = max(tasks // 2, stored.count() // BLOCK + 1), asked.count() // BLOCK + 1

    def dealt(df: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        df = df.withColumn(own, F.pmod(F.xxhash64("code"), F.lit(count)))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    left = dealt(stored.select("code", F.col("ids")[0].alias("first")), "block", blocks, "part", query_blocks)
    right = dealt(asked, "part", query_blocks, "block", blocks)

    def search(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        stored = stored.sort_values("first")
        own = stored["code"].to_numpy(np.int64)
        index = CodeIndex(own.view(np.uint64))
        out = [np.zeros((3, 0), np.int64)]
        for code in asked["code"].to_numpy(np.int64):
            at, distance = index.search(code.view(np.uint64), k + 1)
            out.append(np.stack([np.full(len(at), code), own[at], distance]))
        return pd.DataFrame(np.concatenate(out, 1).T, columns=["asked", "code", "distance"])

    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(
        search, "asked long, code long, distance int"
    )
    found = found.join(stored.select("code", "ids"), "code")
    best = Window.partitionBy("asked").orderBy("distance", F.col("ids")[0])
    found = found.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") <= F.lit(k + 1))
    found = found.select("asked", "distance", F.explode("ids").alias("found"))
    pairs = queries.join(found, F.col("code") == F.col("asked")).filter("found <> id")
    pairs = pairs.groupBy("id", "found").agg(F.min("distance").alias("distance"))
    nearest = Window.partitionBy("id").orderBy("distance", "found")
    ranked = pairs.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= F.lit(k))
    return ranked.select(F.col("id").alias("query_id"), "rank", F.col("found").alias(id_col), "distance")
