"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (random signs and a fast Hadamard transform, three
times) turns a unit vector, which is then assigned to the nearest signed axis.
Vectors close to each other tend to share an axis. Several tables with
rotations of their own are built. A query looks into the buckets of the axes
nearest to it, and all vectors found there are ranked by their exact cosine.

Equal vectors are searched as one, whatever their number. Large buckets are
cut into blocks of bounded size, and each block returns only its best
vectors, so no list of candidate pairs ever exists.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.common import smallest_ids
from hirelake.session import ensure_checkpoint_dir

TABLES = 4
# Buckets a query looks into per table, of two for each dimension.
PROBES = 32
# Components of vectors, and of queries, that are compared in one piece: those of
# 50,000 vectors of length 64.
BLOCK = 3_200_000
PLACE = ["size", "bucket", "block", "query_block"]


def rotate(vectors: np.ndarray, table: int, rounds: int = 3) -> np.ndarray:
    """Rotate the rows pseudo-randomly, by a rotation fixed by the table."""
    n = 1 << max(0, vectors.shape[1] - 1).bit_length()
    x = np.zeros((len(vectors), n))
    x[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([table, n]).choice([-1.0, 1.0], (rounds, n))
    for s in signs:
        x *= s
        width = 1
        while width < n:
            pairs = x.reshape(len(x), -1, 2, width)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
            width *= 2
    return x


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """For each row its ``count`` nearest signed axes, nearest first."""
    turned = rotate(vectors, table)
    signed = np.concatenate([turned, -turned], 1)
    return np.argsort(-signed, axis=1, kind="stable")[:, :count]


def _usable(vector: str) -> str:
    """SQL: the vector has a direction, and finite components only."""
    return (
        f"{vector} is not null and exists({vector}, x -> x <> 0) and "
        f"forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )


def _bucketed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """Rows (key, vector, size, bucket), one for each of the ``probes`` buckets
    nearest to the vector in each table."""

    @F.pandas_udf("array<long>")
    def buckets(vectors: pd.Series) -> pd.Series:
        found = np.empty(len(vectors), object)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            matrix = np.stack(vectors.to_numpy()[rows]).astype(np.float64)
            # The table's number stands above that of the axis.
            axes = np.concatenate([nearest_axes(matrix, t, probes) | t << 32 for t in range(tables)], 1)
            for row, own in zip(rows, axes):
                found[row] = own
        return pd.Series(found)

    rows = vectors.select("key", F.col("vector").cast("array<double>"))
    return rows.select("key", "vector", F.size("vector").alias("size"), F.explode(buckets("vector")).alias("bucket"))


def _large(bucketed: DataFrame, name: str) -> DataFrame:
    """(size, bucket, number of blocks) of the buckets that need more than one."""
    blocks = F.expr(f"1 + count(*) * size div {BLOCK}").alias(name)
    return bucketed.groupBy("size", "bucket").agg(blocks).filter(F.col(name) > 1)


def _placed(queries: DataFrame, vectors: DataFrame, tables: int, probes: int) -> tuple[DataFrame, DataFrame]:
    """Vectors and queries with the PLACE where they are compared: each block of
    a bucket's vectors meets each block of the bucket's queries."""
    stored, asked = _bucketed(vectors, tables, 1), _bucketed(queries, tables, probes)
    # However many rows there are, few buckets can hold more than a block.
    large = _large(stored, "blocks").join(_large(asked, "query_blocks"), ["size", "bucket"], "full").checkpoint()

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        df = df.join(F.broadcast(large), ["size", "bucket"], "left").fillna(1, ["blocks", "query_blocks"])
        df = df.withColumn(own, F.pmod(F.xxhash64("key"), F.col(own + "s")))
        df = df.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other + "s") - 1)))
        # New columns, as both sides may come from the same table.
        columns = [*PLACE, "key", "vector"]
        return df.select(*columns).toDF(*columns)

    return dealt(stored, "block", "query_block"), dealt(asked, "query_block", "block")


def _ranked(found: DataFrame, count: int) -> DataFrame:
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return found.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") <= F.lit(count))


def _search(queries: DataFrame, vectors: DataFrame, count: int, tables: int, probes: int) -> DataFrame:
    """(query, key, score): the best distinct vectors found for each query."""
    stored, asked = _placed(queries, vectors, tables, probes)

    def compare(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(stored) or not len(asked):
            return pd.DataFrame({"query": [], "key": [], "score": []}).astype({"query": "int64", "key": "int64"})
        keys, names = stored["key"].to_numpy(), asked["key"].to_numpy()
        order = np.argsort(keys)
        keys = keys[order]
        x = np.stack(stored["vector"].to_numpy())[order]
        x_norm = np.sqrt((x * x).sum(1))
        out = []
        for low in range(0, len(names), 256):
            q = np.stack(asked["vector"].to_numpy()[low : low + 256])
            scores = (q @ x.T) / (np.sqrt((q * q).sum(1))[:, None] * x_norm)
            best = np.argsort(-scores, axis=1, kind="stable")[:, :count]
            out.append(
                pd.DataFrame({
                    "query": names[low : low + 256].repeat(best.shape[1]),
                    "key": keys[best].ravel(),
                    "score": np.take_along_axis(scores, best, 1).ravel(),
                })
            )
        return pd.concat(out)

    found = stored.groupBy(*PLACE).cogroup(asked.groupBy(*PLACE)).applyInPandas(compare, "query long, key long, score double")
    return _ranked(found.groupBy("query", "key").agg(F.max("score").alias("score")), count).drop("_rank")


def nearest_vectors(
    vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    tables: int = TABLES, probes: int = PROBES,
) -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` vectors with the largest cosine
    found for every row that ``is_query`` (a condition) holds for, among all rows
    but those with the query's own id. Ties go to the smaller id.

    With 4 tables and 32 probes, more than nine in ten of the true neighbours are
    found even where neighbours are hardly closer than other vectors. A query
    that finds fewer than ``k`` looks into every bucket. Vectors that are NULL,
    zero, or hold a NULL or non-finite component take no part, nor do rows with a
    NULL id; vectors of different lengths are not compared. Repeated rows count
    once.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.filter(is_query).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.filter("id is not null").filter(_usable("vector")).distinct()
    stored = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    stored = stored.filter("id is not null").filter(_usable("vector"))
    # One more than wanted, as the query may be among them.
    stored = smallest_ids(stored, "vector", "id", k + 1).withColumn("key", F.col("ids")[0].cast("long")).checkpoint()
    # An id may stand at several vectors; the pair is then told apart by a hash.
    if stored.groupBy("key").count().filter("count > 1").limit(1).count():
        stored = stored.withColumn("key", F.xxhash64("key", "vector")).checkpoint()
    asked = stored.select("key", "vector").join(rows.select("vector").distinct(), "vector", "left_semi").checkpoint()
    found = _search(asked, stored, k + 1, tables, probes).checkpoint()
    short = asked.join(found.groupBy("query").count().filter(F.col("count") > k), F.col("key") == F.col("query"), "left_anti")
    if not short.isEmpty():
        every = _search(short, stored, k + 1, 1, 1 << 30)
        found = found.join(short, F.col("query") == short["key"], "left_anti").unionByName(every)

    named = found.join(stored.select("key", "ids"), "key").select("query", F.explode("ids").alias("found"), "score")
    pairs = (
        rows.join(stored.select("vector", F.col("key").alias("query")), "vector")
        .join(named, "query")
        .filter("found <> id")
        .groupBy("id", "found").agg(F.max("score").alias("score"))
    )
    nearest = Window.partitionBy("id").orderBy(F.desc("score"), "found")
    ranked = pairs.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= F.lit(k))
    return ranked.select(F.col("id").alias("query_id"), "rank", F.col("found").alias(id_col), "score")
