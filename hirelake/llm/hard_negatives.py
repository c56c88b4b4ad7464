"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

An anchor's positives are its nearest rows of the same label. A hard negative
has another label, yet scores almost as high as the positive: its score lies in
a *window* set by the positive's.

Vectors are dealt into blocks of bounded size, and each block is searched on its
own. It keeps a list of its rows for every dimension, sorted by that component.
An anchor reads all lists at once, from the top where its own component is
positive and from the bottom where it is negative, and scores each row that it
meets for the first time. No row still unread can score more than the
*threshold*, the score of an imaginary row made of the components read last. As
soon as the threshold is below the last place of every window (or below the
window itself), the block has nothing more to offer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.common import stored

# Components of the vectors, and of the anchors, that meet in one task.
BLOCK = 1_000_000
# Squared length, after scaling, up to which all scores are exact.
LONGEST = 1 << 52
# Places read in each list at first; every further step doubles them.
_FIRST = 32


class SortedLists:
    """A block of integer vectors with its rows sorted by every component."""

    def __init__(self, vectors: np.ndarray):
        # A vector without components scores 0, as one zero does.
        columns = (vectors if vectors.shape[1] else np.zeros((len(vectors), 1))).astype(np.int64).T
        self._order = np.argsort(columns, axis=1, kind="stable")
        self._values = np.take_along_axis(columns, self._order, 1)
        self._vectors = columns.T.astype(np.float64)

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], count: int) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) of the allowed rows read. Among them are, for every
        window (lowest, highest score), all that reach its ``count`` best scores."""
        anchor = anchor if len(anchor) else np.zeros(1, np.int64)
        used = np.flatnonzero(anchor)
        up, down = used[anchor[used] > 0], used[anchor[used] < 0]
        if not len(used):
            up = np.zeros(1, np.int64)  # all rows score 0; any list holds them
        n = self._order.shape[1]
        unread = np.ones(n, bool)
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        depth, step = 0, _FIRST
        while depth < n and unread.any():
            until = min(n, depth + step)
            met = np.zeros(n, bool)
            met[self._order[up, n - until : n - depth]] = True
            met[self._order[down, depth:until]] = True
            new = np.flatnonzero(met & unread & allowed)
            unread &= ~met
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, self._vectors[new] @ anchor])
            threshold = anchor[up] @ self._values[up, n - until] + anchor[down] @ self._values[down, until - 1]
            if all(self._settled(scores, threshold, window, count) for window in windows):
                break
            depth, step = until, 2 * step
        return rows, scores

    @staticmethod
    def _settled(scores: np.ndarray, threshold: int, window: tuple[int, int], count: int) -> bool:
        low, high = window
        if threshold < low:
            return True
        inside = scores[(scores >= low) & (scores <= high)]
        return len(inside) >= count and threshold < np.partition(inside, -count)[-count]


def _scaled(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _rows(vectors: DataFrame, is_anchor: Column, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """(id, label, vector, anchor) with scaled integer vectors, one row per id."""
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    finite = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = rows.dropna(subset=["id", "label", "vector"]).filter(finite)
    # Checked in doubles first, as what is too large for the limit may not fit an integer.
    rows = rows.filter(f"aggregate(vector, 0D, (a, x) -> a + pow(floor({scale} * cast(x as double)), 2)) <= {LONGEST}")
    rows = rows.select("id", "label", _scaled(F.col("vector"), scale).cast("array<int>").alias("vector"), "anchor")
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*")


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """(size, number of blocks) of the vector lengths that need more than one.
    Few can, as each has at least a block of components."""
    return rows.groupBy(F.size("vector").alias("size")).agg(F.expr(f"1 + count(*) * size(first(vector)) div {BLOCK}").alias(name))


def _best(found: DataFrame, by: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= F.lit(count))


def _search(rows: DataFrame, anchors: DataFrame, same_label: bool, count: int, percent: tuple[int, int]) -> DataFrame:
    """(anchor, positive, positive_score, id, score): what each block offers for
    every window of every anchor. ``anchors`` have the arrays ``positives`` and
    ``scores``; without them one window holds all scores."""
    blocks = _blocks(rows, "blocks").join(_blocks(anchors, "anchor_blocks"), "size").filter("blocks > 1 or anchor_blocks > 1")
    blocks = stored(blocks, "blocks")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        df = df.withColumn("size", F.size("vector")).join(F.broadcast(blocks), "size", "left").fillna(1, ["blocks", "anchor_blocks"])
        df = df.withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1))).drop("blocks", "anchor_blocks")

    place = ["size", "block", "anchor_block"]

    def compare(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(asking):
            ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
            lists = SortedLists(np.stack(block["vector"].to_numpy()))
            for own, label, vector, positives, reached in zip(*(asking[c] for c in ("id", "label", "vector", "positives", "scores"))):
                allowed = (labels == label) & (ids != own) if same_label else labels != label
                windows = [(-(-percent[0] * s // 100), percent[1] * s // 100) for s in map(int, reached)] or [(-LONGEST, LONGEST)]
                found, scores = lists.search(np.asarray(vector, np.int64), allowed, windows, count)
                for i, (low, high) in enumerate(windows):
                    inside = np.flatnonzero((scores >= low) & (scores <= high))
                    inside = inside[np.lexsort((ids[found[inside]], -scores[inside]))[:count]]
                    of = (positives[i], reached[i]) if len(positives) else (own, 0)
                    out.append(pd.DataFrame({"anchor": own, "positive": of[0], "positive_score": of[1],
                                             "id": ids[found[inside]], "score": scores[inside].astype(np.int64)}))
        columns = ["anchor", "positive", "positive_score", "id", "score"]
        return pd.concat(out) if out else pd.DataFrame({c: np.zeros(0, np.int64) for c in columns})

    left = dealt(rows.select("id", "label", "vector"), "block", "anchor_block")
    right = dealt(anchors, "anchor_block", "block")
    # New columns, as both sides come from the same table.
    left, right = (df.select(*df.columns).toDF(*df.columns) for df in (left, right))
    schema = "anchor long, positive long, positive_score long, id long, score long"
    return left.groupBy(*place).cogroup(right.groupBy(*place)).applyInPandas(compare, schema)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)
    for every row that ``is_anchor`` holds for.

    A score is the inner product of two vectors whose components were multiplied
    by ``scale`` and rounded down. For each of an anchor's ``positives`` best rows
    of its own label, the ``negatives`` best rows of other labels are returned whose
    score is within ``percent`` (lowest, highest) of the positive's. Ties go to the
    smaller id. Fewer are returned where there are no more; a positive without a
    negative has no row.

    Rows with a NULL id, label or vector, or with a NULL or non-finite component,
    take no part, nor do vectors longer than 262,144 (at the default scale), whose
    scores would not be exact. Vectors are compared with those of their own length.
    Repeated rows count once; of different rows with one id, that with the smallest
    label and vector counts.
    """
    rows = stored(_rows(vectors, is_anchor, id_col, vector_col, label_col, scale), "vectors")
    anchors = rows.filter("anchor").select("id", "label", "vector")
    nothing = F.array().cast("array<long>")
    near = _search(rows, anchors.withColumns({"positives": nothing, "scores": nothing}), True, positives, percent)
    near = _best(near, ["anchor"], positives).groupBy("anchor").agg(
        F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("near")
    )
    near = near.select(F.col("anchor").alias("id"), F.col("near.id").alias("positives"), F.col("near.score").alias("scores"))
    found = _search(rows, stored(anchors.join(near, "id"), "anchors"), False, negatives, percent)
    return _best(found, ["anchor", "positive"], negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
