"""Mixing the sources of a corpus to target shares of its words.

Built from DataFrame operations only. Every document gets a hash-random key.
Within a source, documents are taken in key order until the source's word
budget is reached, several times over where the budget exceeds the source.

No source is ever sorted as a whole. The range of the keys is cut into
RANGES equal parts, words are added up per source and part, and a running sum
over those few rows finds the part where the budget ends. Only the documents
of that one part are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.ids import with_dense_ids
from hirelake.llm.common import BLANKS, word_count
from hirelake.session import ensure_checkpoint_dir

_RANGE_BITS = 16
RANGES = 1 << _RANGE_BITS
MAX_REPEATS = 3
_NEW = ["size", "source_size", "target", "taken"]


def cyclic_weights(sources: DataFrame, source_col: str, weights: tuple[float, ...]) -> DataFrame:
    """(source, weight): the weights in turn, over the sources in code point
    order with NULL last."""
    names = sources.select(source_col).distinct()
    ranked = with_dense_ids(names, [F.col(source_col).isNull(), F.col(source_col)], id_col="_rank", id_type="long")
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    return ranked.select(source_col, F.get(cycle, ((F.col("_rank") - 1) % len(weights)).cast("int")).alias("weight"))


def targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of sources with columns source_size and weight.

    The targets share the sum of all sizes by weight. None exceeds
    ``max_repeats`` times its source; what such a source leaves over goes to
    the others by weight, until none is above.
    """
    total, per_weight = sources.agg(F.sum("source_size"), F.sum("source_size") / F.sum("weight")).head()
    most = F.col("source_size") * F.lit(float(max_repeats))
    while total:
        full = most <= F.col("weight") * F.lit(per_weight)
        used, open_weight = sources.agg(
            F.sum(F.when(full, most).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).head()
        if not open_weight or (total - used) / open_weight <= per_weight * (1 + 1e-12):
            break
        per_weight = (total - used) / open_weight
    return sources.withColumn("target", F.least(most, F.col("weight") * F.lit(float(per_weight or 0))))


def mix(
    docs: DataFrame,
    weights: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """``docs`` with four columns more: ``size`` (words of the text),
    ``source_size``, ``target`` (words wanted of the source) and ``taken``
    (words the mix takes of the document, repeats counted).

    The taken words of a source add up to its target, rounded: the last
    document counts with as many words as are still wanted. Reruns give the
    same result. ``weights`` has columns (source, weight), positive, one row for
    every source; without it they are 1, 2 and 3 in turn. NULL is a source of
    its own; NULL and blank texts have size 0 and are taken 0 times. Columns of
    ``docs`` named like a new column are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    keyed = docs.drop(*_NEW).withColumns({"_size": word_count(F.col(text_col)), "_key": key})
    part = F.shiftrightunsigned("_key", 64 - _RANGE_BITS)
    parts = keyed.groupBy(F.col(source_col).alias("_source"), part.alias("_part")).agg(F.sum("_size").alias("_words"))
    parts = parts.checkpoint()
    sources = parts.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    if weights is None:
        weights = cyclic_weights(sources, "_source", (1, 2, 3))
    weights = weights.toDF("_weighted", "weight")
    sources = targets(
        sources.join(weights, F.col("_source").eqNullSafe(F.col("_weighted"))).drop("_weighted").checkpoint()
    )
    # Whole passes over the source, and the words of the last, partial pass.
    budget = F.round("target").cast("long")
    passes = F.coalesce(F.expr("try_divide(_budget, source_size)").cast("long"), F.lit(0))
    sources = sources.withColumn("_budget", budget).withColumn("_passes", passes)
    sources = sources.withColumn("_rest", F.col("_budget") - F.col("_passes") * F.col("source_size"))
    before = F.sum("_words").over(Window.partitionBy("_of").orderBy("_part")) - F.col("_words")
    sums = parts.withColumnRenamed("_source", "_of").withColumn("_before", before)
    ends = (F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("_words"))
    cuts = (
        sources.join(sums, F.col("_source").eqNullSafe(F.col("_of")))
        .filter(ends)
        .select("_source", "source_size", "target", "_passes", "_rest", F.col("_part").alias("_cut"), "_before")
    )
    # A source without words has no such part.
    empty = sources.filter("source_size = 0").select(
        "_source", "source_size", "target", "_passes", "_rest", F.lit(0).cast("long").alias("_cut"), F.lit(0).cast("long").alias("_before")
    )
    cuts = cuts.unionByName(empty).checkpoint()
    rows = keyed.join(cuts, F.col(source_col).eqNullSafe(F.col("_source")))

    def taken(df: DataFrame, last_pass: Column) -> DataFrame:
        words = F.col("_passes") * F.col("_size") + last_pass
        kept = [F.col(c) for c in docs.columns if c not in _NEW]
        return df.select(*kept, F.col("_size").alias("size"), "source_size", "target", words.alias("taken"))

    whole = taken(rows.filter(part != F.col("_cut")), F.when(part < F.col("_cut"), F.col("_size")).otherwise(0))
    in_order = Window.partitionBy("_source").orderBy("_key", id_col, "_size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_rest") - F.col("_before") - F.coalesce(F.sum("_size").over(in_order), F.lit(0))
    at_end = taken(rows.filter(part == F.col("_cut")), F.greatest(F.lit(0), F.least("_size", left)))
    return whole.unionByName(at_end)


def mixed_documents(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mixed corpus itself, with the columns of ``docs``: a row for each
    time that a document is taken. The document at which a source's budget ends
    is cut after the words still wanted; its words are then joined by spaces."""
    mixed = mix(docs, text_col=text_col, **options)
    times = F.expr("array_repeat(size, int(taken div size))")
    rest = F.expr("filter(array(taken % size), n -> n > 0)")
    rows = mixed.filter("taken > 0").withColumn("_words", F.explode(F.concat(times, rest)))
    words = F.split(F.regexp_replace(text_col, f"^{BLANKS}", ""), BLANKS)
    text = F.when(F.col("_words") < F.col("size"), F.array_join(F.slice(words, 1, F.col("_words").cast("int")), " "))
    return rows.withColumn(text_col, text.otherwise(F.col(text_col))).select(*docs.columns)
