"""Joins of posting-sized tables to dimensions with hot keys.

A few keys (the most asked-for skill, the dominant company) can hold a large
share of a fact table's rows, so a plain shuffle join sends all of them to one
task. ``join_dimension`` spreads the rows of every key over ``salts``
partitions and repeats the dimension, which has one row per key, once for each.
Spark still broadcasts a dimension below its size limit instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    salts: int = 8,
    spread_by: list[str] | None = None,
) -> DataFrame:
    """``facts.join(dimension, key, how)`` for a dimension with one row per
    key, safe against hot keys on the fact side.

    ``spread_by`` names fact columns that spread a key's rows over the salts
    (all fact columns by default).
    """
    if how not in ("inner", "left"):
        raise ValueError("join_dimension supports inner and left joins")
    spread = [F.col(c) for c in (spread_by or facts.columns)]
    salted = facts.withColumn("_salt", F.pmod(F.xxhash64(*spread), F.lit(salts)).cast("int"))
    repeated = dimension.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(repeated, [key, "_salt"], how).drop("_salt")
