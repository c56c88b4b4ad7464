"""Dictionary lookups.

A lookup is a left join on the exact source value. Spark broadcasts a
dictionary whose size in bytes is below its limit and shuffles a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def translate(
    df: DataFrame,
    column: str,
    dictionary: DataFrame,
    out_column: str | None = None,
    default: Column | None = None,
) -> DataFrame:
    """Replace ``column`` by the dictionary's target where its value is a
    source, compared by exact code points.

    A miss (or NULL) keeps the original value, or takes ``default`` when given.
    ``dictionary`` has columns (source, target) with unique sources.
    """
    out = out_column or column
    d = dictionary.select(F.col("source").alias("_src"), F.col("target").alias("_tgt"))
    joined = df.join(d, F.col(column) == F.col("_src"), "left")
    fallback = default if default is not None else F.col(column)
    return joined.withColumn(out, F.coalesce(F.col("_tgt"), fallback)).drop("_src", "_tgt")


def dictionary_map(dictionary: DataFrame) -> Column:
    """The dictionary as one map value for lookups inside array lambdas. It is
    a scalar subquery: built when the job runs, and only if its column is read."""
    entries = F.collect_list(F.struct("source", "target"))
    return dictionary.select(F.map_from_entries(entries)).scalar()
