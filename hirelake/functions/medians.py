"""Exact medians without gathering a group's values.

Equal values are counted first. The counts are then added up by ranges of values,
each a few thousandths wide, which shows the ranges where the middle values lie. Only
the values of these ranges are put in order. So neither a task nor a table entry ever
holds all values of a group, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges for each factor of e between values.
_FINENESS = 400


def _range(value: Column) -> Column:
    """A number that never falls while ``value`` grows."""
    amount = value.cast("double")
    return (F.signum(amount) * F.floor(F.log1p(F.abs(amount)) * _FINENESS)).cast("long")


def exact_medians(rows: DataFrame, by: str, value: str) -> DataFrame:
    """(by, median): the middle value of each group, or the mean of the two middle
    ones, as a double. NULL values do not count, and rows with a NULL group are left
    out; a group without values has no row."""
    counts = rows.dropna(subset=[by, value]).groupBy(by, value).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_range", _range(F.col(value)))
    ranges = counts.groupBy(by, "_range").agg(F.sum("_n").alias("_n"))
    group = Window.partitionBy(by)
    ranges = ranges.select(by, "_range", "_n", F.sum("_n").over(group).alias("_all"), (F.sum("_n").over(group.orderBy("_range")) - F.col("_n")).alias("_before"))
    # The middle values are numbers (all + 1) / 2 and all / 2 + 1, which may be the same.
    low, high = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    middle = ranges.filter((F.col("_before") < high) & (F.col("_before") + F.col("_n") >= low)).drop("_n")
    inside = counts.join(middle, [by, "_range"])
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(by, "_range").orderBy(value))
    found = inside.withColumn("_upto", upto).filter((F.col("_upto") >= low) & (F.col("_upto") - F.col("_n") < high))
    return found.groupBy(by).agg(((F.min(value) + F.max(value)) / 2).cast("double").alias("median"))
