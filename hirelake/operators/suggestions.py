"""Suggested dictionary entries for values that the dictionaries miss.

A value and an entry may differ in one of every five characters. So a value of
n characters, cut into n // 5 + 1 segments, shares at least one whole segment
with every entry in reach, shifted by n // 5 places at most. Values meet entries
by such segments of up to five characters, and only those pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import WS_RUN

CHARACTERS_PER_EDIT = 5


def _compared(text: str) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), WS_RUN, " "))


def _segments(text: Column) -> Column:
    """(segment, at) of a value; an empty one has a single empty segment."""
    size = F.length(text)
    count = F.floor(size / CHARACTERS_PER_EDIT).cast("int") + 1

    def segment(i: Column) -> Column:
        start = F.floor(i * size / count).cast("int")
        end = F.floor((i + 1) * size / count).cast("int")
        return F.struct(F.substring(text, start + 1, end - start).alias("segment"), start.alias("at"))

    return F.transform(F.sequence(F.lit(0), count - 1), segment)


def _substrings(text: Column) -> Column:
    """(segment, at) for every substring that can be a value's segment."""
    starts = F.sequence(F.lit(0), F.greatest(F.length(text) - 1, F.lit(0)))
    found = F.flatten(F.transform(starts, lambda at: F.transform(
        F.sequence(F.lit(1), F.lit(CHARACTERS_PER_EDIT)),
        lambda size: F.struct(F.substring(text, at + 1, size).alias("segment"), at.alias("at")),
    )))
    return F.array_distinct(found)


def suggest_entries(gaps: DataFrame, label_map: DataFrame) -> DataFrame:
    """(dict, value, n, source, target, distance): for each row of ``gaps``
    (dict, value, n) the nearest entry of its dictionary, if one is near enough.

    Case, outer blanks and the kind of inner blanks don't count; the distance is
    the number of characters to insert, delete or replace. Ties go to the
    smallest source, then target. First-pass skills may take entries of the
    second pass too; those that the second pass translates need none.
    """
    entries = label_map.select("dict", "source", "target")
    second = entries.filter(F.col("dict") == "skill_pass2").withColumn("dict", F.lit("skill_pass1"))
    values = gaps.join(second.select("dict", F.col("source").alias("value")), ["dict", "value"], "left_anti")
    entries = entries.unionByName(second).withColumn("near", _compared("source"))
    entries = entries.select("*", F.inline(_substrings(F.col("near"))).alias("segment", "entry_at"))
    values = values.withColumn("text", _compared("value"))
    values = values.select("*", F.inline(_segments(F.col("text"))).alias("segment", "at"))
    reach = F.floor(F.length("text") / CHARACTERS_PER_EDIT).cast("int")
    met = values.join(entries, ["dict", "segment"]).filter(
        (F.abs(F.col("at") - F.col("entry_at")) <= reach) & (F.abs(F.length("text") - F.length("near")) <= reach)
    )
    compared = met.withColumn("distance", F.levenshtein("text", "near"))
    fitting = compared.filter(F.col("distance") * CHARACTERS_PER_EDIT <= F.length("text"))
    nearest = fitting.groupBy("dict", "value").agg(
        F.first("n").alias("n"), F.min(F.struct("distance", "source", "target")).alias("best")
    )
    return nearest.select("dict", "value", "n", "best.source", "best.target", "best.distance")
