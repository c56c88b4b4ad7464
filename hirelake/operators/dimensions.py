"""Dimensions with dense first-seen ids, and the posting-skill bridge.

Each dimension is one ``groupBy`` on its natural key (partial aggregation
absorbs hot keys such as the dominant company or city), then dense ids in
first-seen order from ``with_dense_ids``. Natural keys compare exactly: case
and every code point count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.ids import with_dense_ids
from hirelake.functions.joins import join_dimension


def dim_companies(staged: DataFrame) -> DataFrame:
    """(id, name, website): one row per non-NULL company, ids by the first
    posting naming it; the website of that posting, even when NULL."""
    firsts = (
        staged.filter(F.col("company").isNotNull())
        .groupBy(F.col("company").alias("name"))
        .agg(F.min(F.struct("first_seq", "website")).alias("f"))
        .select("name", F.col("f.first_seq").alias("_k"), F.col("f.website").alias("website"))
    )
    return with_dense_ids(firsts, ["_k"]).select("id", "name", "website")


def dim_locations(staged: DataFrame) -> DataFrame:
    """(id, country, city): one row per (country, location) pair; '' is a city."""
    firsts = staged.groupBy(F.col("country"), F.col("location").alias("city")).agg(
        F.min("first_seq").alias("_k")
    )
    return with_dense_ids(firsts, ["_k"]).select("id", "country", "city")


def skill_mentions(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every skill entry of the first copies: (h_id, first_seq, pos, name) with
    ``name`` normalized, and the columns to ``keep``; entries are not filtered."""
    return staged.select(*keep, "h_id", "first_seq", F.posexplode("skill_names").alias("pos", "name"))


def usable_mentions(mentions: DataFrame) -> DataFrame:
    return mentions.filter(F.col("name").isNotNull() & (F.col("name") != ""))


def dim_skills(staged: DataFrame) -> DataFrame:
    """(id, name): one row per normalized skill name, ids ordered by the
    first posting mentioning it and the position inside that posting."""
    firsts = (
        usable_mentions(skill_mentions(staged))
        .groupBy("name")
        .agg(F.min(F.struct("first_seq", "pos")).alias("_k"))
    )
    return with_dense_ids(firsts, [F.col("_k.first_seq"), F.col("_k.pos")]).select("id", "name")


def posting_skill_names(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Distinct (h_id, name) pairs of normalized skill names, with the posting's
    columns to ``keep``. A posting is one row, so its repeats never leave it."""
    return usable_mentions(staged.select(*keep, "h_id", F.explode(F.array_distinct("skill_names")).alias("name")))


def posting_skill_links(staged: DataFrame, skills: DataFrame) -> DataFrame:
    """(h_id, skill_id): distinct pairs linking postings to skill ids.

    The join on the skill name is skewed towards popular skills, so their
    rows are spread over several partitions (``join_dimension``).
    """
    pairs = posting_skill_names(staged)
    names = skills.select(F.col("id").alias("skill_id"), "name")
    return join_dimension(pairs, names, "name", spread_by=["h_id"]).select("h_id", "skill_id")


def skill_spelling_variants(staged: DataFrame) -> DataFrame:
    """Per exact raw skill spelling: its normalized form ('' when nothing is
    left), mentions (repeats within a posting count) and distinct postings."""
    both = F.explode(F.arrays_zip("key_skills", "skill_names")).alias("s")
    m = staged.select("h_id", both).select("h_id", F.col("s.key_skills").alias("raw_name"), F.col("s.skill_names").alias("name"))
    m = m.filter(F.col("raw_name").isNotNull())
    return m.groupBy("raw_name").agg(
        F.first(F.coalesce(F.col("name"), F.lit(""))).alias("normalized"),
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("h_id").alias("postings"),
    )
