"""Approximate reports for very large data.

``approx_skill_demand`` swaps the exact distinct company count for a
HyperLogLog sketch; ``approx_salary_quantiles`` uses Spark's streaming quantile
sketch; ``approx_top_skills`` finds heavy hitters with a frequent-items sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import skill_names

# Binary logarithm of the distinct-count sketch's size: a standard error of 0.7 %.
# A sketch of few companies is small, so rare skills take little memory.
SKETCH_BITS = 14
# Accuracy parameter of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Names the frequent-items sketch tracks, and the most it reports.
TRACKED_NAMES, REPORTED_NAMES = 1 << 18, 50_000


def approx_skill_demand(vacancies: DataFrame, skills: DataFrame, links: DataFrame) -> DataFrame:
    """Per linked skill: exact link count, approximate distinct companies."""
    linked = links.join(vacancies.select("h_id", "company"), "h_id")
    per_skill = linked.groupBy("skill_id").agg(
        F.count(F.lit(1)).alias("vacancy_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("company", SKETCH_BITS)).alias("company_count"),
    )
    return per_skill.join(skills.select(F.col("id").alias("skill_id"), "name"), "skill_id").select(
        F.col("name").alias("skill_name"), "vacancy_count", "company_count"
    )


def approx_salary_quantiles(clean: DataFrame, quantiles: tuple[float, ...] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Per English category: disclosed postings and approximate quantiles of
    the dollar minimum (values present in the group)."""
    d = clean.filter(F.col("min_salary_usd").isNotNull())
    agg = d.groupBy("category_en").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("min_salary_usd").cast("double"), list(quantiles), QUANTILE_ACCURACY).alias("q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select("category_en", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_top_skills(staged: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """(skill_name, est_postings) for skills that about ``report_share`` of all
    postings or more ask for.

    One pass over the postings feeds a frequent-items sketch of TRACKED_NAMES
    names; nothing is counted exactly. Its error is at most 3.5 mentions in
    TRACKED_NAMES, far below a thousandth of the postings.
    """
    names = staged.select(F.posexplode_outer(F.array_distinct(skill_names("key_skills"))).alias("pos", "name"))
    sketch = names.agg(
        F.expr(f"approx_top_k(name, {REPORTED_NAMES}, {TRACKED_NAMES})").alias("top"),
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("postings"),
    )
    found = sketch.select("postings", F.explode("top").alias("t"))
    found = found.filter(F.col("t.item").isNotNull() & (F.col("t.count") >= F.lit(report_share) * F.col("postings")))
    return found.select(F.col("t.item").alias("skill_name"), F.col("t.count").alias("est_postings"))
