"""Approximate reports against exact counts, and the category model's
held-out accuracy against the majority-class baseline."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from hirelake.operators import approx
from hirelake.operators.learning import salary_estimate
from hirelake.plans import queries
from hirelake.plans.collection import Curation
from hirelake.sources.landed import LandedData


def test_approx_skill_demand_close_to_exact(spark, small_dir):
    exact = {r["skill_name"]: r for r in queries.vw_skill_demand(spark, small_dir).collect()}
    approx = {r["skill_name"]: r for r in queries.approx_skill_demand(spark, small_dir).collect()}
    assert exact.keys() == approx.keys()
    for name, r in approx.items():
        e = exact[name]
        assert r["vacancy_count"] == e["vacancy_count"]
        assert abs(r["company_count"] - e["company_count"]) <= max(2, 0.2 * e["company_count"])


def test_approx_top_skills_bounds(spark, small_dir):
    c = queries._collection(spark, small_dir)
    n = c.vacancies.count()
    true = {r["name"]: r["n"] for r in c.links.join(c.skills.withColumnRenamed("id", "skill_id"), "skill_id")
            .groupBy("name").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["skill_name"]: r["est_postings"] for r in queries.approx_top_skills(spark, small_dir).collect()}
    assert all(name in got for name, k in true.items() if k >= 0.01 * n)
    assert all(true[name] >= 0.005 * n for name in got)
    assert all(abs(got[name] - true[name]) <= 0.001 * n for name in got)


def test_category_model_beats_majority(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pred = queries.category_from_title(spark, folder)
    truth = queries._curation(spark, folder).prepared.select("h_id", "category_en")
    joined = pred.join(truth, "h_id").filter(F.col("category_en") != "Other")
    test = joined.filter("held_out")
    acc = test.agg(F.avg((F.col("predicted") == F.col("category_en")).cast("double"))).collect()[0][0]
    top = joined.filter(~F.col("held_out")).groupBy("category_en").count().orderBy(F.desc("count")).first()[0]
    base = test.agg(F.avg((F.col("category_en") == F.lit(top)).cast("double"))).collect()[0][0]
    assert acc >= base + 0.10
    assert pred.filter(F.col("predicted") == "Other").count() == 0


def test_salary_estimates_beat_the_median(spark, data_root):
    """A fifth of the archived vacancies hide their pay and are estimated."""
    landed = LandedData(spark, os.path.join(data_root, "sf0.01"))
    archive = Curation({"vacancies": landed.vacancy_archive}, landed.lookups(), materialize=False).vacancies.checkpoint()
    held_out = F.pmod(F.xxhash64("h_id"), F.lit(5)) == 0
    bounds = {c: F.lit(None).cast("decimal(18,2)") for c in ("min_salary_usd", "max_salary_usd")}
    estimates = salary_estimate(archive.filter(held_out).withColumns(bounds), archive.filter(~held_out))
    paid = archive.filter("min_salary_usd > 0").select("h_id", F.ln("min_salary_usd").alias("true"))
    middle = paid.filter(~held_out).agg(F.median("true")).first()[0]
    error, of_median = estimates.join(paid, "h_id").agg(
        F.avg(F.abs(F.ln("est_min_usd") - F.col("true"))), F.avg(F.abs(F.lit(middle) - F.col("true")))
    ).first()
    assert error < 0.85 * of_median


def test_sketches_of_few_companies_are_small(spark):
    # Every tenth posting names no company. The links are made up.
    postings = spark.range(4000).select(F.col("id").alias("h_id"), F.when(F.col("id") % 10 > 0, F.format_string("c%s", F.col("id") % 7)).alias("company"))
    links = postings.select("h_id", (F.col("h_id") % 400).cast("int").alias("skill_id"))
    skills = spark.range(400).select(F.col("id").cast("int").alias("id"), F.format_string("s%s", "id").alias("name"))
    found = approx.approx_skill_demand(postings, skills, links)
    # A sketch of a fixed size would take as much for a rare skill as for a common one.
    assert "approx_count_distinct" not in found._jdf.queryExecution().toString()
    rows = {r["skill_name"]: (r["vacancy_count"], r["company_count"]) for r in found.collect()}
    assert rows["s0"] == (10, 0) and rows["s1"] == (10, 7)
