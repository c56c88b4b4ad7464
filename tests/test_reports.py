"""Reports, loads and audits on small made-up tables with hand-worked results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.operators import approx, areas, postings, quality, reports
from hirelake.operators.learning import salary_estimate
from hirelake.plans import queries

T0 = dt.datetime(2026, 1, 5, 2)


def clean_rows(spark, rows):
    """Clean postings from (h_id, company, category_en, min, max)."""
    money = [(i, c, cat, lo and Decimal(lo), hi and Decimal(hi)) for i, c, cat, lo, hi in rows]
    return spark.createDataFrame(
        money, "h_id long, company string, category_en string, min_salary_usd decimal(18,2), max_salary_usd decimal(18,2)"
    )


def test_shares_are_rounded_once(spark):
    # 66,652 of 100,003 is 66.6500005 %, just above the tie.
    n = spark.range(100_003).select(F.when(F.col("id") < 66_652, "a").otherwise("b").alias("category_en"))
    assert {r.category_en: (r.n, r.pct) for r in reports.category_share(n).collect()} == {"a": (66_652, 66.7), "b": (33_351, 33.3)}
    ties = spark.range(2000).select(F.when(F.col("id") < 1, "a").when(F.col("id") < 4, "b").otherwise("c").alias("category_en"))
    assert {r.category_en: r.pct for r in reports.category_share(ties).collect()} == {"a": 0.0, "b": 0.2, "c": 99.8}


def test_company_pay(spark):
    rows = [(1, "A", "x", "100", "200"), (2, "A", "x", "300", None), (3, "A", "x", None, "900"), (4, "B", "x", None, None), (5, None, "x", "7", "8")]
    found = {r.company: tuple(r)[1:] for r in reports.company_salary_profile(clean_rows(spark, rows)).collect()}
    assert found == {"A": (3, 2, 200.0, 200.0), "B": (1, 0, None, None)}


def test_time_on_board(spark):
    clean = clean_rows(spark, [(i, "A", "x", None, None) for i in (1, 2, 3, 4)])
    # One search on days 0, 3 and 5: posting 1 goes after day 0, posting 2
    # after day 3; posting 3 is still there. Posting 4 was never listed.
    runs = {10: (0, ["1", "2", "3"]), 11: (3, ["2", "3"]), 12: (5, ["3"])}
    pages = spark.createDataFrame([(r, "s", 0, 1, [{"id": i} for i in ids], T0 + dt.timedelta(days=d)) for r, (d, ids) in runs.items()], schemas.SEARCH_PAGE)
    listed = spark.createDataFrame([(r, i, "s") for r, (_, ids) in runs.items() for i in ids], "run_id long, id string, search string")
    found = sorted(tuple(r) for r in reports.time_on_board(clean, listed, pages).collect())
    assert [r[:4] for r in found] == [("x", 0, 3, 1), ("x", 3, 2, 1), ("x", 5, 1, 0)]
    assert [r[4] for r in found] == pytest.approx([2 / 3, 1 / 3, 1 / 3])


def test_quantiles(spark):
    rows = [(i, "A", "x", str(i), None) for i in range(1, 101)] + [(200, "A", "y", None, None)]
    (found,) = approx.approx_salary_quantiles(clean_rows(spark, rows)).collect()
    assert (found.category_en, found.n) == ("x", 100)
    assert abs(found.p10 - 10) <= 1 and abs(found.p50 - 50) <= 1 and abs(found.p90 - 90) <= 1


def doc(seq, id_, run, name="Cook", skills=("sql",)):
    return (seq, id_, name, None, None, None, None, [{"name": s} for s in skills], None, None, run, T0)


def test_changed_postings(spark):
    rows = [doc(1, "1", 1), doc(2, "1", 2, "Chef"), doc(3, "1", 3, "Cook"), doc(4, "2", 1), doc(5, "2", 2), doc(6, "3", 1), doc(7, "3", 1, "Late copy")]
    docs = spark.createDataFrame(rows, schemas.POSTING_DOC)
    found = postings.posting_changes(docs, docs.select("seq", "id", "run_id")).collect()
    assert [tuple(r) for r in found] == [(1, 3, 2, 1, 3, False)]


def test_violations_are_counted(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, schemas.STORED_TABLES[name])

    posting = (None,) * 11
    tables = {
        "vacancies": table("vacancies", [(1, *posting), (1, *posting), (None, *posting), (2, "t" * 501, *posting[1:])]),
        "companies": table("companies", [(1, None, None), (2, "A", "w" * 501)]),
        "locations": table("locations", [(1, None, "x")]),
        "skills": table("skills", [(1, "sql"), (2, "sql"), (3, None)]),
        "vacancy_skill": table("vacancy_skill", [(1, 1), (1, 1), (9, 1), (2, 8)]),
    }
    found = {(r.table_name, r.rule): r.violations for r in quality.constraint_check(tables).collect() if r.violations}
    assert found == {
        ("vacancies", "pk"): 3, ("vacancies", "length:title"): 1, ("companies", "not_null:name"): 1, ("companies", "length:website"): 1,
        ("locations", "not_null:country"): 1, ("skills", "unique:name"): 2, ("skills", "not_null:name"): 1,
        ("vacancy_skill", "pk"): 2, ("vacancy_skill", "fk:h_id"): 1, ("vacancy_skill", "fk:skill_id"): 1,
    }


def test_area_counts_add_up(spark, small_dir):
    found = queries.area_postings(spark, small_dir).collect()
    assert sum(r.postings for r in found) == queries.parse_postings(spark, small_dir).count()
    assert sum(r.postings for r in found if r.id) > sum(r.postings for r in found if not r.id)


def test_salary_estimate_uses_category_city_and_skills(spark):
    """On made-up postings whose pay depends on all three, the estimates for
    undisclosed ones are far closer than the median."""
    pay, rows = {}, []
    for i in range(1200):
        skill, category, city = i % 3, "ab"[i // 3 % 2], "xy"[i // 6 % 2]
        pay[i] = 1000 * 2**skill * (3 if category == "b" else 1) * (1.5 if city == "y" else 1)
        shown = Decimal(str(pay[i])) if i % 5 else None
        rows.append((i, category, city, ["one", "two", "three"][skill] + ";any", shown, shown and shown * 2))
    clean = spark.createDataFrame(
        rows, "h_id long, category_en string, location string, skills string, "
        "min_salary_usd decimal(18,2), max_salary_usd decimal(18,2)"
    )
    current, archive = clean.filter("h_id < 600"), clean.filter("h_id >= 600")
    found = salary_estimate(current, archive).collect()
    assert {r.h_id for r in found} == {i for i in pay if i % 5 == 0 and i < 600}
    assert all(r.est_min_usd <= r.est_max_usd for r in found)
    middle = sorted(pay.values())[600]
    assert sum(abs(r.est_min_usd - pay[r.h_id]) for r in found) < 0.5 * sum(abs(middle - pay[r.h_id]) for r in found)
    unknown = salary_estimate(current.filter("min_salary_usd IS NULL"), archive.limit(0)).collect()
    assert len(unknown) == 120 and all(r.est_min_usd is None for r in unknown)
