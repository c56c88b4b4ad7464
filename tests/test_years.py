"""Vacancies of earlier years in the store, pay premiums and large dictionaries.

All vacancies, skills and names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.operators import curation, learning, reports


def _archive(spark):
    day = dt.date(2024, 3, 5)
    rows = [
        (9001, "Analyst", "Analyst", "Analyst", day, "Old Co", "sql; excel;sql", "Uzbekistan", "Samarkand", Decimal(400), None, "USD"),
        (9002, None, None, None, None, None, None, None, None, None, None, None),
        (9003, "Tester", "Tester", "QA", day, "Old Co", "", "Uzbekistan", "", None, None, None),
        # The same id as a posting that is collected later.
        (101, "Earlier title", None, None, day, "Alpha Bank", "python", "Uzbekistan", "Samarkand", None, None, None),
    ]
    return spark.createDataFrame(rows, schemas.VACANCIES)


def test_months_are_compared_with_the_year_before(spark):
    rows = [("A", dt.date(2024, 5, 3), 100), ("A", dt.date(2024, 5, 9), 300), ("A", dt.date(2025, 5, 1), None),
            ("A", dt.date(2025, 6, 1), 50), ("B", dt.date(2025, 5, 31), 70), ("B", None, 70)]
    clean = spark.createDataFrame(rows, "category_en string, publish_date date, min_salary_usd int")
    found = {(r[0], r[1].isoformat()): tuple(r)[2:] for r in reports.year_over_year(clean).collect()}
    assert found == {
        ("A", "2024-05-01"): (2, 200.0, None, None),
        ("A", "2025-05-01"): (1, None, 2, 200.0),
        ("A", "2025-06-01"): (1, 50.0, None, None),
        ("B", "2025-05-01"): (1, 70.0, None, None),
    }


def test_pay_premiums_equal_the_solved_equations(spark):
    rng = random.Random(5)
    rows, pairs = [], []
    for i in range(300):
        skills = rng.sample(["sql", "go", "excel", "A", "x y", "rare" if i < 2 else "sql2"], rng.randint(0, 3))
        pay = 500 * 1.5 ** ("go" in skills) * rng.uniform(0.8, 1.2)
        # A city may be called like a category or a skill.
        rows.append((i, rng.choice("AB"), rng.choice(["A", "sql", "Z"]), Decimal(f"{pay:.2f}") if i % 10 else None))
        pairs += [(i, s) for s in skills]
    clean = spark.createDataFrame(rows, "h_id long, category_en string, location string, min_salary_usd decimal(18,2)")
    skills = spark.createDataFrame(pairs, "h_id long, skill_name string")
    got = {r["skill_name"]: r for r in learning.skill_pay_premium(clean, skills).collect()}

    paid = [r for r in rows if r[3]]
    terms = [{("category", r[1]), ("city", r[2])} | {("skill", s) for i, s in pairs if i == r[0]} for r in paid]
    names = sorted(set().union(*terms))
    x = np.array([[1.0] + [n in t for n in names] for t in terms])
    penalty = np.diag([0.0] + [10.0] * len(names))
    solved = np.linalg.solve(x.T @ x + penalty, x.T @ np.array([math.log(r[3]) for r in paid]))
    want = {n: (math.exp(b), sum(x[:, i + 1])) for i, ((kind, n), b) in enumerate(zip(names, solved[1:])) if kind == "skill"}
    assert got.keys() == want.keys() and got["go"]["pay_factor"] > 1.3
    for name, (factor, postings) in want.items():
        assert got[name]["pay_factor"] == pytest.approx(factor, rel=1e-6) and got[name]["postings"] == postings


@pytest.mark.parametrize("paid", [0, 1])
def test_pay_premiums_without_a_comparison(spark, paid):
    clean = spark.createDataFrame(
        [(1, "A", "Z", Decimal(5))][:paid], "h_id long, category_en string, location string, min_salary_usd decimal(18,2)")
    skills = spark.createDataFrame([(1, "sql")], "h_id long, skill_name string")
    assert [tuple(r) for r in learning.skill_pay_premium(clean, skills).collect()] == [("sql", 1, 1.0)][:paid]


def test_large_dictionaries_are_joined(spark):
    entries = spark.range(100_000).select(F.format_string("word %s", "id").alias("source"), F.format_string("W%s", "id").alias("target"))
    lists = ["word 7; word 99999 ;other;word 7", "", ";word 1;", None, "other", "other"]
    rows = spark.createDataFrame([(i, s, "x") for i, s in enumerate(lists)], "h_id long, skills string, more string")
    translated = curation.translate_skill_tokens(rows, "skills", entries)
    assert translated.columns == rows.columns
    assert "map_from_entries" not in translated._jdf.queryExecution().toString()
    found = [r["skills"] for r in translated.orderBy("h_id").collect()]
    assert found == ["W7;W99999;other;W7", "", ";W1;", None, "other", "other"]
    small = curation.translate_skill_tokens(rows, "skills", entries.filter("source IN ('word 1', 'word 7', 'word 99999')"))
    assert [r["skills"] for r in small.orderBy("h_id").collect()] == found
