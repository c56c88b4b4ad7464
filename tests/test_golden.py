"""The five stored tables, the six views and the clean tables on a small
hand-worked collection of six postings."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fixtures import golden_docs, golden_pages, lookups
from hirelake.operators.curation import typed_skills
from hirelake.operators import reports, views
from hirelake.plans.collection import Collection, Curation


@pytest.fixture(scope="module")
def collection(spark):
    return Collection(golden_docs(spark), golden_pages(spark))


@pytest.fixture(scope="module")
def curation(spark, collection):
    return Curation.of(collection, lookups(spark))


def _by(rows, key):
    return {r[key]: r for r in rows}


def test_vacancies(collection):
    v = _by(collection.vacancies.collect(), "h_id")
    assert sorted(v) == [101, 102, 103, 104, 105, 106]
    assert v[101]["title"] == "Junior Data Analyst (Tashkent)"
    assert v[101]["position"] == "Junior Data Analyst"
    assert v[101]["skills"] == "sql;sql;анализ данных;data analysis"
    assert v[101]["company"] == "Alpha Bank"
    assert v[102]["position"] == "[Remote]"
    assert (v[102]["country"], v[102]["location"]) == ("Uzbekistan", "Samarkand")
    assert v[102]["skills"] == "sql;английский язык;etl-elt"
    assert v[102]["category"] == "Аналитик"
    assert v[104]["location"] == ""
    assert v[105]["title"] is None and v[105]["company"] is None and v[105]["skills"] == ""
    assert v[105]["publish_date"] is None
    assert str(v[103]["publish_date"]) == "2025-09-02"
    assert all(r["country"] == "Uzbekistan" for r in v.values())


def test_dimensions(collection):
    companies = sorted((r["id"], r["name"], r["website"]) for r in collection.companies.collect())
    assert companies == [
        (1, "Alpha Bank", "https://example.org/a"),
        (2, "Капиталбанк", "https://example.org/k"),
        (3, "Beta", None),
    ]
    locations = sorted((r["id"], r["city"]) for r in collection.locations.collect())
    assert locations == [(1, "Ташкент"), (2, "Samarkand"), (3, ""), (4, "Бухара")]
    skills = sorted((r["id"], r["name"]) for r in collection.skills.collect())
    assert [n for _, n in skills] == [
        "sql", "анализ данных", "data analysis", "английский язык", "etl-elt", "python",
        "работа в команде", "отчетность", "подготовка отчетов",
    ]
    links = sorted((r["h_id"], r["skill_id"]) for r in collection.links.collect())
    assert links == [(101, 1), (101, 2), (101, 3), (102, 1), (102, 4), (102, 5),
                     (103, 6), (103, 7), (104, 8), (104, 9), (106, 6), (106, 7)]


def test_views(spark, collection):
    built = {name: f() for name, f in views.view_builders(collection.stored_tables()).items()}
    full = _by(built["vw_vacancies_full"].collect(), "h_id")
    assert (full[101]["min_salary_usd"], full[101]["max_salary_usd"]) == (80.0, 320.0)
    assert (full[102]["min_salary_usd"], full[102]["max_salary_usd"]) == pytest.approx((1080.0, 2160.0))
    assert full[104]["min_salary_usd"] == 90000.0
    demand = {r["skill_name"]: (r["vacancy_count"], r["company_count"]) for r in built["vw_skill_demand"].collect()}
    assert demand["sql"] == (2, 1) and demand["python"] == (2, 2) and demand["etl-elt"] == (1, 1)
    by_cat = _by(built["vw_salary_by_category"].collect(), "category")
    a = by_cat["Аналитик"]
    assert a["vacancy_count"] == 2
    assert (a["avg_min_usd"], a["avg_max_usd"]) == pytest.approx((45540.0, 61080.0))
    assert (a["floor_usd"], a["ceiling_usd"]) == (1000.0, 120000.0)
    trend = sorted(
        ((str(r["publish_date"]), r["vacancies_posted"], r["unique_companies"], r["cumulative_total"])
         for r in built["vw_daily_posting_trend"].collect()),
        key=lambda t: (t[0] != "None", t[0]),
    )
    assert trend == [("None", 1, 0, 1), ("2025-09-01", 2, 1, 3), ("2025-09-02", 2, 1, 5), ("2025-09-03", 1, 1, 6)]
    hiring = _by(built["vw_top_hiring_companies"].collect(), "company")
    assert hiring["Alpha Bank"]["open_positions"] == 2
    assert hiring["Alpha Bank"]["avg_max_salary_usd"] == 320.0
    assert hiring["Капиталбанк"]["avg_max_salary_usd"] is None
    assert hiring[None]["open_positions"] == 1
    heat = {r["city"]: (r["vacancy_count"], r["company_count"], r["avg_min_usd"])
            for r in built["vw_location_heatmap"].collect()}
    assert heat["Ташкент"] == (3, 2, 290.0)


def test_clean_tables(curation):
    v = _by(curation.vacancies.collect(), "h_id")
    assert sorted(v) == [101, 102, 104, 105, 106]
    assert (v[101]["min_salary_usd"], v[101]["max_salary_usd"]) == (Decimal("78.12"), Decimal("312.50"))
    assert v[101]["salary_range_usd"] == "$78 – $312"
    assert v[102]["salary_range_usd"] == "$1080 – $2160"
    assert v[106]["salary_range_usd"] == "Not disclosed"
    assert v[104]["company"] == "Kapitalbank" and v[104]["location"] == "Tashkent"
    assert v[104]["skills"] == "reporting;reporting"
    assert v[105]["skills"] == "not specified" and v[105]["category_en"] == "Other"
    assert v[101]["skills"] == "sql;sql;анализ данных;data analysis"
    assert v[101]["date_label"] == "Sep 01"
    skills = {r["id"]: (r["name"], r["skill_type"]) for r in curation.skills.collect()}
    assert skills == {
        1: ("sql", "Technical"), 2: ("data analysis", "Technical"), 4: ("english", "Language"),
        5: ("etl-elt", "Technical"), 6: ("python", "Technical"), 7: ("teamwork", "Soft"),
        8: ("reporting", "Technical"), 9: ("reporting", "Technical"),
    }
    links = sorted((r["h_id"], r["skill_id"]) for r in curation.links.collect())
    assert links == [(101, 1), (101, 2), (102, 1), (102, 4), (102, 5), (104, 8), (104, 9), (106, 6), (106, 7)]


def test_reports(curation):
    counts = reports.relevant_skill_counts(curation.collection.staged, curation.relevant, curation.lookups)
    typed = typed_skills(counts, curation.lookups)
    types = {r["skill_type"]: r["mentions"] for r in reports.skill_type_demand(typed).collect()}
    assert types == {"Technical": 7, "Soft": 1, "Language": 1}
    tech = reports.top_skills_by_type(typed, {"Technical": 15}).collect()
    assert [(r["name"], r["n"]) for r in tech] == [
        ("reporting", 2), ("sql", 2), ("data analysis", 1), ("etl-elt", 1), ("python", 1)
    ]
    share = {r["category_en"]: r["pct"] for r in reports.category_share(curation.vacancies).collect()}
    assert share == {"Analyst": 40.0, "Data / BI Analyst": 20.0, "Data Scientist": 20.0, "Other": 20.0}
    top = [(r["company"], r["n"]) for r in reports.top_companies(curation.vacancies).collect()]
    assert top == [("Alpha Bank", 2), ("Beta", 1), ("Kapitalbank", 1)]
    peak = reports.peak_day(reports.daily_counts(curation.vacancies)).collect()
    assert [(str(r["publish_date"]), r["n"]) for r in peak] == [("2025-09-01", 2)]
    summary = reports.salary_summary(curation.vacancies).collect()[0]
    assert summary["median_min"] == pytest.approx(579.06)
    assert summary["median_max"] == pytest.approx(1236.25)
    assert (summary["lowest_min"], summary["highest_max"]) == (78.12, 2160.0)
    disclosure = reports.salary_disclosure(curation.vacancies).collect()[0]
    assert (disclosure["total"], disclosure["disclosed"]) == (5, 2)
    ranking = [(r["rank"], r["h_id"]) for r in reports.salary_ranking(curation.vacancies).collect()]
    assert sorted(ranking) == [(1, 101), (2, 102)]
