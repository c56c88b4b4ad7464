"""Small landed collections built in the tests.

All postings, companies, pages and skills here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from hirelake import schemas

LANDED = dt.datetime(2025, 9, 5, 8, 0, 0)
FETCHED = dt.datetime(2025, 9, 5, 7, 0, 0)


def _doc(seq, id_, name=None, published_at=None, employer=None, area=None, salary=None, skills=None,
         roles=None, specs=None, run_id=1):
    return (
        seq, id_, name, published_at,
        None if employer is None else {"name": employer[0], "alternate_url": employer[1]},
        None if area is None else {"name": area},
        None if salary is None else {"from": salary[0], "to": salary[1], "currency": salary[2]},
        None if skills is None else [{"name": s} for s in skills],
        None if roles is None else [{"id": None, "name": r} for r in roles],
        None if specs is None else [{"profarea_name": p, "name": n} for p, n in specs],
        run_id, LANDED,
    )


def golden_docs(spark: SparkSession) -> DataFrame:
    """Seven landed documents of six postings; the last repeats an id."""
    d = Decimal
    rows = [
        _doc(1, "101", "  Junior   Data Analyst (Tashkent) ", "2025-09-01T01:30:00+0500",
             ("Alpha  Bank", "https://example.org/a"), "Ташкент", (d("1000000"), d("4000000"), "UZS"),
             ["SQL", " sql ", "Анализ данных", "Data Analysis"], ["BI-аналитик, аналитик данных"]),
        _doc(2, "102", "[Remote]", "2025-09-01T12:00:00+0300", ("Alpha Bank", "https://example.org/b"),
             "Uzbekistan, Samarkand, Center", (d("1000"), d("2000"), "EUR"),
             ["SQL", "Английский язык", "ETL—ELT"], [], [("", "Аналитик")]),
        _doc(3, "103", "BI Developer", "2025-09-02T09:00:00+0300", ("Капиталбанк", "https://example.org/k"),
             "Ташкент", (d("500"), None, "USD"), ["Python", "Работа в команде"], ["Программист, разработчик"]),
        _doc(4, "104", "Analyst", "2025-09-02T10:00:00+0300", ("Капиталбанк", "https://example.org/k"),
             None, (d("90000"), d("120000"), "RUR"), ["Отчетность", "Подготовка отчетов"], ["Аналитик"]),
        _doc(5, "105", "   ", None, None, "Ташкент", None, ["", "  "]),
        _doc(6, "106", "Data Scientist", "2025-09-03T10:00:00+0300", ("Beta", None), "Бухара",
             (None, d("3000"), "USD"), ["Python", "Работа в команде"], ["Дата-сайентист"]),
        _doc(7, "101", "Repeat", None, ("Gamma", None), None, None, ["Rust"]),
    ]
    return spark.createDataFrame(rows, schemas.POSTING_DOC)


def pages_listing(spark: SparkSession, ids_by_run: dict[int, list[str]], search: str = "data analyst") -> DataFrame:
    """One good search page per run listing the given ids."""
    rows = [
        (run_id, search, 0, 1, [{"id": i} for i in ids], FETCHED) for run_id, ids in ids_by_run.items()
    ]
    return spark.createDataFrame(rows, schemas.SEARCH_PAGE)


def golden_pages(spark: SparkSession) -> DataFrame:
    return pages_listing(spark, {1: ["101", "102", "103", "104", "105", "106"]})


def lookups(spark: SparkSession):
    """Dictionaries, skill types and the allowlist the golden fixture needs."""
    from hirelake.sources.landed import Lookups

    label_rows = [
        ("category", "BI-аналитик, аналитик данных", "Data / BI Analyst"),
        ("category", "Дата-сайентист", "Data Scientist"),
        ("category", "Бизнес-аналитик", "Business Analyst"),
        ("category", "Аналитик", "Analyst"),
        ("category", "Программист, разработчик", "Developer"),
        ("location", "Ташкент", "Tashkent"),
        ("location", "Бухара", "Bukhara"),
        ("skill_pass1", "анализ данных", "data analysis"),
        ("skill_pass1", "английский язык", "english"),
        ("skill_pass1", "работа в команде", "teamwork"),
        ("skill_pass2", "отчетность", "reporting"),
        ("skill_pass2", "подготовка отчетов", "reporting"),
        ("company", "Капиталбанк", "Kapitalbank"),
    ]
    allow = ["Data / BI Analyst", "Data Scientist", "Business Analyst", "Analyst", "Other"]
    classes = [("teamwork", "Soft"), ("english", "Language"), ("sql", "Technical")]
    return Lookups(
        label_map=spark.createDataFrame(label_rows, schemas.LABEL_MAP),
        skill_classes=spark.createDataFrame(classes, schemas.SKILL_CLASSES),
        category_allowlist=spark.createDataFrame([(a,) for a in allow], schemas.CATEGORY_ALLOWLIST),
    )
