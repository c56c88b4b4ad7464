"""The six reporting views over the stored tables.

Each view aggregates the posting-sized tables first and joins dimensions to
the aggregated rows, so a hot company or skill never meets a join with all
of its postings.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.currency import VIEWS_AVERAGE, VIEWS_RANGE, VIEWS_STRICT, to_usd, to_usd_double


def _avg_double(c: F.Column) -> F.Column:
    # Exact decimal mean, then one rounding to double.
    return F.avg(c).cast("double")


def vw_vacancies_full(vacancies: DataFrame) -> DataFrame:
    """Stored vacancies with both salary bounds in dollars (views rule)."""
    return vacancies.select(
        "h_id", "title", "position", "category", "publish_date", "company", "country",
        "location", "min_salary", "max_salary", "currency",
        to_usd_double("min_salary", "currency", VIEWS_AVERAGE).alias("min_salary_usd"),
        to_usd_double("max_salary", "currency", VIEWS_AVERAGE).alias("max_salary_usd"),
        "skills",
    )


def vw_skill_demand(vacancies: DataFrame, skills: DataFrame, links: DataFrame) -> DataFrame:
    """Per linked skill: postings asking for it and distinct companies."""
    linked = links.join(vacancies.select("h_id", "company"), "h_id")
    per_skill = linked.groupBy("skill_id").agg(
        F.count(F.lit(1)).alias("vacancy_count"),
        F.count_distinct("company").alias("company_count"),
    )
    return per_skill.join(skills.select(F.col("id").alias("skill_id"), "name"), "skill_id").select(
        F.col("name").alias("skill_name"), "vacancy_count", "company_count"
    )


def vw_salary_by_category(vacancies: DataFrame) -> DataFrame:
    """Per non-NULL raw category: postings, average dollar bounds, lowest
    minimum and highest maximum (euros unconverted for the last two)."""
    return (
        vacancies.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("vacancy_count"),
            _avg_double(to_usd("min_salary", "currency", VIEWS_AVERAGE)).alias("avg_min_usd"),
            _avg_double(to_usd("max_salary", "currency", VIEWS_AVERAGE)).alias("avg_max_usd"),
            F.min(to_usd("min_salary", "currency", VIEWS_RANGE)).cast("double").alias("floor_usd"),
            F.max(to_usd("max_salary", "currency", VIEWS_RANGE)).cast("double").alias("ceiling_usd"),
        )
    )


def vw_daily_posting_trend(vacancies: DataFrame) -> DataFrame:
    """Per publication day (NULL day included): postings, distinct companies
    and the running total in date order with the NULL day first."""
    daily = vacancies.groupBy("publish_date").agg(
        F.count(F.lit(1)).alias("vacancies_posted"),
        F.count_distinct("company").alias("unique_companies"),
    )
    # One row per day, so the unpartitioned running window is small.
    running = Window.orderBy(F.asc_nulls_first("publish_date")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("cumulative_total", F.sum("vacancies_posted").over(running))


def vw_top_hiring_companies(vacancies: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company (NULL company included) and its website: open positions,
    first and last posting day and average dollar maximum (strict rule)."""
    per_company = vacancies.groupBy("company").agg(
        F.count(F.lit(1)).alias("open_positions"),
        F.min("publish_date").alias("first_posted"),
        F.max("publish_date").alias("last_posted"),
        _avg_double(to_usd("max_salary", "currency", VIEWS_STRICT)).alias("avg_max_salary_usd"),
    )
    sites = companies.select(F.col("name").alias("company"), "website")
    return per_company.join(sites, "company", "left").select(
        "company", "website", "open_positions", "first_posted", "last_posted", "avg_max_salary_usd"
    )


def vw_location_heatmap(vacancies: DataFrame) -> DataFrame:
    """Per (country, city): postings, distinct companies and the average
    dollar minimum (strict rule)."""
    return vacancies.groupBy("country", F.col("location").alias("city")).agg(
        F.count(F.lit(1)).alias("vacancy_count"),
        F.count_distinct("company").alias("company_count"),
        _avg_double(to_usd("min_salary", "currency", VIEWS_STRICT)).alias("avg_min_usd"),
    )


def view_builders(tables: Mapping[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """The six views over the five stored tables. A view looks up only the
    tables it reads, when it is built."""
    return {
        "vw_vacancies_full": lambda: vw_vacancies_full(tables["vacancies"]),
        "vw_skill_demand": lambda: vw_skill_demand(tables["vacancies"], tables["skills"], tables["vacancy_skill"]),
        "vw_salary_by_category": lambda: vw_salary_by_category(tables["vacancies"]),
        "vw_daily_posting_trend": lambda: vw_daily_posting_trend(tables["vacancies"]),
        "vw_top_hiring_companies": lambda: vw_top_hiring_companies(tables["vacancies"], tables["companies"]),
        "vw_location_heatmap": lambda: vw_location_heatmap(tables["vacancies"]),
    }
