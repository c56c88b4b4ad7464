"""Reports over the stored and clean tables.

Rankings use ``orderBy(...).limit(k)``, which Spark runs as a distributed
top-k (each task keeps k rows); only the k winners are numbered. Medians are
exact and interpolate between the two middle values. That of all postings is
selected by ranges of amounts (``exact_medians``); those of single companies,
skills and cities keep a value-to-count map per group. Skills are counted by their
names, which are unique, so these reports need no ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.ids import with_dense_ids
from hirelake.functions.joins import join_dimension
from hirelake.functions.lookup import translate
from hirelake.functions.medians import exact_medians
from hirelake.functions.text import has_russian_letter, name_key
from hirelake.operators.dimensions import posting_skill_names
from hirelake.sources.landed import Lookups


def _count() -> F.Column:
    return F.count(F.lit(1))


def ranked_top(df: DataFrame, k: int, order: list[F.Column], rank_type: str = "int") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` column."""
    top = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast(rank_type))


def table_counts(tables: dict[str, DataFrame], links: DataFrame) -> DataFrame:
    """(table_name, row_count) for each table, plus distinct skills in use."""
    parts = [t.select(F.lit(name).alias("table_name"), _count().alias("row_count"))
             for name, t in tables.items()]
    parts.append(
        links.select(
            F.lit("skills_in_use").alias("table_name"),
            F.count_distinct("skill_id").alias("row_count"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(table: DataFrame) -> DataFrame:
    """Per column: Spark type, NULL count and non-NULL count, from one pass."""
    fields = table.schema.fields
    counts = table.select(
        _count().alias("_rows"), *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)]
    )
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
                        F.col(f"_nn{i}").alias("non_nulls"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("p")
    )
    return stacked.select("p.*")


def value_counts(df: DataFrame, column: str, label: str | None = None) -> DataFrame:
    """(column_name, value, n) for the non-NULL values of ``column``."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(_count().alias("n"))
        .select(F.lit(label or column).alias("column_name"), "value", "n")
    )


def category_share(clean: DataFrame) -> DataFrame:
    """Postings and percentage (1 decimal, half to even) per English category."""
    per = clean.groupBy("category_en").agg(_count().alias("n"))
    # One row per category, so the unpartitioned total is small.
    per = per.withColumn("_all", F.sum("n").over(Window.partitionBy()))
    # Tenths of a percent in whole numbers, so no quotient is rounded twice.
    per = per.withColumns({"_tenths": F.expr("n * 1000 div _all"), "_rest": F.expr("2 * (n * 1000 % _all)")})
    up = (F.col("_rest") > F.col("_all")) | ((F.col("_rest") == F.col("_all")) & (F.col("_tenths") % 2 == 1))
    tenths = F.col("_tenths") + F.when(up, 1).otherwise(0)
    return per.select("category_en", "n", (tenths / F.lit(10.0)).alias("pct"))


def daily_counts(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("publish_date").isNotNull()).groupBy("publish_date").agg(_count().alias("n"))


def peak_day(daily: DataFrame) -> DataFrame:
    """The day with the most postings; the earliest day wins a tie."""
    return daily.orderBy(F.desc("n"), F.asc("publish_date")).limit(1)


def skill_demand(staged: DataFrame) -> DataFrame:
    """Per skill name: postings asking for it and distinct companies. Counted by
    name, which is as good as an id: normalized names are unique."""
    names = posting_skill_names(staged, keep=["company"])
    return names.groupBy(F.col("name").alias("skill_name")).agg(
        _count().alias("vacancy_count"), F.count_distinct("company").alias("company_count")
    )


def relevant_skill_counts(staged: DataFrame, relevant: DataFrame, lookups: Lookups) -> DataFrame:
    """(name, n): relevant postings per skill name after the first translation pass,
    which gives synonyms one name."""
    names = translate(posting_skill_names(staged), "name", lookups.dictionary("skill_pass1")).distinct()
    return names.join(relevant.select("h_id"), "h_id", "left_semi").groupBy("name").agg(_count().alias("n"))


def skill_type_demand(typed: DataFrame) -> DataFrame:
    """Mentions per skill type, from (name, skill_type, n) of each skill."""
    return typed.groupBy("skill_type").agg(F.sum("n").alias("mentions"))


def salary_disclosure(clean: DataFrame) -> DataFrame:
    """Total, disclosed (dollar minimum known) and undisclosed postings with
    percentages; NULL percentages when there are no postings."""
    agg = clean.agg(_count().alias("total"), F.count("min_salary_usd").alias("disclosed"))

    def pct(c: str) -> F.Column:
        return F.try_divide(F.col(c) * F.lit(100.0), F.col("total").cast("double"))

    return agg.select(
        "total",
        "disclosed",
        (F.col("total") - F.col("disclosed")).alias("undisclosed"),
    ).select("*", pct("disclosed").alias("disclosed_pct"), pct("undisclosed").alias("undisclosed_pct"))


def salary_summary(clean: DataFrame) -> DataFrame:
    """Median and extreme dollar bounds of postings that disclose a minimum."""
    bounds = clean.filter(F.col("min_salary_usd").isNotNull()).select(
        F.explode(F.create_map(F.lit("min"), "min_salary_usd", F.lit("max"), "max_salary_usd")).alias("bound", "usd")
    )

    def of(bound: str, value: str) -> F.Column:
        return F.when(F.col("bound") == bound, F.col(value))

    extremes = bounds.groupBy("bound").agg(F.min("usd").cast("double").alias("lowest"), F.max("usd").cast("double").alias("highest"))
    return extremes.join(exact_medians(bounds, "bound", "usd"), "bound", "left").agg(
        F.max(of("min", "median")).alias("median_min"),
        F.max(of("max", "median")).alias("median_max"),
        F.max(of("min", "lowest")).alias("lowest_min"),
        F.max(of("max", "highest")).alias("highest_max"),
    )


def headline_kpis(clean: DataFrame) -> DataFrame:
    """Postings, distinct companies and the salary disclosure rate."""
    return clean.agg(
        _count().alias("postings"),
        F.count_distinct("company").alias("companies"),
        F.try_divide(F.count("min_salary_usd") * F.lit(100.0), _count().cast("double")).alias(
            "disclosure_pct"
        ),
    )


def top_skills(counts: DataFrame, k: int) -> DataFrame:
    """(rank, name, n): the k skills with the most postings, from (name, n) of each."""
    return ranked_top(counts, k, [F.desc("n"), F.asc("name")]).select("rank", "name", "n")


def top_skills_by_type(typed: DataFrame, limits: dict[str, int]) -> DataFrame:
    """(skill_type, rank, name, n) for each type in ``limits``, from (name,
    skill_type, n) of each skill; skills that share a name by now count together."""
    totals = typed.groupBy("skill_type", "name").agg(F.sum("n").alias("n"))
    out = None
    for skill_type, k in limits.items():
        part = ranked_top(totals.filter(F.col("skill_type") == skill_type), k, [F.desc("n"), F.asc("name")])
        part = part.select("skill_type", "rank", "name", "n")
        out = part if out is None else out.unionByName(part)
    return out


def top_companies(clean: DataFrame, k: int = 10) -> DataFrame:
    per = clean.filter(F.col("company").isNotNull()).groupBy("company").agg(_count().alias("n"))
    return ranked_top(per, k, [F.desc("n"), F.asc("company")]).select("rank", "company", "n")


def salary_ranking(clean: DataFrame) -> DataFrame:
    """Every posting disclosing a dollar minimum, ranked by it (then h_id).
    The rank is a dense global numbering computed range by range."""
    d = clean.filter(F.col("min_salary_usd").isNotNull()).select(
        "h_id",
        "company",
        "category_en",
        "min_salary_usd",
        "max_salary_usd",
        F.coalesce("max_salary_usd", "min_salary_usd").alias("plot_max"),
        "salary_range_usd",
    )
    ranked = with_dense_ids(d, ["min_salary_usd", "h_id"], id_col="rank", id_type="bigint")
    return ranked.select(
        "rank", "h_id", "company", "category_en", "min_salary_usd", "max_salary_usd", "plot_max",
        "salary_range_usd",
    )


def skill_demand_by_category(clean_links: DataFrame, clean_skills: DataFrame, clean: DataFrame) -> DataFrame:
    """(category_en, skill_name, mentions, postings)."""
    linked = clean_links.join(clean.select("h_id", "category_en"), "h_id")
    names = clean_skills.select(F.col("id").alias("skill_id"), F.col("name").alias("skill_name"))
    named = join_dimension(linked, names, "skill_id", spread_by=["h_id"])
    return named.groupBy("category_en", "skill_name").agg(
        _count().alias("mentions"), F.count_distinct("h_id").alias("postings")
    )


def salary_by_skill(clean_links: DataFrame, clean_skills: DataFrame, clean: DataFrame) -> DataFrame:
    """Per clean skill name: postings disclosing a dollar minimum and the
    median of that minimum (each posting counted once per name)."""
    paid = clean.filter(F.col("min_salary_usd").isNotNull()).select("h_id", "min_salary_usd")
    linked = clean_links.join(paid, "h_id")
    names = clean_skills.select(F.col("id").alias("skill_id"), F.col("name").alias("skill_name"))
    named = join_dimension(linked, names, "skill_id", spread_by=["h_id"])
    once = named.select("skill_name", "h_id", "min_salary_usd").distinct()
    return once.groupBy("skill_name").agg(
        _count().alias("postings"), F.median("min_salary_usd").cast("double").alias("median_min_usd")
    )


def salary_by_location(clean: DataFrame) -> DataFrame:
    return clean.groupBy("location").agg(
        _count().alias("postings"),
        F.count("min_salary_usd").alias("disclosed"),
        F.median("min_salary_usd").cast("double").alias("median_min_usd"),
    )


def company_salary_profile(clean: DataFrame) -> DataFrame:
    """Per company: relevant postings, those disclosing a dollar minimum, and
    the median bounds of these."""
    disclosed = F.col("min_salary_usd").isNotNull()
    return clean.filter(F.col("company").isNotNull()).groupBy("company").agg(
        _count().alias("postings"),
        F.count("min_salary_usd").alias("disclosed"),
        F.median("min_salary_usd").cast("double").alias("median_min_usd"),
        F.median(F.when(disclosed, F.col("max_salary_usd"))).cast("double").alias("median_max_usd"),
    )


def time_on_board(clean: DataFrame, listed: DataFrame, pages: DataFrame) -> DataFrame:
    """Survival of postings on the board: (category_en, days, at_risk, closed,
    open_share).

    A posting is observed from the first to the last day a run listed it. It
    closed if a search that listed it ran again on a later day; else it was
    still open when last looked for, and counts only while it was observed.
    ``open_share`` is the product-limit estimate of postings open after so many
    days."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.min("fetched_at")) / 86_400_000_000).cast("int"))
    days = pages.groupBy("run_id").agg(day.alias("day"))  # in UTC, whatever the session's zone
    runs = listed.join(days, "run_id").select("search", "day", F.expr("try_cast(id as bigint)").alias("h_id"))
    last_look = runs.groupBy("search").agg(F.max("day").alias("last_look"))
    # One row per posting and search, then one per posting.
    seen = runs.groupBy("h_id", "search").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    seen = seen.join(last_look, "search", "left").groupBy("h_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("last_look").alias("last_look")
    )
    observed = clean.select("h_id", "category_en").join(seen, "h_id")
    per_days = observed.groupBy("category_en", F.date_diff("last", "first").alias("days")).agg(
        _count().alias("n"), F.count_if(F.col("last_look") > F.col("last")).alias("closed")
    )
    # One row per category and day count: these windows are small.
    later = Window.partitionBy("category_en").orderBy(F.desc("days"))
    earlier = Window.partitionBy("category_en").orderBy("days")
    at_risk = per_days.withColumn("at_risk", F.sum("n").over(later))
    stay = F.lit(1.0) - F.col("closed") / F.col("at_risk")
    # A product by way of logarithms; once a share is 0 it stays 0.
    share = F.when(F.min(stay).over(earlier) <= 0, F.lit(0.0)).otherwise(
        F.exp(F.sum(F.when(stay > 0, F.ln(stay))).over(earlier))
    )
    return at_risk.select("category_en", "days", "at_risk", "closed", share.alias("open_share"))


def skill_demand_trend(clean_links: DataFrame, clean_skills: DataFrame, clean: DataFrame) -> DataFrame:
    """(skill_name, month, postings): relevant postings per clean skill name
    and publication month (first day of the month), each posting once per
    name even when two ids share it."""
    dated = clean.filter(F.col("publish_date").isNotNull()).select(
        "h_id", F.trunc("publish_date", "month").alias("month")
    )
    linked = clean_links.join(dated, "h_id")
    names = clean_skills.select(F.col("id").alias("skill_id"), F.col("name").alias("skill_name"))
    named = join_dimension(linked, names, "skill_id", spread_by=["h_id"])
    return named.groupBy("skill_name", "month").agg(F.count_distinct("h_id").alias("postings"))


def year_over_year(clean: DataFrame) -> DataFrame:
    """Per category and publication month: postings and the median dollar minimum,
    with the same two figures of the month a year before. These are NULL if the
    category had no posting in that month."""
    month = F.struct("category_en", F.trunc("publish_date", "month").alias("month"))
    dated = clean.filter(F.col("publish_date").isNotNull()).select(month.alias("_month"), "min_salary_usd")
    counts = dated.groupBy("_month").agg(_count().alias("postings"))
    months = counts.join(exact_medians(dated, "_month", "min_salary_usd"), "_month", "left").select(
        "_month.*", "postings", F.col("median").alias("median_min_usd")
    )
    number = F.year("month") * 12 + F.month("month")
    year_before = Window.partitionBy("category_en").orderBy(number).rangeBetween(-12, -12)
    return months.withColumns({
        "postings_before": F.first("postings").over(year_before),
        "median_before": F.first("median_min_usd").over(year_before),
    })


def monthly_company_trend(vacancies: DataFrame) -> DataFrame:
    v = vacancies.filter(F.col("company").isNotNull() & F.col("publish_date").isNotNull())
    return v.groupBy("company", F.trunc("publish_date", "month").alias("month")).agg(_count().alias("postings"))


def untranslated(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` still contains a Russian letter."""
    return df.filter(has_russian_letter(column))


def company_name_variants(vacancies: DataFrame) -> DataFrame:
    """Exact company names sharing a case- and spacing-insensitive form with
    another exact name: (norm, company, n, variants)."""
    per = (
        vacancies.filter(F.col("company").isNotNull())
        .groupBy("company")
        .agg(_count().alias("n"))
        .withColumn("norm", name_key("company"))
    )
    variants = per.groupBy("norm").agg(_count().alias("variants"))
    return (
        per.join(variants.filter(F.col("variants") >= 2), "norm")
        .select("norm", "company", "n", "variants")
    )
