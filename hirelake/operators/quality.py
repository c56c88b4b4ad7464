"""Data-quality reports: schema rules before writing, salary sanity,
dictionary coverage, and per-run and per-search collection audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import DEFAULT_CITY
from hirelake.sources.landed import Lookups

# Text length limits of the stored schema, in characters.
LENGTH_LIMITS = {
    "vacancies": {
        "title": 500, "position": 255, "category": 255, "company": 255,
        "country": 100, "location": 100, "currency": 10,
    },
    "companies": {"name": 255, "website": 500},
    "locations": {"country": 100, "city": 100},
    "skills": {"name": 255},
}
PRIMARY_KEYS = {
    "vacancies": ["h_id"],
    "companies": ["id"],
    "locations": ["id"],
    "skills": ["id"],
    "vacancy_skill": ["h_id", "skill_id"],
}
NOT_NULL = {"companies": ["name"], "skills": ["name"], "locations": ["country"]}
UNIQUE = {"skills": ["name"]}
KNOWN_CURRENCIES = ["UZS", "USD", "EUR"]


def _rule(table: str, rule: str, violations: F.Column) -> F.Column:
    return F.struct(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), violations.cast("bigint").alias("violations")
    )


def _shared_key_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key has a NULL part or is shared with another row."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return per_key.agg(F.sum(F.when(null_key | (F.col("n") > 1), F.col("n")).otherwise(0)).alias("v"))


def constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, violations) for every rule of the stored schema,
    zero counts included."""
    parts: list[DataFrame] = []
    for table, keys in PRIMARY_KEYS.items():
        parts.append(_shared_key_rows(tables[table], keys).select(_rule(table, "pk", F.coalesce("v", F.lit(0))).alias("r")))
    for table, cols in UNIQUE.items():
        for c in cols:
            shared = (
                tables[table].filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
                .agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("v"))
            )
            parts.append(shared.select(_rule(table, f"unique:{c}", F.coalesce("v", F.lit(0))).alias("r")))
    for table in ["vacancies", "companies", "locations", "skills"]:
        checks = [
            _rule(table, f"not_null:{c}", F.count_if(F.col(c).isNull())) for c in NOT_NULL.get(table, [])
        ] + [
            _rule(table, f"length:{c}", F.count_if(F.length(c) > limit))
            for c, limit in LENGTH_LIMITS.get(table, {}).items()
        ]
        if checks:
            parts.append(tables[table].select(F.explode(F.array(*checks)).alias("r")))
    links = tables["vacancy_skill"]
    for col, ref, ref_col in [("h_id", "vacancies", "h_id"), ("skill_id", "skills", "id")]:
        keys = tables[ref].select(F.col(ref_col).alias(col)).filter(F.col(col).isNotNull()).distinct()
        orphans = links.join(keys, col, "left_anti").agg(F.count(F.lit(1)).alias("v"))
        parts.append(orphans.select(_rule("vacancy_skill", f"fk:{col}", F.col("v")).alias("r")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("r.*")


def salary_outliers(vacancies: DataFrame) -> DataFrame:
    """(h_id, rule) for each salary sanity rule a stored posting breaks."""
    lo, hi, cur = F.col("min_salary"), F.col("max_salary"), F.col("currency")
    any_bound = lo.isNotNull() | hi.isNotNull()
    rules = [
        ("min_above_max", lo.isNotNull() & hi.isNotNull() & (lo > hi)),
        ("non_positive", F.coalesce(lo <= 0, F.lit(False)) | F.coalesce(hi <= 0, F.lit(False))),
        ("unknown_currency", any_bound & (cur.isNull() | ~F.coalesce(cur.isin(*KNOWN_CURRENCIES), F.lit(False)))),
    ]
    flagged = vacancies.select(
        "h_id",
        F.explode(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])).alias("rule"),
    )
    return flagged.filter(F.col("rule").isNotNull())


def dictionary_gaps(
    vacancies: DataFrame, skills: DataFrame, links: DataFrame, lookups: Lookups
) -> DataFrame:
    """(dict, value, n): values no dictionary source covers, with counts.
    Each source is aggregated first; only the aggregated values meet the
    dictionary."""
    def gaps(values: DataFrame, name: str) -> DataFrame:
        covered = lookups.dictionary(name).select(F.col("source").alias("value"))
        return values.join(covered, "value", "left_anti").select(F.lit(name).alias("dict"), "value", "n")

    def counted(df: DataFrame, expr: F.Column) -> DataFrame:
        return df.select(expr.alias("value")).filter(F.col("value").isNotNull()).groupBy("value").agg(
            F.count(F.lit(1)).alias("n")
        )

    city = F.when(F.col("location").isNull() | (F.col("location") == ""), F.lit(DEFAULT_CITY)).otherwise(
        F.col("location")
    )
    per_skill = links.groupBy("skill_id").agg(F.count(F.lit(1)).alias("n"))
    skill_values = skills.join(per_skill.withColumnRenamed("skill_id", "id"), "id", "left").select(
        F.col("name").alias("value"), F.coalesce(F.col("n"), F.lit(0)).alias("n")
    )
    return (
        gaps(counted(vacancies, F.col("category")), "category")
        .unionByName(gaps(counted(vacancies, city), "location"))
        .unionByName(gaps(skill_values, "skill_pass1"))
        .unionByName(gaps(counted(vacancies, F.col("company")), "company"))
    )


def run_summary(pages: DataFrame, docs: DataFrame, listed: DataFrame, admitted: DataFrame) -> DataFrame:
    """Per run: pages landed, ids listed, documents landed, kept, rejected,
    and postings first seen in the run. Each source is counted per run and
    the small per-run rows are summed; missing counts are 0.

    Only keys are read: ``admitted`` has the (seq, id, run_id) of the landings
    that are kept, and what is not kept is rejected."""
    zero = F.lit(0).cast("bigint")
    metrics = ["pages", "listed", "landed", "kept", "new_postings"]

    def part(df: DataFrame, metric: str, value: F.Column) -> DataFrame:
        counted = df.groupBy("run_id").agg(value.alias(metric))
        return counted.select("run_id", *[F.col(m) if m == metric else zero.alias(m) for m in metrics])

    firsts = admitted.groupBy(F.col("id").cast("bigint").alias("h_id")).agg(F.min_by("run_id", "seq").alias("run_id"))
    parts = [
        part(pages, "pages", F.count_distinct("page")),
        part(listed, "listed", F.count(F.lit(1))),
        part(docs, "landed", F.count_distinct("seq")),
        part(admitted, "kept", F.count_distinct("seq")),
        part(firsts, "new_postings", F.count(F.lit(1))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    summed = out.groupBy("run_id").agg(*[F.sum(m).cast("bigint").alias(m) for m in metrics])
    return summed.select(
        "run_id", "pages", "listed", "landed", "kept", (F.col("landed") - F.col("kept")).alias("rejected"), "new_postings"
    )


def search_coverage(listed: DataFrame, admitted: DataFrame) -> DataFrame:
    """Per search text: runs, ids listed, ids found with a document under
    one of its runs, and found ids no run of another search listed."""
    listed_pairs = listed.select("search", "id").distinct()
    searches_per_id = listed_pairs.groupBy("id").agg(F.count(F.lit(1)).alias("n_searches"))
    found = (
        admitted.select("run_id", "id").distinct()
        .join(listed.select("run_id", "id", "search"), ["run_id", "id"])
        .select("search", "id").distinct()
        .join(searches_per_id, "id")
    )
    per_found = found.groupBy("search").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("n_searches") == 1).alias("only_here"),
    )
    per_listed = listed.groupBy("search").agg(
        F.count_distinct("run_id").alias("runs"), F.count_distinct("id").alias("listed")
    )
    return per_listed.join(per_found, "search", "left").select(
        "search", "runs", "listed",
        F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"),
        F.coalesce("only_here", F.lit(0)).cast("bigint").alias("only_here"),
    )
