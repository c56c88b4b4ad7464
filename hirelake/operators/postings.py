"""Posting deduplication and flattening.

The first landed copy of each posting id wins: later copies, even with
changed content, leave no trace. "First" is the smallest ``seq``, never
arrival order inside a task. The winner is chosen with a ``min_by``
aggregate rather than a window, so partial aggregation collapses an id that
landed many times before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions import text
from hirelake.schemas import VACANCY_COLUMNS


def _h_id() -> Column:
    """The posting id as a 64-bit integer."""
    return F.col("id").cast("bigint")


def document_values() -> list[Column]:
    """The values of a document that parsing starts from, as plain columns."""
    return [
        "landed_at",
        F.col("name").alias("title"),
        text.category_text("professional_roles", "specializations").alias("category"),
        text.date_text("published_at").alias("published"),
        F.col("employer.name").alias("company"),
        F.col("employer.alternate_url").alias("website"),
        F.col("area.name").alias("area"),
        F.col("salary.from").alias("min_salary"),
        F.col("salary.to").alias("max_salary"),
        F.col("salary.currency").alias("currency"),
        F.col("key_skills.name").alias("key_skills"),
    ]


def first_copies(
    docs: DataFrame, keys: DataFrame | None = None, per: list[str] | None = None
) -> DataFrame:
    """One row per posting (per h_id, or per h_id and the ``per`` document
    columns other than seq, such as run_id):
    the ``document_values`` of its smallest-seq document, plus first_seq,
    first_run, copies (distinct seq) and runs (distinct run_id).

    ``docs`` are landed documents (identical copies may repeat); ``keys``,
    when given, are the (seq, id, run_id) rows that count. The winner of
    each posting is found on those narrow columns; the wide documents are
    then joined once on the winning seq.
    """
    per = per or []
    narrow = (keys if keys is not None else docs).select("seq", "id", "run_id", *per)
    grouping = [_h_id().alias("h_id")] + [F.col(c) for c in per]
    winners = narrow.groupBy(*grouping).agg(
        F.min("seq").alias("first_seq"),
        F.count_distinct("seq").alias("copies"),
        F.count_distinct("run_id").alias("runs"),
    )
    # Identical copies share their seq, so one row per seq remains. Keyed by
    # seq alone, the step lets unused document columns be pruned down to the
    # scan, and after a join shuffled by seq it needs no further exchange.
    # Only the values that parsing uses are shuffled, not the nested documents.
    values = docs.select("seq", *{"run_id", *per}, *document_values())
    wide = values.join(
        winners.select("h_id", "first_seq", "copies", "runs"), F.col("seq") == F.col("first_seq")
    ).dropDuplicates(["seq"])
    return wide.select(
        "h_id",
        "first_seq",
        F.col("run_id").alias("first_run"),
        "copies",
        "runs",
        *[c for c in values.columns if c not in ("seq", "run_id", *per)],
        *[F.col(c) for c in per],
    )


def dedup_summary(first: DataFrame) -> DataFrame:
    """The deduplication result: h_id, first_seq, first_run, copies, runs."""
    return first.select("h_id", "first_seq", "first_run", "copies", "runs")


def parsed_columns(skill_names: Column | None = None) -> list[Column]:
    """The 12 stored vacancy columns computed from a document's values, and from
    its normalized ``skill_names`` where they are known already."""
    if skill_names is None:
        skill_names = F.transform("key_skills", text.normalize_skill)
    country, city = text.split_area("area")
    title = text.clean_text("title")
    return [
        F.col("h_id").cast("bigint").alias("h_id"),
        title.alias("title"),
        text.infer_position(title).alias("position"),
        text.clean_text("category").alias("category"),
        text.publish_date("published").alias("publish_date"),
        text.clean_text("company").alias("company"),
        text.skill_list_text(skill_names).alias("skills"),
        country.alias("country"),
        city.alias("location"),
        F.col("min_salary"),
        F.col("max_salary"),
        F.col("currency"),
    ]


def parse_postings(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flatten posting documents (with an ``h_id`` column) into the 12-column
    vacancies row, keeping the ``keep`` columns alongside."""
    keep = keep or []
    kept = [F.col(c).alias(f"_kept_{c}") for c in keep]
    values = docs.select("h_id", *document_values(), *kept)
    return values.select(*parsed_columns(), *[F.col(f"_kept_{c}").alias(c) for c in keep])


def staged_postings(first: DataFrame) -> DataFrame:
    """Parsed first copies with what the dimensions need: first_seq,
    first_run, landed_at, the employer's page and the skill names, each raw
    (``key_skills``) and normalized (``skill_names``)."""
    named = first.withColumn("skill_names", F.transform("key_skills", text.normalize_skill))
    return named.select(
        *parsed_columns(F.col("skill_names")),
        "first_seq",
        "first_run",
        "landed_at",
        "website",
        "key_skills",
        "skill_names",
    )


def content_digest(columns: list[str]) -> Column:
    """A SHA-256 digest (hexadecimal) of the columns' values; NULL and '' differ."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def vacancies(staged: DataFrame) -> DataFrame:
    """The stored vacancies table: exactly the 12 columns, or those of them that
    ``staged`` was reduced to."""
    return staged.select(*[c for c in VACANCY_COLUMNS if c in staged.columns])


def posting_changes(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Postings whose parsed content differs between runs.

    Per id and run the smallest-seq admitted copy (``keys`` says which
    landings are admitted) is parsed; a posting is reported when at least
    two runs' parsed rows differ (NULLs compare equal).
    """
    per_run = first_copies(docs, keys=keys, per=["run_id"])
    # Runs are compared by digests, so that no content is moved again.
    parsed = per_run.select(*parsed_columns(), "run_id").select(
        "h_id", "run_id", F.unhex(content_digest(VACANCY_COLUMNS)).alias("content"), "min_salary", "max_salary", "currency"
    )
    pay = F.struct("min_salary", "max_salary", "currency")
    # Dealt by posting once, for both groupings.
    versions = parsed.repartition("h_id").groupBy("h_id", "content").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
        F.first(pay).alias("pay"),
    )
    changes = versions.groupBy("h_id").agg(
        F.sum("runs").alias("runs"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
        (F.min("pay") != F.max("pay")).alias("salary_changed"),
    )
    return changes.filter(F.col("versions") >= 2)


def publication_lag(staged: DataFrame) -> DataFrame:
    """Postings per day of lag between publication and the first landing
    (UTC calendar date of the landing minus the publish date)."""
    landed_day = F.date_from_unix_date(
        F.floor(F.unix_micros("landed_at") / F.lit(86_400_000_000)).cast("int")
    )
    lagged = staged.filter(F.col("publish_date").isNotNull()).select(
        F.date_diff(landed_day, F.col("publish_date")).cast("int").alias("lag_days")
    )
    return lagged.groupBy("lag_days").agg(F.count(F.lit(1)).alias("postings"))
