"""Curation: defaults, dollar amounts, English labels, skill merging.

Dictionary lookups are exact (code point) matches against ``label_map``.
Spark broadcasts the dictionaries, so the posting-sized tables are not
shuffled for a lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions import currency
from hirelake.functions.joins import join_dimension
from hirelake.functions.lookup import dictionary_map, translate
from hirelake.functions.text import DEFAULT_CITY, DEFAULT_COUNTRY, strip_ws
from hirelake.schemas import CLEAN_VACANCIES
from hirelake.sources.landed import Lookups

# Spark looks through a map entry by entry, so larger dictionaries are joined.
MAP_ENTRIES = 2_000
NO_SKILLS = "not specified"
NOT_DISCLOSED = "Not disclosed"
OTHER_CATEGORY = "Other"
# Skill types in the order they are tried; an unlisted name takes the first.
SKILL_TYPE_ORDER = ["Technical", "Soft", "Language"]
DEFAULT_SKILL_TYPE = "Technical"


def translate_skill_tokens(df: DataFrame, column: str, dictionary: DataFrame) -> DataFrame:
    """Translate each ';'-separated token of ``column`` (whitespace-trimmed)
    through ``dictionary``, keeping order and repeats.

    A dictionary of at most ``MAP_ENTRIES`` entries is looked up in place. A larger
    one is joined: to the tokens of each distinct list, which are then put together
    again, so that rows with the same list share the work."""
    tokens = F.transform(F.split(F.col(column), ";", -1), lambda t: strip_ws(t))
    if dictionary.limit(MAP_ENTRIES + 1).count() <= MAP_ENTRIES:
        df = df.withColumn("_dictionary", dictionary_map(dictionary))
        translated = F.transform(tokens, lambda t: F.coalesce(F.try_element_at("_dictionary", t), t))
        return df.withColumn(column, F.array_join(translated, ";")).drop("_dictionary")
    found = df.select(column).dropna().distinct().select(column, F.posexplode(tokens).alias("_pos", "_token"))
    entries = dictionary.select(F.col("source").alias("_token"), "target")
    found = join_dimension(found, entries, "_token", "left", spread_by=[column])
    token = F.struct("_pos", F.coalesce("target", "_token").alias("name"))
    in_order = F.sort_array(F.collect_list(token))["name"]
    lists = found.groupBy(column).agg(F.array_join(in_order, ";").alias("_translated"))
    joined = join_dimension(df, lists, column, "left")
    return joined.withColumn(column, F.col("_translated")).select(*df.columns)


def salary_range_label(min_usd: str, max_usd: str) -> F.Column:
    """'$<min> – $<max>' in whole dollars (half to even), else 'Not disclosed'."""
    def whole(c: str) -> F.Column:
        return F.bround(F.col(c), 0).cast("bigint").cast("string")

    both = F.col(min_usd).isNotNull() & F.col(max_usd).isNotNull()
    return F.when(both, F.concat(F.lit("$"), whole(min_usd), F.lit(" – $"), whole(max_usd))).otherwise(
        F.lit(NOT_DISCLOSED)
    )


def _clean_columns(df: DataFrame) -> list[str]:
    return [c for c in CLEAN_VACANCIES.fieldNames() if c in df.columns]


def prepare_postings(vacancies: DataFrame, lookups: Lookups) -> DataFrame:
    """Stored vacancies with defaults filled, skills translated (second
    pass), dollar bounds (analysis rule), English category and city, the
    salary label and a date label. No row is dropped here. Reports that read no
    skill lists leave the column ``skills`` out."""
    filled = vacancies
    if "skills" in vacancies.columns:
        blank = F.col("skills").isNull() | (F.col("skills") == "")
        filled = vacancies.withColumn("skills", F.when(blank, F.lit(NO_SKILLS)).otherwise(F.col("skills")))
        filled = translate_skill_tokens(filled, "skills", lookups.dictionary("skill_pass2"))
    filled = filled.withColumn(
        "location",
        F.when(F.col("location").isNull() | (F.col("location") == ""), F.lit(DEFAULT_CITY)).otherwise(
            F.col("location")
        ),
    ).withColumn("country", F.lit(DEFAULT_COUNTRY))
    filled = translate(filled, "location", lookups.dictionary("location"))
    filled = translate(
        filled, "category", lookups.dictionary("category"), out_column="category_en",
        default=F.lit(OTHER_CATEGORY),
    )
    enriched = (
        filled.withColumn("min_salary_usd", currency.to_usd_cents("min_salary", "currency"))
        .withColumn("max_salary_usd", currency.to_usd_cents("max_salary", "currency"))
        .withColumn("salary_range_usd", salary_range_label("min_salary_usd", "max_salary_usd"))
        .withColumn("date_label", F.date_format("publish_date", "MMM dd"))
    )
    return enriched.select(*_clean_columns(enriched))


def relevant_postings(prepared: DataFrame, lookups: Lookups) -> DataFrame:
    """Prepared postings whose English category is allowlisted."""
    allow = lookups.category_allowlist.select("category_en").distinct()
    return prepared.join(allow, "category_en", "left_semi").select(*_clean_columns(prepared))


def translate_companies(relevant: DataFrame, lookups: Lookups) -> DataFrame:
    """Company names through the company dictionary; a miss keeps the name. Reports
    that read no companies leave the column out."""
    if "company" not in relevant.columns:
        return relevant
    return translate(relevant, "company", lookups.dictionary("company")).select(*_clean_columns(relevant))


def translated_company_dimension(companies: DataFrame, lookups: Lookups) -> DataFrame:
    """The company dimension with translated names; ids and websites kept."""
    return translate(companies, "name", lookups.dictionary("company")).select(
        "id", "name", "website"
    )


def merge_skill_synonyms(skills: DataFrame, lookups: Lookups) -> DataFrame:
    """(id, name1, canonical_id): names after the first translation pass, and
    the smallest id sharing each translated name."""
    renamed = translate(
        skills, "name", lookups.dictionary("skill_pass1"), out_column="name1"
    )
    canonical = renamed.groupBy("name1").agg(F.min("id").alias("canonical_id"))
    return renamed.join(canonical, "name1").select("id", "name1", "canonical_id")


def curate_links(links: DataFrame, merge: DataFrame, clean_postings: DataFrame) -> DataFrame:
    """Links with skill ids replaced by canonical ids, distinct, limited to
    the clean postings.

    Only ids whose name collides after translation change; there are at most
    twice as many of them as first-pass dictionary entries, so the remap table
    stays small and Spark broadcasts it.
    """
    remap = merge.filter(F.col("canonical_id") != F.col("id")).select(
        F.col("id").alias("skill_id"), "canonical_id"
    )
    merged = links.join(remap, "skill_id", "left").select(
        "h_id", F.coalesce(F.col("canonical_id"), F.col("skill_id")).alias("skill_id")
    )
    return merged.distinct().join(clean_postings.select("h_id"), "h_id", "left_semi")


def skill_type_table(lookups: Lookups) -> DataFrame:
    """(name, skill_type): each listed name with its first type in
    ``SKILL_TYPE_ORDER``."""
    order = F.array_position(F.array(*[F.lit(t) for t in SKILL_TYPE_ORDER]), F.col("skill_type"))
    ranked = lookups.skill_classes.filter(order > 0).groupBy("name").agg(
        F.min(F.struct(order.alias("o"), F.col("skill_type").alias("t"))).alias("m")
    )
    return ranked.select("name", F.col("m.t").alias("skill_type"))


def typed_skills(merged: DataFrame, lookups: Lookups) -> DataFrame:
    """Merged skills with their name after the second translation pass and its type."""
    named = translate(merged, "name", lookups.dictionary("skill_pass2"))
    typed = named.join(skill_type_table(lookups), "name", "left")
    return typed.fillna(DEFAULT_SKILL_TYPE, ["skill_type"])


def curate_skills(clean_links: DataFrame, merge: DataFrame, lookups: Lookups) -> DataFrame:
    """(id, name, skill_type): canonical skills in use, translated a second
    time and typed. Two ids may share a name again; both stay."""
    in_use = clean_links.select(F.col("skill_id").alias("id")).distinct()
    named = merge.filter(F.col("id") == F.col("canonical_id")).join(in_use, "id", "left_semi")
    return typed_skills(named.withColumnRenamed("name1", "name"), lookups).select("id", "name", "skill_type")
