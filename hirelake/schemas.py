"""Declared schemas for every table boundary.

Landed inputs are read with these schemas instead of inferring them, so a
missing or renamed field becomes NULL rather than silently changing the
table, and nested fields can be pruned by the Parquet reader.
"""

from pyspark.sql import types as T

# --- Landed data -------------------------------------------------------------

EMPLOYER = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("alternate_url", T.StringType()),
    ]
)
AREA = T.StructType([T.StructField("name", T.StringType())])
SALARY = T.StructType(
    [
        T.StructField("from", T.DecimalType(18, 2)),
        T.StructField("to", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()),
    ]
)
NAMED = T.StructType([T.StructField("name", T.StringType())])
ROLE = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]
)
SPECIALIZATION = T.StructType(
    [
        T.StructField("profarea_name", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

POSTING_DOC = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("published_at", T.StringType()),
        T.StructField("employer", EMPLOYER),
        T.StructField("area", AREA),
        T.StructField("salary", SALARY),
        T.StructField("key_skills", T.ArrayType(NAMED)),
        T.StructField("professional_roles", T.ArrayType(ROLE)),
        T.StructField("specializations", T.ArrayType(SPECIALIZATION)),
        T.StructField("run_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
POSTING_DOC_COLUMNS = [f.name for f in POSTING_DOC.fields]

SEARCH_PAGE = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("search", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("pages", T.IntegerType()),
        T.StructField("items", T.ArrayType(T.StructType([T.StructField("id", T.StringType())]))),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

AREA_NAMES = T.StructType([T.StructField("area_id", T.StringType()), T.StructField("name", T.StringType())])

LABEL_MAP = T.StructType(
    [
        T.StructField("dict", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
    ]
)
SKILL_CLASSES = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("skill_type", T.StringType())]
)
CATEGORY_ALLOWLIST = T.StructType([T.StructField("category_en", T.StringType())])

# --- Stored tables -----------------------------------------------------------

VACANCIES = T.StructType(
    [
        T.StructField("h_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("publish_date", T.DateType()),
        T.StructField("company", T.StringType()),
        T.StructField("skills", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("min_salary", T.DecimalType(18, 2)),
        T.StructField("max_salary", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()),
    ]
)
VACANCY_COLUMNS = [f.name for f in VACANCIES.fields]

COMPANIES = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("website", T.StringType()),
    ]
)
LOCATIONS = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)
SKILLS = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
VACANCY_SKILL = T.StructType(
    [T.StructField("h_id", T.LongType()), T.StructField("skill_id", T.IntegerType())]
)

STORED_TABLES = {
    "vacancies": VACANCIES,
    "companies": COMPANIES,
    "locations": LOCATIONS,
    "skills": SKILLS,
    "vacancy_skill": VACANCY_SKILL,
}

# Content a posting had from one run on, and a digest to compare it by.
POSTING_HISTORY = T.StructType(
    VACANCIES.fields + [T.StructField("from_run", T.LongType()), T.StructField("digest", T.StringType())]
)

# --- Curated tables ----------------------------------------------------------

CLEAN_VACANCIES = T.StructType(
    VACANCIES.fields
    + [
        T.StructField("min_salary_usd", T.DecimalType(18, 2)),
        T.StructField("max_salary_usd", T.DecimalType(18, 2)),
        T.StructField("category_en", T.StringType()),
        T.StructField("salary_range_usd", T.StringType()),
        T.StructField("date_label", T.StringType()),
    ]
)
CLEAN_SKILLS = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("skill_type", T.StringType()),
    ]
)
CLEAN_LINKS = VACANCY_SKILL

CURATED_TABLES = {
    "clean_vacancies": CLEAN_VACANCIES,
    "clean_skills": CLEAN_SKILLS,
    "clean_links": CLEAN_LINKS,
}
