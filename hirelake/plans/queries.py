"""Named jobs: each takes a session and a landing folder and returns a DataFrame.

The landing folder holds the collector's tables (``posting_docs``,
``search_pages``, ``area_roots``) and the curation lookups (``label_map``,
``skill_classes``, ``category_allowlist``) as Parquet. Every job derives what
it needs from those tables, so its work grows with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import currency
from hirelake.operators import approx, areas, curation, learning, listing, openings, postings, quality, reports, suggestions, views
from hirelake.operators import dimensions as dims
from hirelake.plans.collection import Collection, Curation
from hirelake.schemas import STORED_TABLES
from hirelake.session import ensure_checkpoint_dir, stored_copy, work_dir
from hirelake.sources.landed import LandedData
from hirelake.streaming import ingest


def _collection(spark: SparkSession, data_dir: str, shared: bool = True) -> Collection:
    """The collection of a landing folder. ``shared`` materializes the
    staged postings once for jobs that read them several times; jobs that
    read them once stream straight through."""
    return Collection.from_folder(spark, data_dir, materialize=shared)


def _curation(spark: SparkSession, data_dir: str, shared: bool = True) -> Curation:
    return Curation.of(_collection(spark, data_dir, shared), LandedData(spark, data_dir).lookups())


# What curating postings and their skills reads of the staged postings, unless a
# report shows titles, companies or skill lists.
SKILL_COLUMNS = ["h_id", "first_seq", "category", "publish_date", "location", "min_salary", "max_salary", "currency", "skill_names"]


def _skill_curation(spark: SparkSession, data_dir: str, also: tuple[str, ...] = ()) -> Curation:
    """The curation for reports on skills. Only ``SKILL_COLUMNS`` and those named in
    ``also`` are parsed. Clean postings are not stored: each step computes the few
    columns that it reads of them."""
    c = Collection.from_folder(spark, data_dir, columns=[*SKILL_COLUMNS, *also])
    return Curation(c.stored_tables(), LandedData(spark, data_dir).lookups(), c, materialize=False)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean postings, without their skill lists, for a report that reads them once."""
    vacancies = _collection(spark, data_dir, shared=False).vacancies.drop("skills")
    return Curation({"vacancies": vacancies}, LandedData(spark, data_dir).lookups(), materialize=False).vacancies


# --- Listing and admission ---------------------------------------------------

def listed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids each run listed, in page order, under the board's paging stop rules."""
    return _collection(spark, data_dir).listed


def posting_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents admitted by their run's listing, one row per seq."""
    return _collection(spark, data_dir).details


def docs_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landings with the reason, one row per seq, written to a
    quarantine table and read back from it."""
    path = f"{work_dir(spark, 'quarantine')}/docs_quarantine"
    _collection(spark, data_dir, shared=False).quarantine.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def listed_without_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed ids whose run landed no readable document for them."""
    c = _collection(spark, data_dir)
    return listing.listed_without_doc(c.listed, c.admitted)


# --- Deduplication, parsing, dimensions --------------------------------------

def dedup_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First landed copy per posting id, with copy and run counts."""
    return postings.dedup_summary(_collection(spark, data_dir).first)


def parse_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored 12-column vacancies rows."""
    return _collection(spark, data_dir, shared=False).vacancies


def dim_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _collection(spark, data_dir).companies


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _collection(spark, data_dir).locations


def dim_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return _collection(spark, data_dir).skills


def posting_skill_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return _collection(spark, data_dir).links


def skill_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw skill spellings behind each normalized name, with counts."""
    return dims.skill_spelling_variants(_collection(spark, data_dir, shared=False).staged)


def posting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings whose parsed content changed between runs."""
    c = _collection(spark, data_dir)
    return postings.posting_changes(c.docs, c.admitted)


def reposted_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real job openings: a job posted again under a new id counts once."""
    return openings.job_openings(_collection(spark, data_dir, shared=False).vacancies)


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per day between publication and first landing."""
    return postings.publication_lag(_collection(spark, data_dir, shared=False).staged)


# --- Reporting views ---------------------------------------------------------

def _view(spark: SparkSession, data_dir: str, name: str, shared: bool = True) -> DataFrame:
    return views.view_builders(_collection(spark, data_dir, shared).stored_tables())[name]()


def vw_vacancies_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return _view(spark, data_dir, "vw_vacancies_full", shared=False)


def vw_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.skill_demand(_collection(spark, data_dir, shared=False).staged)


def vw_salary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _view(spark, data_dir, "vw_salary_by_category", shared=False)


def vw_daily_posting_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _view(spark, data_dir, "vw_daily_posting_trend", shared=False)


def vw_top_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _view(spark, data_dir, "vw_top_hiring_companies")


def vw_location_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return _view(spark, data_dir, "vw_location_heatmap", shared=False)


def currency_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both salary bounds under each of the four dollar rules."""
    v = _collection(spark, data_dir, shared=False).vacancies
    cols = [F.col("h_id")]
    for label, rule in currency.PRESETS.items():
        suffix = label.lower()
        conv = currency.to_usd_cents if rule.round_to is not None else currency.to_usd_double
        cols.append(conv("min_salary", "currency", rule).alias(f"min_{suffix}"))
        cols.append(conv("max_salary", "currency", rule).alias(f"max_{suffix}"))
    order = ["h_id", "min_u1", "max_u1", "min_u2", "max_u2", "min_u3", "max_u3", "min_u4", "max_u4"]
    return v.select(*cols).select(*order)


# --- Profiles ----------------------------------------------------------------

def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the stored and clean tables, plus skills in use."""
    cur = _skill_curation(spark, data_dir, also=("company", "website", "country"))
    c = cur.collection
    tables = {**c.stored_tables(), **cur.clean_tables()}
    return reports.table_counts(tables, c.links)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored vacancies column: type, NULL and non-NULL counts."""
    return reports.null_profile(_collection(spark, data_dir, shared=False).vacancies)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of the profiled columns."""
    cur = _curation(spark, data_dir)
    parts = [
        reports.value_counts(cur.stored_vacancies, "currency"),
        reports.value_counts(cur.stored_vacancies, "category"),
        reports.value_counts(cur.prepared, "category_en"),
        reports.value_counts(cur.prepared, "location"),
        reports.value_counts(cur.skills, "skill_type"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- Curation ----------------------------------------------------------------

def curate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _curation(spark, data_dir, shared=False).vacancies


def merge_skill_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _skill_curation(spark, data_dir).skill_merge


def curate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return _skill_curation(spark, data_dir).links


def curate_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return _skill_curation(spark, data_dir).skills


def translated_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _curation(spark, data_dir).companies


def untranslated_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.untranslated(_skill_curation(spark, data_dir).skills, "name").select("id", "name")


def untranslated_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names with a Russian letter before and after translation."""
    cur = _curation(spark, data_dir)

    def stage(df: DataFrame, label: str) -> DataFrame:
        names = reports.untranslated(df.filter(F.col("company").isNotNull()), "company")
        return names.select(F.lit(label).alias("stage"), "company").distinct()

    return stage(cur.relevant, "before").unionByName(stage(cur.vacancies, "after"))


def skills_of_type(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _skill_curation(spark, data_dir).skills
    return s.filter(F.col("skill_type").isin("Language", "Soft")).select("id", "skill_type", "name")


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.company_name_variants(_collection(spark, data_dir, shared=False).vacancies)


# --- Notebook reports --------------------------------------------------------

def _skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(name, n): relevant postings per merged skill."""
    cur = _skill_curation(spark, data_dir)
    return reports.relevant_skill_counts(cur.collection.staged, cur.relevant, cur.lookups)


def _typed_skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(name, skill_type, n) of each clean skill."""
    return curation.typed_skills(_skill_counts(spark, data_dir), LandedData(spark, data_dir).lookups())


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_share(_clean(spark, data_dir))


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_counts(_clean(spark, data_dir))


def peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_day(reports.daily_counts(_clean(spark, data_dir)))


def skill_type_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.skill_type_demand(_typed_skill_counts(spark, data_dir))


def salary_disclosure(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.salary_disclosure(_clean(spark, data_dir))


def salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.salary_summary(_clean(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.headline_kpis(_clean(spark, data_dir))


def top_skills_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    demand = reports.skill_demand(_collection(spark, data_dir, shared=False).staged)
    return reports.top_skills(demand.select(F.col("skill_name").alias("name"), F.col("vacancy_count").alias("n")), 30)


def top_skills_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_skills(_skill_counts(spark, data_dir), 15)


def top_skills_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_skills_by_type(_typed_skill_counts(spark, data_dir), {"Technical": 15, "Soft": 8})


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_companies(_clean(spark, data_dir), 10)


def salary_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.salary_ranking(_clean(spark, data_dir))


def skill_demand_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _skill_curation(spark, data_dir)
    return reports.skill_demand_by_category(cur.links, cur.skills, cur.vacancies)


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _skill_curation(spark, data_dir)
    return reports.salary_by_skill(cur.links, cur.skills, cur.vacancies)


def salary_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.salary_by_location(_clean(spark, data_dir))


def skill_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevant postings per clean skill and publication month."""
    cur = _skill_curation(spark, data_dir)
    return reports.skill_demand_trend(cur.links, cur.skills, cur.vacancies)


def company_salary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each hiring company pays."""
    return reports.company_salary_profile(_clean(spark, data_dir))


def time_on_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long postings of each category stay listed."""
    cur = _curation(spark, data_dir, shared=False)
    return reports.time_on_board(cur.vacancies, cur.collection.listed, cur.collection.pages)


def monthly_company_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_company_trend(_collection(spark, data_dir, shared=False).vacancies)


# --- Quality and audits ------------------------------------------------------

def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per stored-schema rule, computed before writing."""
    return quality.constraint_check(_collection(spark, data_dir).stored_tables())


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.salary_outliers(_collection(spark, data_dir, shared=False).vacancies)


def dictionary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _collection(spark, data_dir)
    return quality.dictionary_gaps(c.vacancies, c.skills, c.links, LandedData(spark, data_dir).lookups())


def dictionary_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest dictionary entry for values that only a slip keeps from matching."""
    return suggestions.suggest_entries(dictionary_gaps(spark, data_dir), LandedData(spark, data_dir).lookups().label_map)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _collection(spark, data_dir)
    return quality.run_summary(c.pages, c.docs, c.listed, c.admitted)


def search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _collection(spark, data_dir)
    return quality.search_coverage(c.listed, c.admitted)


# --- Area tree ---------------------------------------------------------------

def area_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.area_flatten(LandedData(spark, data_dir).area_roots)


def area_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.area_search(areas.area_flatten(LandedData(spark, data_dir).area_roots))


def area_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = LandedData(spark, data_dir)
    vacancies = _collection(spark, data_dir, shared=False).vacancies
    return areas.area_postings(areas.area_flatten(landed.area_roots), vacancies, landed.area_names)


# --- Approximate reports -----------------------------------------------------

def approx_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _collection(spark, data_dir)
    return approx.approx_skill_demand(c.vacancies, c.skills, c.links)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_salary_quantiles(_clean(spark, data_dir))


def approx_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_skills(_collection(spark, data_dir, shared=False).staged)


# --- Models ------------------------------------------------------------------

def category_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted English category from the posting title."""
    cur = _curation(spark, data_dir, shared=False)
    return learning.category_from_title(cur.prepared.select("h_id", "title", "category_en"))


def salary_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated dollar range for relevant postings that do not disclose pay,
    learned from those that do and from the vacancies of earlier years."""
    landed = LandedData(spark, data_dir)
    archive = Curation({"vacancies": landed.vacancy_archive}, landed.lookups(), materialize=False)
    return learning.salary_estimate(_curation(spark, data_dir).vacancies, archive.vacancies)


# --- Writing jobs ------------------------------------------------------------


def _two_collections(spark: SparkSession, data_dir: str) -> list[tuple[Collection, int]]:
    """The earlier and the later half of the landed runs, each with its last run."""
    landed = LandedData(spark, data_dir)
    runs = sorted(r[0] for r in landed.posting_docs.select("run_id").distinct().collect())
    middle, last = (runs[(len(runs) - 1) // 2], runs[-1]) if runs else (0, 0)
    halves = [(F.col("run_id") <= middle, middle), (F.col("run_id") > middle, last)]
    return [(Collection(landed.posting_docs.filter(part), landed.search_pages.filter(part)), run) for part, run in halves]


def _all_runs(c: Collection) -> list[int]:
    runs = c.pages.select("run_id").union(c.docs.select("run_id")).distinct()
    return [r[0] for r in runs.collect()]


# --- Streaming ---------------------------------------------------------------

def _stream_ingest(spark: SparkSession, data_dir: str) -> str:
    root = work_dir(spark, "stream")
    query = ingest.start_posting_ingest(
        spark, LandedData(spark, data_dir).posting_docs_stream_path, f"{root}/out", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return f"{root}/out"


def stream_ingest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed documents into an append-only vacancies table."""
    return ingest.ingested_vacancies(spark, _stream_ingest(spark, data_dir))


def stream_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.current_snapshot(spark, _stream_ingest(spark, data_dir), "daily_trend")


def stream_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.current_snapshot(spark, _stream_ingest(spark, data_dir), "skill_demand")
