"""Physical plan checks: no Python UDFs, no cartesian or nested-loop joins,
pruned scans, and results that do not depend on the partition count."""

from __future__ import annotations

import contextlib
import io

import pytest

from hirelake.plans import queries

CHECKED = [
    "parse_postings",
    "vw_skill_demand",
    "vw_top_hiring_companies",
    "vw_daily_posting_trend",
    "curate_postings",
    "top_skills_by_type",
    "salary_by_location",
    "run_summary",
    "dictionary_gaps",
    "area_postings",
]


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("name", CHECKED)
def test_plan_shape(spark, small_dir, name):
    df = getattr(queries, name)(spark, small_dir)
    df.count()
    plan = _plan(df)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name}: {forbidden}"


def test_single_report_reads_only_needed_columns(spark, small_dir):
    df = queries.vw_daily_posting_trend(spark, small_dir)
    formatted = _plan(df)
    doc_scans = [line for line in formatted.splitlines() if line.startswith("ReadSchema") and "seq:bigint" in line]
    assert doc_scans and all("key_skills" not in line and "specializations" not in line for line in doc_scans)


def test_only_parsed_values_of_documents_are_shuffled(spark, small_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        steps = _plan(queries.parse_postings(spark, small_dir)).split("\n\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffles = [s for s in steps if ") Exchange" in s.strip().split("\n")[0]]
    assert any("published" in s for s in shuffles)
    assert all("professional_roles" not in s and "specializations" not in s for s in shuffles)


def test_versions_are_compared_without_moving_content(spark, small_dir):
    steps = _plan(queries.posting_changes(spark, small_dir)).split("\n\n")
    assert not [s for s in steps if ") Expand" in s.strip().split("\n")[0]]
    dealt = [s for s in steps if ") Exchange" in s.strip().split("\n")[0] and "REPARTITION_BY_COL" in s]
    assert len(dealt) == 1 and "content" in dealt[0] and "position" not in dealt[0]


@pytest.mark.parametrize("name", ["vw_vacancies_full", "vw_daily_posting_trend", "salary_by_location", "category_share"])
def test_reports_start_no_job_before_their_result_is_read(spark, small_dir, name):
    spark.sparkContext.setJobGroup(f"planning {name}", name)
    try:
        getattr(queries, name)(spark, small_dir)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup(f"planning {name}")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("name", ["vw_skill_demand", "dim_skills", "curate_links", "salary_ranking"])
def test_partition_count_changes_nothing(spark, small_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in getattr(queries, name)(spark, small_dir).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
