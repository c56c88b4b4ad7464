"""Search listings and document admission.

The collector walks a search's result pages in order and stops at the first
failed or empty page, or after the page count the board reported on page 0.
``listed_ids`` applies those stop rules to landed pages; ``posting_details``
admits the documents their run listed; ``docs_quarantine`` keeps the rest
apart with a reason.

No step groups a whole run into one task: the stop page of a run is found
with aggregates (partial aggregation handles a run holding most pages) and a
self anti-join on (run, page + 1) to find the first missing page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import is_posting_id
from hirelake.schemas import POSTING_DOC_COLUMNS


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (run_id, page): identical landings count once and, when a
    page landed with different content, the earliest fetch wins."""
    page_struct = F.struct("fetched_at", "search", "pages", "items")
    return (
        pages.groupBy("run_id", "page")
        .agg(F.min_by(page_struct, F.col("fetched_at")).alias("p"))
        .select("run_id", "page", "p.fetched_at", "p.search", "p.pages", "p.items")
    )


def walked_pages(pages: DataFrame, page_cap: int | None = None) -> DataFrame:
    """Pages the collector walked: page 0 up to, not including, the first
    absent, failed or empty page, and at most the page count reported on
    page 0 (1 when it is NULL) or ``page_cap``. Adds the run's search text of page 0."""
    p = distinct_pages(pages).filter(F.col("page") >= 0)
    good = F.col("items").isNotNull() & (F.size("items") > 0)

    # First page number that is missing: a present page whose successor is
    # absent gives a candidate; page 0 itself may be missing too.
    succ = p.select("run_id", (F.col("page") - 1).alias("page"))
    gaps = p.join(succ, ["run_id", "page"], "left_anti").select(
        "run_id", (F.col("page") + 1).alias("stop")
    )
    per_run = p.groupBy("run_id").agg(
        F.min(F.when(~good, F.col("page"))).alias("first_bad"),
        F.max(F.when(F.col("page") == 0, F.coalesce(F.col("pages"), F.lit(1)))).alias("total"),
        F.max(F.when(F.col("page") == 0, F.col("search"))).alias("run_search"),
        F.max(F.when(F.col("page") == 0, F.lit(True))).alias("has_first"),
    )
    first_gap = gaps.groupBy("run_id").agg(F.min("stop").alias("first_gap"))
    runs = (
        per_run.filter(F.col("has_first"))
        .join(first_gap, "run_id", "left")
        .select(
            "run_id",
            "run_search",
            F.least(
                # Page 0 is walked whatever count it reports.
                F.greatest(F.col("total"), F.lit(1)),
                F.col("first_gap"),
                F.col("first_bad"),
                F.lit(page_cap),  # NULL, and so ignored, without a cap
            ).alias("stop_page"),
        )
    )
    # One row per run: adaptive execution broadcasts it when it is small.
    return p.join(runs, "run_id").filter(F.col("page") < F.col("stop_page"))


def listed_ids(pages: DataFrame, page_cap: int | None = None) -> DataFrame:
    """One row per distinct (run_id, id) a run listed, at its first listing. At most ``page_cap`` pages of each run are read, if given.

    Columns: run_id, id, search, page, pos (0-based position on the page).
    """
    walked = walked_pages(pages, page_cap)
    items = walked.select(
        "run_id", "run_search", "page", F.posexplode("items").alias("pos", "item")
    ).select("run_id", "run_search", "page", "pos", F.col("item.id").alias("id"))
    items = items.filter(F.col("id").isNotNull())
    first = items.groupBy("run_id", "id").agg(
        F.min(F.struct("page", "pos")).alias("at"),
        F.first("run_search").alias("search"),
    )
    return first.select(
        "run_id", "id", "search", F.col("at.page").alias("page"), F.col("at.pos").alias("pos")
    )


def admitted_landings(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Document landings (copies included) whose id is valid and whose run
    listed that id."""
    keys = listed.select("run_id", "id")
    admitted = docs.filter(is_posting_id("id")).join(keys, ["run_id", "id"], "left_semi")
    return admitted.select(*POSTING_DOC_COLUMNS)


def admitted_keys(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """(seq, id, run_id) of admitted landings: the narrow side of admission."""
    keys = listed.select("run_id", "id")
    narrow = docs.select("seq", "id", "run_id").filter(is_posting_id("id"))
    return narrow.join(keys, ["run_id", "id"], "left_semi").select("seq", "id", "run_id")


def posting_details(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Admitted documents, one row per distinct seq, all columns unchanged."""
    # Rows with the same seq are identical landings, so a distinct over all
    # columns keeps exactly one row per seq.
    return admitted_landings(docs, listed).distinct()


def docs_quarantine(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Landings the ingest rejects, one row per seq, with the reason
    ('unreadable', 'bad_id' or 'not_listed') and the number of copies."""
    per_seq = docs.groupBy("seq").agg(
        F.first("run_id").alias("run_id"),
        F.first("id").alias("id"),
        F.count(F.lit(1)).alias("copies"),
    )
    # Only usable ids meet the listing: a run's unreadable documents all share
    # the NULL id and would end up in one task.
    usable = is_posting_id("id")
    unusable = per_seq.filter(~usable).withColumn(
        "reason", F.when(F.col("id").isNull(), F.lit("unreadable")).otherwise(F.lit("bad_id"))
    )
    unlisted = (
        per_seq.filter(usable)
        .join(listed.select("run_id", "id"), ["run_id", "id"], "left_anti")
        .withColumn("reason", F.lit("not_listed"))
    )
    columns = ["seq", "run_id", "id", "reason", "copies"]
    return unusable.select(*columns).unionByName(unlisted.select(*columns))


def listed_without_doc(listed: DataFrame, admitted: DataFrame) -> DataFrame:
    """Listed (run_id, id) pairs with no admitted document of that run."""
    return listed.join(admitted.select("run_id", "id"), ["run_id", "id"], "left_anti").select(
        "run_id", "id", "page", "pos"
    )
