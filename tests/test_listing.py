"""Paging stop rules and document admission on made-up pages."""

from __future__ import annotations

import datetime as dt

from hirelake import schemas
from hirelake.operators import listing

T0 = dt.datetime(2026, 1, 5, 2, 0, 0)


def _page(run_id, page, pages, ids, fetched=T0, search="data analyst"):
    items = None if ids is None else [{"id": i} for i in ids]
    return (run_id, search, page, pages, items, fetched)


def _listed(spark, rows):
    df = spark.createDataFrame(rows, schemas.SEARCH_PAGE)
    return sorted((r["run_id"], r["id"], r["page"], r["pos"]) for r in listing.listed_ids(df).collect())


def test_stops_at_empty_page(spark):
    rows = [_page(1, 0, 3, ["a", "b"]), _page(1, 1, 3, []), _page(1, 2, 3, ["c"])]
    assert _listed(spark, rows) == [(1, "a", 0, 0), (1, "b", 0, 1)]


def test_stops_at_absent_or_failed_page(spark):
    rows = [_page(1, 0, 5, ["a"]), _page(1, 2, 5, ["c"]),
            _page(2, 0, 5, ["x"]), _page(2, 1, 5, None), _page(2, 2, 5, ["z"])]
    assert _listed(spark, rows) == [(1, "a", 0, 0), (2, "x", 0, 0)]


def test_page_count_defaults_and_limits(spark):
    rows = [_page(1, 0, None, ["a"]), _page(1, 1, None, ["b"]),
            _page(2, 0, 2, ["x"]), _page(2, 1, 2, ["y", "x", None]), _page(2, 2, 2, ["z"]),
            _page(3, 1, 2, ["q"]),
            # A first page that reports no pages was walked all the same.
            _page(4, 0, 0, ["v"]), _page(4, 1, 0, ["w"])]
    assert _listed(spark, rows) == [(1, "a", 0, 0), (2, "x", 0, 0), (2, "y", 1, 0), (4, "v", 0, 0)]


def test_earliest_landing_of_a_page_wins(spark):
    later = T0 + dt.timedelta(seconds=5)
    rows = [_page(1, 0, 1, ["late"], fetched=later), _page(1, 0, 1, ["early"]), _page(1, 0, 1, ["early"])]
    assert _listed(spark, rows) == [(1, "early", 0, 0)]


def test_admission_and_quarantine(spark):
    pages = spark.createDataFrame([_page(1, 0, 1, ["11", "x1"]), _page(2, 0, 1, ["22"])], schemas.SEARCH_PAGE)
    docs_rows = []
    for seq, id_, run in [(1, "11", 1), (1, "11", 1), (2, "22", 1), (3, None, 1), (4, "x1", 1), (5, "22", 2)]:
        docs_rows.append((seq, id_, None, None, None, None, None, None, None, None, run, T0))
    docs = spark.createDataFrame(docs_rows, schemas.POSTING_DOC)
    listed = listing.listed_ids(pages)
    kept = sorted((r["seq"], r["id"]) for r in listing.posting_details(docs, listed).collect())
    assert kept == [(1, "11"), (5, "22")]
    rejected = sorted((r["seq"], r["reason"], r["copies"]) for r in listing.docs_quarantine(docs, listed).collect())
    assert rejected == [(2, "not_listed", 1), (3, "unreadable", 1), (4, "bad_id", 1)]
