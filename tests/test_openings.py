"""Openings: reposted jobs count once."""

from __future__ import annotations

import datetime as dt

from hirelake.operators.openings import job_openings

SCHEMA = "h_id long, company string, position string, country string, location string, publish_date date"


def day(n):
    return dt.date(2026, 1, 1) + dt.timedelta(days=n)


def test_reposted_jobs_are_one_opening(spark):
    # Made-up postings of a few jobs.
    job = ("Beta", "Analyst", "Uzbekistan", "Tashkent")
    rows = [
        (5, *job, day(0)),
        (3, " BETA", "analyst", "Uzbekistan", "Tashkent", day(30)),
        (9, *job, day(30)),
        (2, *job, day(61)),
        (7, "Beta", "Analyst", "Uzbekistan", "", day(1)),
        (1, None, "Analyst", "Uzbekistan", "Tashkent", day(0)),
        (4, None, "Analyst", "Uzbekistan", "Tashkent", day(0)),
        (6, *job, None),
    ]
    found = {r["opening"]: tuple(r)[1:] for r in job_openings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        3: (" BETA", "analyst", "Uzbekistan", "Tashkent", 3, day(0), day(30)),
        2: (*job, 1, day(61), day(61)),
        7: ("Beta", "Analyst", "Uzbekistan", "", 1, day(1), day(1)),
        1: (None, *job[1:], 1, day(0), day(0)),
        4: (None, *job[1:], 1, day(0), day(0)),
        6: (*job, 1, None, None),
    }
    assert job_openings(spark.createDataFrame(rows, SCHEMA), pause_days=31).count() == 5
    assert job_openings(spark.createDataFrame([], SCHEMA)).count() == 0
