"""Job openings behind the postings.

A company that still looks for someone posts the same job again, under a new id.
Postings of one job that follow each other within a pause are one opening.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.text import name_key

PAUSE_DAYS = 30
# What makes two postings the same job, compared without case and spacing.
JOB = ["company", "position", "country", "location"]


def job_openings(vacancies: DataFrame, pause_days: int = PAUSE_DAYS) -> DataFrame:
    """(opening, company, position, country, location, postings, first_posted,
    last_posted): one row per opening, named after its smallest h_id and described
    by that posting.

    A posting more than ``pause_days`` after the one before it starts a new opening.
    Postings without a company, position or date are openings of their own.
    """
    posting = F.struct("h_id", *JOB)
    comparable = F.col("company").isNotNull() & F.col("position").isNotNull() & F.col("publish_date").isNotNull()
    keys = [F.coalesce(name_key(c), F.lit("\0")).alias(f"_{c}") for c in JOB]
    # A job has one row a day at most from here on, however often it is posted.
    days = vacancies.filter(comparable).groupBy(*keys, "publish_date").agg(
        F.min(posting).alias("first"), F.count(F.lit(1)).alias("postings")
    )
    job = [f"_{c}" for c in JOB]
    in_order = Window.partitionBy(*job).orderBy("publish_date")
    pause = F.date_diff("publish_date", F.lag("publish_date").over(in_order))
    numbered = days.withColumn("_new", (pause > pause_days).cast("int")).withColumn("_nth", F.coalesce(F.sum("_new").over(in_order), F.lit(0)))
    openings = numbered.groupBy(*job, "_nth").agg(
        F.min("first").alias("first"), F.sum("postings").alias("postings"),
        F.min("publish_date").alias("first_posted"), F.max("publish_date").alias("last_posted"),
    )
    single = vacancies.filter(~comparable).select(
        posting.alias("first"), F.lit(1).cast("long").alias("postings"),
        F.col("publish_date").alias("first_posted"), F.col("publish_date").alias("last_posted"),
    )
    found = openings.drop(*job, "_nth").unionByName(single)
    described = [F.col(f"first.{c}") for c in JOB]
    return found.select(F.col("first.h_id").alias("opening"), *described, "postings", "first_posted", "last_posted")
