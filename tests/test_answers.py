"""Raw answers: whole ones give their rows, others are kept apart."""

from __future__ import annotations

import tempfile

from fixtures import golden_pages
from pyspark.sql import functions as F

from hirelake.operators import listing
from hirelake.schemas import POSTING_DOC, SEARCH_PAGE
from hirelake.sources.answers import JSON_OPTIONS


def write_lines(df, path, cut="false"):
    line = F.to_json(F.struct("*"), JSON_OPTIONS | {"ignoreNullFields": "false"})
    df.select(F.when(F.expr(cut), F.left(line, (F.length(line) / 2).cast("int"))).otherwise(line).alias("value")).write.text(path)


def test_a_trial_reads_few_pages(spark):
    stamp = golden_pages(spark).head()["fetched_at"]
    rows = [(run, "x", page, 5, [{"id": f"{run}{page}"}], stamp) for run in (1, 2) for page in range(5)]
    pages = spark.createDataFrame(rows, SEARCH_PAGE)
    assert {r["id"] for r in listing.listed_ids(pages, page_cap=2).collect()} == {"10", "11", "20", "21"}
    assert listing.listed_ids(pages).count() == 10
