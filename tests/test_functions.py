"""Column expressions on odd inputs, and dense ids against a brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hirelake.functions import text
from hirelake.functions.currency import ANALYSIS, VIEWS_AVERAGE, to_usd
from hirelake.functions.ids import with_dense_ids


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).collect()[0]["r"]


def test_clean_text(spark):
    assert _one(spark, text.clean_text, "a \tb") == "a b"
    assert _one(spark, text.clean_text, "\x1c  x \x1f") == "x"
    assert _one(spark, text.clean_text, "   ") is None
    assert _one(spark, text.clean_text, None) is None


def test_normalize_skill(spark):
    assert _one(spark, text.normalize_skill, " Power  BI ") == "power  bi"
    assert _one(spark, text.normalize_skill, "ETL–ELT—X") == "etl-elt-x"
    # A Latin-looking word with a Cyrillic letter stays distinct.
    assert _one(spark, text.normalize_skill, "Еxcel") != "excel"


def test_infer_position(spark):
    assert _one(spark, text.infer_position, "A (b (c) d)") == "A  d)"
    assert _one(spark, text.infer_position, "[Remote]") == "[Remote]"
    assert _one(spark, text.infer_position, "Analyst [x] (y)") == "Analyst"


def test_split_area(spark):
    df = spark.createDataFrame([("Tashkent,",), ("",), (None,), (" Bukhara ",), ("A, B, C",)], "v string")
    country, city = text.split_area(F.col("v"))
    rows = [(r[0], r[1]) for r in df.select(country, city).collect()]
    assert rows == [("Tashkent", ""), ("Uzbekistan", ""), ("Uzbekistan", ""), ("Uzbekistan", "Bukhara"), ("A", "B")]


def test_category_and_date(spark):
    schema = "roles array<struct<id:string,name:string>>, specs array<struct<profarea_name:string,name:string>>"
    df = spark.createDataFrame(
        [([{"id": "1", "name": None}], [{"profarea_name": "X", "name": "Y"}]),
         ([], [{"profarea_name": "", "name": " Y  z "}]),
         (None, None)],
        schema,
    )
    got = [r[0] for r in df.select(text.extract_category("roles", "specs")).collect()]
    assert got == [None, "Y z", None]
    dates = spark.createDataFrame([("2026-03-04T09:12:44+0500",), ("2026-02-30T00:00:00+0000",), ("",), ("2026-3-4T1",)], "v string")
    assert [r[0] and str(r[0]) for r in dates.select(text.publish_date("v")).collect()] == ["2026-03-04", None, None, None]


def test_currency_rounding(spark):
    df = spark.createDataFrame([("1000000.00", "UZS"), ("1000.00", "EUR"), ("5.00", "uzs"), (None, "USD")],
                               "a string, c string").select(F.col("a").cast("decimal(18,2)").alias("a"), "c")
    u4 = [r[0] for r in df.select(to_usd("a", "c", ANALYSIS).cast("string")).collect()]
    assert u4 == ["78.12", "1080.00", None, None]
    u1 = [r[0] for r in df.select(to_usd("a", "c", VIEWS_AVERAGE).cast("double")).collect()]
    assert u1 == [80.0, 1080.0, 5.0, None]


def test_dense_ids_match_sorting(spark):
    rng = random.Random(7)
    keys = rng.sample(range(1, 10_000_000), 3000)
    rows = [(k, rng.randrange(5)) for k in keys]
    df = spark.createDataFrame(rows, "k long, pos int").repartition(7)
    expected = {k: i + 1 for i, (k, _) in enumerate(sorted(rows))}
    # The range-by-range path, then the small-input window path.
    ranged = with_dense_ids(df, ["k", "pos"], num_ranges=5)
    assert {r["k"]: r["id"] for r in ranged.collect()} == expected
    windowed = with_dense_ids(df, ["k", "pos"])
    assert {r["k"]: r["id"] for r in windowed.collect()} == expected


def test_stored_copies_are_columnar(spark):
    ids = with_dense_ids(spark.range(50).withColumn("wide", F.repeat(F.lit("x"), 100)), ["id"], id_col="n")
    plan = ids.select("n")._jdf.queryExecution().executedPlan().toString()
    # Only what a step uses is read.
    assert "FileScan parquet" in plan and "wide" not in plan
    assert [r["n"] for r in ids.orderBy("id").collect()] == list(range(1, 51))
