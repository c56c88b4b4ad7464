"""Exact medians against Python's own."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal

from hirelake.functions.medians import exact_medians


def test_medians_equal_python(spark):
    rng = random.Random(6)
    groups = {
        "odd": [Decimal(rng.randrange(10**6)) / 100 for _ in range(501)],
        "even": [Decimal(rng.randrange(10**4)) for _ in range(500)],
        "two": [Decimal(1), Decimal(10**9)],
        "hot": [Decimal("99.5")] * 700 + [Decimal("99.51")] * 700,
        "signs": [Decimal(x) for x in (-5, -4, 0, 3, 900)],
        "none": [None, None],
    }
    rows = [(name, x) for name, values in groups.items() for x in values] + [("two", None), (None, Decimal(4))]
    found = exact_medians(spark.createDataFrame(rows, "g string, usd decimal(18,2)"), "g", "usd")
    want = {name: float(statistics.median(values)) for name, values in groups.items() if values[0] is not None}
    assert {r["g"]: r["median"] for r in found.collect()} == want
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "percentile" not in plan and "median(" not in plan and "collect" not in plan
