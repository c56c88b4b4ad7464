"""The spread dimension join gives the result of a plain join."""

from __future__ import annotations

import pytest

from hirelake.functions.joins import join_dimension


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_keys_join_like_others(spark, how):
    facts = spark.createDataFrame([(i, None if i % 50 == 0 else "hot" if i % 3 else f"k{i % 40}") for i in range(600)], "h_id int, name string")
    dimension = spark.createDataFrame([("hot", 1), *((f"k{i}", i + 2) for i in range(30))], "name string, id int")
    found = join_dimension(facts, dimension, "name", how, spread_by=["h_id"])
    plain = facts.join(dimension, "name", how)
    assert found.columns == plain.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))


def test_other_joins_are_refused(spark):
    with pytest.raises(ValueError):
        join_dimension(spark.range(1), spark.range(1), "id", "right")
