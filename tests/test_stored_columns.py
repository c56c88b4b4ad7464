"""What jobs store between their steps: only columns that a later step reads."""

from __future__ import annotations

import pytest

from hirelake.operators import learning
from hirelake.plans import collection, queries


@pytest.fixture
def stored(monkeypatch):
    """The columns of every copy that the plans and models store."""
    found = []
    for module in (collection, learning):
        keep = getattr(module, "stored_copy", collection.stored_copy)

        def noted(df, name="rows", keep=keep):
            found.append(set(df.columns))
            return keep(df, name)

        monkeypatch.setattr(module, "stored_copy", noted, raising=False)
    return found


@pytest.mark.parametrize("name", ["skill_demand_by_category", "skill_demand_trend", "salary_by_skill", "curate_skills", "table_counts"])
def test_skill_reports_store_no_titles_or_skill_lists(spark, small_dir, stored, name):
    getattr(queries, name)(spark, small_dir)
    assert stored
    assert not any(columns & {"title", "position", "skills"} for columns in stored)


def test_title_features_are_computed_once(spark, small_dir, stored):
    queries.category_from_title(spark, small_dir)
    assert stored == [{"h_id", "held_out", "category_en", "features"}]
