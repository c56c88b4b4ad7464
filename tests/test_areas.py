"""The area tree jobs against a plain depth-first walk of the same tree."""

from __future__ import annotations

from hirelake.operators.areas import HOME_COUNTRY_HINTS, area_flatten
from hirelake.plans import queries
from hirelake.sources.landed import LandedData


def _walk(roots):
    """Pre-order (id, name, parent_id, depth, path) of the collected roots."""
    out = []

    def visit(node, parent, depth, path, children_of):
        out.append((node["id"], node["name"], parent, depth, path))
        for i, child in enumerate(children_of(node) or []):
            visit(child, node["id"], depth + 1, path + [i], lambda n: n["areas"] if "areas" in n else None)

    for root in sorted(roots, key=lambda r: r["pos"]):
        visit(root, None, 0, [root["pos"]], lambda n: n["areas"] or n["items"])
    return out


def test_flatten_and_search_match_walk(spark, small_dir):
    roots = [r.asDict(recursive=True) for r in LandedData(spark, small_dir).area_roots.collect()]
    expected = _walk(roots)
    got = sorted(
        (r["preorder"], r["id"], r["name"], r["parent_id"], r["depth"], list(r["path"]))
        for r in queries.area_flatten(spark, small_dir).collect()
    )
    assert [g[0] for g in got] == list(range(len(expected)))
    assert [g[1:] for g in got] == [tuple(e[:4]) + (e[4],) for e in expected]
    first = next(
        (e for e in expected if e[1] is not None and any(h in e[1].lower() for h in HOME_COUNTRY_HINTS)), None
    )
    found = [(r["id"], r["name"], r["depth"]) for r in queries.area_search(spark, small_dir).collect()]
    assert found == ([] if first is None else [(first[0], first[1], first[3])])


def test_subtree_totals_add_up(spark, small_dir):
    rows = {r["id"]: r for r in queries.area_postings(spark, small_dir).collect() if r["id"]}
    flat = {r["id"]: r for r in queries.area_flatten(spark, small_dir).collect()}
    for node_id, r in rows.items():
        children = [c for c in flat.values() if c["parent_id"] == node_id]
        assert r["subtree_postings"] == r["postings"] + sum(rows[c["id"]]["subtree_postings"] for c in children)


def test_deep_trees_are_read_whole(spark):
    """Six levels; children stand in ``items`` where ``areas`` has none."""
    node, schema = {"id": "5", "name": "n5"}, "struct<id string, name string>"
    for level in range(4, 0, -1):
        where, other = ("items", "areas") if level % 2 else ("areas", "items")
        node = {"id": str(level), "name": f"n{level}", where: [node], other: []}
        schema = f"struct<id string, name string, areas array<{schema}>, items array<{schema}>>"
    roots = spark.createDataFrame([(7, "0", "n0", [node])], f"pos int, id string, name string, areas array<{schema}>")
    found = area_flatten(roots).orderBy("preorder").collect()
    assert [(r.id, r.parent_id, r.depth, r.path) for r in found] == [
        (str(i), str(i - 1) if i else None, i, [7] + [0] * i) for i in range(6)
    ]
