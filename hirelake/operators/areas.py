"""The board's area tree: flattening, name search and posting counts.

The tree has a fixed, small size (it does not grow with the postings). It is
expanded level by level, as deep as its own schema nests. A node's children are
its ``areas``, or its ``items`` when ``areas`` is NULL or empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.text import strip_ws

# Lower-case name fragments identifying the home country.
HOME_COUNTRY_HINTS = ["uzbekistan", "ўзбекистон", "uzbek"]
# Where a node's children stand, in order of preference.
CHILD_LISTS = ["areas", "items"]


def _children(nodes: DataFrame) -> F.Column | None:
    """The child array of ``node``, or None where the schema nests no deeper."""
    lists = [F.col(f"node.{c}") for c in CHILD_LISTS if c in nodes.schema["node"].dataType.names]
    if not lists:
        return None
    return F.coalesce(*(F.when(F.size(c) > 0, c) for c in lists))


def area_flatten(roots: DataFrame) -> DataFrame:
    """One row per node: id, name, parent_id, depth, path (positions from the
    root, root's pos first), preorder (rank in depth-first pre-order)."""
    current = roots.select(
        F.struct("id", "name", *(c for c in CHILD_LISTS if c in roots.columns)).alias("node"),
        F.lit(None).cast("string").alias("parent_id"),
        F.lit(0).alias("depth"),
        F.array(F.col("pos")).alias("path"),
    )
    levels = [current]
    while (children := _children(current)) is not None:
        current = current.select(
            F.col("node.id").alias("parent_id"), "depth", "path", F.posexplode(children).alias("i", "node")
        ).select(
            "node", "parent_id", (F.col("depth") + 1).alias("depth"), F.concat("path", F.array("i")).alias("path")
        )
        levels.append(current)
    flat = None
    for lv in levels:
        part = lv.select(
            F.col("node.id").alias("id"), F.col("node.name").alias("name"), "parent_id", "depth", "path"
        )
        flat = part if flat is None else flat.unionByName(part)
    # The tree is small and fixed, so ranking it in one window is cheap.
    return flat.withColumn("preorder", (F.row_number().over(Window.orderBy("path")) - 1).cast("bigint"))


def area_search(flat: DataFrame, hints: list[str] | None = None) -> DataFrame:
    """The first node in pre-order whose lower-cased name contains a hint."""
    lowered = F.lower(F.col("name"))
    match = F.lit(False)
    for h in hints or HOME_COUNTRY_HINTS:
        match = match | F.coalesce(lowered.contains(h), F.lit(False))
    return flat.filter(match).orderBy("preorder").limit(1).select("id", "name", "depth")


def area_postings(flat: DataFrame, vacancies: DataFrame, names: DataFrame) -> DataFrame:
    """Postings per area node, matching a posting's city to the nodes' own
    names and their further ``names`` (area_id, name), trimmed and in any case.

    ``postings`` counts the node's own matches; ``subtree_postings`` adds those
    of all its descendants. A name that several nodes bear counts for the first
    in pre-order, so every posting counts once. A last row without id holds the
    postings whose city is no node's name: own counts add up to all postings.

    Postings are counted per city before meeting the tree, and each node's
    count reaches its ancestors through its path (no pairwise join)."""
    def key(c: str) -> F.Column:
        return F.lower(strip_ws(F.col(c)))

    per_city = vacancies.groupBy(key("location").alias("k")).agg(F.count(F.lit(1)).alias("n"))
    own_names = flat.select("id", "preorder", key("name").alias("k"))
    further = names.select(F.col("area_id").alias("id"), key("name").alias("k")).join(flat.select("id", "preorder"), "id")
    bearer = own_names.unionByName(further).filter("k <> ''").groupBy("k").agg(F.min_by("id", "preorder").alias("id"))
    matched = per_city.join(bearer, "k", "left").groupBy("id").agg(F.sum("n").alias("postings"))
    own = flat.join(matched, "id", "left").select(
        "id", "name", "depth", "path", F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings")
    )
    # Each node contributes its count to every prefix of its path.
    prefixes = own.select(
        "postings",
        F.explode(F.sequence(F.lit(1), F.size("path"))).alias("len"),
        "path",
    ).select(F.slice("path", 1, F.col("len")).alias("path"), "postings")
    subtree = prefixes.groupBy("path").agg(F.sum("postings").cast("bigint").alias("subtree_postings"))
    counted = own.join(subtree, "path").select("id", "name", "depth", "path", "postings", "subtree_postings")
    unmatched = matched.filter(F.col("id").isNull()).select(
        "id", *(F.lit(None).cast(flat.schema[c].dataType).alias(c) for c in ("name", "depth", "path")),
        F.col("postings").cast("bigint"), F.col("postings").cast("bigint").alias("subtree_postings"),
    )
    return counted.unionByName(unmatched)
