"""Dense 1..n numbering in a global order, without a single-partition window.

A plain ``row_number()`` over an unpartitioned window moves every row into
one task. Instead the rows are range-partitioned on the ordering key (Spark
samples the key to balance the ranges), sorted inside each range, and
numbered by their position in the range. The per-range row counts are a
table with one row per range; a running sum over it gives each range's
offset, and that table is broadcast back (its size is the partition count).

The input and the numbered ranges are stored in the shared checkpoint folder: the input is read twice, for the range boundaries and for the rows,
and a recomputation after a lost executor must not draw other boundaries than
the counts were taken with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import stored_copy

# monotonically_increasing_id() puts the partition index above bit 33 and
# the row's position inside the partition below it.
_PARTITION_SHIFT = 33


def with_dense_ids(
    df: DataFrame,
    order_by: list[Column | str],
    id_col: str = "id",
    id_type: str = "int",
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..n in ``order_by`` order.

    The ordering key must be unique per row; ties would be numbered in an
    arbitrary but stable order.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranges = num_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        stored_copy(df)
        .repartitionByRange(max(1, ranges), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_range", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id()
            - F.shiftleft(F.spark_partition_id().cast("long"), _PARTITION_SHIFT),
        )
    )
    ranged = stored_copy(ranged)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: an unpartitioned window over it is tiny.
    offsets = sizes.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_offset"),
    )
    numbered = ranged.join(F.broadcast(offsets), "_range").withColumn(
        id_col, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast(id_type)
    )
    return numbered.drop("_range", "_pos", "_offset")
