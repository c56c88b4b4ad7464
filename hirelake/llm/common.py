"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.session import work_dir

# A word is a run of anything but a space or the control characters tab to
# carriage return. bytes.split() without arguments splits on the same bytes.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back. That cuts its lineage
    like a checkpoint, in a columnar form of a fraction of the size."""
    folder = work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def word_count(text: Column) -> Column:
    """Number of words of ``text``; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def slices(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive (start, stop) ranges whose sizes add up to at most
    ``limit``; an element above the limit is a range of its own. Python
    stages use it to hold only a few megabytes of split text at a time."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def smallest_ids(df: DataFrame, key: str, id_col: str, count: int) -> DataFrame:
    """(key, ids): the ``count`` smallest distinct ids of each key, ascending.

    Spark cuts every key to ``count`` rows inside each input partition before
    the shuffle, so a key that holds a large share of the rows stays small.
    """
    nearest = Window.partitionBy(key).orderBy(id_col)
    return (
        df.select(key, id_col)
        .withColumn("_rank", F.dense_rank().over(nearest))
        .filter(F.col("_rank") <= F.lit(count))
        .groupBy(key)
        .agg(F.sort_array(F.collect_set(id_col)).alias("ids"))
    )
