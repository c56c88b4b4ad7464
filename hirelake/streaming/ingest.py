"""Continuous ingestion of landed posting documents.

``start_posting_ingest`` reads landed documents as a stream (declared
schema) and, per micro-batch:

1. keeps each valid id's smallest-seq copy within the batch and parses it;
2. drops ids ingested by earlier batches, so later copies add nothing;
3. writes the new postings to ``vacancies/batch_id=N``;
4. writes running totals, the previous snapshot plus this batch's new
   postings, to ``daily_trend/batch_id=N`` and ``skill_demand/batch_id=N``.

Every output of batch N depends only on the batch's input and on outputs of
earlier, committed batches, and is written with overwrite to its own
folder. A batch replayed after a crash therefore rewrites identical
folders: restarts neither lose nor double count. Progress lives in the
query's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hirelake import schemas
from hirelake.functions.text import is_posting_id, skill_names
from hirelake.operators import postings

BATCH_COL = "batch_id"
INGESTED = T.StructType(
    schemas.VACANCIES.fields
    + [
        T.StructField("first_seq", T.LongType()),
        T.StructField("skill_names", T.ArrayType(T.StringType())),
        T.StructField(BATCH_COL, T.LongType()),
    ]
)
DAILY_TREND = T.StructType(
    [
        T.StructField("publish_date", T.DateType()),
        T.StructField("postings", T.LongType()),
        T.StructField(BATCH_COL, T.LongType()),
    ]
)
SKILL_DEMAND = T.StructType(
    [
        T.StructField("skill_name", T.StringType()),
        T.StructField("postings", T.LongType()),
        T.StructField(BATCH_COL, T.LongType()),
    ]
)
OUTPUTS = {"vacancies": INGESTED, "daily_trend": DAILY_TREND, "skill_demand": SKILL_DEMAND}


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _ensure_outputs(spark: SparkSession, root: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name, schema in OUTPUTS.items():
        p = jvm.org.apache.hadoop.fs.Path(_path(root, name))
        if not p.getFileSystem(conf).exists(p):
            spark.createDataFrame([], schema).write.mode("append").partitionBy(BATCH_COL).parquet(_path(root, name))


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(OUTPUTS[name]).parquet(_path(root, name))


def _latest_before(spark: SparkSession, root: str, name: str, batch_id: int) -> DataFrame:
    """The newest snapshot written by a batch before ``batch_id``."""
    snaps = _read(spark, root, name).filter(F.col(BATCH_COL) < F.lit(batch_id))
    latest = snaps.agg(F.max(BATCH_COL)).collect()[0][0]
    if latest is None:
        return snaps.limit(0).drop(BATCH_COL)
    return snaps.filter(F.col(BATCH_COL) == F.lit(latest)).drop(BATCH_COL)


def _rolled(previous: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    return previous.unionByName(delta).groupBy(key).agg(F.sum("postings").cast("bigint").alias("postings"))


def _ingest_batch(spark: SparkSession, root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        first = postings.first_copies(batch.filter(is_posting_id("id")))
        parsed = first.select(
            *postings.parsed_columns(), "first_seq", skill_names("key_skills").alias("skill_names")
        )
        earlier = _read(spark, root, "vacancies").filter(F.col(BATCH_COL) < F.lit(batch_id))
        fresh = parsed.join(earlier.select("h_id"), "h_id", "left_anti")
        target = f"{_path(root, 'vacancies')}/{BATCH_COL}={batch_id}"
        fresh.write.mode("overwrite").parquet(target)
        written = spark.read.schema(T.StructType(INGESTED.fields[:-1])).parquet(target)

        daily = written.filter(F.col("publish_date").isNotNull()).groupBy("publish_date").agg(
            F.count(F.lit(1)).alias("postings")
        )
        skills = (
            written.select("h_id", F.explode(F.array_distinct("skill_names")).alias("skill_name"))
            .groupBy("skill_name")
            .agg(F.count(F.lit(1)).alias("postings"))
        )
        for name, delta, key in [("daily_trend", daily, "publish_date"), ("skill_demand", skills, "skill_name")]:
            snapshot = _rolled(_latest_before(spark, root, name, batch_id), delta, key)
            snapshot.write.mode("overwrite").parquet(f"{_path(root, name)}/{BATCH_COL}={batch_id}")

    return handle


def start_posting_ingest(
    spark: SparkSession,
    source_path: str,
    out_root: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start streaming landed documents at ``source_path`` into ``out_root``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running on ``processing_time`` triggers.
    """
    _ensure_outputs(spark, out_root)
    reader = spark.readStream.schema(schemas.POSTING_DOC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (
        reader.parquet(source_path)
        .writeStream.foreachBatch(_ingest_batch(spark, out_root))
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingested_vacancies(spark: SparkSession, out_root: str) -> DataFrame:
    """The append-only vacancies table (the 12 stored columns)."""
    return _read(spark, out_root, "vacancies").select(*schemas.VACANCY_COLUMNS)


def current_snapshot(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """The newest running-count snapshot ('daily_trend' or 'skill_demand')."""
    return _latest_before(spark, out_root, name, 1 << 62)
