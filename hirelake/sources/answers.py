"""The board's answers as the collector saves them: JSON text, one answer a line.

They are read with a declared schema, whatever fields they hold. A line that is not
whole JSON gives no row, not even in part; its text is kept apart, so that the answer
can be looked at and fetched again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Instants keep their microseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_BROKEN = "_broken"


def _parsed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """(file, text, answer) of every line."""
    fields = T.StructType([*schema.fields, T.StructField(_BROKEN, T.StringType())])
    options = JSON_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BROKEN}
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("text"))
    return lines.withColumn("answer", F.from_json("text", fields, options))


def _readable() -> Column:
    return F.col("answer").isNotNull() & F.col(f"answer.{_BROKEN}").isNull()


def read_answers(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The readable answers of a file or folder as rows of ``schema``."""
    return _parsed(spark, path, schema).filter(_readable()).select("answer.*").drop(_BROKEN)


def broken_answers(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """(file, text) of every line that cannot be read."""
    return _parsed(spark, path, schema).filter(~_readable()).select("file", "text")
