"""From raw documents to token ids of a training corpus.

Each stage takes what its predecessor kept and returns the columns of
``documents``; the last one returns token ids. ``run`` writes every stage's
result to the shared folder and reads it again, so that a stage never depends
on recomputing an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import language_id, mixing, repeated_passages, sentence_pieces, simhash
from hirelake.llm.common import read_table
from hirelake.llm.queries import PIECE_MODEL, tokenizer_file
from hirelake.session import work_dir


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring the recorded text length up to date, where there is one."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _keeping_columns(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The stage for documents with any further columns: while it runs they go by
    other names, so it cannot mistake or replace one that is called like its own."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = {c: f"_kept{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "lang", "source")}
        found = stage(spark, docs.withColumnsRenamed(others), sf_dir)
        return _with_length(found.select(*(others.get(c, c) for c in docs.columns)).toDF(*docs.columns))

    return run_stage


@_keeping_columns
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language; those in no known language go."""
    found = language_id.identify(docs, language_id.fit(docs), declared=F.col("lang"), host=F.col("source"))
    found = found.filter(F.col("language") != language_id.UNDETERMINED)
    return found.withColumn("lang", F.col("language"))


@_keeping_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


@_keeping_columns
def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that several documents share."""
    return repeated_passages.remove_repeated_passages(docs)


@_keeping_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents until each source has its share of all words."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return sentence_pieces.encode(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("language ID", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_passages),
    ("source mix", mix_sources),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder: doc_id and its token ids."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
