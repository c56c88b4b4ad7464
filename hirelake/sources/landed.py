"""Readers for the collector's landed data and the curation lookups.

Every reader but that of the area tree declares its schema, so Parquet prunes unused (also nested)
columns and a drifting producer cannot change the table's types.
``LandedData`` bundles the tables of one landing folder.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import schemas


def _table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_posting_docs(spark: SparkSession, path: str) -> DataFrame:
    """Landed posting documents, one row per landing."""
    return spark.read.schema(schemas.POSTING_DOC).parquet(path)


def read_search_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed search-result pages, one row per landing."""
    return spark.read.schema(schemas.SEARCH_PAGE).parquet(path)


def read_area_roots(spark: SparkSession, path: str) -> DataFrame:
    """The board's area tree, one root per row, as deep as the file nests it."""
    return spark.read.parquet(path)


def read_label_map(spark: SparkSession, path: str) -> DataFrame:
    """Curation dictionaries as (dict, source, target)."""
    return spark.read.schema(schemas.LABEL_MAP).parquet(path)


def read_area_names(spark: SparkSession, path: str) -> DataFrame:
    """Further names of area-tree nodes as (area_id, name)."""
    return spark.read.schema(schemas.AREA_NAMES).parquet(path)


def read_vacancy_archive(spark: SparkSession, path: str) -> DataFrame:
    """Stored vacancies of earlier years."""
    return spark.read.schema(schemas.VACANCIES).parquet(path)


def read_skill_classes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SKILL_CLASSES).parquet(path)


def read_category_allowlist(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CATEGORY_ALLOWLIST).parquet(path)


@dataclass
class Lookups:
    """The curation lookups: dictionaries, skill types and the allowlist."""

    label_map: DataFrame
    skill_classes: DataFrame
    category_allowlist: DataFrame

    def dictionary(self, name: str) -> DataFrame:
        """One dictionary as (source, target), one row per source."""
        return (
            self.label_map.filter(F.col("dict") == name)
            .select("source", "target")
            .dropDuplicates(["source"])
        )


@dataclass
class LandedData:
    """The tables of one landing folder."""

    spark: SparkSession
    folder: str

    @property
    def posting_docs(self) -> DataFrame:
        return read_posting_docs(self.spark, _table_path(self.folder, "posting_docs"))

    @property
    def search_pages(self) -> DataFrame:
        return read_search_pages(self.spark, _table_path(self.folder, "search_pages"))

    @property
    def area_roots(self) -> DataFrame:
        return read_area_roots(self.spark, _table_path(self.folder, "area_roots"))

    @property
    def area_names(self) -> DataFrame:
        return read_area_names(self.spark, _table_path(self.folder, "area_names"))

    @property
    def vacancy_archive(self) -> DataFrame:
        return read_vacancy_archive(self.spark, _table_path(self.folder, "vacancy_archive"))

    @property
    def posting_docs_stream_path(self) -> str:
        """The documents table as a path a file stream accepts: streams read
        folders or globs, so the table's own name is given as a glob that
        matches only itself."""
        return os.path.join(self.folder, "[p]osting_docs.parquet")

    def lookups(self) -> Lookups:
        return Lookups(
            label_map=read_label_map(self.spark, _table_path(self.folder, "label_map")),
            skill_classes=read_skill_classes(self.spark, _table_path(self.folder, "skill_classes")),
            category_allowlist=read_category_allowlist(
                self.spark, _table_path(self.folder, "category_allowlist")
            ),
        )
