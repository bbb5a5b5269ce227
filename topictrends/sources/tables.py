"""Readers for the input tables, with a declared-schema check.

A source is either a catalog table name or a path (a Parquet file or folder).
The stored schema must contain every declared column with its declared type;
otherwise the read fails naming the column. Extra stored columns are dropped.
Values are never changed here: no trimming, case folding or NaN conversion.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from topictrends import schema as S


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    # Nullability and field metadata do not matter; names and types do.
    if isinstance(declared, T.StructType):
        if not isinstance(stored, T.StructType):
            return False
        stored_fields = {f.name: f.dataType for f in stored.fields}
        return all(
            f.name in stored_fields and _same_type(stored_fields[f.name], f.dataType)
            for f in declared.fields
        )
    if isinstance(declared, T.ArrayType):
        return isinstance(stored, T.ArrayType) and _same_type(
            stored.elementType, declared.elementType
        )
    return stored == declared


def check_schema(df: DataFrame, declared: T.StructType, table: str) -> DataFrame:
    """Fail on a missing or mistyped column; keep the declared columns in order."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{table}: required column {field.name!r} is missing")
        if not _same_type(stored[field.name], field.dataType):
            raise SchemaMismatch(
                f"{table}: column {field.name!r} has type "
                f"{stored[field.name].simpleString()}, expected {field.dataType.simpleString()}"
            )
    return df.select(*[f.name for f in declared.fields])


def _load(spark: SparkSession, source: str) -> DataFrame:
    if os.sep in source or source.endswith(".parquet") or "://" in source:
        return spark.read.parquet(source)
    return spark.table(source)


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read one of the declared tables by name or path and check its schema."""
    return check_schema(_load(spark, source), S.TABLES[table], table)


def table_path(folder: str, table: str) -> str:
    """Where a table is stored: `<folder>/<table>.parquet`, or the catalog table
    `<folder>.<table>` if `folder` is a plain name, that of a database."""
    if "/" not in folder and os.sep not in folder:
        return f"{folder}.{table}"
    return os.path.join(folder, f"{table}.parquet")


def scan_utterances(spark: SparkSession, source: str) -> DataFrame:
    """Every stored passage row, unchanged, with the sixteen declared columns."""
    return read_table(spark, source, "utterances")


def read_companies(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "companies")


def read_topic_catalog(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "topic_catalog")


def read_requests(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "report_requests")


class Tables:
    """The tables of one folder or catalog database, read lazily with schema checks."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, table: str) -> DataFrame:
        return read_table(self.spark, table_path(self.folder, table), table)

    @property
    def utterances(self) -> DataFrame:
        return self._read("utterances")

    @property
    def companies(self) -> DataFrame:
        return self._read("companies")

    @property
    def topic_catalog(self) -> DataFrame:
        return self._read("topic_catalog")

    @property
    def report_requests(self) -> DataFrame:
        return self._read("report_requests")

    @property
    def late_passages(self) -> DataFrame:
        return self._read("late_passages")

    @property
    def both_deliveries(self) -> DataFrame:
        """The passages of the regular and of the late delivery together."""
        return self.utterances.unionByName(self.late_passages)

    @property
    def topic_reviews(self) -> DataFrame:
        return self._read("topic_reviews")

    @property
    def request_owners(self) -> DataFrame:
        return self._read("request_owners")
