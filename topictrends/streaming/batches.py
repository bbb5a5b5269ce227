"""Parquet tables that a stream writes batch by batch.

After a stop Spark repeats the last micro-batch. Each attempt gets a partition of
its own, and readers take the latest attempt of each batch, so nothing counts twice.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITIONS = ["batch", "attempt"]


def append(rows: DataFrame, path: str, batch: int) -> None:
    """Write the rows of a micro-batch."""
    numbers = {"batch": F.lit(batch).cast("long"), "attempt": F.lit(time.time_ns())}
    rows.withColumns(numbers).write.mode("append").partitionBy(*PARTITIONS).parquet(path)


def read(spark: SparkSession, path: str, schema: T.StructType, batch: int | None = None, before: int | None = None) -> DataFrame:
    """All rows written so far, or those of one batch or of all `before` one; none if the table was only just created."""
    stored = spark.read.schema(T.StructType([*schema.fields, *(T.StructField(c, T.LongType()) for c in PARTITIONS)])).parquet(path)
    if batch is not None:
        stored = stored.where(F.col("batch") == batch)
    if before is not None:
        stored = stored.where(F.col("batch") < before)
    latest = stored.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return stored.join(latest, PARTITIONS, "left_semi").drop(*PARTITIONS)


def create(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Make sure that the table can be read before its first batch."""
    append(spark.createDataFrame([], schema), path, 0)


def last_batch(spark: SparkSession, path: str) -> int | None:
    """The number of the latest batch with rows."""
    return spark.read.schema("batch long").parquet(path).agg(F.max("batch")).first()[0]
