"""Session settings the jobs are tuned for, and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Adaptive execution re-plans joins and shuffle partition counts from runtime
# sizes, splits skewed join partitions, and turns small joins into broadcasts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def builder(master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    b = SparkSession.builder
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir); it must be set."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that cut lineage need a shared folder")
    return d


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, a query's shuffle files go as soon as the query ends.

    Otherwise they stay on the executors' disks until the driver collects its garbage. What is
    written once and then read from its files doesn't need them any more.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate once and cut its lineage (reliable checkpoint).

    Used where one aggregate feeds several branches of a plan (bounds, grid and
    values of the gap fill), so the passage table is scanned and shuffled once.
    The data lands in the cluster's shared checkpoint folder.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir(df.sparkSession))
    with freeing_shuffles(df.sparkSession):
        # A new DataFrame, since each one keeps the setting under which it was made.
        return df.select("*").checkpoint(eager=True)


def store(df: DataFrame, distinct: str | None = None) -> DataFrame:
    """Like `materialize`, as a compressed Parquet table, whose size then guides the choice of joins.

    `distinct` names a column with few repeated values, which a dictionary doesn't make smaller.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/kept-{uuid.uuid4().hex}"
    plain = {f"parquet.enable.dictionary#{distinct}": "false"} if distinct else {}
    with freeing_shuffles(df.sparkSession):
        df.write.options(compression="zstd", **plain).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over the default parallelism when a scan gives fewer splits.

    Heavy per-row work (Python text normalisation, feature hashing) otherwise
    runs in one task when a table is a single Parquet row group. On a large
    table the scan already has more splits than cores and nothing changes.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
