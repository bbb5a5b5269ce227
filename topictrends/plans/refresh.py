"""Incremental refresh of a stored detail table.

The stored table is a Parquet folder of detail rows. A refresh selects the
request's rows among the newly written passages and appends those that are new or
stand earlier than the stored repeat; the reader lets the earliest row of each
passage count. So only new passages are selected, stored rows are never rewritten,
and until the append succeeds the table stays as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topictrends import schema as S
from topictrends.operators.selection import TIEBREAK, keep_earliest
from topictrends.plans import reports
from topictrends.plans.request import Request

DETAIL_SCHEMA = T.StructType(
    [f for f in S.UTTERANCES.fields if f.name != "topics"]
    + [T.StructField("topics", T.StringType()), T.StructField("group", T.StringType())]
)


def new_since(utterances: DataFrame, cutoff) -> DataFrame:
    """Passages written at or after the cutoff, or with no write time."""
    return utterances.where((F.col("created_at") >= F.lit(cutoff)) | F.col("created_at").isNull())


def build_detail(utterances: DataFrame, req: Request, path: str) -> None:
    """Store the request's detail rows over `utterances` as a new table."""
    reports.detail_rows(utterances, req.require_valid()).write.parquet(path)


def read_detail(spark: SparkSession, path: str) -> DataFrame:
    """The stored detail rows, each passage once."""
    return keep_earliest(spark.read.schema(DETAIL_SCHEMA).parquet(path))


def refresh_detail(spark: SparkSession, path: str, new_rows: DataFrame, req: Request) -> None:
    """Merge new passages into the stored table; the same refresh again adds nothing."""
    stored = read_detail(spark, path).withColumn("_new", F.lit(False))
    fresh = reports.detail_rows(new_rows, req.require_valid()).withColumn("_new", F.lit(True))
    winners = keep_earliest(stored.unionByName(fresh), tiebreak=[*TIEBREAK, "_new"]).where("_new").drop("_new")
    winners.write.mode("append").parquet(path)
