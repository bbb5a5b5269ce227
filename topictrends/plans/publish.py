"""Nightly publishing of all requests: detail rows and series as catalog tables.

Every run writes tables of its own and then points the published names, which are
views, at them. Readers see the old rows or the new ones, never a mixture, and
running the job again leaves the same rows under the same names. Tables of earlier
runs stay until someone drops them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictrends import schema as S
from topictrends.operators.selection import keep_earliest
from topictrends.plans import batch
from topictrends.plans import request as rq
from topictrends.plans.reports import DETAIL_COLUMNS
from topictrends.sources.tables import read_table


def publish(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows as a new catalog table and let the view `name` show it."""
    spark, table = rows.sparkSession, f"{name}_{uuid.uuid4().hex}"
    rows.write.saveAsTable(table)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")
    return spark.table(name)


def publish_saved_reports(spark: SparkSession, passages: str, requests: str, detail_name: str, series_name: str) -> DataFrame:
    """Publish the detail rows and the series of every valid request; returns what each request got.

    All four arguments are names of catalog tables. series_rows is NULL for a request whose
    series can't be built because its passages disagree about a quarter; it keeps its detail rows.
    """
    utterances, log = read_table(spark, passages, "utterances"), read_table(spark, requests, "report_requests")
    candidates = batch.request_candidates(utterances, log, whole=True)
    kept = keep_earliest(candidates, ["request_id", *S.DEDUP_KEYS])
    detail = publish(kept.select("request_id", *DETAIL_COLUMNS), detail_name)
    modes = rq.valid_requests(log).select("request_id", "measure", "grouping")
    result = batch.request_series(detail.join(modes, "request_id"), log)
    series = publish(result.series, series_name)

    conflicts = result.quarantine.where(F.array_contains("reasons", batch.CONFLICT)).select("request_id", F.lit(True).alias("conflict"))
    details = detail.groupBy("request_id").agg(F.count("*").alias("detail_rows"), F.array_sort(F.collect_set("topics")).alias("topics"))
    points = series.groupBy("request_id").agg(F.count("*").alias("series_rows"))
    return (
        modes.select("request_id").join(details, "request_id", "left").join(points, "request_id", "left").join(conflicts, "request_id", "left")
        .select(
            "request_id", F.coalesce("detail_rows", F.lit(0)).alias("detail_rows"),
            F.coalesce("topics", F.array().cast("array<string>")).alias("topics"),
            F.when(F.col("conflict").isNull(), F.coalesce("series_rows", F.lit(0))).alias("series_rows"))
        .orderBy("request_id")
    )
