"""What changed between two refreshes of a request's detail rows and series.

The old state holds the passages written before the first refresh, the new state
those written before the second and the undated ones. Both come from one scan and
one dedup shuffle: a passage of the old state is replaced only by a repeat in an
earlier position, so the first row of each set of repeats, old rows first among
equal positions, tells whether anything changed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topictrends import schema as S
from topictrends.operators.selection import TIEBREAK, dedup_order, group_of, keep_earliest
from topictrends.plans import batch
from topictrends.plans import request as rq
from topictrends.plans.reports import DETAIL_COLUMNS, DETAIL_ORDER, selected_rows
from topictrends.session import materialize

GAINED, LOST = "gained", "lost"
# Values that differ by no more than this are equal.
SAME = 1e-9


def in_new_state(passages: DataFrame, first: dt.datetime, second: dt.datetime) -> DataFrame:
    """The rows of the new state, with `newer` false for those of the old state."""
    written = F.col("created_at")
    rows = passages.where(written.isNull() | (written < F.lit(second).cast("timestamp_ntz")))
    return rows.withColumn("newer", F.coalesce(written >= F.lit(first).cast("timestamp_ntz"), F.lit(True)))


def request_detail_diff(passages: DataFrame, req: rq.Request, first: dt.datetime, second: dt.datetime) -> DataFrame:
    """The request's detail rows found in only one of the two states."""
    rows = in_new_state(selected_rows(passages, req.require_valid()), first, second)
    repeats = Window.partitionBy(*S.DEDUP_KEYS)
    order = dedup_order(rows, ["newer", *TIEBREAK])
    ranked = rows.select(
        "*", F.first("newer").over(repeats.orderBy(*order)).alias("changed"),
        F.row_number().over(repeats.orderBy(*order)).alias("place"),
        F.row_number().over(repeats.orderBy("newer", *order)).alias("old_place"))
    change = F.when(F.col("newer") & (F.col("place") == 1), GAINED).when(~F.col("newer") & (F.col("old_place") == 1), LOST)
    found = ranked.where("changed").withColumn("change", change).where(F.col("change").isNotNull())
    return found.withColumn("group", group_of(F.col("ticker"), req.membership)).select("change", *DETAIL_COLUMNS).orderBy(
        *[F.col(c).asc_nulls_first() for c in DETAIL_ORDER], "change")


@dataclass
class Revisions:
    """Revised points, how many each dashboard has, and the requests without a comparison."""

    points: DataFrame
    summary: DataFrame
    quarantine: DataFrame


def dashboard_revisions(passages: DataFrame, requests: DataFrame, owners: DataFrame, first: dt.datetime, second: dt.datetime) -> Revisions:
    """The points of every valid request's series that differ between the two states, with the request's owner."""
    key = ["request_id", "group", "topics", S.QUARTER_LABEL]
    repeats = ["request_id", *S.DEDUP_KEYS]
    rows = materialize(batch.request_candidates(in_new_state(passages, first, second), requests, extra=["newer"]))
    old = batch.request_series(keep_earliest(rows.where("NOT newer"), repeats), requests)
    new = batch.request_series(keep_earliest(rows, repeats, ["newer", *TIEBREAK]), requests)
    quarantine = old.quarantine.unionByName(new.quarantine).distinct()

    def points(series: DataFrame, old_value: Column, new_value: Column) -> DataFrame:
        return series.select(*key, old_value.alias("old_value"), new_value.alias("new_value"))

    missing = F.lit(None).cast("double")
    both = points(old.series, F.col("value"), missing).unionByName(points(new.series, missing, F.col("value"))).groupBy(*key).agg(
        F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value"))
    moved = F.abs(F.col("old_value") - F.col("new_value")) > SAME
    revised = both.where(F.coalesce(moved, F.col("old_value").isNotNull() | F.col("new_value").isNotNull()))
    revised = revised.join(quarantine.select("request_id"), "request_id", "left_anti").join(owners, "request_id", "left").select(
        "owner", "dashboard", *key, "old_value", "new_value").orderBy(*key)
    summary = revised.groupBy("owner", "dashboard").agg(F.count_distinct("request_id").alias("requests"), F.count("*").alias("points"))
    return Revisions(revised, summary.orderBy("owner", "dashboard"), quarantine)
