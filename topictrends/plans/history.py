"""Market-wide topic stats as they were known at the start of each later quarter.

A passage counts from the quarter start after its arrival until the one by which
an earlier repeat has arrived. So every kept row is added to its cell once and
taken off at most once, and the sums are carried forward from date to date. The
passages are read and shuffled once, however many dates there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from topictrends import schema as S
from topictrends.functions.columns import missing_as_null, not_null
from topictrends.operators.selection import dedup_order
from topictrends.plans.market import market_candidates
from topictrends.session import materialize

CELL = [*S.CALENDAR_COLUMNS, "topics"]
# Sums are taken around this score, which keeps their rounding errors small.
MIDDLE = 0.5
# Variances below this are rounding errors of equal scores.
LEAST_VARIANCE = 1e-15


def next_quarter(time: Column) -> Column:
    """Number of the quarter after the one that holds `time`, counted from year 0."""
    return F.year(time) * 4 + F.quarter(time)


def first_day(quarter: Column) -> Column:
    return F.make_date(F.floor(quarter / 4).cast("int"), (F.pmod(quarter, F.lit(4)) * 3 + 1).cast("int"), F.lit(1))


def known_spans(candidates: DataFrame) -> DataFrame:
    """Candidates with `known`, the first quarter start at which they are the kept repeat, and `until`, the first at which they no longer are."""
    earlier = Window.partitionBy(*S.DEDUP_KEYS).orderBy(*dedup_order(candidates)).rowsBetween(Window.unboundedPreceding, -1)
    spans = candidates.withColumn("until", F.min("known").over(earlier))
    return spans.where(F.col("until").isNull() | (F.col("known") < F.col("until")))


def point_in_time_topic_stats(passages: DataFrame, catalog: DataFrame) -> DataFrame:
    """The market-wide stats per topic and quarter for every quarter start, from the passages written before it."""
    dated = passages.where(F.col("created_at").isNotNull()).withColumn("known", next_quarter(F.col("created_at")))
    latest = Observation()
    candidates = market_candidates(dated.observe(latest, F.max("known").alias("last")), catalog, extra=["known"])
    spans = known_spans(candidates).where(not_null(*CELL))

    x = missing_as_null(F.col(S.SCORE)) - MIDDLE
    added = F.struct(F.col("known").alias("at"), F.lit(1).alias("sign"))
    removed = F.when(F.col("until").isNotNull(), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))
    changes = spans.select(*CELL, x.alias("x"), F.explode(F.array_compact(F.array(added, removed))).alias("c")).groupBy(*CELL, "c.at").agg(
        F.sum("c.sign").alias("rows"),
        F.sum(F.when(F.col("x").isNotNull(), F.col("c.sign")).otherwise(0)).alias("n"),
        F.coalesce(F.sum(F.col("c.sign") * F.col("x")), F.lit(0.0)).alias("s"),
        F.coalesce(F.sum(F.col("c.sign") * F.col("x") * F.col("x")), F.lit(0.0)).alias("ss"),
    )
    changes = materialize(changes)
    last = latest.get["last"]

    by_cell = Window.partitionBy(*CELL).orderBy("at")
    running = by_cell.rowsBetween(Window.unboundedPreceding, 0)
    sums = changes.select(
        *CELL, F.sequence("at", F.coalesce(F.lead("at").over(by_cell) - 1, F.lit(last))).alias("dates"),
        *[F.sum(c).over(running).alias(c) for c in ("rows", "n", "s", "ss")],
    ).where("rows > 0")
    n, mean = F.col("n"), F.col("s") / F.col("n")
    variance = (F.col("ss") - F.col("s") * mean) / (n - 1)
    return (
        sums.withColumn("at", F.explode("dates"))
        .select(
            first_day(F.col("at")).alias("as_of"), *CELL,
            F.when(n > 0, mean + MIDDLE).alias("avg_fs_stress_score"),
            F.when(n > 1, F.when(variance < LEAST_VARIANCE, 0.0).otherwise(F.sqrt(variance))).alias("std_fs_stress_score"),
            n.alias("count"),
        )
        .orderBy("as_of", S.QUARTER_LABEL, "topics", "calendar_year", "calendar_quarter")
    )
