"""Forecast of each topic's market-wide mean stress one quarter ahead, with a range.

Quarterly means scatter around a level of their own for each topic, so the mean of
all earlier passages forecasts better than the latest quarter. The range follows the
scatter of the topic's earlier quarters, or that of all topics while it has few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topictrends import schema as S
from topictrends.functions.columns import index_label, label_index
from topictrends.session import materialize

# Standard deviations on both sides that hold 80% of normally distributed values.
WIDTH = 1.2816
# Earlier quarters from which a topic's own scatter counts.
ENOUGH = 6


def stress_forecast(series: DataFrame) -> DataFrame:
    """From the market topic series: per topic and quarter the forecast from earlier quarters, its range and the actual mean."""
    values = materialize(series.where("avg_fs_stress_score IS NOT NULL").select(
        "topics", label_index(F.col(S.QUARTER_LABEL)).alias("q"), F.col("avg_fs_stress_score").alias("actual"), "count"))
    last = values.select(F.max("q")).scalar()
    spans = values.groupBy("topics").agg(F.min("q").alias("first")).withColumn("last", last)
    grid = spans.select("topics", F.explode(F.sequence("first", F.col("last") + 1)).alias("q"))

    past = Window.partitionBy("topics").orderBy("q").rowsBetween(Window.unboundedPreceding, -1)
    level = F.sum(F.col("actual") * F.col("count")).over(past) / F.sum(F.when(F.col("actual").isNotNull(), F.col("count"))).over(past)
    rows = grid.join(values, ["topics", "q"], "left").select(
        "topics", "q", "actual", level.alias("forecast"), F.count("actual").over(past).alias("quarters"), F.stddev_samp("actual").over(past).alias("own"))
    rows = materialize(rows)

    # One row per quarter is left here, so a window over all of them is small.
    misses = rows.groupBy("q").agg(F.sum(F.pow(F.col("actual") - F.col("forecast"), 2)).alias("squares"), F.count(F.col("actual") - F.col("forecast")).alias("n"))
    earlier = Window.orderBy("q").rowsBetween(Window.unboundedPreceding, -1)
    n = F.sum("n").over(earlier)
    general = misses.select("q", F.when(n > 0, F.sqrt(F.sum("squares").over(earlier) / n)).alias("general"))
    spread = WIDTH * F.coalesce(F.when(F.col("quarters") >= ENOUGH, F.col("own")), F.col("general"), F.col("own"), F.lit(0.0))
    return rows.where("forecast IS NOT NULL").join(general, "q").select(
        "topics", F.lpad(index_label(F.col("q")), 7, "0").alias(S.QUARTER_LABEL), "forecast",
        (F.col("forecast") - spread).alias("low"), (F.col("forecast") + spread).alias("high"), "actual").orderBy("topics", S.QUARTER_LABEL)
