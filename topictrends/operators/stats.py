"""Quarterly stress measures over detail rows.

Each group-by runs as a partial (map-side) and a final hash aggregate, so a
hot ticker or topic is pre-aggregated inside every task before the shuffle and
the shuffled data is one small row per key and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictrends import schema as S
from topictrends.functions.columns import not_null, stress_measures

MEASURE_COLUMNS = ["avg_fs_stress_score", "std_fs_stress_score", "count"]


def quarterly_stats(detail: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Measures per (by, calendar columns, keys); rows with a NULL grouping column are left out.

    `by` holds extra partition columns (such as request_id) that are never NULL.
    """
    cols = [*by, *S.CALENDAR_COLUMNS, *keys]
    return (
        detail.where(not_null(*S.CALENDAR_COLUMNS, *keys))
        .groupBy(*cols)
        .agg(*stress_measures())
    )


def sort_by_quarter(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Order stats by quarter label, then by key."""
    return stats.orderBy(S.QUARTER_LABEL, *keys, "calendar_year", "calendar_quarter")


def stats_by_topic(detail: DataFrame) -> DataFrame:
    return sort_by_quarter(quarterly_stats(detail, ["topics"]), ["topics"])


def stats_by_group(detail: DataFrame) -> DataFrame:
    return sort_by_quarter(quarterly_stats(detail, ["group"]), ["group"])


def stats_by_group_topic(detail: DataFrame) -> DataFrame:
    return sort_by_quarter(quarterly_stats(detail, ["group", "topics"]), ["group", "topics"])


def stats_by_key(detail: DataFrame, key: str) -> DataFrame:
    """Measures per quarter and an arbitrary key column (ticker, sector, family, ...)."""
    return sort_by_quarter(quarterly_stats(detail, [key]), [key])


def stats_all_modes(detail: DataFrame) -> DataFrame:
    """All three modes in one table from one aggregation over the detail rows.

    Planned as GROUPING SETS: one Expand and one shuffle compute the
    (group, topic), topic and group cells together, with exact sample
    standard deviations in each. A cell whose own key is NULL is dropped, as
    in the single-mode stats.
    """
    cal = S.CALENDAR_COLUMNS
    sets = [[*cal, "group", "topics"], [*cal, "topics"], [*cal, "group"]]
    agg = (
        detail.where(not_null(*cal))
        .groupingSets(sets, *cal, "group", "topics")
        .agg(
            *stress_measures(),
            F.grouping("group").alias("_g"),
            F.grouping("topics").alias("_t"),
        )
    )
    mode = (
        F.when((F.col("_g") == 0) & (F.col("_t") == 0), F.lit(S.MODE_BOTH))
        .when(F.col("_g") == 0, F.lit(S.MODE_GROUPS))
        .otherwise(F.lit(S.MODE_TOPICS))
    )
    keep = ((F.col("_g") == 1) | F.col("group").isNotNull()) & (
        (F.col("_t") == 1) | F.col("topics").isNotNull()
    )
    return agg.where(keep).select(
        mode.alias("mode"), "group", "topics", *cal, *MEASURE_COLUMNS
    )
