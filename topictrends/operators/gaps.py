"""Quarter spine, dense key grid and gap filling over small aggregates.

Everything here runs on the aggregated stats, whose size is bounded by the
request (its keys times its quarters), never by the passage table. The grid
is generated by exploding per-request arrays of observed key values and
years, so no join multiplies rows; the gap fill is one equi-join of that grid
with the stats. The stats are checkpointed first, so the bounds, the grid and
the values all read one small materialised result instead of re-running the
scan and dedup behind it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topictrends import schema as S
from topictrends.functions.columns import quarter_label
from topictrends.session import materialize

ALL_KEYS = ["group", "topics"]


def year_bounds(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """First and last calendar_year among aggregated rows (NULL, NULL when none)."""
    return stats.groupBy(*by).agg(
        F.min("calendar_year").alias("first_year"), F.max("calendar_year").alias("last_year")
    )


def quarter_spine(bounds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All four quarters of every year from first_year to last_year; empty for NULL bounds."""
    years = bounds.where(F.col("first_year").isNotNull() & F.col("last_year").isNotNull()).select(
        *by, F.explode(F.sequence("first_year", "last_year")).alias("calendar_year")
    )
    return years.select(
        *by, "calendar_year", F.explode(F.array(*[F.lit(q) for q in S.QUARTERS])).alias("calendar_quarter")
    ).select(
        *by, "calendar_year", "calendar_quarter",
        quarter_label("calendar_year", "calendar_quarter").alias(S.QUARTER_LABEL),
    )


def _observed(key: str) -> Column:
    values = F.array_sort(F.collect_set(key))
    # A key outside the mode is NULL on every row; it contributes one NULL value.
    return F.when(F.size(values) == 0, F.array(F.lit(None).cast("string"))).otherwise(values)


def key_quarter_grid(stats: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Each key's observed values crossed with each other and with the quarter spine.

    Keys not in `keys` come out NULL. The observed value sets are bounded by
    the request's chosen topics and groups.
    """
    stats = _with_all_keys(stats, keys)
    per = stats.groupBy(*by).agg(
        *[_observed(k).alias(f"_{k}s") for k in ALL_KEYS],
        F.min("calendar_year").alias("first_year"),
        F.max("calendar_year").alias("last_year"),
    )
    spine = F.transform(
        F.sequence(F.col("first_year") * 4, F.col("last_year") * 4 + 3),
        lambda i: F.concat(
            F.floor(i / 4).cast("string"), F.lit(" Q"), (F.pmod(i, F.lit(4)) + 1).cast("string")
        ),
    )
    return (
        per.select(*by, F.explode("_groups").alias("group"), "_topicss", spine.alias("_spine"))
        .select(*by, "group", F.explode("_topicss").alias("topics"), "_spine")
        .select(*by, "group", "topics", F.explode("_spine").alias(S.QUARTER_LABEL))
    )


def _with_all_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add or blank the keys outside the mode, so every frame carries group and topics."""
    for k in ALL_KEYS:
        if k not in keys:
            df = df.withColumn(k, F.lit(None).cast("string"))
    return df


def guard_unique_labels(stats: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Fail when two stats rows share keys and label (their calendar columns disagree)."""
    w = Window.partitionBy(*by, *keys, S.QUARTER_LABEL)
    msg = "two stats rows share keys and quarter label: calendar columns disagree with the label"
    return (
        stats.withColumn("_copies", F.count(F.lit(1)).over(w))
        .where(F.when(F.col("_copies") > 1, F.raise_error(F.lit(msg))).otherwise(F.lit(True)))
        .drop("_copies")
    )


def fill_quarter_gaps(stats: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """The stats on their dense grid: gaps carry NULL in all three measures, count included.

    Stats rows whose label is not a spine label find no grid row and drop out.
    """
    stats = materialize(stats)
    grid = key_quarter_grid(stats, keys, by)
    join_cols = [*by, *ALL_KEYS, S.QUARTER_LABEL]
    cells = guard_unique_labels(_with_all_keys(stats, keys), ALL_KEYS, by).select(
        *[F.col(c).alias(f"_c_{c}") for c in join_cols],
        "avg_fs_stress_score", "std_fs_stress_score", "count",
    )
    on = [F.col(c) == F.col(f"_c_{c}") for c in [*by, S.QUARTER_LABEL]]
    on += [F.col(c).eqNullSafe(F.col(f"_c_{c}")) for c in ALL_KEYS]
    return grid.join(cells, on, "left").select(
        *join_cols, "avg_fs_stress_score", "std_fs_stress_score", "count"
    )


def select_measure(dense: DataFrame, measure_col: Column | str) -> Column:
    """The series value: the named measure as a double."""
    m = F.lit(measure_col) if isinstance(measure_col, str) else measure_col
    return (
        F.when(m == "avg_fs_stress_score", F.col("avg_fs_stress_score"))
        .when(m == "std_fs_stress_score", F.col("std_fs_stress_score"))
        .when(m == "count", F.col("count").cast("double"))
        .cast("double")
    )
