"""Market-wide jobs: every company and every catalog topic at threshold 0.9.

The catalog labels enter the tag test as a scalar subquery (one array value
computed by Spark and inlined into the plan), so no label list passes through
the Python driver and the tag test stays a per-row array filter with no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topictrends import schema as S
from topictrends.functions.columns import missing_as_null, not_null, qualifying_tags, text_digest
from topictrends.operators import gaps, stats
from topictrends.operators.selection import keep_earliest


# Passage columns the market jobs read (the dedup window blocks pruning).
MARKET_COLUMNS = ["id", "sequence", "ticker", "speaker", "text", S.SCORE, "created_at", *S.CALENDAR_COLUMNS]


def catalog_labels(catalog: DataFrame) -> Column:
    """All catalog labels as one array value (a scalar subquery)."""
    return catalog.select(F.collect_set("label")).scalar()


def market_candidates(
    utterances: DataFrame, catalog: DataFrame, threshold: float = S.DEFAULT_THRESHOLD, extra: Sequence[str] = ()
) -> DataFrame:
    """Rows with a non-null ticker and a qualifying catalog tag, one topic each; repeats included."""
    # The label array is projected as a column first: Spark evaluates the
    # subquery once per query and the tag filter reads it like any column.
    first = F.get(qualifying_tags(F.col("_labels"), threshold), 0)["label"]
    return (
        utterances.withColumn("text", text_digest())
        .where(F.col("ticker").isNotNull())
        .select(*MARKET_COLUMNS, *extra, "topics", catalog_labels(catalog).alias("_labels"))
        .select(*MARKET_COLUMNS, *extra, first.alias("topics"))
        .where(F.col("topics").isNotNull())
    )


def market_detail_rows(utterances: DataFrame, catalog: DataFrame, threshold: float = S.DEFAULT_THRESHOLD) -> DataFrame:
    """Rows with a non-null ticker and a qualifying catalog tag, one topic each, repeats removed."""
    return keep_earliest(market_candidates(utterances, catalog, threshold))


def market_topic_stats(utterances: DataFrame, catalog: DataFrame) -> DataFrame:
    return stats.stats_by_topic(market_detail_rows(utterances, catalog))


def ticker_topic_quarter_cube(utterances: DataFrame, catalog: DataFrame) -> DataFrame:
    """Additive sums per ticker, topic and quarter: any group's stats can be rolled up from them."""
    x = missing_as_null(F.col(S.SCORE))
    cols = ["ticker", "topics", *S.CALENDAR_COLUMNS]
    return (
        market_detail_rows(utterances, catalog)
        .where(not_null(*cols))
        .groupBy(*cols)
        .agg(
            F.count(F.lit(1)).alias("passages"),
            F.count(x).alias("count"),
            F.coalesce(F.sum(x), F.lit(0.0)).alias("sum_score"),
            F.coalesce(F.sum(x * x), F.lit(0.0)).alias("sum_sq_score"),
        )
        .orderBy(*cols)
    )


def market_topic_series(utterances: DataFrame, catalog: DataFrame) -> DataFrame:
    """Dense market-wide series per topic over every quarter of the covered years."""
    cells = stats.quarterly_stats(market_detail_rows(utterances, catalog), ["topics"])
    dense = gaps.fill_quarter_gaps(cells, ["topics"])
    return dense.select(
        "topics", S.QUARTER_LABEL, "avg_fs_stress_score", "std_fs_stress_score", "count"
    ).orderBy("topics", S.QUARTER_LABEL)
