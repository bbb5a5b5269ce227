"""Per-request jobs: the detail table, its stats and the dense trend series.

A request's parameters are inlined as literals, so the ticker list and the
quarter range become Parquet pushed filters and the tag test runs on the tag
array without exploding it. The only wide step before aggregation is the
dedup shuffle on (id, speaker, text, score); everything after it works on
small aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topictrends import schema as S
from topictrends.functions.columns import array_length, missing_as_null, not_null, qualifying_tags, text_digest
from topictrends.operators import gaps, stats
from topictrends.operators.selection import (
    filter_quarter_range,
    filter_tickers,
    first_topic,
    group_of,
    keep_earliest,
)
from topictrends.plans.request import Request
from topictrends.session import materialize

DETAIL_COLUMNS = [*S.SCALAR_COLUMNS, "topics", "group"]
DETAIL_ORDER = ["calendar_year", "calendar_quarter", "id", "sequence"]


def selected_rows(utterances: DataFrame, req: Request) -> DataFrame:
    """Stored rows with a listed ticker, a label in range and a qualifying tag."""
    df = filter_tickers(utterances, req.tickers)
    df = filter_quarter_range(df, req.start_label, req.end_label)
    return first_topic(df, req.topics, req.threshold)


# Columns the aggregating jobs read; the dedup window does not let Catalyst
# prune the others, so these jobs select them before it.
STATS_COLUMNS = ["id", "sequence", "ticker", "speaker", "text", S.SCORE, "created_at", *S.CALENDAR_COLUMNS, "topics"]


def detail_rows(utterances: DataFrame, req: Request, columns: Sequence[str] | None = None) -> DataFrame:
    """The detail rows of a request, unordered: one topic per kept passage, with its group.

    With `columns`, only those passage columns are read and returned (plus
    topics and group); ties between repeats are then broken on them alone.
    """
    source = utterances if columns is None else utterances.select(*columns)
    kept = keep_earliest(selected_rows(source, req))
    scalars = [c for c in S.SCALAR_COLUMNS if columns is None or c in columns]
    return kept.select(*scalars, "topics", group_of(F.col("ticker"), req.membership).alias("group"))


def stats_rows(utterances: DataFrame, req: Request) -> DataFrame:
    """The detail rows reduced to what the stats, series and profiles read.

    The text column holds a digest: repeats are told apart by it, and no shuffle carries the text.
    """
    return detail_rows(utterances.withColumn("text", text_digest()), req, STATS_COLUMNS)


def detail_table(utterances: DataFrame, req: Request) -> DataFrame:
    """The detail rows in display order: year, quarter, call, position, NULLs first."""
    return detail_rows(utterances, req).orderBy(*[F.col(c).asc_nulls_first() for c in DETAIL_ORDER])


def distinct_topics(detail: DataFrame) -> DataFrame:
    """Sorted distinct topics among the detail rows."""
    return detail.select("topics").distinct().orderBy("topics")


def mode_keys(mode: str) -> list[str]:
    return S.MODE_KEYS[mode]


def dense_stats(detail: DataFrame, mode: str) -> DataFrame:
    """fill_quarter_gaps of one mode: group, topics, label and the three measures."""
    keys = mode_keys(mode)
    return gaps.fill_quarter_gaps(stats.quarterly_stats(detail, keys), keys)


def series(detail: DataFrame, mode: str, measure: str, with_count: bool = False) -> DataFrame:
    """The dense series of one mode, ordered by keys then quarter."""
    dense = dense_stats(detail, mode)
    cols = [*S.MODE_KEYS[mode], S.QUARTER_LABEL, gaps.select_measure(dense, measure).alias("value")]
    if with_count:
        cols.append("count")
    return dense.select(*cols).orderBy(*S.MODE_KEYS[mode], S.QUARTER_LABEL)


def trend_series(detail: DataFrame, mode: str, measure: str) -> DataFrame:
    """trend_report rows: both key columns, value, and count in Topics mode."""
    dense = dense_stats(detail, mode)
    count = F.col("count") if mode == S.MODE_TOPICS else F.lit(None).cast("long")
    return dense.select(
        "group",
        "topics",
        S.QUARTER_LABEL,
        gaps.select_measure(dense, measure).alias("value"),
        count.alias("count"),
    ).orderBy("group", "topics", S.QUARTER_LABEL)


@dataclass
class TrendReport:
    """What a submitted request shows: its detail rows, topic list and series."""

    detail: DataFrame
    topics: DataFrame
    series: DataFrame
    count_series: DataFrame | None


def trend_report(utterances: DataFrame, req: Request) -> TrendReport:
    """Run one valid request: detail table, sorted topics and the series of its mode."""
    req.require_valid()
    detail = detail_rows(utterances, req)
    narrow = stats_rows(utterances, req)
    shown = trend_series(narrow, req.grouping, req.measure)
    # In topic mode the counts stand beside the values already.
    count_series = None
    if req.grouping == S.MODE_TOPICS:
        count_series = shown.select("topics", S.QUARTER_LABEL, F.col("count").cast("double").alias("value"))
    return TrendReport(
        detail=detail.orderBy(*[F.col(c).asc_nulls_first() for c in DETAIL_ORDER]),
        topics=distinct_topics(narrow),
        series=shown,
        count_series=count_series,
    )


def stats_with_companies(
    utterances: DataFrame, companies: DataFrame, req: Request, attribute: str
) -> DataFrame:
    """Stats per quarter and a company attribute (sector or industry) in place of groups.

    Every company with a non-null attribute is selected; the company table is
    a dimension joined on ticker (broadcast when small, shuffled otherwise).
    """
    dim = companies.where(F.col(attribute).isNotNull()).select("ticker", attribute)
    df = filter_quarter_range(utterances.withColumn("text", text_digest()).select(*STATS_COLUMNS), req.start_label, req.end_label)
    df = first_topic(df, req.topics, req.threshold)
    df = df.join(dim, "ticker", "inner")
    kept = keep_earliest(df)
    return stats.stats_by_key(kept, attribute)


def stats_by_topic_family(detail: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stats per quarter and topic family; topics outside the catalog are left out."""
    families = catalog.select(F.col("label").alias("topics"), "family")
    return stats.stats_by_key(detail.join(families, "topics", "inner"), "family")


def quarter_over_quarter_change(detail: DataFrame) -> DataFrame:
    """Per topic and spine quarter: mean, the previous spine quarter's mean, and the change."""
    dense = dense_stats(detail, S.MODE_TOPICS)
    w = Window.partitionBy("topics").orderBy(S.QUARTER_LABEL)
    prev = F.lag("avg_fs_stress_score").over(w)
    return (
        dense.select("topics", S.QUARTER_LABEL, "avg_fs_stress_score", prev.alias("prev_avg"))
        .withColumn("change", F.col("avg_fs_stress_score") - F.col("prev_avg"))
        .orderBy("topics", S.QUARTER_LABEL)
    )


def rolling_four_quarter_avg(detail: DataFrame) -> DataFrame:
    """Pooled mean over each spine quarter and the three before it, per topic."""
    cells = (
        detail.where(not_null(*S.CALENDAR_COLUMNS, "topics"))
        .groupBy(*S.CALENDAR_COLUMNS, "topics")
        .agg(
            F.count(missing_as_null(F.col(S.SCORE))).alias("n"),
            F.sum(missing_as_null(F.col(S.SCORE))).alias("s"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    cells = materialize(cells)
    grid = gaps.key_quarter_grid(cells, ["topics"])
    # Passages of one label can disagree in their other calendar columns.
    placed = grid.join(
        cells.groupBy(F.col("topics").alias("_t"), F.col(S.QUARTER_LABEL).alias("_q")).agg(
            F.sum("n").alias("n"), F.sum("s").alias("s")
        ),
        (F.col("topics") == F.col("_t")) & (F.col(S.QUARTER_LABEL) == F.col("_q")),
        "left",
    )
    w = Window.partitionBy("topics").orderBy(S.QUARTER_LABEL).rowsBetween(-3, 0)
    n = F.coalesce(F.sum("n").over(w), F.lit(0)).cast("long")
    s = F.sum("s").over(w)
    return (
        placed.select("topics", S.QUARTER_LABEL, n.alias("rolling_count"), s.alias("_s"))
        .select(
            "topics",
            S.QUARTER_LABEL,
            F.when(F.col("rolling_count") > 0, F.col("_s") / F.col("rolling_count")).alias("rolling_avg"),
            "rolling_count",
        )
        .orderBy("topics", S.QUARTER_LABEL)
    )


SWEEP_THRESHOLDS = [0.5, 0.6, 0.7, 0.8, 0.9, 0.95]


def threshold_sweep_counts(
    utterances: DataFrame, req: Request, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Detail-row counts per topic for each threshold, from one scan and one shuffle.

    Passages are grouped once by dedup key; for every threshold the group keeps
    the earliest row whose tags qualify at that threshold (min over a struct
    led by sequence, NULL first, then the tie-break columns), so the text is
    shuffled once rather than once per threshold.
    """
    df = filter_tickers(utterances.withColumn("text", text_digest()).select(*STATS_COLUMNS), req.tickers)
    df = filter_quarter_range(df, req.start_label, req.end_label)
    labels = [F.get(qualifying_tags(list(req.topics), t), 0)["label"] for t in thresholds]
    lowest = min(range(len(thresholds)), key=lambda i: thresholds[i])
    df = df.select(*S.DEDUP_KEYS, "sequence", "ticker", "created_at", *S.CALENDAR_COLUMNS,
                   *[lab.alias(f"_t{i}") for i, lab in enumerate(labels)])
    # A tag qualifying at any threshold qualifies at the lowest one.
    df = df.where(F.col(f"_t{lowest}").isNotNull())

    def winner(i: int):
        topic = F.col(f"_t{i}")
        order = F.struct("sequence", "ticker", "created_at", topic.alias("topic"),
                         S.QUARTER_LABEL, "calendar_year", "calendar_quarter")
        return F.min(F.when(topic.isNotNull(), order)).alias(f"_w{i}")

    winners = df.groupBy(*S.DEDUP_KEYS).agg(*[winner(i) for i in range(len(thresholds))])
    per_t = F.array(
        *[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_w{i}.topic").alias("topics"))
          for i, t in enumerate(thresholds)]
    )
    swept = winners.select(S.SCORE, F.explode(per_t).alias("_s")).select(S.SCORE, "_s.threshold", "_s.topics")
    return (
        swept.where(F.col("topics").isNotNull())
        .groupBy("threshold", "topics")
        .agg(
            F.count(F.lit(1)).alias("passages"),
            F.count(missing_as_null(F.col(S.SCORE))).alias("scored"),
        )
        .orderBy("threshold", "topics")
    )


def request_funnel(utterances: DataFrame, req: Request) -> DataFrame:
    """Rows left after each stage of the detail job, stages 1 to 5."""
    in_scope = F.coalesce(F.col("ticker").isin(req.tickers), F.lit(False)) & F.coalesce(
        F.col(S.QUARTER_LABEL).between(F.lit(req.start_label), F.lit(req.end_label)), F.lit(False)
    )
    tags = array_length("topics")
    good = array_length(qualifying_tags(list(req.topics), req.threshold))
    counts = utterances.agg(
        F.count(F.lit(1)).alias("input"),
        F.count(F.when(in_scope, F.lit(1))).alias("selected"),
        F.coalesce(F.sum(F.when(in_scope, tags)), F.lit(0)).alias("tags"),
        F.coalesce(F.sum(F.when(in_scope, good)), F.lit(0)).alias("qualifying"),
    )
    first4 = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("stage_no"), F.lit(n).alias("stage"), F.col(n).cast("long").alias("rows"))
                    for i, n in enumerate(["input", "selected", "tags", "qualifying"])
                ]
            )
        ).alias("s")
    ).select("s.*")
    detail = detail_rows(utterances, req).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(5).alias("stage_no"), F.lit("detail").alias("stage"), "rows"
    )
    return first4.unionByName(detail).orderBy("stage_no")


def detail_all_topics_rows(utterances: DataFrame, req: Request, columns: Sequence[str] | None = None) -> DataFrame:
    """Detail rows when a passage counts under every distinct qualifying label; `columns` as in `detail_rows`."""
    df = filter_tickers(utterances if columns is None else utterances.select(*columns), req.tickers)
    df = filter_quarter_range(df, req.start_label, req.end_label)
    labels = F.array_distinct(F.transform(qualifying_tags(list(req.topics), req.threshold), lambda t: t["label"]))
    exploded = df.withColumn("topics", F.explode(labels))
    kept = keep_earliest(exploded, [*S.DEDUP_KEYS, "topics"])
    scalars = [c for c in S.SCALAR_COLUMNS if columns is None or c in columns]
    return kept.select(*scalars, "topics", group_of(F.col("ticker"), req.membership).alias("group"))


def stats_all_topics_rows(utterances: DataFrame, req: Request) -> DataFrame:
    """`detail_all_topics_rows` reduced like `stats_rows`: few columns, and a digest for the text."""
    return detail_all_topics_rows(utterances.withColumn("text", text_digest()), req, STATS_COLUMNS)


def detail_all_topics(utterances: DataFrame, req: Request) -> DataFrame:
    order = [*DETAIL_ORDER, "topics"]
    return detail_all_topics_rows(utterances, req).orderBy(*[F.col(c).asc_nulls_first() for c in order])


def topic_overlap_counts(all_topics: DataFrame) -> DataFrame:
    """Passages per quarter qualifying for both topics of a pair (topic_a < topic_b).

    Pairs are formed inside one passage's topic set, which is bounded by the
    request's chosen topics.
    """
    per_passage = (
        all_topics.where(F.col(S.QUARTER_LABEL).isNotNull())
        .groupBy(S.QUARTER_LABEL, *S.DEDUP_KEYS)
        .agg(F.array_sort(F.collect_set("topics")).alias("ts"))
        .where(F.size("ts") >= 2)
    )
    pairs = per_passage.select(
        S.QUARTER_LABEL,
        F.explode(
            F.flatten(
                F.transform(
                    "ts",
                    lambda a, i: F.transform(
                        F.slice("ts", i + 2, F.size("ts")), lambda b: F.struct(a.alias("topic_a"), b.alias("topic_b"))
                    ),
                )
            )
        ).alias("p"),
    )
    return (
        pairs.groupBy(S.QUARTER_LABEL, "p.topic_a", "p.topic_b")
        .agg(F.count(F.lit(1)).alias("passages"))
        .orderBy(S.QUARTER_LABEL, "topic_a", "topic_b")
    )


def top_stress_passages(detail: DataFrame, k: int = 10) -> DataFrame:
    """The k most stressed passages per topic and quarter (partial top-k before the shuffle)."""
    scored = detail.where(
        not_null("topics", S.QUARTER_LABEL) & missing_as_null(F.col(S.SCORE)).isNotNull()
    )
    w = Window.partitionBy("topics", S.QUARTER_LABEL).orderBy(
        F.col(S.SCORE).desc(), F.col("id").asc_nulls_first(), F.col("sequence").asc_nulls_first()
    )
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("topics", S.QUARTER_LABEL, "rank", "id", "sequence", "ticker", "speaker", S.SCORE, "text")
        .orderBy("topics", S.QUARTER_LABEL, "rank")
    )


def approx_stress_quantiles(detail: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per topic and quarter, with the exact count."""
    x = missing_as_null(F.col(S.SCORE))
    q = F.percentile_approx(x, [0.5, 0.9], accuracy)
    return (
        detail.where(not_null(*S.CALENDAR_COLUMNS, "topics"))
        .groupBy(*S.CALENDAR_COLUMNS, "topics")
        .agg(q.alias("_q"), F.count(x).alias("count"))
        .select(
            *S.CALENDAR_COLUMNS, "topics",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), "count",
        )
        .orderBy(S.QUARTER_LABEL, "topics")
    )


def approx_distinct_by(detail: DataFrame, key: str, counted: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of a column per quarter and key, with exact passages."""
    return (
        detail.where(not_null(*S.CALENDAR_COLUMNS, key))
        .groupBy(*S.CALENDAR_COLUMNS, key)
        .agg(
            F.count(F.lit(1)).alias("passages"),
            F.approx_count_distinct(counted, rsd).alias(name),
        )
        .orderBy(S.QUARTER_LABEL, key)
    )
