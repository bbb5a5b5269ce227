"""Row selection, tag explosion, projection and dedup of passages.

All filters are plain column predicates, so Catalyst pushes the ticker and
quarter-range tests into the Parquet scan. Tag tests run on the tag array with
higher-order functions, which keeps one passage row per stored row and avoids
exploding tags unless a job needs one row per tag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topictrends import schema as S
from topictrends.functions.columns import first_qualifying_label

EXPLODED_COLUMNS = ["id", "sequence", "ticker", "calendar_year_quarter"]


def filter_tickers(df: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Rows whose ticker equals a listed ticker exactly; NULL never matches."""
    return df.where(F.col("ticker").isin(list(dict.fromkeys(tickers))))


def filter_quarter_range(df: DataFrame, start_label: str, end_label: str) -> DataFrame:
    """Rows with start <= calendar_year_quarter <= end, compared as text."""
    return df.where(F.col(S.QUARTER_LABEL).between(F.lit(start_label), F.lit(end_label)))


def explode_topics(df: DataFrame, keep: Sequence[str] = EXPLODED_COLUMNS) -> DataFrame:
    """One row per tag with its 0-based position; NULL and empty arrays give none."""
    return df.select(*keep, F.posexplode("topics").alias("topic_pos", "tag")).select(
        *keep,
        "topic_pos",
        F.col("tag.label").alias("topic_label"),
        F.col("tag.score").alias("topic_score"),
    )


def filter_topic_score(tags: DataFrame, threshold: float = S.DEFAULT_THRESHOLD) -> DataFrame:
    """Exploded tags scoring at or above the threshold (as double; NaN passes)."""
    return tags.where(F.col("topic_score") >= F.lit(float(threshold)).cast("double"))


def filter_topic_labels(tags: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Exploded tags whose label equals a chosen topic exactly."""
    return tags.where(F.col("topic_label").isin(list(labels)))


def project_detail(df: DataFrame, topics: Sequence[str], threshold: float) -> DataFrame:
    """One row per qualifying tag: the scalar columns, its position and its label."""
    tags = df.select(*S.SCALAR_COLUMNS, F.posexplode("topics").alias("topic_pos", "tag"))
    return tags.where(
        F.col("tag.label").isin(list(topics))
        & (F.col("tag.score") >= F.lit(float(threshold)).cast("double"))
    ).select(*S.SCALAR_COLUMNS, "topic_pos", F.col("tag.label").alias("topics"))


# Rows tied on sequence may differ elsewhere; these columns (where present)
# break the tie so that every run keeps the same row.
TIEBREAK = (
    "ticker", "created_at", "topics", "calendar_year_quarter", "calendar_year", "calendar_quarter",
    "date", "label", "quarter", "year", "title",
)


def dedup_order(df: DataFrame, tiebreak: Sequence[str] = TIEBREAK) -> list[Column]:
    """The order in which the first of several repeats is kept: lowest sequence first, NULL lowest."""
    types = dict(df.dtypes)
    usable = [c for c in tiebreak if c in types and not types[c].startswith("map")]
    return [F.col(c).asc_nulls_first() for c in ("sequence", *usable)]


def keep_earliest(
    df: DataFrame,
    keys: Sequence[str] = S.DEDUP_KEYS,
    tiebreak: Sequence[str] = TIEBREAK,
) -> DataFrame:
    """Keep the lowest-sequence row (NULL lowest) of every key; NULL and NaN keys are equal.

    Planned as a partial WindowGroupLimit before the shuffle, so repeats inside
    one input split are dropped before they are sent.
    """
    w = Window.partitionBy(*keys).orderBy(*dedup_order(df, tiebreak))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_utterances(df: DataFrame, keys: Sequence[str] = S.DEDUP_KEYS) -> DataFrame:
    """Whole-table dedup: one row per (id, speaker, text, score), earliest position kept."""
    return keep_earliest(df, keys).select(*[f.name for f in S.UTTERANCES.fields])


def group_of(ticker: Column, membership: dict[str, str]) -> Column:
    """The group name of a ticker under a resolved membership; NULL when unlisted."""
    if not membership:
        return F.lit(None).cast("string")
    pairs = []
    for t, g in membership.items():
        pairs += [F.lit(t), F.lit(g).cast("string")]
    return F.create_map(*pairs)[ticker]


def first_topic(df: DataFrame, topics: Sequence[str], threshold: float) -> DataFrame:
    """Stored rows with a qualifying tag, `topics` replaced by the first qualifying label."""
    return df.withColumn("topics", first_qualifying_label(list(topics), threshold)).where(
        F.col("topics").isNotNull()
    )
