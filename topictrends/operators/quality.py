"""Whole-table profiles and checks of the passage table.

These jobs read every stored row. Each is one scan followed by hash
aggregates (partial before the shuffle) or, where rows must be compared in
full, one shuffle on the dedup key that later windows reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictrends import schema as S
from topictrends.functions.columns import WELL_FORMED_LABEL, array_length, index_label, label_index, missing_as_null, quarter_label
from topictrends.operators.selection import keep_earliest

ALL_COLUMNS = [f.name for f in S.UTTERANCES.fields]


def ticker_list(utterances: DataFrame) -> DataFrame:
    """Distinct non-null tickers as stored, in code-point order."""
    return utterances.select("ticker").where(F.col("ticker").isNotNull()).distinct().orderBy("ticker")


def _known_tickers(companies: DataFrame) -> DataFrame:
    return companies.select(F.col("ticker").alias("_known")).where(F.col("_known").isNotNull()).distinct()


RULES = [
    "null_sequence",
    "null_ticker",
    "unknown_ticker",
    "bad_quarter",
    "null_year",
    "label_mismatch",
    "bad_score",
    "no_topics",
    "bad_tag",
    "repeated_row",
]


def rule_flags(df: DataFrame) -> list:
    """(rule name, condition) pairs over a row carrying `_known` (matched company ticker)."""
    score = F.col(S.SCORE)
    built = quarter_label("calendar_year", "calendar_quarter")
    bad_tag = F.exists(
        "topics",
        lambda t: t["label"].isNull() | t["score"].isNull() | F.isnan(t["score"]) | (t["score"] < 0) | (t["score"] > 1),
    )
    return [
        ("null_sequence", F.col("sequence").isNull()),
        ("null_ticker", F.col("ticker").isNull()),
        ("unknown_ticker", F.col("ticker").isNotNull() & F.col("_known").isNull()),
        ("bad_quarter", ~F.coalesce(F.col("calendar_quarter").isin(S.QUARTERS), F.lit(False))),
        ("null_year", F.col("calendar_year").isNull()),
        ("label_mismatch", ~F.coalesce(F.col(S.QUARTER_LABEL) == built, F.lit(False))),
        ("bad_score", score.isNull() | F.isnan(score)),
        ("no_topics", array_length("topics") == 0),
        ("bad_tag", F.coalesce(bad_tag, F.lit(False))),
    ]


def with_known_ticker(utterances: DataFrame, companies: DataFrame) -> DataFrame:
    """Attach the matching companies ticker (NULL when unknown) via a dimension join."""
    known = _known_tickers(companies)
    return utterances.join(known, utterances["ticker"] == known["_known"], "left")


# Copies re-emitted per task when one stored row is repeated many times.
COPY_CHUNK = 100_000


def distinct_rows(utterances: DataFrame) -> DataFrame:
    """Distinct stored rows with their copy count `_n`.

    A hash aggregate on every column: copies collapse inside each task before
    the shuffle, so a row stored a million times costs one row per task.
    """
    return utterances.groupBy(*ALL_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))


def _copies(df: DataFrame) -> DataFrame:
    """One row per stored copy (`_n` of them) with `_copy` true for all but the first.

    Rows repeated more than COPY_CHUNK times are cut into chunks that are spread
    over tasks before they are expanded, so no task emits a huge group alone.
    """
    few = df.where(F.col("_n") <= COPY_CHUNK)
    many = df.where(F.col("_n") > COPY_CHUNK)
    chunks = F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / COPY_CHUNK).cast("long"))
    spread_many = (
        many.select("*", F.explode(chunks).alias("_chunk"))
        .repartition("_chunk", *S.DEDUP_KEYS)
        .select(
            "*",
            F.explode(
                F.sequence(
                    F.col("_chunk") * COPY_CHUNK,
                    F.least(F.col("_n"), (F.col("_chunk") + 1) * COPY_CHUNK) - 1,
                )
            ).alias("_copy_no"),
        )
        .drop("_chunk")
    )
    spread_few = few.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)).alias("_copy_no"))
    return spread_few.unionByName(spread_many).withColumn("_copy", F.col("_copy_no") > 0)


def validate_utterances(utterances: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per stored row and broken rule; repeated_row for every copy after the first.

    Rules are evaluated once per distinct row, then its copies are re-emitted.
    """
    return broken_rules(distinct_rows(utterances).withColumn("_again", F.lit(False)), companies)


def broken_rules(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """The rules that `distinct_rows` break, for each copy; where `_again` is true, the first copy came before these rows."""
    df = with_known_ticker(rows, companies)
    rules = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in rule_flags(df)]))
    flagged = df.select("id", "sequence", "ticker", S.QUARTER_LABEL, "created_at", "_n", "_again", rules.alias("_rules"))
    flagged = flagged.where((F.size("_rules") > 0) | (F.col("_n") > 1) | F.col("_again"))
    copies = _copies(flagged)
    all_rules = F.when(F.col("_copy") | F.col("_again"), F.array_append("_rules", F.lit("repeated_row"))).otherwise(F.col("_rules"))
    return copies.select(
        "id", "sequence", "ticker", S.QUARTER_LABEL, "created_at", F.explode(all_rules).alias("rule")
    )


def clean_rows(utterances: DataFrame, companies: DataFrame) -> DataFrame:
    """The stored rows that break no rule, unchanged (first copies only)."""
    return unbroken(distinct_rows(utterances), companies)


def unbroken(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Those of `distinct_rows` that break no rule."""
    df = with_known_ticker(rows, companies)
    broken = F.lit(False)
    for _, c in rule_flags(df):
        broken = broken | c
    return df.where(~broken).select(*ALL_COLUMNS)


def write_validation(utterances: DataFrame, companies: DataFrame, out: str) -> None:
    """Write the broken rules to `out`/quarantine and the rows that pass to `out`/clean; neither may exist."""
    validate_utterances(utterances, companies).write.parquet(f"{out}/quarantine")
    clean_rows(utterances, companies).write.parquet(f"{out}/clean")


def quarter_labels(utterances: DataFrame) -> DataFrame:
    """Each stored (year, quarter, label) combination with the rebuilt label and its row count."""
    built = quarter_label("calendar_year", "calendar_quarter")
    return (
        utterances.groupBy(*S.CALENDAR_COLUMNS)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            *S.CALENDAR_COLUMNS,
            built.alias("built_label"),
            F.coalesce(built == F.col(S.QUARTER_LABEL), F.lit(False)).alias("matches"),
            "rows",
        )
        .orderBy(*S.CALENDAR_COLUMNS)
    )


def unknown_topic_labels(utterances: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tag labels outside the catalog: tag count, holding rows and first and last quarter."""
    labels = F.transform("topics", lambda t: t["label"])
    per_row = utterances.select(
        S.QUARTER_LABEL, labels.alias("_labels"), F.explode(F.array_distinct(labels)).alias("label")
    ).select(
        S.QUARTER_LABEL,
        "label",
        F.size(F.filter("_labels", lambda x: x.eqNullSafe(F.col("label")))).alias("_n"),
    )
    known = catalog.select(F.col("label").alias("_known"))
    unknown = per_row.join(known, per_row["label"] == known["_known"], "left_anti")
    return (
        unknown.groupBy("label")
        .agg(
            F.sum("_n").cast("long").alias("tags"),
            F.count(F.lit(1)).alias("rows"),
            F.min(S.QUARTER_LABEL).alias("first_quarter"),
            F.max(S.QUARTER_LABEL).alias("last_quarter"),
        )
        .orderBy(F.col("label").asc_nulls_first())
    )


def removed_repeats(utterances: DataFrame) -> DataFrame:
    """Per ticker and label: stored rows, rows kept by dedup, rows removed, exact copies.

    Exact copies collapse first in a pre-aggregated group-by on every column;
    dedup then runs on the distinct rows with the partial top-1 limit before
    its shuffle, so neither a heavily copied row nor a heavily repeated
    passage lands whole in one task.
    """
    rows = distinct_rows(utterances)
    stored = rows.groupBy("ticker", S.QUARTER_LABEL).agg(
        F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("exact_copies")
    )
    winners = keep_earliest(rows.drop("_n"))
    kept = winners.groupBy(F.col("ticker").alias("_k_ticker"), F.col(S.QUARTER_LABEL).alias("_k_label")).agg(
        F.count(F.lit(1)).alias("kept")
    )
    on = F.col("ticker").eqNullSafe(F.col("_k_ticker")) & F.col(S.QUARTER_LABEL).eqNullSafe(F.col("_k_label"))
    return (
        stored.join(kept, on, "left")
        .select(
            "ticker", S.QUARTER_LABEL, F.col("rows").cast("long").alias("rows"),
            F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
            (F.col("rows") - F.coalesce("kept", F.lit(0))).cast("long").alias("removed"),
            F.col("exact_copies").cast("long").alias("exact_copies"),
        )
        .orderBy(F.col("ticker").asc_nulls_first(), F.col(S.QUARTER_LABEL).asc_nulls_first())
    )


def ticker_coverage(utterances: DataFrame, companies: DataFrame) -> DataFrame:
    """Per ticker: calls, passages, scored rows, quarters covered and whether it is a company."""
    per = (
        utterances.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(
            F.count_distinct("id").alias("calls"),
            F.count(F.lit(1)).alias("passages"),
            F.count(missing_as_null(F.col(S.SCORE))).alias("scored"),
            F.count_distinct(S.QUARTER_LABEL).alias("quarters"),
            F.min(S.QUARTER_LABEL).alias("first_quarter"),
            F.max(S.QUARTER_LABEL).alias("last_quarter"),
        )
    )
    known = _known_tickers(companies)
    return (
        per.join(known, per["ticker"] == known["_known"], "left")
        .select(
            "ticker", "calls", "passages", "scored", "quarters", "first_quarter", "last_quarter",
            F.col("_known").isNotNull().alias("in_companies"),
        )
        .orderBy("ticker")
    )


def ticker_quarter_gaps(utterances: DataFrame) -> DataFrame:
    """Well-formed labels inside each ticker's covered span that none of its rows carries."""
    seen = (
        utterances.where(F.col("ticker").isNotNull() & F.col(S.QUARTER_LABEL).rlike(WELL_FORMED_LABEL))
        .select("ticker", label_index(F.col(S.QUARTER_LABEL)).alias("q"))
        .distinct()
    )
    spans = seen.groupBy("ticker").agg(F.min("q").alias("lo"), F.max("q").alias("hi"))
    every = spans.select("ticker", F.explode(F.sequence("lo", "hi")).alias("q"))
    missing = every.join(seen, ["ticker", "q"], "left_anti")
    return missing.select(
        "ticker",
        F.lpad(index_label(F.col("q")), 7, "0").alias(S.QUARTER_LABEL),
    ).orderBy("ticker", S.QUARTER_LABEL)


def arrival_lag_by_quarter(utterances: DataFrame, late_days: int = 30) -> DataFrame:
    """Per label: rows, dated rows, the largest arrival lag in days and rows later than D days."""
    dated = F.col("date").isNotNull() & F.col("created_at").isNotNull()
    lag = F.when(dated, F.datediff(F.to_date("created_at"), F.col("date")))
    return (
        utterances.where(F.col(S.QUARTER_LABEL).isNotNull())
        .groupBy(S.QUARTER_LABEL)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(dated, F.lit(1))).alias("dated"),
            F.max(lag).cast("int").alias("max_lag_days"),
            F.count(F.when(lag > late_days, F.lit(1))).alias("late_rows"),
        )
        .orderBy(S.QUARTER_LABEL)
    )
