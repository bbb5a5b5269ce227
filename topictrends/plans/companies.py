"""How the stress of companies and calls moves: against their own past, around new topics, and under questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topictrends import schema as S
from topictrends.functions.columns import WELL_FORMED_LABEL, label_index, missing_as_null, text_digest
from topictrends.operators.selection import keep_earliest

# A standard deviation below this is no measure of a shift.
LEAST_SPREAD = 1e-6


def _without_repeats(utterances: DataFrame, *columns: str) -> DataFrame:
    """Dedup over the whole table, with only the columns it needs and those named; a digest stands for the text."""
    needed = dict.fromkeys(["id", "sequence", "ticker", "speaker", "text", S.SCORE, "created_at", *columns])
    return keep_earliest(utterances.withColumn("text", text_digest()).select(*needed))


def company_stress_shift(utterances: DataFrame) -> DataFrame:
    """Per company and quarter: the mean score, and its distance from the company's earlier quarters in standard deviations."""
    rows = _without_repeats(utterances, S.QUARTER_LABEL)
    score = missing_as_null(F.col(S.SCORE))
    quarters = rows.where(F.col("ticker").isNotNull() & F.col(S.QUARTER_LABEL).isNotNull() & score.isNotNull()).groupBy("ticker", S.QUARTER_LABEL).agg(
        F.count("*").alias("count"), F.avg(S.SCORE).alias("avg_fs_stress_score"))
    earlier = Window.partitionBy("ticker").orderBy(S.QUARTER_LABEL).rowsBetween(Window.unboundedPreceding, -1)
    mean = F.col("avg_fs_stress_score")
    with_past = quarters.select(
        "*", F.count("*").over(earlier).alias("prior_quarters"), F.avg(mean).over(earlier).alias("prior_avg"), F.stddev_samp(mean).over(earlier).alias("prior_std"))
    shift = F.when(F.col("prior_std") >= LEAST_SPREAD, (mean - F.col("prior_avg")) / F.col("prior_std"))
    return with_past.withColumn("shift", shift).orderBy("ticker", S.QUARTER_LABEL)


def topic_event_study(utterances: DataFrame, catalog: DataFrame, threshold: float = S.DEFAULT_THRESHOLD) -> DataFrame:
    """Mean stress above that of all companies, by quarters before and after a topic first comes up in a company's calls.

    A company counts for a topic only if it has a quarter before the first one.
    """
    placed = F.col(S.QUARTER_LABEL).rlike(WELL_FORMED_LABEL)
    quarter = label_index(F.col(S.QUARTER_LABEL))
    shifts = company_stress_shift(utterances).where(placed).select("ticker", quarter.alias("quarter"), "avg_fs_stress_score")
    excess = F.col("avg_fs_stress_score") - F.avg("avg_fs_stress_score").over(Window.partitionBy("quarter"))
    shifts = shifts.select("ticker", "quarter", excess.alias("excess"), F.min("quarter").over(Window.partitionBy("ticker")).alias("covered_from"))
    tags = utterances.where(placed & F.col("ticker").isNotNull()).select("ticker", quarter.alias("quarter"), F.explode("topics").alias("tag"))
    listed = catalog.select(F.col("label").alias("topics")).distinct()
    first = tags.where(F.col("tag.score") >= F.lit(threshold)).groupBy("ticker", F.col("tag.label").alias("topics")).agg(F.min("quarter").alias("first"))
    return (
        shifts.join(first.join(listed, "topics"), "ticker").where("covered_from < first")
        .groupBy("topics", (F.col("quarter") - F.col("first")).alias("quarters_after"))
        .agg(F.count("*").alias("companies"), F.avg("excess").alias("avg_excess"))
        .orderBy("topics", "quarters_after")
    )


def answer_stress_by_question(utterances: DataFrame) -> DataFrame:
    """Per question of a call: who asked, and how stressed the answers up to the next question are against the prepared remarks."""
    rows = _without_repeats(utterances, "label").where(F.col("sequence").isNotNull() & F.col("label").isin("question", "answer", "presentation"))
    question, answer = F.col("label") == "question", F.col("label") == "answer"
    score = missing_as_null(F.col(S.SCORE))
    call = Window.partitionBy("id")
    before = call.orderBy("sequence").rangeBetween(Window.unboundedPreceding, -1)
    asked = F.when(question, F.col("sequence")).otherwise(F.max(F.when(question, F.col("sequence"))).over(before))
    placed = rows.select(
        "id", asked.alias("asked"), "label", "speaker", score.alias("score"),
        F.avg(F.when(F.col("label") == "presentation", score)).over(call).alias("remarks_stress"))
    return (
        placed.where((question | answer) & F.col("asked").isNotNull())
        .groupBy("id", F.col("asked").alias("sequence"))
        .agg(
            F.array_sort(F.collect_set(F.when(question, F.col("speaker")))).alias("speakers"), F.count(F.when(answer, 1)).alias("answers"),
            F.avg(F.when(answer, F.col("score"))).alias("answer_stress"), F.first("remarks_stress").alias("remarks_stress"))
        .withColumn("pressure", F.col("answer_stress") - F.col("remarks_stress"))
        .orderBy("id", "sequence")
    )
