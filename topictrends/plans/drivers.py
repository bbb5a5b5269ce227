"""What lies behind a request's series: the words, and the companies that moved a mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topictrends import schema as S
from topictrends.functions.columns import missing_as_null, not_null
from topictrends.functions.text import normalise_text
from topictrends.operators import gaps
from topictrends.session import materialize

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def stress_words(detail: DataFrame) -> DataFrame:
    """Per topic, quarter and word: the passages that hold the word, their mean score and its distance from the cell's mean.

    Words are runs of letters, marks and digits after NFC and lower-casing; `detail` must hold the text.
    """
    cell = ["topics", S.QUARTER_LABEL]
    score = missing_as_null(F.col(S.SCORE))
    scored = detail.where(not_null(*cell) & score.isNotNull()).select(*cell, S.SCORE, normalise_text("text").alias("text"))
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    # The empty word stands for the whole cell, so that both means come from one aggregation.
    listed = scored.select(*cell, S.SCORE, F.explode(F.array_append(F.coalesce(words, F.array().cast("array<string>")), F.lit(""))).alias("word"))
    means = listed.groupBy(*cell, "word").agg(F.count("*").alias("passages"), F.avg(S.SCORE).alias("avg_fs_stress_score"))
    means = materialize(means)
    whole = means.where("word = ''").select(*cell, F.col("passages").alias("all_passages"), F.col("avg_fs_stress_score").alias("cell_mean"))
    lift = F.when(F.col("passages") == F.col("all_passages"), 0.0).otherwise(F.col("avg_fs_stress_score") - F.col("cell_mean"))
    return means.where("word <> ''").join(whole, cell).select(*cell, "word", "passages", "avg_fs_stress_score", lift.alias("lift")).orderBy(*cell, "word")


def stress_change_drivers(detail: DataFrame) -> DataFrame:
    """Per topic and quarter with a predecessor on the spine: each company's contribution to the change of the mean score.

    A company contributes its share of the passages times the distance of its own mean
    from the earlier mean, now minus before; contributions sum to the change.
    """
    x = missing_as_null(F.col(S.SCORE))
    cells = materialize(
        detail.where(not_null(*S.CALENDAR_COLUMNS, "topics")).groupBy("topics", *S.CALENDAR_COLUMNS, "ticker").agg(F.count(x).alias("n"), F.sum(x).alias("s")))
    spine = gaps.quarter_spine(gaps.year_bounds(cells))
    pairs = spine.select(F.col(S.QUARTER_LABEL).alias("q"), F.lag(S.QUARTER_LABEL).over(Window.orderBy(S.QUARTER_LABEL)).alias("p")).where("p IS NOT NULL")
    scored = cells.where("n > 0").groupBy("topics", F.col(S.QUARTER_LABEL).alias("at"), "ticker").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))

    def part(now: bool) -> DataFrame:
        """The rows of each quarter, under the quarter whose change they belong to."""
        side = scored.join(pairs, F.col("at") == F.col("q" if now else "p"))
        none = F.lit(None)
        return side.select("topics", "q", "ticker", *[(F.col(c) if (name == "now") == now else none).cast(kind).alias(f"{c}_{name}")
                                                      for name in ("now", "before") for c, kind in (("n", "long"), ("s", "double"))])

    sums = ["n_now", "s_now", "n_before", "s_before"]
    per = part(True).unionByName(part(False)).groupBy("topics", "q", "ticker").agg(*[F.sum(c).alias(c) for c in sums])
    whole = Window.partitionBy("topics", "q")
    per = per.select("*", *[F.sum(c).over(whole).alias(f"all_{c}") for c in sums]).where("all_n_now > 0 AND all_n_before > 0")
    before = F.col("all_s_before") / F.col("all_n_before")
    terms = [F.coalesce((F.col(f"s_{t}") - F.col(f"n_{t}") * before) / F.col(f"all_n_{t}"), F.lit(0.0)) for t in ("now", "before")]
    return per.select(
        "topics", F.col("q").alias(S.QUARTER_LABEL), "ticker", (terms[0] - terms[1]).alias("contribution"),
        (F.col("all_s_now") / F.col("all_n_now") - before).alias("change"),
    ).orderBy("topics", S.QUARTER_LABEL, "ticker")
