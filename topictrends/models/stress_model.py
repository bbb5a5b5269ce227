"""Stress score regression from passage text and tags (Spark ML).

Features: hashed word frequencies normalised by passage length (the share of
each word), plus the one-hot first tag label. A linear regression is fitted
with Spark ML's distributed L-BFGS on passages of earlier quarters and
applied to later ones; predictions are clipped to the score range 0 to 1.
The baseline it is compared with predicts each passage's training mean for
its first tag label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictrends.session import spread

from topictrends import schema as S
from topictrends.functions.columns import missing_as_null

SPLIT_LABEL = "2024 Q1"
NUM_FEATURES = 1 << 16


def first_tag_label() -> F.Column:
    return F.coalesce(F.get(F.col("topics"), 0)["label"], F.lit("(none)"))


def training_rows(utterances: DataFrame, split: str = SPLIT_LABEL) -> DataFrame:
    score = missing_as_null(F.col(S.SCORE))
    return utterances.where(
        (F.col(S.QUARTER_LABEL) < F.lit(split))
        & score.isNotNull()
        & F.col("text").isNotNull()
        & (F.length(F.trim("text")) > 0)
    ).select("id", "sequence", "text", first_tag_label().alias("first_label"), score.alias("label_score"))


def test_rows(utterances: DataFrame, split: str = SPLIT_LABEL) -> DataFrame:
    return utterances.where(F.col(S.QUARTER_LABEL) >= F.lit(split)).select(
        "id", "sequence", F.coalesce("text", F.lit("")).alias("text"), first_tag_label().alias("first_label"),
        missing_as_null(F.col(S.SCORE)).alias("actual"),
    )


def pipeline(reg_param: float = 1e-3, l1_ratio: float = 1.0) -> Pipeline:
    """Lasso keeps the few words that carry stress and drops the filler vocabulary."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES),
            Normalizer(inputCol="tf", outputCol="share", p=1.0),
            StringIndexer(inputCol="first_label", outputCol="label_idx", handleInvalid="keep"),
            OneHotEncoder(inputCol="label_idx", outputCol="label_vec", handleInvalid="keep"),
            VectorAssembler(inputCols=["share", "label_vec"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label_score", regParam=reg_param,
                             elasticNetParam=l1_ratio, maxIter=100),
        ]
    )


@dataclass
class StressModel:
    model: PipelineModel

    def predict(self, rows: DataFrame) -> DataFrame:
        """One prediction per (id, sequence), clipped to 0..1."""
        pred = self.model.transform(rows)
        clipped = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0))
        return pred.groupBy("id", "sequence").agg(F.avg(clipped).alias("predicted_score"))


def fit(utterances: DataFrame, split: str = SPLIT_LABEL) -> StressModel:
    # The optimiser passes over the training rows many times; keep their
    # features in executor memory (spilling to disk) for the fit only.
    train = spread(training_rows(utterances, split)).persist()
    try:
        return StressModel(pipeline().fit(train))
    finally:
        train.unpersist()


def stress_score_model(utterances: DataFrame, split: str = SPLIT_LABEL) -> DataFrame:
    """Predicted score for every distinct (id, sequence) from the split quarter on."""
    return fit(utterances, split).predict(test_rows(utterances, split)).orderBy("id", "sequence")


def baseline_predictions(utterances: DataFrame, split: str = SPLIT_LABEL) -> DataFrame:
    """Per-row baseline: training mean of the row's first tag label, else the overall mean."""
    train = training_rows(utterances, split)
    overall = train.agg(F.avg("label_score").alias("overall"))
    per_label = train.groupBy("first_label").agg(F.avg("label_score").alias("label_mean"))
    test = test_rows(utterances, split)
    return (
        test.join(per_label, "first_label", "left")
        .join(F.broadcast(overall), how="left")
        .select("id", "sequence", "actual", F.coalesce("label_mean", "overall").alias("baseline"))
    )


def mean_absolute_errors(utterances: DataFrame, predictions: DataFrame, split: str = SPLIT_LABEL) -> dict:
    """MAE of the predictions and of the baseline over test rows with a score."""
    base = baseline_predictions(utterances, split).where(F.col("actual").isNotNull())
    joined = base.join(predictions, ["id", "sequence"], "inner")
    row = joined.agg(
        F.avg(F.abs(F.col("predicted_score") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline"),
        F.count(F.lit(1)).alias("rows"),
    ).first()
    return row.asDict()
