"""Topic tagging for passages that arrive without tags, learned from human reviews (Spark ML).

Readers named the topics of some passages. A naive Bayes model learns from their
words how likely each topic is; a passage with several topics teaches each of them.
Training is one pass of counting, so it scales with the reviews. Passages from
`TEST_FROM` on take no part in learning and show how well the tags fit.

The class probabilities serve as confidences: a passage gets its most probable
topic and those that reach `min_confidence`, in the shape of stored tags.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictrends import schema as S
from topictrends.functions.columns import array_length
from topictrends.session import spread

NUM_FEATURES = 1 << 15
SMOOTHING = 0.1
# First quarter whose reviews are kept for testing.
TEST_FROM = "2024 Q1"
TAGS = "array<struct<label:string,score:double>>"


def passages(utterances: DataFrame) -> DataFrame:
    """One row per (id, sequence): its text, latest quarter label, and whether a stored row lacks tags."""
    return utterances.groupBy("id", "sequence").agg(
        F.max("text").alias("text"), F.max(S.QUARTER_LABEL).alias("period"), F.max(array_length("topics") == 0).alias("untagged"))


def reviewed_labels(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """(id, sequence, labels): the catalog topics that readers found in each reviewed passage, once each."""
    listed = reviews.select("id", "sequence", F.explode_outer("labels").alias("topic"))
    known = catalog.select(F.col("label").alias("topic"), F.lit(True).alias("known")).distinct()
    return listed.join(known, "topic", "left").groupBy("id", "sequence").agg(F.collect_set(F.when(F.col("known"), F.col("topic"))).alias("labels"))


def with_reviews(utterances: DataFrame, reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """All passages with their reviewed labels, NULL where nobody reviewed them."""
    return passages(utterances).join(reviewed_labels(reviews, catalog), ["id", "sequence"], "left")


def pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES, binary=True),
        StringIndexer(inputCol="topic", outputCol="topic_idx", handleInvalid="skip"),
        NaiveBayes(labelCol="topic_idx", modelType="multinomial", smoothing=SMOOTHING),
    ])


def fit(reviewed: DataFrame) -> PipelineModel | None:
    """Learn from reviewed passages before `TEST_FROM`; None if no topic was found in any of them."""
    rows = reviewed.where((F.col("period") < TEST_FROM) & F.col("text").isNotNull()).select("text", F.explode("labels").alias("topic"))
    rows = spread(rows).persist()
    try:
        return None if rows.isEmpty() else pipeline().fit(rows)
    finally:
        rows.unpersist()


def tag(model: PipelineModel, rows: DataFrame, min_confidence: float = 0.2) -> DataFrame:
    """`rows` with their predicted `topics`; none for a NULL or blank text."""
    words, features, topics, bayes = model.stages
    labels = F.array(*[F.lit(x) for x in topics.labelsArray[0]])
    scored = bayes.transform(features.transform(words.transform(rows.withColumn("text", F.coalesce("text", F.lit(""))))))
    tags = F.zip_with(vector_to_array("probability"), labels, lambda p, label: F.struct(p.alias("score"), label.alias("label")))
    ranked = F.filter(F.reverse(F.array_sort(tags)), lambda t, i: (t["score"] >= min_confidence) | (i == 0))
    found = F.transform(ranked, lambda t: F.struct(t["label"].alias("label"), F.least(t["score"], F.lit(1.0)).alias("score")))
    return scored.select(*rows.columns, F.when(F.col("text").rlike(r"[^\s\p{Z}]"), found).otherwise(F.array().cast(TAGS)).alias("topics"))


def topic_tagger(utterances: DataFrame, reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Predicted tags for every passage that lacks tags or belongs to the test set."""
    reviewed = with_reviews(utterances, reviews, catalog)
    model = fit(reviewed)
    asked = spread(reviewed.where("untagged OR (labels IS NOT NULL AND period >= '" + TEST_FROM + "')").select("id", "sequence", "text"))
    tagged = asked.withColumn("topics", F.array().cast(TAGS)) if model is None else tag(model, asked)
    return tagged.select("id", "sequence", "topics").orderBy("id", "sequence")


def first_tag_accuracy(tagged: DataFrame, utterances: DataFrame, reviews: DataFrame, catalog: DataFrame) -> dict[str, float]:
    """How often the first tag, and the most frequent topic of the learning passages, is right on the test passages."""
    reviewed = with_reviews(utterances, reviews, catalog).where(F.size("labels") > 0)
    common = reviewed.where(F.col("period") < TEST_FROM).select(F.explode("labels").alias("topic")).groupBy("topic").count()
    most = common.orderBy(F.desc("count"), "topic").first()["topic"]
    test = reviewed.where(F.col("period") >= TEST_FROM).join(tagged, ["id", "sequence"])
    hit = F.coalesce(F.array_contains("labels", F.get("topics", F.lit(0))["label"]), F.lit(False))
    return test.agg(
        F.avg(hit.cast("double")).alias("first_tag"), F.avg(F.array_contains("labels", F.lit(most)).cast("double")).alias("most_frequent"),
        F.count("*").alias("passages")).first().asDict()
