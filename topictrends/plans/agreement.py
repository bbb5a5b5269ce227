"""How well topic tags agree with human reviewers at every threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The thresholds that a request may choose: 0.00 to 1.00.
THRESHOLDS = [k / 100 for k in range(101)]


def tag_agreement_by_threshold(utterances: DataFrame, reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog topic and threshold: reviewed passages tagged with it, reviewed as it, and both, with precision and recall.

    A passage is placed once, by the number of thresholds that its best tag passes;
    the counts at a threshold are sums over those places.
    """
    key = ["id", "sequence"]
    reviewed = reviews.select(*key).distinct()
    passages = utterances.select(*key, "topics").join(reviewed, key, "left_semi")
    tags = passages.select(*key, F.explode("topics").alias("tag")).groupBy(*key, F.col("tag.label").alias("topics")).agg(F.max("tag.score").alias("best"))
    listed = reviews.select(*key, F.explode("labels").alias("topics")).distinct().join(passages.select(*key), key, "left_semi")
    passed = F.size(F.filter(F.array(*map(F.lit, THRESHOLDS)), lambda t: F.col("best") >= t))
    places = (
        tags.join(listed.withColumn("listed", F.lit(1)), [*key, "topics"], "full")
        .groupBy("topics", F.when(F.col("best").isNull(), 0).otherwise(passed).alias("passed"))
        .agg(F.count("*").alias("tagged"), F.count("listed").alias("agreed"))
    )
    grid = catalog.select(F.col("label").alias("topics")).distinct().withColumn("passed", F.explode(F.sequence(F.lit(0), F.lit(len(THRESHOLDS)))))
    filled = grid.join(places, ["topics", "passed"], "left").fillna(0, ["tagged", "agreed"])
    topic = Window.partitionBy("topics")
    higher = topic.orderBy(F.desc("passed"))
    return (
        filled.select("topics", "passed", F.sum("tagged").over(higher).alias("tagged"), F.sum("agreed").over(topic).alias("reviewed"), F.sum("agreed").over(higher).alias("agreed"))
        .where("passed > 0")
        .select(
            "topics", ((F.col("passed") - 1) / 100).alias("threshold"), "tagged", "reviewed", "agreed",
            F.when(F.col("tagged") > 0, F.col("agreed") / F.col("tagged")).alias("precision"),
            F.when(F.col("reviewed") > 0, F.col("agreed") / F.col("reviewed")).alias("recall"))
        .orderBy("topics", "threshold")
    )
