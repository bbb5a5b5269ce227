"""Learned jobs: held-out error against the tag-mean baseline, and output shapes."""

from __future__ import annotations

from pyspark.sql import functions as F

from topictrends import jobs
from topictrends.models import stress_model, topic_tagger
from topictrends.sources.tables import Tables


def test_stress_model_beats_tag_mean_baseline(spark, sf001):
    u = Tables(spark, sf001).utterances
    pred = jobs.stress_score_model(spark, sf001).cache()
    errors = stress_model.mean_absolute_errors(u, pred)
    assert errors["rows"] > 100
    assert errors["model"] <= 0.9 * errors["baseline"], errors
    test_keys = u.where(F.col("calendar_year_quarter") >= "2024 Q1").select("id", "sequence").distinct().count()
    assert pred.count() == test_keys
    assert pred.where((F.col("predicted_score") < 0) | (F.col("predicted_score") > 1)).count() == 0


def test_topic_tagger_learns_from_reviews(spark, sf001):
    t = Tables(spark, sf001)
    tagged = jobs.topic_tagger(spark, sf001).cache()
    found = topic_tagger.first_tag_accuracy(tagged, t.utterances, t.topic_reviews, t.topic_catalog)
    assert found["passages"] > 200 and found["first_tag"] >= 2 * found["most_frequent"], found
    reviewed = t.topic_reviews.select("id", "sequence", F.lit(True).alias("reviewed")).distinct()
    stored = t.utterances.join(reviewed, ["id", "sequence"], "left")
    asked = stored.where("topics IS NULL OR size(topics) = 0 OR reviewed AND calendar_year_quarter >= '2024 Q1'")
    assert tagged.count() == asked.select("id", "sequence").distinct().count() == tagged.select("id", "sequence").distinct().count()
    labels = {r.label for r in t.topic_catalog.collect()}
    blank = {(r.id, r.sequence) for r in t.utterances.where("text IS NULL OR text RLIKE '^[\\\\s\\\\p{Z}]*$'").collect()}
    for r in tagged.collect():
        names, scores = [x.label for x in r.topics], [x.score for x in r.topics]
        assert set(names) <= labels and len(set(names)) == len(names) and scores == sorted(scores, reverse=True) and all(0 <= x <= 1 for x in scores)
        assert names or (r.id, r.sequence) in blank


def test_topic_tagger_without_reviews(spark, sf0001):
    t = Tables(spark, sf0001)
    assert all(r.topics == [] for r in topic_tagger.topic_tagger(t.utterances, t.topic_reviews.limit(0), t.topic_catalog).collect())


def test_ticker_clusters_cover_profiled_tickers(spark, sf0001):
    rows = jobs.ticker_profile_clusters(spark, sf0001).collect()
    tickers = [r["ticker"] for r in rows]
    assert len(tickers) == len(set(tickers)) > 0
    assert {r["cluster"] for r in rows} <= set(range(5))
