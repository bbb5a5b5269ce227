"""Stats as known at each quarter start equal the market stats recomputed for that date."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import compare
from fixture_rows import tag, utterance
from topictrends import jobs
from topictrends import schema as S
from topictrends.plans import history, market
from topictrends.sources.tables import Tables


def recomputed(passages, catalog):
    """The market stats over the rows written before each date, one date at a time."""
    first, last = passages.agg(F.min("created_at"), F.max("created_at")).first()
    out, q = [], first.year * 4 + (first.month + 2) // 3
    while q <= last.year * 4 + (last.month + 2) // 3:
        as_of = dt.date(q // 4, q % 4 * 3 + 1, 1)
        known = passages.where(F.col("created_at") < F.lit(as_of).cast("timestamp_ntz"))
        out += [(as_of, *r) for r in compare.rows_of_spark(market.market_topic_stats(known, catalog))]
        q += 1
    return out


def test_repeats_take_over_when_they_arrive(spark):
    def row(seq, month, topic, score=0.5, text="a"):
        return utterance(1, seq, "AAA", "ann", text, score, "2020 Q1", [tag(topic, 0.95)], created_at=month and dt.datetime(2020, month, 1))

    rows = [row(5, 2, "Earnings"), row(3, 5, "Macro"), row(4, 5, "IPO"), row(1, 12, "Earnings"), row(9, 8, "IPO"),
            row(1, 4, "Macro", 0.7, "b"), row(2, None, "Macro", 0.1, "c"), row(1, 1, "Earnings", None, "d")]
    catalog = spark.createDataFrame([(t, "f", i) for i, t in enumerate(("Earnings", "Macro", "IPO"))], S.TOPIC_CATALOG)
    passages = spark.createDataFrame(rows, S.UTTERANCES)
    got = history.point_in_time_topic_stats(passages, catalog)
    kept = [(str(r.as_of), r.topics, r["count"]) for r in got.collect()]
    assert kept == [
        ("2020-04-01", "Earnings", 1), ("2020-07-01", "Earnings", 0), ("2020-07-01", "Macro", 2), ("2020-10-01", "Earnings", 0),
        ("2020-10-01", "Macro", 2), ("2021-01-01", "Earnings", 1), ("2021-01-01", "Macro", 1)]
    assert not compare.diff(compare.rows_of_spark(got), recomputed(passages, catalog))


@pytest.mark.parametrize("table", ["sf0001", "odd"])
def test_equals_recomputing_every_date(spark, request, table):
    folder = request.getfixturevalue(table)
    t = Tables(spark, folder)
    # The last three years of arrivals: every date is a job of its own here.
    passages = t.both_deliveries.where("created_at >= '2024-01-01'")
    got = history.point_in_time_topic_stats(passages, t.topic_catalog)
    assert not compare.diff(compare.rows_of_spark(got), recomputed(passages, t.topic_catalog))
    whole = jobs.point_in_time_topic_stats(spark, folder)
    last = whole.where(F.col("as_of") == whole.agg(F.max("as_of")).first()[0]).drop("as_of")
    dated = t.both_deliveries.where("created_at IS NOT NULL")
    assert not compare.diff(compare.rows_of_spark(last), compare.rows_of_spark(market.market_topic_stats(dated, t.topic_catalog)))
