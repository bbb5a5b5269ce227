"""Hand-worked cases: labels with conflicting calendar columns, written tables, restarts, catalog tables."""

from __future__ import annotations

import datetime as dt

import pytest

from fixture_rows import REQUEST, frame, tag, utterance
from topictrends import jobs
from topictrends import schema as S
from topictrends.operators import quality
from topictrends.plans import batch, reports
from topictrends.sources.tables import Tables
from topictrends.streaming import batches
from topictrends.streaming import jobs as streams

TAGS = [tag("Earnings", 0.95)]


def disagreeing(spark):
    """Two passages of one label whose calendar quarters differ, and one of the next quarter."""
    rows = [
        utterance(1, 1, "AAA", "ann", "a", 1.0, "2020 Q2", TAGS), utterance(1, 2, "AAA", "ann", "b", 3.0, "2020 Q2", TAGS, calendar_quarter="Q1"),
        utterance(1, 3, "AAA", "ann", "c", 5.0, "2020 Q3", TAGS), utterance(2, 1, "CCC", "ann", "d", 7.0, "2020 Q3", TAGS),
    ]
    return spark.createDataFrame(rows, S.UTTERANCES)


def test_rolling_mean_has_one_row_per_quarter(spark):
    detail = reports.stats_rows(disagreeing(spark), REQUEST)
    got = [tuple(r) for r in reports.rolling_four_quarter_avg(detail).collect()]
    assert got == [("Earnings", "2020 Q1", None, 0), ("Earnings", "2020 Q2", 2.0, 2), ("Earnings", "2020 Q3", 4.0, 4), ("Earnings", "2020 Q4", 4.0, 4)]


def test_one_conflicting_request_does_not_stop_the_others(spark, tmp_path):
    def request(i, ticker, threshold=0.9):
        return (i, dt.datetime(2021, 1, 1), [{"name": "g", "tickers": [ticker]}], ["Earnings"], 2020, "Q1", 2020, "Q4", threshold, "count", "Topics")

    requests = spark.createDataFrame([request(1, "AAA"), request(2, "CCC"), request(3, "CCC", 7.0)], S.TABLES["report_requests"])
    batch.write_batch(batch.trend_report_batch(disagreeing(spark), requests), str(tmp_path))
    series = spark.read.parquet(f"{tmp_path}/series").collect()
    assert {r.request_id for r in series} == {2} and [r.value for r in series if r.value is not None] == [1.0]
    reasons = {r.request_id: r.reasons for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()}
    assert set(reasons) == {1, 3} and reasons[1] == [batch.CONFLICT] and len(reasons[3]) == 1


def test_label_with_a_newline_does_not_hide_a_gap(spark):
    rows = [utterance(1, i, "AAA", "ann", "a", 1.0, q, TAGS) for i, q in enumerate(["2020 Q1", "2020 Q3"])]
    rows.append(utterance(1, 9, "AAA", "ann", "a", 1.0, "2020 Q1", TAGS, calendar_year_quarter="2020 Q2\n"))
    gaps = quality.ticker_quarter_gaps(spark.createDataFrame(rows, S.UTTERANCES)).collect()
    assert len(gaps) == 1 and "2020 Q2" in list(gaps[0])


def test_validation_writes_broken_and_clean_rows(spark, tmp_path):
    companies = spark.createDataFrame([("AAA", "A", None, None, 12, None)], S.TABLES["companies"])
    good = utterance(1, 1, "AAA", "ann", "a", 0.5, "2020 Q2", TAGS)
    bad = [utterance(1, 2, "AAA", "ann", "b", None, "2020 Q2", None)]
    quality.write_validation(spark.createDataFrame([good, good, *bad], S.UTTERANCES), companies, str(tmp_path))
    assert [r.text for r in spark.read.parquet(f"{tmp_path}/clean").collect()] == ["a"]
    broken = {(r.sequence, r.rule) for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()}
    assert broken == {(1, "repeated_row"), (2, "bad_score"), (2, "no_topics")}


def test_quarantine_tells_microseconds_apart(spark, tmp_path):
    at = dt.datetime(2020, 1, 2, 3, 4, 5, 1000)
    rows = [utterance(1, 1, "AAA", "ann", "a", 0.5, "2020 Q2", TAGS, created_at=at + dt.timedelta(microseconds=i)) for i in (0, 7)]
    spark.createDataFrame(rows, S.UTTERANCES).write.parquet(f"{tmp_path}/in")
    companies = spark.createDataFrame([("AAA", "A", None, None, 12, None)], S.TABLES["companies"])
    stream = spark.readStream.schema(S.UTTERANCES).parquet(f"{tmp_path}/in")
    assert streams.stream_quarantine(stream, companies, f"{tmp_path}/ck", f"{tmp_path}/out").count() == 0


def test_repeated_batch_counts_once(spark, tmp_path):
    rows, path = spark.createDataFrame([(1,), (1,)], "n int"), f"{tmp_path}/table"
    batches.create(spark, path, rows.schema)
    assert batches.last_batch(spark, path) is None and batches.read(spark, path, rows.schema).count() == 0
    for number in (0, 1, 1):
        batches.append(rows, path, number)
    assert batches.read(spark, path, rows.schema).count() == 4 and batches.read(spark, path, rows.schema, 1).count() == 2


def test_clusters_cover_every_company(spark, sf0001):
    listed = Tables(spark, sf0001).companies.select("ticker").distinct().count()
    assert jobs.ticker_profile_clusters(spark, sf0001).count() == listed


def test_jobs_run_on_catalog_tables(spark, sf0001, tmp_path):
    spark.sql(f"CREATE DATABASE passages LOCATION '{tmp_path}/db'")
    try:
        for table in ("utterances", "report_requests"):
            spark.read.parquet(f"{sf0001}/{table}.parquet").write.saveAsTable(f"passages.{table}")
        for job in (jobs.detail_table, jobs.trend_report):
            assert job(spark, "passages").collect() == job(spark, sf0001).collect()
    finally:
        spark.sql("DROP DATABASE passages CASCADE")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_missing_tags_count_alike_in_both_ansi_modes(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        funnel = [tuple(r) for r in reports.request_funnel(frame(spark), REQUEST).collect()]
        assert 13 in [r[-1] for r in funnel]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_quarantine_knows_copies_from_earlier_batches_and_runs(spark, tmp_path):
    # Made-up passages: a clean one and one without a score, each arriving again later.
    clean, broken = (1, 1, "AAA", "x", "clean", 0.5, "2020 Q1", [("a", 0.9)]), (1, 2, "AAA", "x", "broken", None, "2020 Q1", [("a", 0.9)])
    companies = spark.createDataFrame([("AAA",)], "ticker string")
    for arriving in ([clean, broken, clean], [clean, broken]):
        frame(spark, arriving).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        got = streams.stream_quarantine(streams.passage_stream(spark, f"{tmp_path}/in"), companies, f"{tmp_path}/ck", f"{tmp_path}/out")
    want = quality.validate_utterances(spark.read.parquet(f"{tmp_path}/in"), companies)
    assert sorted((r.sequence, r.rule) for r in got.collect()) == sorted((r.sequence, r.rule) for r in want.collect())
    assert [r.text for r in spark.read.parquet(f"{tmp_path}/out/clean").collect()] == ["clean"]
