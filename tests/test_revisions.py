"""Revisions between two refreshes, and the published tables, against the single-request jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import compare
from fixture_rows import REQUEST, tag, utterance
from topictrends import schema as S
from topictrends.plans import batch, reports, revisions
from topictrends.plans import request as rq
from topictrends.plans.publish import publish_saved_reports
from topictrends.sources.tables import Tables

FIRST, SECOND = dt.datetime(2022, 1, 1), dt.datetime(2025, 1, 1)


def rows(spark):
    def row(seq, year, text, topic="Earnings", score=1.0):
        return utterance(1, seq, "AAA", None, text, score, "2020 Q3", [tag(topic, 0.95)], created_at=year and dt.datetime(year, 1, 1))

    nan = float("nan")
    return spark.createDataFrame([
        row(5, 2021, "a"), row(2, 2023, "a", "Macro"), row(3, 2023, "a"),  # replaced by the earliest
        row(4, 2021, "b"), row(4, 2022, "b", "Macro"), row(6, 2022, "b"),  # a tie: the old row stays
        row(7, None, "c"), row(8, 2025, "d"), row(9, 2024, "e", score=nan), row(8, 2021, "e", score=nan), row(1, 2023, None), row(None, 2024, "f"), row(1, 2021, "f"),
    ], S.UTTERANCES)


def test_gained_and_lost_rows(spark):
    got = revisions.request_detail_diff(rows(spark), REQUEST, FIRST, SECOND).collect()
    assert sorted((r.change, r.text or "", r.sequence or 0, r.topics) for r in got) == [
        ("gained", "", 1, "Earnings"), ("gained", "a", 2, "Macro"), ("gained", "c", 7, "Earnings"), ("gained", "f", 0, "Earnings"),
        ("lost", "a", 5, "Earnings"), ("lost", "f", 1, "Earnings")]


def test_old_minus_lost_plus_gained_is_new(spark, odd):
    t = Tables(spark, odd)
    for i in (r.request_id for r in rq.valid_requests(t.report_requests).orderBy("request_id").limit(4).collect()):
        req = rq.load_request(t.report_requests, i)
        diff = revisions.request_detail_diff(t.both_deliveries, req, FIRST, SECOND).collect()
        old = reports.detail_rows(t.both_deliveries.where(F.col("created_at") < F.lit(FIRST)), req)
        new = reports.detail_rows(t.both_deliveries.where((F.col("created_at") < F.lit(SECOND)) | F.col("created_at").isNull()), req)

        def key(r):
            return str((r.id, r.speaker, r.text, r.fs_stress_score, r.sequence))

        kept = sorted([key(r) for r in old.collect()] + [key(r) for r in diff if r.change == "gained"])
        assert kept == sorted([key(r) for r in new.collect()] + [key(r) for r in diff if r.change == "lost"])


def test_revised_points_are_those_that_differ(spark, odd):
    t = Tables(spark, odd)
    got = revisions.dashboard_revisions(t.both_deliveries, t.report_requests, t.request_owners, FIRST, SECOND)
    owners = {r.request_id: (r.owner, r.dashboard) for r in t.request_owners.collect()}

    def series(passages):
        result = batch.trend_report_batch(passages, t.report_requests)
        return {tuple(r)[:4]: r.value for r in result.series.collect()}, {r.request_id for r in result.quarantine.collect()}

    old, no_old = series(t.both_deliveries.where(F.col("created_at") < F.lit(FIRST)))
    new, no_new = series(t.both_deliveries.where((F.col("created_at") < F.lit(SECOND)) | F.col("created_at").isNull()))
    want = {}
    for key in old.keys() | new.keys():
        a, b = old.get(key), new.get(key)
        if key[0] not in no_old | no_new and (a is None) != (b is None) or None not in (a, b) and abs(a - b) > 1e-9:
            want[key] = (*owners.get(key[0], (None, None)), a, b)
    points = {tuple(r)[2:6]: (r.owner, r.dashboard, r.old_value, r.new_value) for r in got.points.collect()}
    assert points.keys() == want.keys() and len(points) > 20
    assert all(p[:2] == want[k][:2] and compare._close(p[2:], want[k][2:]) for k, p in points.items())
    assert sum(r.points for r in got.summary.collect()) == len(points) and {r.request_id for r in got.quarantine.collect()} == no_old | no_new


def test_published_tables_match_the_requests(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    # One passage whose calendar columns disagree makes one request's series impossible.
    groups = [{"name": "g", "tickers": ["ZZZ"]}]
    request = (7, None, groups, ["Earnings"], 2020, "Q1", 2020, "Q4", 0.9, "count", "Topics")
    odd = [utterance(1, i, "ZZZ", "ann", f"t{i}", 1.0, "2020 Q2", [tag("Earnings", 0.95)], calendar_quarter=q) for i, q in enumerate(("Q1", "Q2"))]
    spark.sql(f"CREATE DATABASE reports LOCATION '{tmp_path}/db'")
    try:
        t.utterances.unionByName(spark.createDataFrame(odd, S.UTTERANCES)).write.saveAsTable("reports.calls")
        t.report_requests.unionByName(spark.createDataFrame([request, request], S.REPORT_REQUESTS)).write.saveAsTable("reports.log")
        names = ("reports.calls", "reports.log", "reports.detail", "reports.series")
        first = [tuple(r) for r in publish_saved_reports(spark, *names).collect()]
        stored = [compare.rows_of_spark(spark.table(n)) for n in names[2:]]
        assert [tuple(r) for r in publish_saved_reports(spark, *names).collect()] == first
        assert not any(compare.diff(compare.rows_of_spark(spark.table(n)), s) for n, s in zip(names[2:], stored))
        assert (7, 2, ["Earnings"], None) in first and len(first) == rq.valid_requests(spark.table("reports.log")).count()
        for i, details, topics, points in first[-3:]:
            req = rq.load_request(spark.table("reports.log"), i)
            want = compare.rows_of_spark(reports.detail_rows(spark.table("reports.calls"), req))
            assert not compare.diff(compare.rows_of_spark(spark.table("reports.detail").where(f"request_id = {i}").drop("request_id")), want)
            assert details == len(want) and points == spark.table("reports.series").where(f"request_id = {i}").count()
    finally:
        spark.sql("DROP DATABASE reports CASCADE")
