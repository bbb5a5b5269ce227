"""Approximate jobs against exact computations, within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from topictrends import jobs
from topictrends.functions.columns import missing_as_null
from topictrends.plans import reports
from topictrends.plans import request as rq
from topictrends.sources.tables import Tables

CAL = ["calendar_year", "calendar_quarter", "calendar_year_quarter"]


def _requests(spark, folder):
    t = Tables(spark, folder)
    ids = [r.request_id for r in rq.valid_requests(t.report_requests).select("request_id").collect()]
    return t, sorted(ids)


def test_quantiles_within_rank_error(spark, sf001):
    t, ids = _requests(spark, sf001)
    for rid in ids[:6]:
        got = {tuple(r[c] for c in [*CAL, "topics"]): r for r in jobs.approx_stress_quantiles_by_topic(spark, sf001, rid).collect()}
        detail = reports.stats_rows(t.utterances, rq.load_request(t.report_requests, rid))
        scores = (
            detail.where(F.col("calendar_year").isNotNull() & F.col("calendar_quarter").isNotNull() & F.col("calendar_year_quarter").isNotNull())
            .groupBy(*CAL, "topics")
            .agg(F.sort_array(F.collect_list(missing_as_null(F.col("fs_stress_score")))).alias("xs"))
            .collect()
        )
        assert len(scores) == len(got)
        for row in scores:
            key = tuple(row[c] for c in [*CAL, "topics"])
            xs, out = row["xs"], got[key]
            n = len(xs)
            assert out["count"] == n
            if n == 0:
                assert out["p50"] is None and out["p90"] is None
                continue
            for q, col in ((0.5, "p50"), (0.9, "p90")):
                ranks = [i + 1 for i, x in enumerate(xs) if x == out[col]]
                assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (rid, key, col)


def test_distinct_counts_within_error(spark, sf001):
    t, ids = _requests(spark, sf001)
    cells = good = 0
    for rid in ids:
        req = rq.load_request(t.report_requests, rid)
        detail = reports.detail_rows(t.utterances, req)
        nn = F.col("calendar_year").isNotNull() & F.col("calendar_quarter").isNotNull() & F.col("calendar_year_quarter").isNotNull()
        exact_s = {tuple(r[:4]): (r[4], r[5]) for r in detail.where(nn).groupBy(*CAL, "topics").agg(
            F.count(F.lit(1)), F.count_distinct("speaker")).collect()}
        exact_c = {tuple(r[:4]): (r[4], r[5]) for r in detail.where(nn).groupBy(*CAL, "group").agg(
            F.count(F.lit(1)), F.count_distinct("id")).collect()}
        for job, exact, name in ((jobs.approx_distinct_speakers_by_topic, exact_s, "speakers"),
                                 (jobs.approx_distinct_calls_by_group, exact_c, "calls")):
            rows = job(spark, sf001, rid).collect()
            assert len(rows) == len(exact)
            for r in rows:
                passages, true = exact[tuple(r[:4])]
                assert r["passages"] == passages
                est = r[name]
                assert (est == 0) == (true == 0)
                cells += 1
                good += abs(est - true) <= (1 if true < 20 else 0.05 * true)
    assert cells and good >= 0.95 * cells
