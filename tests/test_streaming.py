"""Streaming jobs reach the batch results whatever the arrival order of repeats."""

from __future__ import annotations

import dataclasses
import tempfile

import compare
from fixture_rows import REQUEST, ROWS, frame, tag, utterance
from topictrends import schema as S
from topictrends.operators import quality, stats
from topictrends.plans import batch, refresh, reports
from topictrends.streaming import jobs as sj


def _landing(spark, batches):
    root = tempfile.mkdtemp(prefix="topictrends-stream-")
    for rows in batches:
        frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    return root


def _batches():
    # Later repeats first: rows arrive in reverse position order, one file per pair of rows.
    rows = list(reversed(ROWS))
    return [rows[i:i + 2] for i in range(0, len(rows), 2)]


def test_stream_stats_detail_and_series(spark):
    root = _landing(spark, _batches())
    stream = sj.passage_stream(spark, f"{root}/landing")
    whole = frame(spark)
    got = compare.rows_of_spark(sj.stream_stats(sj.request_candidates(stream, REQUEST), ["topics"], f"{root}/ck1", f"{root}/o1"))
    want = compare.rows_of_spark(stats.stats_by_topic(reports.detail_rows(whole, REQUEST)))
    assert not compare.diff(got, want)
    got = compare.rows_of_spark(sj.stream_detail_table(stream, REQUEST, f"{root}/ck2", f"{root}/o2"))
    want = compare.rows_of_spark(reports.detail_table(whole, REQUEST))
    assert not compare.diff(got, want)
    req = dataclasses.replace(REQUEST, grouping="Topics and Groups", measure="std_fs_stress_score")
    got = compare.rows_of_spark(sj.stream_trend_report(stream, req, f"{root}/ck3", f"{root}/o3"))
    want = compare.rows_of_spark(reports.trend_report(whole, req).series)
    assert not compare.diff(got, want)


def test_stream_restart_resumes(spark):
    batches = _batches()
    root = _landing(spark, batches[:3])
    stream = sj.passage_stream(spark, f"{root}/landing")
    sj.stream_detail_table(stream, REQUEST, f"{root}/ck", f"{root}/out")
    for rows in batches[3:]:
        frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    got = compare.rows_of_spark(sj.stream_detail_table(stream, REQUEST, f"{root}/ck", f"{root}/out"))
    want = compare.rows_of_spark(reports.detail_table(frame(spark), REQUEST))
    assert not compare.diff(got, want)


def test_stream_quarantine_and_ticker_list(spark):
    rows = ROWS + ROWS[:3]
    root = _landing(spark, [rows[i:i + 4] for i in range(0, len(rows), 4)])
    stream = sj.passage_stream(spark, f"{root}/landing")
    companies = spark.createDataFrame([("AAA", "n", "s", "i", 12, 2000)], "ticker string, company_name string, sector string, industry string, fiscal_year_end_month int, listed_year int")
    got = compare.rows_of_spark(sj.stream_quarantine(stream, companies, f"{root}/ck1", f"{root}/o1"))
    want = compare.rows_of_spark(quality.validate_utterances(frame(spark, rows), companies))
    assert not compare.diff(got, want)
    got = compare.rows_of_spark(sj.stream_ticker_list(stream, f"{root}/ck2", f"{root}/o2"))
    assert got == compare.rows_of_spark(quality.ticker_list(frame(spark, rows)))


def test_incremental_refresh_is_idempotent(spark):
    import datetime as dt

    old = frame(spark, ROWS[::2], created_at=dt.datetime(2020, 1, 1))
    new = frame(spark, ROWS[1::2], created_at=dt.datetime(2021, 1, 1))
    root = tempfile.mkdtemp(prefix="topictrends-refresh-")
    table = f"{root}/detail"
    refresh.build_detail(old, REQUEST, table)
    refresh.refresh_detail(spark, table, new, REQUEST)
    stored = spark.read.parquet(table).count()
    refresh.refresh_detail(spark, table, new, REQUEST)
    got = compare.rows_of_spark(refresh.read_detail(spark, table).select(*reports.DETAIL_COLUMNS))
    want = compare.rows_of_spark(reports.detail_rows(old.unionByName(new), REQUEST))
    assert not compare.diff(got, want) and spark.read.parquet(table).count() == stored


def _requests(spark):
    groups = [{"name": n, "tickers": list(ts)} for n, ts in REQUEST.groups]

    def request(i, threshold=0.9, topics=("Earnings", "Macro"), grouping="Topics", measure="count"):
        return (i, None, groups, list(topics), 2020, "Q1", 2021, "Q4", threshold, measure, grouping)

    rows = [request(1), request(1), request(2, 0.95), request(3, 7.0), request(4, topics=()),
            request(5, grouping="Topics and Groups", measure="avg_fs_stress_score"), request(6, 0.1, ("Dividend", "IPO"))]
    return spark.createDataFrame(rows, S.REPORT_REQUESTS)


def test_one_stream_serves_all_requests_across_a_restart(spark):
    # A passage whose calendar columns disagree with its label: request 6 can't be built.
    odd = [utterance(9, i, "CCC", "eve", f"t{i}", 1.0, "2020 Q4", [tag("IPO", 0.5)], calendar_quarter=q) for i, q in enumerate(("Q4", "Q3"))]
    requests, root = _requests(spark), _landing(spark, _batches()[:4])
    stream = sj.passage_stream(spark, f"{root}/landing")
    first = sj.stream_requests(stream, requests, f"{root}/ck", f"{root}/out")
    assert {r.request_id for r in first.quarantine.collect()} == {3}
    for rows in _batches()[4:]:
        frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    spark.createDataFrame(odd, S.UTTERANCES).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    got = sj.stream_requests(stream, requests, f"{root}/ck", f"{root}/out")
    want = batch.trend_report_batch(frame(spark).unionByName(spark.createDataFrame(odd, S.UTTERANCES)), requests)
    assert not compare.diff(compare.rows_of_spark(got.series), compare.rows_of_spark(want.series))
    reasons = {r.request_id: r.reasons for r in got.quarantine.collect()}
    assert reasons == {3: ["bad_threshold"], 6: [batch.CONFLICT]}
    assert {r.request_id for r in got.series.collect()} == {1, 2, 5}
