"""Selection, dedup, grouping and gap-fill rules on hand-written rows."""

from __future__ import annotations

import dataclasses
import math

import pytest
from pyspark.sql import functions as F

from fixture_rows import REQUEST, ROWS, frame, tag, utterance
from topictrends import schema as S
from topictrends.operators import gaps, quality, selection, stats
from topictrends.plans import reports
from topictrends.plans import request as rq
from topictrends.sources.tables import SchemaMismatch, check_schema


def _cells(df, keys):
    out = {}
    for r in df.collect():
        out[tuple(r[k] for k in keys)] = (r["avg_fs_stress_score"], r["std_fs_stress_score"], r["count"])
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-6)


def test_detail_rows_in_order(spark):
    detail = reports.detail_table(frame(spark), REQUEST).collect()
    assert [(r["id"], r["sequence"]) for r in detail] == [(1, 1), (1, 3), (1, 4), (1, 6), (3, 1), (2, 1), (2, 3)]
    topics = {(r["id"], r["sequence"]): r["topics"] for r in detail}
    assert topics[(1, 4)] == "Macro"  # first qualifying tag in array order
    assert topics[(1, 6)] == "Macro"  # tags are filtered before dedup
    groups = {r["ticker"]: r["group"] for r in detail}
    assert groups == {"AAA": "Tech", "BBB": "Banks", "CCC": "Banks"}  # last group wins
    assert list(reports.detail_table(frame(spark), REQUEST).columns) == [*S.SCALAR_COLUMNS, "topics", "group"]


def test_stats_in_three_modes(spark):
    detail = reports.detail_rows(frame(spark), REQUEST)
    by_topic = _cells(stats.stats_by_topic(detail), ["topics", "calendar_year_quarter"])
    expected = {
        ("Earnings", "2020 Q2"): (2.0, 1.414214, 2),
        ("Macro", "2020 Q2"): (3.0, 1.414214, 2),
        ("Earnings", "2020 Q4"): (None, None, 0),
        ("Earnings", "2021 Q1"): (5.0, None, 1),
    }
    assert by_topic.keys() == expected.keys()
    for k, (avg, std, n) in expected.items():
        got = by_topic[k]
        assert _close(got[0], avg) and (std is None and got[1] is None or abs(got[1] - std) < 1e-6) and got[2] == n
    by_group = _cells(stats.stats_by_group(detail), ["group", "calendar_year_quarter"])
    assert by_group[("Tech", "2020 Q2")][2] == 4 and abs(by_group[("Tech", "2020 Q2")][1] - 1.290994) < 1e-6
    assert by_group[("Banks", "2020 Q4")] == (None, None, 0)
    both = _cells(stats.stats_by_group_topic(detail), ["group", "topics", "calendar_year_quarter"])
    assert len(both) == 4


def test_gap_fill_counts_and_nulls(spark):
    detail = reports.detail_rows(frame(spark), REQUEST)
    sizes = {}
    for mode in S.GROUPINGS:
        dense = reports.dense_stats(detail, mode).collect()
        sizes[mode] = len(dense)
        for r in dense:
            if r["count"] is None:
                assert r["avg_fs_stress_score"] is None and r["std_fs_stress_score"] is None
    assert sizes == {"Topics": 16, "Groups": 16, "Topics and Groups": 32}
    both = reports.dense_stats(detail, S.MODE_BOTH)
    banks_macro = both.where((F.col("group") == "Banks") & (F.col("topics") == "Macro")).collect()
    assert len(banks_macro) == 8 and all(r["count"] is None for r in banks_macro)
    assert both.where(F.col("topics") == "IPO").count() == 0
    spine = [r["calendar_year_quarter"] for r in gaps.quarter_spine(gaps.year_bounds(stats.quarterly_stats(detail, ["topics"]))).orderBy("calendar_year_quarter").collect()]
    assert spine[0] == "2020 Q1" and spine[-1] == "2021 Q4" and len(spine) == 8


def test_trend_report_modes(spark):
    for mode in S.GROUPINGS:
        for measure in S.MEASURES:
            req = dataclasses.replace(REQUEST, grouping=mode, measure=measure)
            rep = reports.trend_report(frame(spark), req)
            rows = rep.series.collect()
            assert rep.series.columns == ["group", "topics", "calendar_year_quarter", "value", "count"]
            if mode != S.MODE_TOPICS:
                assert all(r["count"] is None for r in rows)
            if mode == S.MODE_TOPICS:
                assert all(r["group"] is None for r in rows)
    assert [r["topics"] for r in reports.trend_report(frame(spark), REQUEST).topics.collect()] == ["Earnings", "Macro"]


def test_empty_selections_keep_schema(spark):
    df = frame(spark)
    for req in (
        dataclasses.replace(REQUEST, groups=()),
        dataclasses.replace(REQUEST, topics=()),
        dataclasses.replace(REQUEST, start_year=2022, end_year=2020),
    ):
        rep = reports.trend_report(df, req)
        assert rep.detail.count() == 0 and rep.series.count() == 0
        assert rep.series.columns == ["group", "topics", "calendar_year_quarter", "value", "count"]


def test_single_ticker_with_quote_and_merged_groups(spark):
    rows = [(9, 1, "O'NEIL", "x", "t", 0.5, "2020 Q1", [tag("Earnings", 0.95)]),
            (9, 2, "ZZZ", "x", "u", 0.7, "2020 Q1", [tag("Earnings", 0.95)])]
    req = dataclasses.replace(REQUEST, groups=(("", ("O'NEIL",)), ("", ("ZZZ",))), topics=("Earnings",),
                              start_year=2020, start_quarter="Q1")
    detail = reports.detail_rows(frame(spark, rows), req).collect()
    assert {r["ticker"] for r in detail} == {"O'NEIL", "ZZZ"}
    groups = reports.series(reports.detail_rows(frame(spark, rows), req), S.MODE_GROUPS, "count").collect()
    assert {r["group"] for r in groups} == {""}


def test_null_calendar_year_in_detail_not_in_stats(spark):
    rows = [(9, 1, "AAA", "x", "t", 0.5, "2020 Q2", [tag("Earnings", 0.95)])]
    df = frame(spark, rows, calendar_year=None)
    detail = reports.detail_rows(df, REQUEST)
    assert detail.count() == 1
    assert stats.stats_by_topic(detail).count() == 0


def test_conflicting_calendar_columns_fail_gap_fill(spark):
    rows = [(9, 1, "AAA", "x", "t", 0.5, "2020 Q2", [tag("Earnings", 0.95)])]
    a = frame(spark, rows)
    b = frame(spark, [(9, 2, "AAA", "y", "v", 0.6, "2020 Q2", [tag("Earnings", 0.95)])], calendar_quarter="Q3")
    detail = reports.detail_rows(a.unionByName(b), REQUEST)
    with pytest.raises(Exception, match="share keys and quarter label"):
        reports.dense_stats(detail, S.MODE_TOPICS).collect()


def test_threshold_is_inclusive_and_nan_tags_pass(spark):
    rows = [(9, 1, "AAA", "x", "t", 0.5, "2020 Q2", [tag("Earnings", 0.9)]),
            (9, 2, "AAA", "x", "u", 0.5, "2020 Q2", [tag("Earnings", float("nan"))]),
            (9, 3, "AAA", "x", "v", 0.5, "2020 Q2", [tag("Earnings", None)]),
            (9, 4, "AAA", "x", "w", 0.5, "2020 Q2", [tag(None, 0.99)])]
    tags = selection.filter_topic_score(selection.explode_topics(frame(spark, rows)), 0.9)
    assert sorted(r["sequence"] for r in tags.collect()) == [1, 2, 4]
    detail = reports.detail_rows(frame(spark, rows), REQUEST)
    assert sorted(r["sequence"] for r in detail.collect()) == [1, 2]


def test_dedup_idempotent_and_partition_independent(spark):
    df = frame(spark)
    once = selection.dedup_utterances(df)
    twice = selection.dedup_utterances(once)
    spread = selection.dedup_utterances(df.repartition(7, "text"))
    def key(rows):
        return sorted((r["id"], r["sequence"]) for r in rows)

    assert key(once.collect()) == key(twice.collect()) == key(spread.collect())
    assert once.count() == len(ROWS) - 3  # (1,2) repeats (1,1), (1,6) repeats (1,5), (2,2) repeats (2,1)


def test_ticker_list_drops_null_and_keeps_case(spark):
    rows = [(9, 1, None, "x", "t", 0.5, "2020 Q2", []), (9, 2, "abc", "x", "t", 0.5, "2020 Q2", []),
            (9, 3, "ABC", "x", "t", 0.5, "2020 Q2", []), (9, 4, "ABC ", "x", "t", 0.5, "2020 Q2", [])]
    assert [r["ticker"] for r in quality.ticker_list(frame(spark, rows)).collect()] == ["ABC", "ABC ", "abc"]


def test_group_membership_and_overlaps(spark):
    reqs = spark.createDataFrame(
        [(7, None, [{"name": "A", "tickers": ["X", "Y"]}, {"name": "B", "tickers": ["Y", "Z"]},
                    {"name": "A", "tickers": ["Z", "W", "W"]}], ["Earnings"], 2020, "Q1", 2020, "Q4", 0.9,
          "count", "Groups")],
        S.REPORT_REQUESTS,
    )
    mem = {r["ticker"]: r["group"] for r in rq.group_membership(reqs).collect()}
    assert mem == {"X": "A", "Y": "B", "Z": "A", "W": "A"}
    over = {r["ticker"]: (r["groups"], r["group"]) for r in rq.group_overlaps(reqs).collect()}
    assert over == {"Y": (["A", "B"], "B"), "Z": (["B", "A"], "A")}


def test_validate_requests_reasons(spark):
    reqs = spark.createDataFrame(
        [(1, None, [], [], 2020, "Q5", 2019, "q2", float("nan"), "mean", "Topic"),
         (2, None, [], [], 2020, "Q1", 2019, "Q2", 0.5, "count", "Groups")],
        S.REPORT_REQUESTS,
    )
    got = {r["request_id"]: (r["valid"], r["reasons"]) for r in rq.validate_requests(reqs).collect()}
    assert got[1] == (False, ["bad_end_quarter", "bad_grouping", "bad_measure", "bad_start_quarter", "bad_threshold"])
    assert got[2] == (True, [])


def test_schema_check_names_the_column(spark):
    df = frame(spark)
    with pytest.raises(SchemaMismatch, match="'speaker'"):
        check_schema(df.drop("speaker"), S.UTTERANCES, "utterances")
    with pytest.raises(SchemaMismatch, match="'sequence'"):
        check_schema(df.withColumn("sequence", F.col("sequence").cast("string")), S.UTTERANCES, "utterances")
    extra = check_schema(df.withColumn("extra", F.lit(1)), S.UTTERANCES, "utterances")
    assert extra.columns == [f.name for f in S.UTTERANCES.fields]


def test_validate_utterances_rules(spark):
    rows = [utterance(9, None, "ZZZ", "x", "t", float("nan"), "2020 Q2", [tag(None, 2.0)]),
            utterance(9, None, "ZZZ", "x", "t", float("nan"), "2020 Q2", [tag(None, 2.0)])]
    df = spark.createDataFrame(rows, S.UTTERANCES)
    companies = spark.createDataFrame([("AAA", "n", "s", "i", 12, 2000)], S.COMPANIES)
    rules = sorted(r["rule"] for r in quality.validate_utterances(df, companies).collect())
    base = ["bad_score", "bad_tag", "null_sequence", "unknown_ticker"]
    assert rules == sorted(base * 2 + ["repeated_row"])


def test_heavily_copied_rows_are_spread_and_counted(spark, monkeypatch):
    rows = [utterance(9, 1, "AAA", "x", "t", 0.5, "2020 Q2", [tag("Earnings", 0.95)])] * 7 + [
        utterance(9, 2, "ZZZ", "x", "u", 0.5, "2020 Q2", [])
    ] * 3
    df = spark.createDataFrame(rows, S.UTTERANCES)
    companies = spark.createDataFrame([("AAA", "n", "s", "i", 12, 2000)], S.COMPANIES)

    def rules():
        return sorted((r["sequence"], r["rule"]) for r in quality.validate_utterances(df, companies).collect())

    whole = rules()
    monkeypatch.setattr(quality, "COPY_CHUNK", 2)
    assert rules() == whole
    assert whole.count((1, "repeated_row")) == 6 and whole.count((2, "repeated_row")) == 2
    assert whole.count((2, "unknown_ticker")) == 3 and whole.count((2, "no_topics")) == 3
    audit = {r["ticker"]: (r["rows"], r["kept"], r["removed"], r["exact_copies"]) for r in quality.removed_repeats(df).collect()}
    assert audit == {"AAA": (7, 1, 6, 6), "ZZZ": (3, 1, 2, 2)}
