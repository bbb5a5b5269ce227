"""Words and companies behind a series, against plain Python."""

from __future__ import annotations

import math
import unicodedata

import pytest

import compare
from fixture_rows import REQUEST, tag, utterance
from topictrends import schema as S
from topictrends.plans import drivers, reports
from topictrends.plans import request as rq
from topictrends.sources.tables import Tables


def words_of(text):
    kept = [c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in unicodedata.normalize("NFC", text or "").lower()]
    return set("".join(kept).split())


def scored(detail, *columns):
    return [r for r in detail.collect() if all(r[c] is not None for c in ("topics", *columns)) and r[S.SCORE] is not None and not math.isnan(r[S.SCORE])]


def check_words(detail):
    cells = {}
    for r in scored(detail, S.QUARTER_LABEL):
        cells.setdefault((r.topics, r[S.QUARTER_LABEL]), []).append((words_of(r.text), r[S.SCORE]))
    want = []
    for cell, rows in cells.items():
        mean = sum(s for _, s in rows) / len(rows)
        for w in set().union(*(ws for ws, _ in rows)):
            own = [s for ws, s in rows if w in ws]
            want.append((*cell, w, len(own), sum(own) / len(own), sum(own) / len(own) - mean))
    assert not compare.diff(compare.rows_of_spark(drivers.stress_words(detail)), want)
    return want


def test_words_with_accents_marks_and_repeats(spark):
    texts = ["Café café CAFÉ! 12,5 x_y", "café Straße STRASSE", "", None, "... --", "१२ हिन्दी ΟΔΟΣ 𝐀b"]
    rows = [utterance(i, 1, "AAA", "ann", t, s, "2020 Q3", [tag("Earnings", 0.95)]) for i, (t, s) in enumerate(zip(texts * 2, [1.0, 2.0, 4.0, 8.0, 16.0, 32.0, None, float("nan"), 3.0, 5.0, 7.0, 9.0]))]
    want = check_words(reports.detail_rows(spark.createDataFrame(rows, S.UTTERANCES), REQUEST, reports.STATS_COLUMNS))
    assert {w[2] for w in want} >= {"café", "12", "5", "x", "y", "straße", "strasse", "हिन्दी", "οδος"} and "cafe" not in {w[2] for w in want}


@pytest.mark.parametrize("number", [1, 3])
def test_contributions_sum_to_the_change(spark, odd, number):
    t = Tables(spark, odd)
    ids = [r.request_id for r in rq.valid_requests(t.report_requests).orderBy("request_id").collect()]
    detail = reports.detail_rows(t.utterances, rq.load_request(t.report_requests, ids[number]), reports.STATS_COLUMNS)
    check_words(detail)
    rows = scored(detail, *S.CALENDAR_COLUMNS)
    years = [r.calendar_year for r in detail.collect() if all(r[c] is not None for c in ("topics", *S.CALENDAR_COLUMNS))]
    spine = [f"{y} Q{q}" for y in range(min(years), max(years) + 1) for q in range(1, 5)] if years else []
    want = []
    for topic in {r.topics for r in rows}:
        for p, q in zip(spine, spine[1:]):
            now, before = ([r for r in rows if r.topics == topic and r[S.QUARTER_LABEL] == x] for x in (q, p))
            if now and before:
                m = [sum(r[S.SCORE] for r in part) / len(part) for part in (now, before)]
                for ticker in {r.ticker for r in now + before}:
                    terms = [sum(r[S.SCORE] - m[1] for r in part if r.ticker == ticker) / len(part) for part in (now, before)]
                    want.append((topic, q, ticker, terms[0] - terms[1], m[0] - m[1]))
    got = compare.rows_of_spark(drivers.stress_change_drivers(detail))
    assert not compare.diff(got, want)
    for key in {r[:2] for r in got}:
        part = [r for r in got if r[:2] == key]
        assert math.isclose(sum(r[3] for r in part), part[0][4], abs_tol=1e-9)
