"""Every exact job equals its DuckDB reference SQL, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

import compare
from topictrends import jobs, reference_sql

NAMES = sorted(reference_sql.BY_QUERY)

ORDERED = {
    "ticker_list": ["ticker"],
    "detail_table": ["calendar_year", "calendar_quarter", "id", "sequence"],
    "trend_report": ["group", "topics", "calendar_year_quarter"],
    "topic_series": ["topics", "calendar_year_quarter"],
    "group_series": ["group", "calendar_year_quarter"],
    "group_topic_series": ["group", "topics", "calendar_year_quarter"],
    "distinct_topics": ["topics"],
    "stats_by_topic": ["calendar_year_quarter"],
    "detail_all_topics": ["calendar_year", "calendar_quarter", "id", "sequence", "topics"],
}


def _check(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    con = compare.duck(folder)
    cols, expected = compare.rows_of_duck(con, reference_sql.BY_QUERY[name])
    assert df.columns == cols
    got = compare.rows_of_spark(df)
    problems = compare.diff(got, expected)
    assert not problems, "\n".join(problems)
    return df, got


def _sort_key(v):
    return (v is not None, v if v is not None else 0)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf001, name):
    df, got = _check(spark, sf001, name)
    if name in ORDERED:
        idx = [df.columns.index(c) for c in ORDERED[name]]
        keys = [tuple(_sort_key(r[i]) for i in idx) for r in got]
        assert keys == sorted(keys), f"{name} rows are not in the stated order"


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, odd, name):
    _check(spark, odd, name)
