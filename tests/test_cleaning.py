"""The clean passage table and the forecast of the market series."""

from __future__ import annotations

import datetime as dt
import os

import compare
from fixture_rows import tag, utterance
from topictrends import jobs
from topictrends import schema as S
from topictrends.plans import cleaning, forecast
from topictrends.sources.tables import Tables


def test_symbols_labels_and_quarters_are_repaired(spark):
    companies = spark.createDataFrame([(t, t, None, None, 12, None) for t in ("AAA", "B.B", "cc", "CC")], S.COMPANIES)
    catalog = spark.createDataFrame([("Earnings", "f", 1), ("Air | Sea", "f", 2)], S.TOPIC_CATALOG)

    def row(ticker, tags, **over):
        return utterance(1, 1, ticker, "ann", "a", float("nan"), "2020 Q2", tags, **over)

    tags = [tag(" earnings ", 0.5), tag("AIR | SEA", None), tag("Other", float("nan")), tag(None, 0.1)]
    rows = [row(" aaa\t", tags), row("AAA", tags), row("cC", None, date=None), row("cc", [], date=dt.date(833, 12, 31)), row(None, tags), row("b b", tags)]
    out = cleaning.clean_passage_table(spark.createDataFrame(rows, S.UTTERANCES), companies, catalog)
    got = {r.ticker: r for r in out.collect()}
    assert out.count() == 5 and set(got) == {"AAA", "cC", "cc", None, "b b"} and out.dtypes == spark.createDataFrame([], S.UTTERANCES).dtypes
    assert [t.label for t in got["AAA"].topics] == ["Earnings", "Air | Sea", "Other", None] and got["AAA"].calendar_year_quarter == "2020 Q1"
    assert got["cC"].calendar_year_quarter == "2020 Q2" and got["cC"].topics is None
    assert (got["cc"].calendar_year, got["cc"].calendar_quarter, got["cc"].calendar_year_quarter) == (833, "Q4", "0833 Q4")
    left = [tuple(r) for r in cleaning.unmatched_values(out, companies, catalog).collect()]
    assert left == [("ticker", "b b", 1), ("ticker", "cC", 1), ("topic", "Other", 3)]


def test_cleaning_its_own_output_changes_nothing(spark, odd, tmp_path):
    t = Tables(spark, odd)
    cleaning.write_clean_passages(t.both_deliveries, t.companies, t.topic_catalog, str(tmp_path))
    once = Tables(spark, str(tmp_path)).utterances
    again = cleaning.clean_passage_table(once, t.companies, t.topic_catalog)
    assert not compare.diff(compare.rows_of_spark(again), compare.rows_of_spark(once)) and once.count() > 5000
    assert spark.read.parquet(f"{tmp_path}/unmatched.parquet").columns == ["kind", "value", "rows"]


def test_forecast_beats_the_latest_value_and_looks_only_back(spark):
    series = jobs.market_topic_series(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).cache()
    rows = [r.asDict() for r in forecast.stress_forecast(series).collect()]
    latest, errors = {}, []
    for r in sorted(rows, key=lambda r: (r["topics"], r["calendar_year_quarter"])):
        assert r["low"] <= r["forecast"] <= r["high"]
    values = {(r.topics, r.calendar_year_quarter): r.avg_fs_stress_score for r in series.collect() if r.avg_fs_stress_score is not None}
    for r in sorted(rows, key=lambda r: r["calendar_year_quarter"]):
        earlier = [q for t, q in values if t == r["topics"] and q < r["calendar_year_quarter"]]
        latest = values[r["topics"], max(earlier)]
        assert r["actual"] == values.get((r["topics"], r["calendar_year_quarter"]))
        if r["actual"] is not None and r["calendar_year_quarter"] >= "2022 Q1":
            errors.append((abs(r["actual"] - r["forecast"]), abs(r["actual"] - latest), r["low"] <= r["actual"] <= r["high"]))
    own, naive, inside = (sum(x) / len(errors) for x in zip(*errors))
    assert len(errors) >= 200 and own <= 0.8 * naive and 0.65 <= inside <= 0.95, (own / naive, inside)
    known = [r for r in forecast.stress_forecast(series.where("calendar_year_quarter < '2023 Q1'")).collect()]
    before = {(r["topics"], r["calendar_year_quarter"]): r["forecast"] for r in rows if r["calendar_year_quarter"] <= "2023 Q1"}
    assert {(r.topics, r.calendar_year_quarter): r.forecast for r in known} == before
