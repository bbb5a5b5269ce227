"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Every job reads `<folder>/<table>.parquet` with the declared schemas. Jobs for
one request take `request_id`; when it is omitted they use the smallest
request_id that passes validation. A job for an invalid request raises
InvalidRequest before any passage is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictrends import schema as S
from topictrends.operators import gaps, quality, selection, stats
from topictrends.plans import agreement, cleaning, companies, drivers, forecast, history, market, reports, revisions
from topictrends.plans import request as rq
from topictrends.sources.tables import Tables

# Default times of the two refreshes that the revision jobs compare.
FIRST_REFRESH, SECOND_REFRESH = dt.datetime(2022, 1, 1), dt.datetime(2025, 1, 1)


def _request(t: Tables, request_id: int | None, require_valid: bool = True) -> rq.Request:
    requests = t.report_requests
    if request_id is None:
        return rq.first_valid_request(requests)
    return rq.load_request(requests, request_id, require_valid=require_valid)


def _detail(t: Tables, request_id: int | None) -> DataFrame:
    """A request's detail rows with the columns the aggregating jobs read."""
    req = _request(t, request_id)
    return reports.stats_rows(t.utterances, req)


# Sources and whole-table jobs


def scan_utterances(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored passage row, unchanged, read with the declared schema."""
    return Tables(spark, folder).utterances


def ticker_list(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct non-null tickers of the passage table, as stored."""
    return quality.ticker_list(Tables(spark, folder).utterances)


def validate_utterances(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored passage row and table convention it breaks."""
    t = Tables(spark, folder)
    return quality.validate_utterances(t.utterances, t.companies)


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validity of every logged request and the sorted names of the checks it fails."""
    return rq.validate_requests(Tables(spark, folder).report_requests).orderBy("request_id")


def quarter_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored (year, quarter, label) combination, the rebuilt label and its row count."""
    return quality.quarter_labels(Tables(spark, folder).utterances)


def unknown_topic_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Tag labels outside the topic catalog with tag and row counts and first and last quarter."""
    t = Tables(spark, folder)
    return quality.unknown_topic_labels(t.utterances, t.topic_catalog)


def explode_topics(spark: SparkSession, folder: str) -> DataFrame:
    """One row per topic tag of every stored row, with its position, label and score."""
    return selection.explode_topics(Tables(spark, folder).utterances)


def filter_topic_score(spark: SparkSession, folder: str, threshold: float = S.DEFAULT_THRESHOLD) -> DataFrame:
    """Exploded tags whose score reaches the threshold (default 0.9)."""
    return selection.filter_topic_score(selection.explode_topics(Tables(spark, folder).utterances), threshold)


def dedup_utterances(spark: SparkSession, folder: str) -> DataFrame:
    """The whole table without repeated passages; the earliest position of each is kept."""
    return selection.dedup_utterances(Tables(spark, folder).utterances)


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and quarter label: stored, kept, removed and exactly copied rows."""
    return quality.removed_repeats(Tables(spark, folder).utterances)


def ticker_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: calls, passages, scored rows, quarters covered and company-table membership."""
    t = Tables(spark, folder)
    return quality.ticker_coverage(t.utterances, t.companies)


def ticker_quarter_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Quarters inside each ticker's covered span with no passage."""
    return quality.ticker_quarter_gaps(Tables(spark, folder).utterances)


def arrival_lag_by_quarter(spark: SparkSession, folder: str, late_days: int = 30) -> DataFrame:
    """Per quarter label: rows, dated rows, largest arrival lag and rows later than late_days."""
    return quality.arrival_lag_by_quarter(Tables(spark, folder).utterances, late_days)


def group_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged request, the group each listed ticker ends up in (the last one listing it)."""
    return rq.group_membership(Tables(spark, folder).report_requests).orderBy("request_id", "ticker")


def group_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged request, tickers listed by several groups, those groups and the final one."""
    return rq.group_overlaps(Tables(spark, folder).report_requests).orderBy("request_id", "ticker")


def market_topic_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stress measures per quarter and catalog topic over every company at threshold 0.9."""
    t = Tables(spark, folder)
    return market.market_topic_stats(t.utterances, t.topic_catalog)


def ticker_topic_quarter_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Additive stress sums per ticker, topic and quarter, for rolling up any grouping."""
    t = Tables(spark, folder)
    return market.ticker_topic_quarter_cube(t.utterances, t.topic_catalog)


def market_topic_series(spark: SparkSession, folder: str) -> DataFrame:
    """The market-wide stats per topic on every quarter of the covered years, with gaps."""
    t = Tables(spark, folder)
    return market.market_topic_series(t.utterances, t.topic_catalog)


def point_in_time_topic_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The market-wide stats per topic and quarter as known at the start of each later quarter."""
    t = Tables(spark, folder)
    return history.point_in_time_topic_stats(t.both_deliveries, t.topic_catalog)


def company_stress_shift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each company's stress in a quarter departs from its own earlier quarters."""
    return companies.company_stress_shift(Tables(spark, folder).utterances)


def topic_event_study(spark: SparkSession, folder: str) -> DataFrame:
    """Companies' stress, against all companies, around the quarter in which a topic first comes up."""
    t = Tables(spark, folder)
    return companies.topic_event_study(t.utterances, t.topic_catalog)


def answer_stress_by_question(spark: SparkSession, folder: str) -> DataFrame:
    """Which questions draw answers more stressed than the prepared remarks of the call."""
    return companies.answer_stress_by_question(Tables(spark, folder).utterances)


def clean_passage_table(spark: SparkSession, folder: str) -> DataFrame:
    """Both deliveries as one table, with company symbols, topic labels and calendar quarters repaired."""
    t = Tables(spark, folder)
    return cleaning.clean_passage_table(t.both_deliveries, t.companies, t.topic_catalog)


def tag_agreement_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of topic tags against reviewers, per topic and threshold."""
    t = Tables(spark, folder)
    return agreement.tag_agreement_by_threshold(t.utterances, t.topic_reviews, t.topic_catalog)


def stress_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic's market-wide mean stress forecast one quarter ahead, with a range."""
    return forecast.stress_forecast(market_topic_series(spark, folder))


# Request-parameter jobs that do not require a valid request


def filter_tickers(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Stored rows whose ticker a request lists in any group."""
    t = Tables(spark, folder)
    req = _request(t, request_id, require_valid=False)
    return selection.filter_tickers(t.utterances, req.tickers)


def filter_quarter_range(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Stored rows whose quarter label lies in a request's range, compared as text."""
    t = Tables(spark, folder)
    req = _request(t, request_id, require_valid=False)
    return selection.filter_quarter_range(t.utterances, req.start_label, req.end_label)


def filter_topic_labels(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Exploded tags whose label is one of a request's topics."""
    t = Tables(spark, folder)
    req = _request(t, request_id, require_valid=False)
    return selection.filter_topic_labels(selection.explode_topics(t.utterances), req.topics)


def project_detail(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """One row per tag qualifying for a request, with the passage's scalar columns and the label."""
    t = Tables(spark, folder)
    req = _request(t, request_id, require_valid=False)
    return selection.project_detail(t.utterances, req.topics, req.threshold)


def assign_groups(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Every stored row's group under a request; NULL for unlisted tickers."""
    t = Tables(spark, folder)
    req = _request(t, request_id, require_valid=False)
    return t.utterances.select(
        "id", "sequence", "ticker", selection.group_of(F.col("ticker"), req.membership).alias("group")
    )


# Submit jobs for one valid request


def detail_table(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """A request's selected, deduplicated, grouped passages, one topic each, in display order."""
    t = Tables(spark, folder)
    return reports.detail_table(t.utterances, _request(t, request_id))


def trend_report(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """A request's dense quarterly series of its measure in its grouping mode."""
    t = Tables(spark, folder)
    return reports.trend_report(t.utterances, _request(t, request_id)).series


def request_funnel(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Rows left after each stage of a request's detail job."""
    t = Tables(spark, folder)
    return reports.request_funnel(t.utterances, _request(t, request_id))


def distinct_topics(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Sorted topics among a request's detail rows."""
    return reports.distinct_topics(_detail(Tables(spark, folder), request_id))


def stats_by_topic(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Stress measures per quarter and topic over a request's detail rows."""
    return stats.stats_by_topic(_detail(Tables(spark, folder), request_id))


def stats_by_group(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Stress measures per quarter and group over a request's detail rows."""
    return stats.stats_by_group(_detail(Tables(spark, folder), request_id))


def stats_by_group_topic(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Stress measures per quarter, group and topic over a request's detail rows."""
    return stats.stats_by_group_topic(_detail(Tables(spark, folder), request_id))


def stats_by_ticker(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Stress measures per quarter and ticker over a request's detail rows."""
    return stats.stats_by_key(_detail(Tables(spark, folder), request_id), "ticker")


def stats_all_modes(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """A request's stats in all three modes from one aggregation."""
    return stats.stats_all_modes(_detail(Tables(spark, folder), request_id))


def stats_by_sector(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Stress measures per quarter and company sector, with sectors in place of groups."""
    t = Tables(spark, folder)
    return reports.stats_with_companies(t.utterances, t.companies, _request(t, request_id), "sector")


def stats_by_industry(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Stress measures per quarter and company industry, with industries in place of groups."""
    t = Tables(spark, folder)
    return reports.stats_with_companies(t.utterances, t.companies, _request(t, request_id), "industry")


def stats_by_topic_family(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Stress measures per quarter and topic family over a request's detail rows."""
    t = Tables(spark, folder)
    return reports.stats_by_topic_family(_detail(t, request_id), t.topic_catalog)


def year_bounds(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """First and last calendar year among a request's aggregated rows."""
    cells = stats.quarterly_stats(_detail(Tables(spark, folder), request_id), ["topics"])
    return gaps.year_bounds(cells)


def quarter_spine(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Every quarter of every whole year between a request's year bounds."""
    cells = stats.quarterly_stats(_detail(Tables(spark, folder), request_id), ["topics"])
    return gaps.quarter_spine(gaps.year_bounds(cells)).orderBy(S.QUARTER_LABEL)


def key_quarter_grid(
    spark: SparkSession, folder: str, request_id: int | None = None, mode: str | None = None
) -> DataFrame:
    """A request's dense grid: observed key values crossed with the quarter spine."""
    t = Tables(spark, folder)
    req = _request(t, request_id)
    keys = S.MODE_KEYS[mode or req.grouping]
    cells = stats.quarterly_stats(reports.stats_rows(t.utterances, req), keys)
    return gaps.key_quarter_grid(cells, keys).orderBy("group", "topics", S.QUARTER_LABEL)


def fill_quarter_gaps(
    spark: SparkSession, folder: str, request_id: int | None = None, mode: str | None = None
) -> DataFrame:
    """A request's stats on its dense grid, gaps NULL in every measure."""
    t = Tables(spark, folder)
    req = _request(t, request_id)
    dense = reports.dense_stats(reports.stats_rows(t.utterances, req), mode or req.grouping)
    return dense.orderBy("group", "topics", S.QUARTER_LABEL)


def topic_series(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """A request's dense series per topic of its measure."""
    t = Tables(spark, folder)
    req = _request(t, request_id)
    return reports.series(reports.stats_rows(t.utterances, req), S.MODE_TOPICS, req.measure)


def topic_count_series(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """A request's dense series per topic of the scored-passage count."""
    return reports.series(_detail(Tables(spark, folder), request_id), S.MODE_TOPICS, "count")


def group_series(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """A request's dense series per group of its measure."""
    t = Tables(spark, folder)
    req = _request(t, request_id)
    return reports.series(reports.stats_rows(t.utterances, req), S.MODE_GROUPS, req.measure)


def group_topic_series(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """A request's dense series per group and topic of its measure."""
    t = Tables(spark, folder)
    req = _request(t, request_id)
    return reports.series(reports.stats_rows(t.utterances, req), S.MODE_BOTH, req.measure)


def quarter_over_quarter_change(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Per topic and spine quarter: mean, previous quarter's mean and the change."""
    return reports.quarter_over_quarter_change(_detail(Tables(spark, folder), request_id))


def rolling_four_quarter_avg(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Per topic and spine quarter: pooled mean over that quarter and the three before."""
    return reports.rolling_four_quarter_avg(_detail(Tables(spark, folder), request_id))


def threshold_sweep_counts(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """A request's passages per topic at thresholds 0.5 to 0.95."""
    t = Tables(spark, folder)
    return reports.threshold_sweep_counts(t.utterances, _request(t, request_id))


def detail_all_topics(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """A request's detail rows with a passage under every qualifying topic."""
    t = Tables(spark, folder)
    return reports.detail_all_topics(t.utterances, _request(t, request_id))


def stats_by_topic_all_tags(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Stress measures per quarter and topic when every qualifying topic counts."""
    t = Tables(spark, folder)
    return stats.stats_by_topic(reports.stats_all_topics_rows(t.utterances, _request(t, request_id)))


def topic_overlap_counts(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Per quarter, passages qualifying for both topics of each pair."""
    t = Tables(spark, folder)
    return reports.topic_overlap_counts(reports.stats_all_topics_rows(t.utterances, _request(t, request_id)))


def top_stress_passages(spark: SparkSession, folder: str, request_id: int | None = None, k: int = 10) -> DataFrame:
    """The k most stressed passages per topic and quarter of a request."""
    t = Tables(spark, folder)
    # This report shows the passages, so its rows keep their text.
    return reports.top_stress_passages(reports.detail_rows(t.utterances, _request(t, request_id), reports.STATS_COLUMNS), k)


def stress_words(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Which words go with high or low stress in each topic and quarter of a request."""
    t = Tables(spark, folder)
    return drivers.stress_words(reports.detail_rows(t.utterances, _request(t, request_id), reports.STATS_COLUMNS))


def stress_change_drivers(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Each company's contribution to the change of a topic's mean stress from quarter to quarter."""
    return drivers.stress_change_drivers(_detail(Tables(spark, folder), request_id))


def request_detail_diff(
    spark: SparkSession, folder: str, request_id: int | None = None, first: dt.datetime = FIRST_REFRESH, second: dt.datetime = SECOND_REFRESH
) -> DataFrame:
    """Detail rows that a request gained and lost between two refreshes."""
    t = Tables(spark, folder)
    return revisions.request_detail_diff(t.both_deliveries, _request(t, request_id), first, second)


def dashboard_revisions(
    spark: SparkSession, folder: str, first: dt.datetime = FIRST_REFRESH, second: dt.datetime = SECOND_REFRESH
) -> DataFrame:
    """Points of all requests' series that were revised between two refreshes, with the dashboard's owner."""
    t = Tables(spark, folder)
    return revisions.dashboard_revisions(t.both_deliveries, t.report_requests, t.request_owners, first, second).points


def approx_stress_quantiles_by_topic(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Approximate median and 90th percentile per topic and quarter, with the count."""
    return reports.approx_stress_quantiles(_detail(Tables(spark, folder), request_id))


def approx_distinct_speakers_by_topic(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Approximate distinct speakers per topic and quarter, with exact passages."""
    return reports.approx_distinct_by(_detail(Tables(spark, folder), request_id), "topics", "speaker", "speakers")


def approx_distinct_calls_by_group(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Approximate distinct calls per group and quarter, with exact passages."""
    return reports.approx_distinct_by(_detail(Tables(spark, folder), request_id), "group", "id", "calls")


def trend_report_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The series of every valid logged request in one job, with request_id."""
    from topictrends.plans import batch

    t = Tables(spark, folder)
    return batch.trend_report_batch(t.utterances, t.report_requests).series


def near_duplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of distinct normalised passage texts with 3-word-shingle Jaccard >= 0.8."""
    from topictrends.operators import near_dup

    return near_dup.near_duplicate_passages(Tables(spark, folder).utterances)


def stress_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted stress scores for passages from 2024 Q1 on, learned from earlier quarters."""
    from topictrends.models import stress_model

    return stress_model.stress_score_model(Tables(spark, folder).utterances)


def topic_tagger(spark: SparkSession, folder: str) -> DataFrame:
    """Topic tags learned from reviews, for passages without tags and for the reviewed test passages."""
    from topictrends.models import topic_tagger as tt

    t = Tables(spark, folder)
    return tt.topic_tagger(t.utterances, t.topic_reviews, t.topic_catalog)


def ticker_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All listed companies clustered by quarterly topic mix and mean stress, as proposed groups."""
    from topictrends.models import ticker_clusters

    t = Tables(spark, folder)
    return ticker_clusters.ticker_profile_clusters(t.utterances, t.companies, t.topic_catalog)
