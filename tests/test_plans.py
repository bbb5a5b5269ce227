"""Physical plans: pushed filters, pruned columns, no Python in the hot path, reused scans."""

from __future__ import annotations

from topictrends import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_request_filters_reach_the_scan(spark, sf001):
    plan = _formatted(jobs.detail_table(spark, sf001))
    assert "PushedFilters" in plan
    assert "In(ticker" in plan
    assert "GreaterThanOrEqual(calendar_year_quarter" in plan and "LessThanOrEqual(calendar_year_quarter" in plan


def test_series_reads_only_needed_columns(spark, sf001):
    # The series read a checkpoint of these stats; the stats job holds the scan.
    plan = _formatted(jobs.stats_by_group_topic(spark, sf001))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema:") and "fs_stress_score" in line]
    assert scans
    for line in scans:
        for unused in (",title:", ",quarter:", ",year:", ",date:", ",label:"):
            assert unused not in line, line


def test_reports_over_all_tags_shuffle_digests_only(spark, sf001):
    for name in ("stats_by_topic_all_tags", "topic_overlap_counts"):
        plan = _formatted(getattr(jobs, name)(spark, sf001))
        scans = [line for line in plan.splitlines() if line.startswith("ReadSchema:") and "fs_stress_score" in line]
        assert scans and not any(f",{unused}:" in line for line in scans for unused in ("title", "quarter", "year", "date", "label")), name
        assert "sha2(" in plan, name


def test_series_read_the_checkpointed_stats(spark, sf001):
    plan = _formatted(jobs.trend_report(spark, sf001))
    assert "Scan parquet" not in plan and "ExistingRDD" in plan


def test_no_python_in_request_jobs(spark, sf001):
    for name in ("detail_table", "trend_report", "stats_all_modes", "market_topic_stats", "validate_utterances"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_dedup_limits_before_the_shuffle(spark, sf001):
    plan = _formatted(jobs.dedup_utterances(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_grouping_sets_single_aggregation(spark, sf001):
    plan = _formatted(jobs.stats_all_modes(spark, sf001))
    assert "Expand" in plan
