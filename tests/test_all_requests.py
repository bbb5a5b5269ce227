"""Per-request jobs agree with the reference SQL for every valid logged request."""

from __future__ import annotations

import pytest

import compare
from topictrends import jobs, reference_sql
from topictrends.plans import request as rq
from topictrends.sources.tables import Tables

DEFAULT = "(SELECT min(request_id) FROM valid_req)"
QUERIES = ["detail_table", "trend_report", "fill_quarter_gaps", "threshold_sweep_counts", "stats_by_sector"]


def test_every_valid_request(spark, sf001):
    t = Tables(spark, sf001)
    ids = sorted(r.request_id for r in rq.valid_requests(t.report_requests).select("request_id").collect())
    assert len(ids) > 5
    con = compare.duck(sf001)
    for rid in ids:
        for name in QUERIES:
            sql = reference_sql.BY_QUERY[name].replace(DEFAULT, str(rid))
            _, expected = compare.rows_of_duck(con, sql)
            got = compare.rows_of_spark(getattr(jobs, name)(spark, sf001, request_id=rid))
            problems = compare.diff(got, expected)
            assert not problems, f"request {rid} {name}: " + "\n".join(problems)


def test_invalid_request_is_refused(spark, sf001):
    t = Tables(spark, sf001)
    bad = rq.validate_requests(t.report_requests).where("NOT valid").first()
    assert bad is not None
    with pytest.raises(rq.InvalidRequest):
        jobs.detail_table(spark, sf001, request_id=bad["request_id"])
    with pytest.raises(rq.InvalidRequest):
        jobs.trend_report(spark, sf001, request_id=-1)
