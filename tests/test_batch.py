"""All requests in one job equal the per-request jobs, whatever the salting."""

from __future__ import annotations

from pyspark.sql import functions as F

import compare
from topictrends.plans import batch, reports
from topictrends.plans import request as rq
from topictrends.sources.tables import Tables


def _per_request(t):
    parts = []
    for r in rq.valid_requests(t.report_requests).select("request_id").collect():
        req = rq.load_request(t.report_requests, r["request_id"])
        parts.append(reports.trend_report(t.utterances, req).series.select(F.lit(req.request_id).cast("long").alias("request_id"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return compare.rows_of_spark(out)


def test_batch_equals_per_request(spark, odd):
    for folder in (odd,):
        t = Tables(spark, folder)
        expected = _per_request(t)
        for opts in ({}, {"salt_buckets": 3}):
            result = batch.trend_report_batch(t.utterances, t.report_requests, **opts)
            got = compare.rows_of_spark(result.series)
            assert not compare.diff(got, expected), (folder, opts)
            bad = {r["request_id"] for r in result.quarantine.collect()}
            invalid = {r["request_id"] for r in rq.validate_requests(t.report_requests).where("NOT valid").collect()}
            assert bad == invalid
