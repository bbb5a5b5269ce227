"""Laws that hold for every request: grid size and counts agreeing across modes."""

from __future__ import annotations

from collections import Counter

from topictrends import schema as S
from topictrends.operators import gaps, stats
from topictrends.plans import reports
from topictrends.plans import request as rq
from topictrends.sources.tables import Tables


def test_grid_size_and_mode_counts(spark, sf001):
    t = Tables(spark, sf001)
    ids = sorted(r.request_id for r in rq.valid_requests(t.report_requests).select("request_id").collect())
    for rid in ids[:6]:
        req = rq.load_request(t.report_requests, rid)
        detail = reports.stats_rows(t.utterances, req).cache()
        for mode, keys in S.MODE_KEYS.items():
            cells = stats.quarterly_stats(detail, keys)
            distinct = 1
            for k in keys:
                distinct *= cells.select(k).distinct().count()
            bounds = gaps.year_bounds(cells).first()
            spine = 0 if bounds["first_year"] is None else 4 * (bounds["last_year"] - bounds["first_year"] + 1)
            assert gaps.key_quarter_grid(cells, keys).count() == distinct * spine, (rid, mode)
        per_mode = {}
        for r in stats.stats_all_modes(detail).collect():
            per_mode.setdefault(r["mode"], Counter())[r["calendar_year_quarter"]] += r["count"]
        if per_mode:
            assert per_mode["Topics"] == per_mode["Groups"] == per_mode["Topics and Groups"], rid
        detail.unpersist()
