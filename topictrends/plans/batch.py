"""Every logged request in one job.

Requests become data: their resolved ticker membership is joined to the
passages on ticker, each request's topics and threshold travel as columns
into the tag test, and dedup, stats, spine and gap fill are partitioned by
request_id. The passage table is scanned once for all requests.

The membership join is the step that multiplies rows (a passage serves every
request listing its ticker). Both sides are salted, so the busiest ticker,
which most requests list, is spread over many tasks; Spark broadcasts a side
that is small enough. Passage text travels as a digest.

A request whose passages share a quarter label but disagree in their other
calendar columns has no well-defined series. It goes to the quarantine and the
other requests are delivered.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictrends import schema as S
from topictrends.functions.columns import not_null, qualifying_tags, quarter_label, stress_measures, text_digest
from topictrends.operators import gaps
from topictrends.operators.selection import keep_earliest
from topictrends.plans import request as rq
from topictrends.session import materialize

# Salt buckets for the shuffled membership join.
SALT_BUCKETS = 32
# Quarantine reason of a request whose passages disagree about a quarter.
CONFLICT = "conflicting_calendar_columns"


def _request_params(requests: DataFrame) -> DataFrame:
    return rq.valid_requests(requests).select(
        "request_id",
        F.col("topics").alias("_req_topics"),
        F.col("threshold").alias("_req_threshold"),
        quarter_label("start_year", "start_quarter").alias("_start"),
        quarter_label("end_year", "end_quarter").alias("_end"),
        "measure",
        "grouping",
    )


def membership_join(passages: DataFrame, members: DataFrame, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Pair every passage with every request listing its ticker."""
    salted = passages.withColumn("_salt", F.pmod(F.xxhash64("id", "sequence", "text"), F.lit(salt_buckets)))
    spread = members.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted.join(spread, ["ticker", "_salt"], "inner").drop("_salt")


def request_candidates(
    utterances: DataFrame, requests: DataFrame, whole: bool = False, extra: Sequence[str] = (), **join_opts
) -> DataFrame:
    """Passages that qualify for a valid request, with request_id, group and topic; repeats included.

    A digest stands for the text and only the columns of stats and series are there,
    unless `whole` asks for all; `extra` names more columns.
    """
    params = _request_params(requests)
    members = rq.group_membership(requests).join(params.select("request_id"), "request_id", "left_semi")
    columns = S.SCALAR_COLUMNS if whole else ["id", "sequence", "ticker", "speaker", "text", S.SCORE, *S.CALENDAR_COLUMNS, "created_at"]
    columns = [*columns, *extra]
    passages = (utterances if whole else utterances.withColumn("text", text_digest())).where(
        F.col("ticker").isNotNull() & F.col(S.QUARTER_LABEL).isNotNull() & (F.size("topics") > 0)
    ).select(*columns, "topics")
    paired = membership_join(passages, members, **join_opts).join(params, "request_id").where(
        F.col(S.QUARTER_LABEL).between(F.col("_start"), F.col("_end"))
    )
    first = F.get(qualifying_tags(F.col("_req_topics"), F.col("_req_threshold")), 0)["label"]
    return paired.select("request_id", *columns, "group", "measure", "grouping", first.alias("topics")).where(F.col("topics").isNotNull())


@dataclass
class BatchResult:
    series: DataFrame
    quarantine: DataFrame


def trend_report_batch(utterances: DataFrame, requests: DataFrame, **join_opts) -> BatchResult:
    """Series of every valid request (with request_id) and the quarantine of invalid ones."""
    candidates = request_candidates(utterances, requests, **join_opts)
    return request_series(keep_earliest(candidates, ["request_id", *S.DEDUP_KEYS]), requests)


def request_series(detail: DataFrame, requests: DataFrame) -> BatchResult:
    """Series and quarantine from the detail rows of all requests (`request_candidates` without repeats)."""
    mode = F.col("grouping")
    group_key = F.when(mode.isin(S.MODE_GROUPS, S.MODE_BOTH), F.col("group"))
    topic_key = F.when(mode.isin(S.MODE_TOPICS, S.MODE_BOTH), F.col("topics"))
    cells = (
        detail.where(not_null(*S.CALENDAR_COLUMNS))
        .select("request_id", *S.CALENDAR_COLUMNS, group_key.alias("group"), topic_key.alias("topics"), S.SCORE)
        .groupBy("request_id", *S.CALENDAR_COLUMNS, "group", "topics")
        .agg(*stress_measures())
    )
    cells = materialize(cells)
    conflicts = (
        cells.groupBy("request_id", "group", "topics", S.QUARTER_LABEL).count().where("count > 1").select("request_id").distinct()
    )
    cells = cells.join(conflicts, "request_id", "left_anti")
    dense = gaps.fill_quarter_gaps(cells, ["group", "topics"], by=["request_id"])
    params = _request_params(requests).select("request_id", "measure", "grouping")
    series = dense.join(params, "request_id").select(
        "request_id",
        "group",
        "topics",
        S.QUARTER_LABEL,
        gaps.select_measure(dense, F.col("measure")).alias("value"),
        F.when(F.col("grouping") == S.MODE_TOPICS, F.col("count")).alias("count"),
    )
    quarantine = rq.validate_requests(requests).where(~F.col("valid")).select("request_id", "reasons")
    quarantine = quarantine.union(conflicts.select("request_id", F.array(F.lit(CONFLICT))))
    return BatchResult(
        series=series.orderBy("request_id", "group", "topics", S.QUARTER_LABEL),
        quarantine=quarantine.orderBy("request_id"),
    )


def write_batch(result: BatchResult, out_dir: str) -> None:
    """Write the series and the quarantine as two Parquet tables under out_dir; neither may exist."""
    result.series.write.parquet(f"{out_dir}/series")
    result.quarantine.write.parquet(f"{out_dir}/quarantine")
