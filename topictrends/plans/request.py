"""Trend requests: validation, lookup and group resolution.

A request is one row of the request log: ordered ticker groups, chosen topics,
a quarter range, a tag threshold, a measure and a grouping mode. Validation and
group resolution are DataFrame jobs over the whole log; a single request is
read to the driver only as its parameter row, which the per-request jobs then
inline as literals so that ticker and range filters reach the Parquet scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topictrends import schema as S


class InvalidRequest(ValueError):
    """The request is unknown or fails validation; the job returns nothing."""


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; logged copies of a request are equal in every column."""
    return requests.dropDuplicates(["request_id"])


def _not_one_of(c: Column, allowed: list[str]) -> Column:
    return ~F.coalesce(c.isin(allowed), F.lit(False))


def request_failures(requests: DataFrame) -> Column:
    """Sorted names of the parameter checks a request row fails."""
    thr = F.col("threshold")
    checks = [
        ("bad_end_quarter", _not_one_of(F.col("end_quarter"), S.QUARTERS)),
        ("bad_grouping", _not_one_of(F.col("grouping"), S.GROUPINGS)),
        ("bad_measure", _not_one_of(F.col("measure"), S.MEASURES)),
        ("bad_start_quarter", _not_one_of(F.col("start_quarter"), S.QUARTERS)),
        ("bad_threshold", thr.isNull() | F.isnan(thr) | (thr < 0) | (thr > 1)),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.array_sort(F.array_compact(flagged))


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per logged request with its validity and the checks it fails."""
    return (
        distinct_requests(requests)
        .select("request_id", request_failures(requests).alias("reasons"))
        .select("request_id", (F.size("reasons") == 0).alias("valid"), "reasons")
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """The distinct requests that pass validation, with all their parameters."""
    return distinct_requests(requests).where(F.size(request_failures(requests)) == 0)


def _group_tickers(requests: DataFrame) -> DataFrame:
    """(request_id, group_pos, group, ticker) for every listed ticker."""
    return (
        distinct_requests(requests)
        .select("request_id", F.posexplode("groups").alias("group_pos", "g"))
        .select(
            "request_id",
            "group_pos",
            F.col("g.name").alias("group"),
            F.explode("g.tickers").alias("ticker"),
        )
        .where(F.col("ticker").isNotNull())
    )


def group_membership(requests: DataFrame) -> DataFrame:
    """One group per (request, ticker): the last group in array order listing it."""
    return (
        _group_tickers(requests)
        .groupBy("request_id", "ticker")
        .agg(F.max_by("group", "group_pos").alias("group"))
    )


def group_overlaps(requests: DataFrame) -> DataFrame:
    """Tickers listed by two or more distinct group names of one request."""
    per_name = (
        _group_tickers(requests)
        .groupBy("request_id", "ticker", "group")
        .agg(F.min("group_pos").alias("first_pos"), F.max("group_pos").alias("last_pos"))
    )
    return (
        per_name.groupBy("request_id", "ticker")
        .agg(
            F.count(F.lit(1)).alias("names"),
            F.sort_array(F.collect_list(F.struct("first_pos", "group"))).alias("listed"),
            F.max_by("group", "last_pos").alias("group"),
        )
        .where(F.col("names") >= 2)
        .select("request_id", "ticker", F.col("listed.group").alias("groups"), "group")
    )


@dataclass(frozen=True)
class Request:
    """The parameters of one trend request."""

    request_id: int | None
    groups: tuple[tuple[str, tuple[str, ...]], ...]
    topics: tuple[str, ...]
    start_year: int
    start_quarter: str
    end_year: int
    end_quarter: str
    threshold: float = S.DEFAULT_THRESHOLD
    measure: str = "avg_fs_stress_score"
    grouping: str = S.MODE_TOPICS

    @classmethod
    def from_row(cls, row) -> "Request":
        groups = tuple(
            (g["name"], tuple(t for t in (g["tickers"] or []) if t is not None))
            for g in (row["groups"] or [])
        )
        return cls(
            request_id=row["request_id"],
            groups=groups,
            topics=tuple(t for t in (row["topics"] or []) if t is not None),
            start_year=row["start_year"],
            start_quarter=row["start_quarter"],
            end_year=row["end_year"],
            end_quarter=row["end_quarter"],
            threshold=row["threshold"],
            measure=row["measure"],
            grouping=row["grouping"],
        )

    def failures(self) -> list[str]:
        out = []
        if self.end_quarter not in S.QUARTERS:
            out.append("bad_end_quarter")
        if self.grouping not in S.GROUPINGS:
            out.append("bad_grouping")
        if self.measure not in S.MEASURES:
            out.append("bad_measure")
        if self.start_quarter not in S.QUARTERS:
            out.append("bad_start_quarter")
        t = self.threshold
        if t is None or math.isnan(t) or t < 0 or t > 1:
            out.append("bad_threshold")
        return out

    def require_valid(self) -> "Request":
        bad = self.failures()
        if bad:
            raise InvalidRequest(f"request {self.request_id} is invalid: {', '.join(bad)}")
        return self

    @property
    def tickers(self) -> list[str]:
        """Every ticker listed in any group, once each, in first-listed order."""
        return list(dict.fromkeys(t for _, ts in self.groups for t in ts))

    @property
    def membership(self) -> dict[str, str]:
        """Ticker -> name of the last group listing it."""
        out: dict[str, str] = {}
        for name, ts in self.groups:
            for t in ts:
                out[t] = name
        return out

    @property
    def start_label(self) -> str:
        return f"{self.start_year} {self.start_quarter}"

    @property
    def end_label(self) -> str:
        return f"{self.end_year} {self.end_quarter}"

    def with_threshold(self, threshold: float) -> "Request":
        return Request(
            self.request_id, self.groups, self.topics, self.start_year, self.start_quarter,
            self.end_year, self.end_quarter, threshold, self.measure, self.grouping,
        )


def load_request(requests: DataFrame, request_id: int, require_valid: bool = True) -> Request:
    """Fetch one request's parameter row; fail if it is unknown or (optionally) invalid."""
    rows = requests.where(F.col("request_id") == F.lit(request_id)).limit(1).collect()
    if not rows:
        raise InvalidRequest(f"request {request_id} is not in the request log")
    req = Request.from_row(rows[0])
    return req.require_valid() if require_valid else req


def first_valid_request(requests: DataFrame) -> Request:
    """The valid request with the smallest request_id, read in one small job."""
    rows = valid_requests(requests).orderBy("request_id").limit(1).collect()
    if not rows:
        raise InvalidRequest("the request log holds no valid request")
    return Request.from_row(rows[0]).require_valid()


def first_valid_request_id(requests: DataFrame) -> int:
    """The smallest request_id that passes validation (the jobs' default request)."""
    row = valid_requests(requests).agg(F.min("request_id").alias("r")).first()
    if row is None or row["r"] is None:
        raise InvalidRequest("the request log holds no valid request")
    return int(row["r"])
