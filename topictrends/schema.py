"""Declared schemas and column names of the input tables.

The passage table is wide and text-heavy; every job names the columns it
needs so that Parquet scans read only those (column pruning), and the scalar
column list below fixes the output order of the detail jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T

TAG = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)

UTTERANCES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sequence", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("speaker", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("fs_stress_score", T.DoubleType()),
        T.StructField("calendar_year", T.IntegerType()),
        T.StructField("calendar_quarter", T.StringType()),
        T.StructField("calendar_year_quarter", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("topics", T.ArrayType(TAG)),
    ]
)

COMPANIES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("fiscal_year_end_month", T.IntegerType()),
        T.StructField("listed_year", T.IntegerType()),
    ]
)

TOPIC_CATALOG = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("display_order", T.IntegerType()),
    ]
)

GROUP = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("tickers", T.ArrayType(T.StringType())),
    ]
)

REPORT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("groups", T.ArrayType(GROUP)),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("start_year", T.IntegerType()),
        T.StructField("start_quarter", T.StringType()),
        T.StructField("end_year", T.IntegerType()),
        T.StructField("end_quarter", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("measure", T.StringType()),
        T.StructField("grouping", T.StringType()),
    ]
)

TOPIC_REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("sequence", T.LongType()),
        T.StructField("labels", T.ArrayType(T.StringType())),
    ]
)

REQUEST_OWNERS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("owner", T.StringType()),
        T.StructField("dashboard", T.StringType()),
    ]
)

TABLES = {
    "utterances": UTTERANCES,
    "late_passages": UTTERANCES,
    "topic_reviews": TOPIC_REVIEWS,
    "request_owners": REQUEST_OWNERS,
    "companies": COMPANIES,
    "topic_catalog": TOPIC_CATALOG,
    "report_requests": REPORT_REQUESTS,
}

# The fifteen scalar passage columns, in the order the detail jobs return them.
SCALAR_COLUMNS = [f.name for f in UTTERANCES.fields if f.name != "topics"]

# Rows equal in these columns are repeats of one passage.
DEDUP_KEYS = ["id", "speaker", "text", "fs_stress_score"]

CALENDAR_COLUMNS = ["calendar_year", "calendar_quarter", "calendar_year_quarter"]

SCORE = "fs_stress_score"
QUARTER_LABEL = "calendar_year_quarter"

# Allowed request parameter values (compared exactly, case-sensitive).
QUARTERS = ["Q1", "Q2", "Q3", "Q4"]
MEASURES = ["avg_fs_stress_score", "std_fs_stress_score", "count"]
MODE_TOPICS = "Topics"
MODE_GROUPS = "Groups"
MODE_BOTH = "Topics and Groups"
GROUPINGS = [MODE_TOPICS, MODE_GROUPS, MODE_BOTH]
MODE_KEYS = {
    MODE_TOPICS: ["topics"],
    MODE_GROUPS: ["group"],
    MODE_BOTH: ["group", "topics"],
}

DEFAULT_THRESHOLD = 0.9
