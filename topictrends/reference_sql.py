"""Reference SQL (DuckDB dialect) stating what each exact job returns.

Each constant is one self-contained query over views named utterances,
companies, topic_catalog and report_requests. Per-request queries use the
same default request as the jobs: the smallest request_id passing validation.
The tests run these through DuckDB and compare the results with the Spark
jobs. They are written independently of the Spark plans: explicit CTEs,
window functions and joins, no shared code.
"""

from __future__ import annotations

from collections.abc import Sequence

# Score with NaN taken as missing.
X = "CASE WHEN isnan(fs_stress_score) THEN NULL ELSE fs_stress_score END"

MEASURES = f"""avg({X}) AS avg_fs_stress_score,
       stddev_samp({X}) AS std_fs_stress_score,
       count({X}) AS "count\""""

CAL = "calendar_year, calendar_quarter, calendar_year_quarter"

REQ = """valid_req AS (
  SELECT * FROM report_requests
  WHERE start_quarter IN ('Q1', 'Q2', 'Q3', 'Q4') AND end_quarter IN ('Q1', 'Q2', 'Q3', 'Q4')
    AND threshold IS NOT NULL AND NOT isnan(threshold) AND threshold >= 0 AND threshold <= 1
    AND measure IN ('avg_fs_stress_score', 'std_fs_stress_score', 'count')
    AND "grouping" IN ('Topics', 'Groups', 'Topics and Groups')
),
req AS (
  SELECT *,
         CAST(start_year AS VARCHAR) || ' ' || start_quarter AS start_label,
         CAST(end_year AS VARCHAR) || ' ' || end_quarter AS end_label
  FROM report_requests
  WHERE request_id = (SELECT min(request_id) FROM valid_req)
  LIMIT 1
)"""

MEM = """gt AS (
  SELECT gpos, g.name AS grp, unnest(g.tickers) AS ticker
  FROM (SELECT unnest(groups) AS g, unnest(generate_series(1, len(groups))) AS gpos FROM req)
),
mem AS (
  SELECT ticker, arg_max(grp, gpos) AS grp FROM gt WHERE ticker IS NOT NULL GROUP BY ticker
)"""

QUALIFY = "list_filter(u.topics, lambda t: list_contains(r.topics, t.label) AND t.score >= CAST(r.threshold AS DOUBLE))"

SEL = f"""sel AS (
  SELECT u.*, ({QUALIFY})[1].label AS topic
  FROM utterances u, req r
  WHERE u.ticker IN (SELECT ticker FROM mem)
    AND u.calendar_year_quarter >= r.start_label AND u.calendar_year_quarter <= r.end_label
)"""

DETAIL = """ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id, speaker, text, fs_stress_score
    ORDER BY sequence NULLS FIRST, ticker NULLS FIRST, created_at NULLS FIRST, topic NULLS FIRST,
             calendar_year_quarter NULLS FIRST,
             calendar_year NULLS FIRST, calendar_quarter NULLS FIRST, date NULLS FIRST, label NULLS FIRST, quarter NULLS FIRST, year NULLS FIRST, title NULLS FIRST) AS rn
  FROM sel WHERE topic IS NOT NULL
),
detail AS (
  SELECT s.* EXCLUDE (topics, topic, rn), s.topic AS topics, m.grp AS "group"
  FROM ranked s LEFT JOIN mem m ON s.ticker = m.ticker
  WHERE s.rn = 1
)"""

REQUEST_DETAIL = [REQ, MEM, SEL, DETAIL]


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _quoted(keys: Sequence[str]) -> list[str]:
    return [f'"{k}"' for k in keys]


def stats_cte(name: str, source: str, keys: Sequence[str]) -> str:
    k = ", ".join(_quoted(keys))
    nn = " AND ".join(f"{c} IS NOT NULL" for c in ["calendar_year", "calendar_quarter", "calendar_year_quarter", *_quoted(keys)])
    return f"""{name} AS (
  SELECT {CAL}, {k}, {MEASURES}
  FROM {source} WHERE {nn}
  GROUP BY {CAL}, {k}
)"""


def dense_cte(name: str, stats: str, keys: Sequence[str]) -> str:
    """Grid of observed key values times the whole-year spine, with stats left-joined."""
    sources = ", ".join(f'(SELECT DISTINCT "{k}" FROM {stats}) k{i}' for i, k in enumerate(keys))
    key_cols = ", ".join(f'k{i}."{k}"' for i, k in enumerate(keys))
    on = " AND ".join([f'g."{k}" = s."{k}"' for k in keys] + ["g.calendar_year_quarter = s.calendar_year_quarter"])
    return f"""{name}_spine AS (
  SELECT CAST(y AS VARCHAR) || ' ' || q AS calendar_year_quarter
  FROM (SELECT unnest(range(min(calendar_year), max(calendar_year) + 1)) AS y FROM {stats}) years,
       (SELECT unnest(['Q1', 'Q2', 'Q3', 'Q4']) AS q) quarters
),
{name}_grid AS (
  SELECT {key_cols}, sp.calendar_year_quarter FROM {sources}, {name}_spine sp
),
{name} AS (
  SELECT g.*, s.avg_fs_stress_score, s.std_fs_stress_score, s."count"
  FROM {name}_grid g LEFT JOIN {stats} s ON {on}
)"""


def _value(measure_expr: str) -> str:
    return f"""CASE {measure_expr}
         WHEN 'avg_fs_stress_score' THEN avg_fs_stress_score
         WHEN 'std_fs_stress_score' THEN std_fs_stress_score
         WHEN 'count' THEN CAST("count" AS DOUBLE) END"""


MODE_KEYS = {"Topics": ["topics"], "Groups": ["group"], "Topics and Groups": ["group", "topics"]}
MODE_NAME = {"Topics": "t", "Groups": "g", "Topics and Groups": "b"}

ALL_DENSE = [
    stats_cte("st_t", "detail", ["topics"]),
    stats_cte("st_g", "detail", ["group"]),
    stats_cte("st_b", "detail", ["group", "topics"]),
    dense_cte("dn_t", "st_t", ["topics"]),
    dense_cte("dn_g", "st_g", ["group"]),
    dense_cte("dn_b", "st_b", ["group", "topics"]),
]


def _dense_of_mode() -> str:
    """The dense rows of the request's own mode, with both key columns."""
    parts = []
    for mode, short in MODE_NAME.items():
        g = '"group"' if "group" in MODE_KEYS[mode] else 'CAST(NULL AS VARCHAR) AS "group"'
        t = "topics" if "topics" in MODE_KEYS[mode] else "CAST(NULL AS VARCHAR) AS topics"
        parts.append(
            f"""SELECT {g}, {t}, calendar_year_quarter, avg_fs_stress_score, std_fs_stress_score, "count", '{mode}' AS mode
  FROM dn_{short} WHERE (SELECT "grouping" FROM req) = '{mode}'"""
        )
    return "dense_mode AS (\n  " + "\n  UNION ALL\n  ".join(parts) + "\n)"


# Whole-table queries

SCAN_UTTERANCES = "SELECT * FROM utterances"

TICKER_LIST = "SELECT DISTINCT ticker FROM utterances WHERE ticker IS NOT NULL ORDER BY ticker"

VALIDATE_REQUESTS = """SELECT request_id, len(reasons) = 0 AS valid, reasons FROM (
  SELECT request_id, list_sort(list_filter([
    CASE WHEN end_quarter IS NULL OR end_quarter NOT IN ('Q1','Q2','Q3','Q4') THEN 'bad_end_quarter' END,
    CASE WHEN "grouping" IS NULL OR "grouping" NOT IN ('Topics','Groups','Topics and Groups') THEN 'bad_grouping' END,
    CASE WHEN measure IS NULL OR measure NOT IN ('avg_fs_stress_score','std_fs_stress_score','count') THEN 'bad_measure' END,
    CASE WHEN start_quarter IS NULL OR start_quarter NOT IN ('Q1','Q2','Q3','Q4') THEN 'bad_start_quarter' END,
    CASE WHEN threshold IS NULL OR isnan(threshold) OR threshold < 0 OR threshold > 1 THEN 'bad_threshold' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM (SELECT DISTINCT ON (request_id) * FROM report_requests)
) ORDER BY request_id"""

_ALL_GT = """all_gt AS (
  SELECT request_id, gpos, g.name AS grp, unnest(g.tickers) AS ticker
  FROM (SELECT request_id, unnest(groups) AS g, unnest(generate_series(1, len(groups))) AS gpos
        FROM (SELECT DISTINCT ON (request_id) * FROM report_requests))
)"""

GROUP_MEMBERSHIP = _with(_ALL_GT) + """SELECT request_id, ticker, arg_max(grp, gpos) AS "group"
FROM all_gt WHERE ticker IS NOT NULL GROUP BY request_id, ticker ORDER BY request_id, ticker"""

GROUP_OVERLAPS = _with(
    _ALL_GT,
    """per_name AS (
  SELECT request_id, ticker, grp, min(gpos) AS first_pos, max(gpos) AS last_pos
  FROM all_gt WHERE ticker IS NOT NULL GROUP BY request_id, ticker, grp
)""",
) + """SELECT request_id, ticker, list(grp ORDER BY first_pos) AS groups, arg_max(grp, last_pos) AS "group"
FROM per_name GROUP BY request_id, ticker HAVING count(*) >= 2 ORDER BY request_id, ticker"""

EXPLODE_TOPICS = """SELECT id, sequence, ticker, calendar_year_quarter, topic_pos, tag.label AS topic_label, tag.score AS topic_score
FROM (SELECT id, sequence, ticker, calendar_year_quarter,
             unnest(topics) AS tag, unnest(generate_series(0, len(topics) - 1)) AS topic_pos
      FROM utterances WHERE len(topics) > 0)"""

FILTER_TOPIC_SCORE = f"SELECT * FROM ({EXPLODE_TOPICS}) WHERE topic_score >= CAST(0.9 AS DOUBLE)"

DEDUP_UTTERANCES = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id, speaker, text, fs_stress_score
    ORDER BY sequence NULLS FIRST, ticker NULLS FIRST, created_at NULLS FIRST, topics NULLS FIRST,
             calendar_year_quarter NULLS FIRST,
             calendar_year NULLS FIRST, calendar_quarter NULLS FIRST, date NULLS FIRST, label NULLS FIRST, quarter NULLS FIRST, year NULLS FIRST, title NULLS FIRST) AS rn
  FROM utterances) WHERE rn = 1"""

REMOVED_REPEATS = f"""WITH kept AS (
  SELECT ticker, calendar_year_quarter, count(*) AS kept FROM ({DEDUP_UTTERANCES}) GROUP BY ALL
), stored AS (
  SELECT ticker, calendar_year_quarter, count(*) AS "rows" FROM utterances GROUP BY ALL
), uniq AS (
  SELECT ticker, calendar_year_quarter, count(*) AS uniq FROM (SELECT DISTINCT * FROM utterances) GROUP BY ALL
)
SELECT s.ticker, s.calendar_year_quarter, s."rows", coalesce(k.kept, 0) AS kept,
       s."rows" - coalesce(k.kept, 0) AS removed, s."rows" - u.uniq AS exact_copies
FROM stored s
LEFT JOIN kept k ON s.ticker IS NOT DISTINCT FROM k.ticker AND s.calendar_year_quarter IS NOT DISTINCT FROM k.calendar_year_quarter
JOIN uniq u ON s.ticker IS NOT DISTINCT FROM u.ticker AND s.calendar_year_quarter IS NOT DISTINCT FROM u.calendar_year_quarter
ORDER BY s.ticker NULLS FIRST, s.calendar_year_quarter NULLS FIRST"""

QUARTER_LABELS = """SELECT calendar_year, calendar_quarter, calendar_year_quarter,
       CAST(calendar_year AS VARCHAR) || ' ' || calendar_quarter AS built_label,
       coalesce(CAST(calendar_year AS VARCHAR) || ' ' || calendar_quarter = calendar_year_quarter, false) AS matches,
       count(*) AS "rows"
FROM utterances GROUP BY ALL ORDER BY ALL"""

VALIDATE_UTTERANCES = """WITH known AS (SELECT DISTINCT ticker AS known FROM companies WHERE ticker IS NOT NULL),
marked AS (
  SELECT u.*, k.known, row_number() OVER (
    PARTITION BY id, sequence, ticker, label, date, quarter, year, speaker, title, text, fs_stress_score,
                 calendar_year, calendar_quarter, calendar_year_quarter, created_at, topics) AS copy_no
  FROM utterances u LEFT JOIN known k ON u.ticker = k.known
),
flags AS (
  SELECT id, sequence, ticker, calendar_year_quarter, created_at, [
    CASE WHEN sequence IS NULL THEN 'null_sequence' END,
    CASE WHEN ticker IS NULL THEN 'null_ticker' END,
    CASE WHEN ticker IS NOT NULL AND known IS NULL THEN 'unknown_ticker' END,
    CASE WHEN calendar_quarter IS NULL OR calendar_quarter NOT IN ('Q1','Q2','Q3','Q4') THEN 'bad_quarter' END,
    CASE WHEN calendar_year IS NULL THEN 'null_year' END,
    CASE WHEN calendar_year_quarter IS NULL OR calendar_year IS NULL OR calendar_quarter IS NULL
           OR calendar_year_quarter <> CAST(calendar_year AS VARCHAR) || ' ' || calendar_quarter THEN 'label_mismatch' END,
    CASE WHEN fs_stress_score IS NULL OR isnan(fs_stress_score) THEN 'bad_score' END,
    CASE WHEN topics IS NULL OR len(topics) = 0 THEN 'no_topics' END,
    CASE WHEN len(list_filter(topics, lambda t: t.label IS NULL OR t.score IS NULL OR isnan(t.score) OR t.score < 0 OR t.score > 1)) > 0
         THEN 'bad_tag' END,
    CASE WHEN copy_no > 1 THEN 'repeated_row' END
  ] AS rules
  FROM marked
)
SELECT id, sequence, ticker, calendar_year_quarter, created_at, rule
FROM (SELECT *, unnest(rules) AS rule FROM flags) WHERE rule IS NOT NULL"""

UNKNOWN_TOPIC_LABELS = """WITH tags AS (
  SELECT row_no, calendar_year_quarter, unnest(topics).label AS label
  FROM (SELECT row_number() OVER () AS row_no, * FROM utterances)
), unknown AS (
  SELECT * FROM tags t WHERE NOT EXISTS (SELECT 1 FROM topic_catalog c WHERE c.label = t.label)
)
SELECT label, count(*) AS tags, count(DISTINCT row_no) AS "rows",
       min(calendar_year_quarter) AS first_quarter, max(calendar_year_quarter) AS last_quarter
FROM unknown GROUP BY label ORDER BY label NULLS FIRST"""

TICKER_COVERAGE = f"""SELECT u.ticker, count(DISTINCT id) AS calls, count(*) AS passages, count({X}) AS scored,
       count(DISTINCT calendar_year_quarter) AS quarters,
       min(calendar_year_quarter) AS first_quarter, max(calendar_year_quarter) AS last_quarter,
       bool_or(c.ticker IS NOT NULL) AS in_companies
FROM utterances u LEFT JOIN (SELECT DISTINCT ticker FROM companies) c ON u.ticker = c.ticker
WHERE u.ticker IS NOT NULL GROUP BY u.ticker ORDER BY u.ticker"""

TICKER_QUARTER_GAPS = """WITH seen AS (
  SELECT DISTINCT ticker,
         CAST(substr(calendar_year_quarter, 1, 4) AS INTEGER) * 4 + CAST(substr(calendar_year_quarter, 7, 1) AS INTEGER) - 1 AS q
  FROM utterances
  WHERE ticker IS NOT NULL AND regexp_full_match(calendar_year_quarter, '[0-9]{4} Q[1-4]')
), spans AS (
  SELECT ticker, unnest(range(min(q), max(q) + 1)) AS q FROM seen GROUP BY ticker
)
SELECT ticker, lpad(CAST(q // 4 AS VARCHAR), 4, '0') || ' Q' || CAST(q % 4 + 1 AS VARCHAR) AS calendar_year_quarter
FROM spans s WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.ticker = s.ticker AND x.q = s.q)
ORDER BY ticker, calendar_year_quarter"""

ARRIVAL_LAG_BY_QUARTER = """SELECT calendar_year_quarter, count(*) AS "rows",
       count(*) FILTER (WHERE date IS NOT NULL AND created_at IS NOT NULL) AS dated,
       CAST(max(CAST(created_at AS DATE) - date) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE CAST(created_at AS DATE) - date > 30) AS late_rows
FROM utterances WHERE calendar_year_quarter IS NOT NULL
GROUP BY calendar_year_quarter ORDER BY calendar_year_quarter"""

# Request-parameter queries

FILTER_TICKERS = _with(REQ, MEM) + "SELECT u.* FROM utterances u WHERE u.ticker IN (SELECT ticker FROM mem)"

FILTER_QUARTER_RANGE = _with(REQ) + """SELECT u.* FROM utterances u, req r
WHERE u.calendar_year_quarter >= r.start_label AND u.calendar_year_quarter <= r.end_label"""

FILTER_TOPIC_LABELS = _with(REQ) + f"""SELECT e.* FROM ({EXPLODE_TOPICS}) e, req r WHERE list_contains(r.topics, e.topic_label)"""

PROJECT_DETAIL = _with(REQ) + """SELECT * EXCLUDE (tag, chosen, thr), tag.label AS topics FROM (
  SELECT u.* EXCLUDE (topics), unnest(u.topics) AS tag, unnest(generate_series(0, len(u.topics) - 1)) AS topic_pos, r.topics AS chosen, r.threshold AS thr
  FROM utterances u, req r WHERE len(u.topics) > 0
) WHERE list_contains(chosen, tag.label) AND tag.score >= CAST(thr AS DOUBLE)"""


ASSIGN_GROUPS = _with(REQ, MEM) + """SELECT u.id, u.sequence, u.ticker, m.grp AS "group"
FROM utterances u LEFT JOIN mem m ON u.ticker = m.ticker"""

DETAIL_TABLE = _with(*REQUEST_DETAIL) + """SELECT * FROM detail
ORDER BY calendar_year NULLS FIRST, calendar_quarter NULLS FIRST, id NULLS FIRST, sequence NULLS FIRST"""

DISTINCT_TOPICS = _with(*REQUEST_DETAIL) + "SELECT DISTINCT topics FROM detail ORDER BY topics"

STATS_BY_TOPIC = _with(*REQUEST_DETAIL, stats_cte("st", "detail", ["topics"])) + "SELECT * FROM st ORDER BY calendar_year_quarter, topics"
STATS_BY_GROUP = _with(*REQUEST_DETAIL, stats_cte("st", "detail", ["group"])) + 'SELECT * FROM st ORDER BY calendar_year_quarter, "group"'
STATS_BY_GROUP_TOPIC = _with(*REQUEST_DETAIL, stats_cte("st", "detail", ["group", "topics"])) + (
    'SELECT * FROM st ORDER BY calendar_year_quarter, "group", topics'
)
STATS_BY_TICKER = _with(*REQUEST_DETAIL, stats_cte("st", "detail", ["ticker"])) + "SELECT * FROM st ORDER BY calendar_year_quarter, ticker"

STATS_ALL_MODES = _with(*REQUEST_DETAIL, *ALL_DENSE[:3]) + f"""SELECT 'Topics' AS mode, CAST(NULL AS VARCHAR) AS "group", topics, {CAL},
       avg_fs_stress_score, std_fs_stress_score, "count" FROM st_t
UNION ALL
SELECT 'Groups', "group", CAST(NULL AS VARCHAR), {CAL}, avg_fs_stress_score, std_fs_stress_score, "count" FROM st_g
UNION ALL
SELECT 'Topics and Groups', "group", topics, {CAL}, avg_fs_stress_score, std_fs_stress_score, "count" FROM st_b"""


def _company_stats(attribute: str) -> str:
    sel = f"""csel AS (
  SELECT u.*, ({QUALIFY})[1].label AS topic, c.{attribute}
  FROM utterances u, req r, companies c
  WHERE u.ticker = c.ticker AND c.{attribute} IS NOT NULL
    AND u.calendar_year_quarter >= r.start_label AND u.calendar_year_quarter <= r.end_label
),
cdetail AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, speaker, text, fs_stress_score
      ORDER BY sequence NULLS FIRST, ticker NULLS FIRST, created_at NULLS FIRST, topic NULLS FIRST,
               calendar_year_quarter NULLS FIRST,
             calendar_year NULLS FIRST, calendar_quarter NULLS FIRST, date NULLS FIRST, label NULLS FIRST, quarter NULLS FIRST, year NULLS FIRST, title NULLS FIRST) AS rn
    FROM csel WHERE topic IS NOT NULL) WHERE rn = 1
)"""
    return _with(REQ, sel, stats_cte("st", "cdetail", [attribute])) + f"SELECT * FROM st ORDER BY calendar_year_quarter, {attribute}"


STATS_BY_SECTOR = _company_stats("sector")
STATS_BY_INDUSTRY = _company_stats("industry")

STATS_BY_TOPIC_FAMILY = _with(
    *REQUEST_DETAIL,
    "fam AS (SELECT d.*, c.family FROM detail d JOIN topic_catalog c ON d.topics = c.label)",
    stats_cte("st", "fam", ["family"]),
) + "SELECT * FROM st ORDER BY calendar_year_quarter, family"

YEAR_BOUNDS = _with(*REQUEST_DETAIL, stats_cte("st", "detail", ["topics"])) + (
    "SELECT CAST(min(calendar_year) AS INTEGER) AS first_year, CAST(max(calendar_year) AS INTEGER) AS last_year FROM st"
)

QUARTER_SPINE = _with(*REQUEST_DETAIL, stats_cte("st", "detail", ["topics"])) + """SELECT CAST(y AS INTEGER) AS calendar_year, q AS calendar_quarter,
       CAST(y AS VARCHAR) || ' ' || q AS calendar_year_quarter
FROM (SELECT unnest(range(min(calendar_year), max(calendar_year) + 1)) AS y FROM st) years,
     (SELECT unnest(['Q1', 'Q2', 'Q3', 'Q4']) AS q) quarters
ORDER BY calendar_year_quarter"""

_DENSE_MODE = _with(*REQUEST_DETAIL, *ALL_DENSE, _dense_of_mode())

KEY_QUARTER_GRID = _DENSE_MODE + 'SELECT "group", topics, calendar_year_quarter FROM dense_mode ORDER BY ALL'

FILL_QUARTER_GAPS = _DENSE_MODE + """SELECT "group", topics, calendar_year_quarter, avg_fs_stress_score, std_fs_stress_score, "count"
FROM dense_mode ORDER BY "group", topics, calendar_year_quarter"""

TREND_REPORT = _DENSE_MODE + f"""SELECT "group", topics, calendar_year_quarter,
       {_value('(SELECT measure FROM req)')} AS value,
       CASE WHEN mode = 'Topics' THEN "count" END AS "count"
FROM dense_mode ORDER BY "group" NULLS FIRST, topics NULLS FIRST, calendar_year_quarter"""

_TOPIC_DENSE = _with(*REQUEST_DETAIL, ALL_DENSE[0], ALL_DENSE[3])

TOPIC_SERIES = _TOPIC_DENSE + f"""SELECT topics, calendar_year_quarter, {_value('(SELECT measure FROM req)')} AS value
FROM dn_t ORDER BY topics, calendar_year_quarter"""

TOPIC_COUNT_SERIES = _TOPIC_DENSE + """SELECT topics, calendar_year_quarter, CAST("count" AS DOUBLE) AS value
FROM dn_t ORDER BY topics, calendar_year_quarter"""

GROUP_SERIES = _with(*REQUEST_DETAIL, ALL_DENSE[1], ALL_DENSE[4]) + f"""SELECT "group", calendar_year_quarter, {_value('(SELECT measure FROM req)')} AS value
FROM dn_g ORDER BY "group", calendar_year_quarter"""

GROUP_TOPIC_SERIES = _with(*REQUEST_DETAIL, ALL_DENSE[2], ALL_DENSE[5]) + f"""SELECT "group", topics, calendar_year_quarter, {_value('(SELECT measure FROM req)')} AS value
FROM dn_b ORDER BY "group", topics, calendar_year_quarter"""

QUARTER_OVER_QUARTER_CHANGE = _TOPIC_DENSE + """SELECT topics, calendar_year_quarter, avg_fs_stress_score,
       lag(avg_fs_stress_score) OVER (PARTITION BY topics ORDER BY calendar_year_quarter) AS prev_avg,
       avg_fs_stress_score - lag(avg_fs_stress_score) OVER (PARTITION BY topics ORDER BY calendar_year_quarter) AS change
FROM dn_t ORDER BY topics, calendar_year_quarter"""

ROLLING_FOUR_QUARTER_AVG = _TOPIC_DENSE + f""", ordered AS (
  SELECT topics, calendar_year_quarter,
         row_number() OVER (PARTITION BY topics ORDER BY calendar_year_quarter) AS pos
  FROM dn_t
), rows_pos AS (
  SELECT o.topics, o.calendar_year_quarter, o.pos, d.fs_stress_score
  FROM ordered o JOIN detail d ON d.topics = o.topics AND d.calendar_year_quarter = o.calendar_year_quarter
  WHERE d.calendar_year IS NOT NULL AND d.calendar_quarter IS NOT NULL
)
SELECT o.topics, o.calendar_year_quarter,
       avg(CASE WHEN isnan(r.fs_stress_score) THEN NULL ELSE r.fs_stress_score END) AS rolling_avg,
       count(CASE WHEN isnan(r.fs_stress_score) THEN NULL ELSE r.fs_stress_score END) AS rolling_count
FROM ordered o LEFT JOIN rows_pos r ON r.topics = o.topics AND r.pos BETWEEN o.pos - 3 AND o.pos
GROUP BY o.topics, o.calendar_year_quarter ORDER BY o.topics, o.calendar_year_quarter"""

THRESHOLD_SWEEP_COUNTS = _with(
    REQ,
    MEM,
    """swept AS (
  SELECT u.*, t.thr,
         (list_filter(u.topics, lambda x: list_contains(r.topics, x.label) AND x.score >= t.thr))[1].label AS topic
  FROM utterances u, req r,
       (SELECT unnest([0.5, 0.6, 0.7, 0.8, 0.9, 0.95]::DOUBLE[]) AS thr) t
  WHERE u.ticker IN (SELECT ticker FROM mem)
    AND u.calendar_year_quarter >= r.start_label AND u.calendar_year_quarter <= r.end_label
)""",
) + f"""SELECT thr AS threshold, topic AS topics, count(*) AS passages, count({X}) AS scored FROM (
  SELECT *, row_number() OVER (
    PARTITION BY thr, id, speaker, text, fs_stress_score
    ORDER BY sequence NULLS FIRST, ticker NULLS FIRST, created_at NULLS FIRST, topic NULLS FIRST,
             calendar_year_quarter NULLS FIRST,
             calendar_year NULLS FIRST, calendar_quarter NULLS FIRST, date NULLS FIRST, label NULLS FIRST, quarter NULLS FIRST, year NULLS FIRST, title NULLS FIRST) AS rn
  FROM swept WHERE topic IS NOT NULL) WHERE rn = 1
GROUP BY thr, topic ORDER BY thr, topic"""

_ALL_TAGS = [
    REQ,
    MEM,
    f"""asel AS (
  SELECT * EXCLUDE (labels), unnest(labels) AS topic FROM (
    SELECT u.*, list_distinct(list_transform({QUALIFY}, lambda t: t.label)) AS labels
    FROM utterances u, req r
    WHERE u.ticker IN (SELECT ticker FROM mem)
      AND u.calendar_year_quarter >= r.start_label AND u.calendar_year_quarter <= r.end_label)
)""",
    """adetail AS (
  SELECT s.* EXCLUDE (topics, topic, rn), s.topic AS topics, m.grp AS "group" FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, speaker, text, fs_stress_score, topic
      ORDER BY sequence NULLS FIRST, ticker NULLS FIRST, created_at NULLS FIRST,
               calendar_year_quarter NULLS FIRST,
             calendar_year NULLS FIRST, calendar_quarter NULLS FIRST, date NULLS FIRST, label NULLS FIRST, quarter NULLS FIRST, year NULLS FIRST, title NULLS FIRST) AS rn
    FROM asel) s LEFT JOIN mem m ON s.ticker = m.ticker
  WHERE s.rn = 1
)""",
]

DETAIL_ALL_TOPICS = _with(*_ALL_TAGS) + """SELECT * FROM adetail
ORDER BY calendar_year NULLS FIRST, calendar_quarter NULLS FIRST, id NULLS FIRST, sequence NULLS FIRST, topics NULLS FIRST"""

STATS_BY_TOPIC_ALL_TAGS = _with(*_ALL_TAGS, stats_cte("st", "adetail", ["topics"])) + "SELECT * FROM st ORDER BY calendar_year_quarter, topics"

TOPIC_OVERLAP_COUNTS = _with(*_ALL_TAGS) + """SELECT a.calendar_year_quarter, a.topics AS topic_a, b.topics AS topic_b,
       count(DISTINCT (a.id, a.speaker, a.text, a.fs_stress_score)) AS passages
FROM adetail a JOIN adetail b
  ON a.calendar_year_quarter = b.calendar_year_quarter
 AND a.id = b.id AND a.speaker IS NOT DISTINCT FROM b.speaker AND a.text IS NOT DISTINCT FROM b.text
 AND a.fs_stress_score IS NOT DISTINCT FROM b.fs_stress_score AND a.topics < b.topics
GROUP BY ALL ORDER BY ALL"""

TOP_STRESS_PASSAGES = _with(*REQUEST_DETAIL) + f"""SELECT topics, calendar_year_quarter, CAST("rank" AS INTEGER) AS "rank", id, sequence, ticker, speaker, fs_stress_score, text
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY topics, calendar_year_quarter
    ORDER BY fs_stress_score DESC, id NULLS FIRST, sequence NULLS FIRST) AS "rank"
  FROM detail WHERE topics IS NOT NULL AND calendar_year_quarter IS NOT NULL AND ({X}) IS NOT NULL
) WHERE "rank" <= 10 ORDER BY topics, calendar_year_quarter, "rank\""""

REQUEST_FUNNEL = _with(*REQUEST_DETAIL) + f"""SELECT 1 AS stage_no, 'input' AS stage, count(*) AS "rows" FROM utterances
UNION ALL
SELECT 2, 'selected', count(*) FROM sel
UNION ALL
SELECT 3, 'tags', coalesce(sum(len(topics)), 0) FROM sel
UNION ALL
SELECT 4, 'qualifying', coalesce(sum(len(list_filter(u.topics, lambda t: list_contains(r.topics, t.label) AND t.score >= CAST(r.threshold AS DOUBLE)))), 0)
  FROM sel u, req r
UNION ALL
SELECT 5, 'detail', count(*) FROM detail
ORDER BY stage_no"""

# Market-wide queries

_MARKET = """mraw AS (
  SELECT u.*, (list_filter(u.topics, lambda t: list_contains(c.labels, t.label)
                                        AND t.score >= CAST(0.9 AS DOUBLE)))[1].label AS topic
  FROM utterances u, (SELECT list(label) AS labels FROM topic_catalog) c WHERE u.ticker IS NOT NULL
),
mdetail AS (
  SELECT * EXCLUDE (topics, topic, rn), topic AS topics FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, speaker, text, fs_stress_score
      ORDER BY sequence NULLS FIRST, ticker NULLS FIRST, created_at NULLS FIRST, topic NULLS FIRST,
               calendar_year_quarter NULLS FIRST,
             calendar_year NULLS FIRST, calendar_quarter NULLS FIRST, date NULLS FIRST, label NULLS FIRST, quarter NULLS FIRST, year NULLS FIRST, title NULLS FIRST) AS rn
    FROM mraw WHERE topic IS NOT NULL) WHERE rn = 1
)"""

MARKET_TOPIC_STATS = _with(_MARKET, stats_cte("st", "mdetail", ["topics"])) + "SELECT * FROM st ORDER BY calendar_year_quarter, topics"

TICKER_TOPIC_QUARTER_CUBE = _with(_MARKET) + f"""SELECT ticker, topics, {CAL}, count(*) AS passages, count({X}) AS "count",
       coalesce(sum({X}), 0) AS sum_score, coalesce(sum(({X}) * ({X})), 0) AS sum_sq_score
FROM mdetail
WHERE ticker IS NOT NULL AND topics IS NOT NULL AND calendar_year IS NOT NULL
  AND calendar_quarter IS NOT NULL AND calendar_year_quarter IS NOT NULL
GROUP BY ALL ORDER BY ALL"""

MARKET_TOPIC_SERIES = _with(_MARKET, stats_cte("st", "mdetail", ["topics"]), dense_cte("dn", "st", ["topics"])) + (
    """SELECT topics, calendar_year_quarter, avg_fs_stress_score, std_fs_stress_score, "count"
FROM dn ORDER BY topics, calendar_year_quarter"""
)

# Companies and calls

COMPANY_STRESS_SHIFT = f"""WITH quarters AS (
  SELECT ticker, calendar_year_quarter, count(*) AS "count", avg(fs_stress_score) AS mean
  FROM ({DEDUP_UTTERANCES})
  WHERE ticker IS NOT NULL AND calendar_year_quarter IS NOT NULL AND {X} IS NOT NULL
  GROUP BY ALL
), past AS (
  SELECT *, count(*) OVER earlier AS prior_quarters, avg(mean) OVER earlier AS prior_avg, stddev_samp(mean) OVER earlier AS prior_std
  FROM quarters
  WINDOW earlier AS (PARTITION BY ticker ORDER BY calendar_year_quarter ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT ticker, calendar_year_quarter, "count", mean AS avg_fs_stress_score, prior_quarters, prior_avg, prior_std,
       CASE WHEN prior_std >= 0.000001 THEN (mean - prior_avg) / prior_std END AS shift
FROM past"""

_QUARTER_NO = "CAST(substr(calendar_year_quarter, 1, 4) AS INT) * 4 + CAST(substr(calendar_year_quarter, 7, 1) AS INT) - 1"
_PLACED = "regexp_full_match(calendar_year_quarter, '[0-9]{4} Q[1-4]')"

TOPIC_EVENT_STUDY = f"""WITH shifts AS (
  SELECT ticker, {_QUARTER_NO} AS q, avg_fs_stress_score - avg(avg_fs_stress_score) OVER (PARTITION BY calendar_year_quarter) AS excess
  FROM ({COMPANY_STRESS_SHIFT}) WHERE {_PLACED}
), first AS (
  SELECT ticker, tag.label AS topics, min({_QUARTER_NO}) AS q0
  FROM (SELECT ticker, calendar_year_quarter, unnest(topics) AS tag FROM utterances WHERE {_PLACED})
  WHERE tag.score >= 0.9 AND tag.label IN (SELECT label FROM topic_catalog)
  GROUP BY ALL
)
SELECT topics, CAST(q - q0 AS INT) AS quarters_after, count(*) AS companies, avg(excess) AS avg_excess
FROM shifts JOIN first USING (ticker)
WHERE EXISTS (SELECT 1 FROM shifts s WHERE s.ticker = first.ticker AND s.q < q0)
GROUP BY ALL"""

ANSWER_STRESS_BY_QUESTION = f"""WITH rows AS (
  SELECT id, sequence, label, speaker, {X} AS score FROM ({DEDUP_UTTERANCES}) WHERE sequence IS NOT NULL
), asked AS (
  SELECT id, sequence, coalesce(list_sort(list_distinct(list(speaker) FILTER (speaker IS NOT NULL))), []) AS speakers
  FROM rows WHERE label = 'question' GROUP BY ALL
), answered AS (
  SELECT a.id, max(q.sequence) AS sequence, a.score, a.sequence AS own
  FROM (SELECT *, row_number() OVER () AS n FROM rows WHERE label = 'answer') a JOIN asked q ON a.id = q.id AND q.sequence < a.sequence
  GROUP BY a.id, a.score, a.sequence, a.n
), per AS (SELECT id, sequence, count(*) AS answers, avg(score) AS answer_stress FROM answered GROUP BY ALL),
remarks AS (SELECT id, avg(score) AS remarks_stress FROM rows WHERE label = 'presentation' GROUP BY ALL)
SELECT id, sequence, speakers, coalesce(answers, 0) AS answers, answer_stress, remarks_stress, answer_stress - remarks_stress AS pressure
FROM asked LEFT JOIN per USING (id, sequence) LEFT JOIN remarks USING (id)"""

# Reviews and cleaning

TAG_AGREEMENT_BY_THRESHOLD = """WITH p AS (
  SELECT id, sequence, list(topics) AS tags FROM utterances SEMI JOIN topic_reviews USING (id, sequence) GROUP BY ALL
), r AS (SELECT DISTINCT id, sequence, unnest(labels) AS label FROM topic_reviews SEMI JOIN p USING (id, sequence)),
b AS (
  SELECT id, sequence, tag.label AS label, max(tag.score) AS best
  FROM (SELECT id, sequence, unnest(flatten(tags)) AS tag FROM p) WHERE tag.score IS NOT NULL GROUP BY ALL
), grid AS (SELECT label, k / 100.0::DOUBLE AS threshold FROM topic_catalog, (SELECT unnest(range(101)) AS k)),
counts AS (
  SELECT g.label, g.threshold,
         (SELECT count(*) FROM b WHERE b.label = g.label AND best >= threshold) AS tagged,
         (SELECT count(*) FROM r WHERE r.label = g.label) AS reviewed,
         (SELECT count(*) FROM b JOIN r USING (id, sequence, label) WHERE label = g.label AND best >= threshold) AS agreed
  FROM grid g
)
SELECT label AS topics, threshold, tagged, reviewed, agreed,
       CASE WHEN tagged > 0 THEN agreed / tagged END AS precision, CASE WHEN reviewed > 0 THEN agreed / reviewed END AS recall
FROM counts"""

# Query name -> reference SQL, for every job whose result the SQL states exactly.
BY_QUERY = {
    "tag_agreement_by_threshold": TAG_AGREEMENT_BY_THRESHOLD,
    "company_stress_shift": COMPANY_STRESS_SHIFT,
    "topic_event_study": TOPIC_EVENT_STUDY,
    "answer_stress_by_question": ANSWER_STRESS_BY_QUESTION,
    "scan_utterances": SCAN_UTTERANCES,
    "ticker_list": TICKER_LIST,
    "validate_requests": VALIDATE_REQUESTS,
    "group_membership": GROUP_MEMBERSHIP,
    "group_overlaps": GROUP_OVERLAPS,
    "explode_topics": EXPLODE_TOPICS,
    "filter_topic_score": FILTER_TOPIC_SCORE,
    "dedup_utterances": DEDUP_UTTERANCES,
    "removed_repeats": REMOVED_REPEATS,
    "quarter_labels": QUARTER_LABELS,
    "validate_utterances": VALIDATE_UTTERANCES,
    "unknown_topic_labels": UNKNOWN_TOPIC_LABELS,
    "ticker_coverage": TICKER_COVERAGE,
    "ticker_quarter_gaps": TICKER_QUARTER_GAPS,
    "arrival_lag_by_quarter": ARRIVAL_LAG_BY_QUARTER,
    "filter_tickers": FILTER_TICKERS,
    "filter_quarter_range": FILTER_QUARTER_RANGE,
    "filter_topic_labels": FILTER_TOPIC_LABELS,
    "project_detail": PROJECT_DETAIL,
    "assign_groups": ASSIGN_GROUPS,
    "detail_table": DETAIL_TABLE,
    "distinct_topics": DISTINCT_TOPICS,
    "stats_by_topic": STATS_BY_TOPIC,
    "stats_by_group": STATS_BY_GROUP,
    "stats_by_group_topic": STATS_BY_GROUP_TOPIC,
    "stats_by_ticker": STATS_BY_TICKER,
    "stats_all_modes": STATS_ALL_MODES,
    "stats_by_sector": STATS_BY_SECTOR,
    "stats_by_industry": STATS_BY_INDUSTRY,
    "stats_by_topic_family": STATS_BY_TOPIC_FAMILY,
    "year_bounds": YEAR_BOUNDS,
    "quarter_spine": QUARTER_SPINE,
    "key_quarter_grid": KEY_QUARTER_GRID,
    "fill_quarter_gaps": FILL_QUARTER_GAPS,
    "trend_report": TREND_REPORT,
    "topic_series": TOPIC_SERIES,
    "topic_count_series": TOPIC_COUNT_SERIES,
    "group_series": GROUP_SERIES,
    "group_topic_series": GROUP_TOPIC_SERIES,
    "quarter_over_quarter_change": QUARTER_OVER_QUARTER_CHANGE,
    "rolling_four_quarter_avg": ROLLING_FOUR_QUARTER_AVG,
    "threshold_sweep_counts": THRESHOLD_SWEEP_COUNTS,
    "detail_all_topics": DETAIL_ALL_TOPICS,
    "stats_by_topic_all_tags": STATS_BY_TOPIC_ALL_TAGS,
    "topic_overlap_counts": TOPIC_OVERLAP_COUNTS,
    "top_stress_passages": TOP_STRESS_PASSAGES,
    "request_funnel": REQUEST_FUNNEL,
    "market_topic_stats": MARKET_TOPIC_STATS,
    "ticker_topic_quarter_cube": TICKER_TOPIC_QUARTER_CUBE,
    "market_topic_series": MARKET_TOPIC_SERIES,
}
