"""Allow and block pages by rules on the host and the start of the path.

A rule such as `example.org/en/` fits that host and its subdomains when the
path starts with the rule's path. Each URL is expanded into the host-suffix and
path-prefix expressions that a rule could equal, both sides are joined on a
short prefix of the expression's SHA-256, and the full digest confirms a match.
The work for a URL doesn't depend on the number of rules, so lists with many
millions of rules join like any other table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topictrends.llm import common

ALLOW, BLOCK = "allow", "block"
PREFIX_DIGITS = 8

RULES = [
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL or a URL without `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return common.lower_ascii(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """One row per page: `id_col`, host, path, rule, verdict.

    `rules` has the columns rule (`host/path-start`) and verdict. The longest
    fitting rule wins; of equal lengths the one with the longer host, then a
    block. Pages without a fitting rule get a NULL rule and the `default`
    verdict. Repeated pages stay repeated, NULL ids and URLs are kept, rules
    that are NULL or lack a slash fit nothing, and other columns of `pages` are ignored.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    known = (
        rules.select("rule", "verdict")
        .where(F.instr("rule", "/") > 0)
        .withColumn("rule_host", F.substring_index("rule", "/", 1))
        .withColumn("labels", F.size(F.split("rule_host", r"\.")))
        .withColumn("path_length", F.length("rule") - F.length("rule_host"))
        .withColumn("digest", F.sha2("rule", 256))
    )
    # As many shapes as there are pairs of host depth and path length, not rules.
    shapes = [F.struct(F.lit(r.labels).alias("labels"), F.lit(r.path_length).alias("path_length"))
              for r in known.select("labels", "path_length").distinct().collect()]
    if not shapes:
        return urls.select(F.col("id").alias(id_col), "host", "path",
                           F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    expression = F.concat(
        F.expr("substring_index(host, '.', -shape.labels)"), F.substring("path", F.lit(1), F.col("shape.path_length"))
    )
    expressions = (
        urls.distinct()
        .withColumn("shape", F.explode(F.array(*shapes)))
        .where((F.size(F.split("host", r"\.")) >= F.col("shape.labels"))
               & (F.length("path") >= F.col("shape.path_length")))
        .select("id", "host", "path", F.sha2(expression, 256).alias("url_digest"))
    )
    short = lambda digest: F.substring(digest, 1, PREFIX_DIGITS)
    rank = F.struct(F.length("rule"), F.length("rule_host"), F.col("verdict") == BLOCK, "rule", "verdict")
    best = (
        expressions.join(known, short("url_digest") == short("digest"))
        .where(F.col("url_digest") == F.col("digest"))
        .groupBy("id", "host", "path")
        .agg(F.max(rank).alias("best"))
        .select(F.col("id").alias("best_id"), F.col("host").alias("best_host"), F.col("path").alias("best_path"), "best")
    )
    return urls.join(
        best, common.same(urls, best, {"id": "best_id", "host": "best_host", "path": "best_path"}), "left"
    ).select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every crawled page by the standing rules."""
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    return judge_urls(common.read(spark, folder, "pages"), rules)
