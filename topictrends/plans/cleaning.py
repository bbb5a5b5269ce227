"""One clean passage table out of both deliveries, for all other jobs to read.

Company symbols and topic labels that differ from a listed one only in case or outer
white space are repaired, if exactly one fits; calendar columns follow the call date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topictrends import schema as S
from topictrends.functions.columns import quarter_label

OUTER_SPACE = r"^[\s\p{Z}\x1C-\x1F\x85]+|[\s\p{Z}\x1C-\x1F\x85]+$"


def folded(text: Column) -> Column:
    """Two strings match if this is equal: lower case, no white space at either end."""
    return F.lower(F.regexp_replace(text, OUTER_SPACE, ""))


def listed_by_match(table: DataFrame, column: str) -> DataFrame:
    """(match, listed): the values of a column under what they match."""
    return table.where(F.col(column).isNotNull()).groupBy(folded(F.col(column)).alias("match")).agg(F.collect_set(column).alias("listed"))


def repaired(value: Column, listed: Column) -> Column:
    """The only listed value that matches, unless `value` is listed itself."""
    known = F.coalesce(F.array_contains(listed, value), F.lit(False))
    return F.when(~known & (F.size(listed) == 1), listed[0]).otherwise(value)


def clean_passage_table(passages: DataFrame, companies: DataFrame, catalog: DataFrame) -> DataFrame:
    """The distinct repaired rows."""
    topics = listed_by_match(catalog, "label").select(F.map_from_entries(F.collect_list(F.struct("match", "listed")))).scalar()
    rows = passages.join(listed_by_match(companies, "ticker"), folded(F.col("ticker")) == F.col("match"), "left").withColumn("_topics", topics)
    date = F.col("date")
    quarter = F.concat(F.lit("Q"), F.quarter(date).cast("string"))
    year = F.lpad(F.year(date).cast("string"), 4, "0")
    changes = {
        "ticker": repaired(F.col("ticker"), F.col("listed")),
        "topics": F.transform("topics", lambda t: F.struct(
            repaired(t["label"], F.try_element_at(F.col("_topics"), F.coalesce(folded(t["label"]), F.lit("")))).alias("label"), t["score"].alias("score"))),
        "calendar_year": F.coalesce(F.year(date), F.col("calendar_year")),
        "calendar_quarter": F.coalesce(quarter, F.col("calendar_quarter")),
        S.QUARTER_LABEL: F.coalesce(quarter_label(year, quarter), F.col(S.QUARTER_LABEL)),
    }
    return rows.select(*[changes.get(c, F.col(c)).alias(c) for c in S.UTTERANCES.names]).distinct()


def unmatched_values(cleaned: DataFrame, companies: DataFrame, catalog: DataFrame) -> DataFrame:
    """(kind, value, rows): company symbols and topic labels that are still not listed, with the rows that hold them."""
    tickers = cleaned.select(F.lit("ticker").alias("kind"), F.col("ticker").alias("value"))
    labels = cleaned.select(F.lit("topic").alias("kind"), F.explode(F.array_distinct(F.transform("topics", lambda t: t["label"]))).alias("value"))
    listed = companies.select(F.lit("ticker").alias("kind"), F.col("ticker").alias("value")).union(catalog.select(F.lit("topic"), "label"))
    counts = tickers.union(labels).where("value IS NOT NULL").groupBy("kind", "value").agg(F.count("*").alias("rows"))
    return counts.join(listed, ["kind", "value"], "left_anti").orderBy("kind", "value")


def write_clean_passages(passages: DataFrame, companies: DataFrame, catalog: DataFrame, folder: str) -> None:
    """Write `utterances.parquet`, which other jobs can read, and `unmatched.parquet`; neither may exist."""
    clean_passage_table(passages, companies, catalog).write.parquet(f"{folder}/utterances.parquet")
    cleaned = passages.sparkSession.read.parquet(f"{folder}/utterances.parquet")
    unmatched_values(cleaned, companies, catalog).write.parquet(f"{folder}/unmatched.parquet")
