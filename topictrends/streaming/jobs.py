"""Structured Streaming jobs over passages arriving in created_at order.

Each job takes a streaming DataFrame of passages (see `passage_stream`), a
checkpoint folder for the query and an output folder. Stateless selection
(tickers, range, tag test) runs first. Then a streaming aggregation keeps, for
every set of repeated passages, the one in the earliest position: the minimum
over a struct that `sequence` leads. Its state lives in Spark's state store, so no
row comes too late and a restart resumes from the checkpoint.

Rows that a batch touched are appended to the table `kept`. The earliest of them per
passage is what dedup over everything read so far would keep, so the batch plans
compute stats and series from it, after every batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topictrends import schema as S
from topictrends.functions.columns import text_digest
from topictrends.operators import quality, stats
from topictrends.operators.selection import (
    TIEBREAK,
    filter_quarter_range,
    filter_tickers,
    first_topic,
    group_of,
    keep_earliest,
)
from topictrends.plans import batch as all_requests
from topictrends.plans import market, reports
from topictrends.plans.request import Request
from topictrends.session import materialize, store
from topictrends.streaming import batches


def passage_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Passages read as a file stream in arrival (file commit) order, declared schema."""
    return spark.readStream.schema(S.UTTERANCES).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# Ticker list


def stream_ticker_list(stream: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Emit each new non-null ticker once, when its first row arrives."""
    tickers = stream.where(F.col("ticker").isNotNull()).select("ticker").dropDuplicates(["ticker"])
    _run(tickers.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return stream.sparkSession.read.schema("ticker string").parquet(out).orderBy("ticker")


# Repeated passages


def earliest_rows(stream: DataFrame, keys: Sequence[str] = S.DEDUP_KEYS) -> DataFrame:
    """The row that `keep_earliest` keeps of all read so far, for every key that a batch touches."""
    order = [c for c in ("sequence", *TIEBREAK) if c in stream.columns]
    others = [c for c in stream.columns if c not in (*keys, *order)]
    return stream.groupBy(*keys).agg(F.min(F.struct(*order, *others)).alias("_row")).select(*keys, "_row.*")


def maintain(
    candidates: DataFrame, keys: Sequence[str], checkpoint: str, out: str,
    report: Callable[[DataFrame], dict[str, DataFrame]] | None = None,
) -> dict[str, DataFrame]:
    """Read what has arrived; returns the kept rows and the latest tables of `report`.

    After every batch `report` gets all rows that dedup keeps so far, and the tables it
    returns are written under `out` by name, before the batch counts as kept.
    """
    spark = candidates.sparkSession
    changed = earliest_rows(candidates, keys)
    batches.create(spark, f"{out}/kept", changed.schema)

    def kept(*more: DataFrame) -> DataFrame:
        rows = batches.read(spark, f"{out}/kept", changed.schema)
        for m in more:
            rows = rows.unionByName(m)
        return keep_earliest(rows, keys)

    def sink(batch: DataFrame, number: int) -> None:
        # Each use of the batch itself would compute the state again.
        batch = materialize(batch)
        for name, table in (report(kept(batch)) if report else {}).items():
            batches.append(table, f"{out}/{name}", number)
        batches.append(batch, f"{out}/kept", number)

    _run(changed.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    last = batches.last_batch(spark, f"{out}/kept")
    tables = report(kept()) if report and last is None else {}
    if report and last is not None:
        empty = report(spark.createDataFrame([], changed.schema))
        tables = {name: batches.read(spark, f"{out}/{name}", table.schema, last) for name, table in empty.items()}
    return {"kept": kept(), **tables}


# One request, or the whole market


def request_candidates(stream: DataFrame, req: Request) -> DataFrame:
    """Arriving rows of one request with their first qualifying topic and group."""
    df = filter_tickers(stream, req.tickers)
    df = filter_quarter_range(df, req.start_label, req.end_label)
    df = first_topic(df, req.topics, req.threshold)
    return df.withColumn("group", group_of(F.col("ticker"), req.membership))


def market_candidates(stream: DataFrame, catalog: DataFrame) -> DataFrame:
    """Arriving rows with a non-null ticker and a qualifying catalog tag."""
    return market.market_candidates(stream, catalog).withColumn("group", F.lit(None).cast("string"))


def narrow(candidates: DataFrame) -> DataFrame:
    """The columns that stats and series read; a digest stands for the text."""
    return candidates.withColumn("text", text_digest()).select(*reports.STATS_COLUMNS, "group")


def stream_stats(candidates: DataFrame, keys: Sequence[str], checkpoint: str, out: str) -> DataFrame:
    """Quarterly stats per keys, updated after every batch of arrivals; returns the final stats."""
    tables = maintain(narrow(candidates), S.DEDUP_KEYS, checkpoint, out, lambda kept: {"stats": stats.quarterly_stats(kept, keys)})
    return tables["stats"].orderBy(S.QUARTER_LABEL, *keys)


def stream_trend_report(stream: DataFrame, req: Request, checkpoint: str, out: str) -> DataFrame:
    """The dense series of one request, rewritten after every batch of arrivals."""
    req.require_valid()
    rows = narrow(request_candidates(stream, req))
    tables = maintain(rows, S.DEDUP_KEYS, checkpoint, out, lambda kept: {"series": reports.trend_series(kept, req.grouping, req.measure)})
    return tables["series"].orderBy("group", "topics", S.QUARTER_LABEL)


def stream_detail_table(stream: DataFrame, req: Request, checkpoint: str, out: str) -> DataFrame:
    """One request's detail table, to which every batch adds its new and replaced passages.

    An earlier repeat takes a passage's place when the table is read, so that no batch rewrites it.
    """
    req.require_valid()
    rows = maintain(request_candidates(stream, req), S.DEDUP_KEYS, checkpoint, out)["kept"]
    return rows.select(*reports.DETAIL_COLUMNS).orderBy(*[F.col(c).asc_nulls_first() for c in reports.DETAIL_ORDER])


# All requests


def stream_requests(stream: DataFrame, requests: DataFrame, checkpoint: str, out: str) -> all_requests.BatchResult:
    """The series of every valid request from one stream and one state, rewritten after every batch.

    The request log is read once, at the start. Beside the series stands the quarantine: requests that are
    invalid, and those whose series can't be built from the passages that have arrived.
    """
    requests = materialize(requests)

    def report(kept: DataFrame) -> dict[str, DataFrame]:
        result = all_requests.request_series(kept, requests)
        return {"series": result.series, "quarantine": result.quarantine}

    candidates = all_requests.request_candidates(stream, requests)
    tables = maintain(candidates, ["request_id", *S.DEDUP_KEYS], checkpoint, out, report)
    return all_requests.BatchResult(
        series=tables["series"].orderBy("request_id", "group", "topics", S.QUARTER_LABEL),
        quarantine=tables["quarantine"].orderBy("request_id"),
    )


# Quarantine

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sequence", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("calendar_year_quarter", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("rule", T.StringType()),
    ]
)


SEEN_SCHEMA = T.StructType([T.StructField("row", T.BinaryType())])


def row_digest() -> Column:
    """A digest of all columns of a passage."""
    # JSON cuts timestamps to milliseconds, so they go in as full-precision strings.
    exact = [F.col(c).cast("string").alias(c) if c == "created_at" else F.col(c) for c in quality.ALL_COLUMNS]
    return F.unhex(F.sha2(F.to_json(F.struct(*exact)), 256))


def stream_quarantine(stream: DataFrame, companies: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Divert rule-breaking arrivals to the table `quarantine`; pass clean rows on unchanged to `clean`.

    The table `seen` keeps a digest of every distinct row, by which later batches know copies.
    """
    spark = stream.sparkSession
    batches.create(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)
    batches.create(spark, f"{out}/seen", SEEN_SCHEMA)

    def sink(batch: DataFrame, number: int) -> None:
        seen = batches.read(spark, f"{out}/seen", SEEN_SCHEMA, before=number).select(F.col("row").alias("_seen"))
        rows = quality.distinct_rows(batch).withColumn("_row", row_digest())
        rows = store(rows.join(seen, F.col("_row") == F.col("_seen"), "left").withColumn("_again", F.col("_seen").isNotNull()).drop("_seen"))
        batches.append(quality.broken_rules(rows, companies), f"{out}/quarantine", number)
        fresh = rows.where(~F.col("_again"))
        batches.append(quality.unbroken(fresh, companies), f"{out}/clean", number)
        batches.append(fresh.select(F.col("_row").alias("row")), f"{out}/seen", number)

    _run(stream.writeStream.foreachBatch(sink), checkpoint)
    return batches.read(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)
