"""Shared pieces of the corpus operators: table reads, words, batches and null-safe joins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topictrends import session

SPACE = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table stored as `<folder>/<table>.parquet`; any path Spark can read."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def word_array(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def word_count(text: Column) -> Column:
    """How many words `word_array` gives."""
    return F.size(word_array(text)).cast("long")


def with_held(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that is computed once per row.

    The optimizer copies a plain column's expression into every place that uses
    it, into functions that run for each array element too. It doesn't look
    into the output of `explode`.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z; every other letter stays."""
    return F.translate(text, UPPER, LOWER)


def utf8(column: pa.Array) -> list[bytes]:
    """A text column of an Arrow batch as UTF-8 bytes; NULL gives empty text."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def pieces(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `most_bytes` of text, or one row.

    Whole rows stay together, so memory is bounded by the longest text.
    """
    for batch in batches:
        lengths = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        start = size = 0
        for i, value in enumerate(lengths):
            size += len(value.as_buffer())
            if size >= most_bytes:
                yield batch.slice(start, i + 1 - start)
                start, size = i + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


def same(left: DataFrame, right: DataFrame, keys: dict[str, str]) -> Column:
    """Null-safe equality of `left` and `right` columns, so that NULL keys meet too."""
    return reduce(Column.__and__, (left[a].eqNullSafe(right[b]) for a, b in keys.items()))


def fresh(df: DataFrame, name: str) -> str:
    """A column name based on `name` that `df` doesn't have."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def row_key(df: DataFrame, id_col: str) -> Column:
    """Tells rows apart whose id is missing or repeated: only rows equal in all columns share it. Sorts by id, NULL last."""
    return F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.xxhash64(*df.columns).alias("content"))


def keep(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it from there."""
    return session.materialize(df)


def store(df: DataFrame, distinct: str | None = None) -> DataFrame:
    """Like `keep`, as a compressed Parquet table; see `session.store`."""
    return session.store(df, distinct)


def select_lines(df: DataFrame, text_col: str, positions: Callable[[Column], Column]) -> DataFrame:
    """The rows with only some lines of their text: those whose positions `positions` gives for the array of lines.

    A NULL text stays NULL.
    """
    lines, text = fresh(df, "text_lines"), fresh(df, "text_left")
    held = with_held(df, lines, F.split(text_col, "\n"))
    left = F.array_join(F.transform(positions(F.col(lines)), lambda i: F.get(lines, i)), "\n")
    held = with_held(held, text, F.when(F.col(lines).isNotNull(), left))
    return held.select([F.col(text).alias(c) if c == text_col else F.col(c) for c in df.columns])
