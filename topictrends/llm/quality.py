"""Reject poor documents, and remove lines that a host repeats across its documents.

Menus, notices and licence lines stand on many pages of a host. Each line is
normalised and hashed, the distinct documents that hold it are counted per
host, and lines above the limits are removed. A document of which little is left
is rejected, as is one that is short or repeats itself. Built-in column functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topictrends.llm import common

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MOST_REPEATED = 50  # percent of a document's words
# A line is removed if this many documents of its host hold it, and this share of them.
LINE_DOCUMENTS = 10
LINE_SHARE = 0.05
# Share of a document's words that must be left.
LEAST_LEFT = 0.3


def repeated_window_words(docs: DataFrame, words: str) -> DataFrame:
    """Adds n_repeat_words: words in 3-word windows that occur more than once in the text."""
    w = F.col(words)
    windows = F.slice(
        F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))), 1, F.greatest(F.size(w) - 2, F.lit(0))
    )
    docs = common.with_held(docs, "_windows", windows)
    h = F.col("_windows")
    repeats = F.size(F.array_distinct(h)) < F.size(h)
    placed = F.when(repeats, F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))))
    docs = common.with_held(docs, "_placed", placed)
    p = F.col("_placed")
    twice = F.filter(p, lambda x, i: F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False))
                     | ((i > 0) & F.coalesce(F.get(p, F.greatest(i - 1, F.lit(0)))["h"] == x["h"], F.lit(False))))
    docs = common.with_held(docs, "_twice", twice)
    covered = F.array_distinct(F.flatten(F.transform("_twice", lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    return common.with_held(docs, "n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("long")).drop("_windows", "_placed", "_twice")


def line_hashes(text: Column) -> Column:
    """For each line: a hash of its words in lower case, and how many there are."""
    return F.transform(
        F.split(F.lower(F.coalesce(text, F.lit(""))), "\n"),
        lambda line: F.struct(F.xxhash64(F.regexp_replace(line, common.SPACE, "")).alias("line"),
                              common.word_count(line).alias("words")),
    )


def frequent_lines(
    docs: DataFrame, id_col: str, text_col: str, host_col: str, line_documents: int, line_share: float
) -> DataFrame:
    """(id, position, words) of every line that is above both limits on its host.

    Exact copies of a document count as one, so that copies alone don't make a line frequent.
    """
    lines = docs.select(
        F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.xxhash64(text_col).alias("content"),
        F.posexplode(line_hashes(F.col(text_col))).alias("position", "l"),
    ).where("l.words > 0").select("id", "host", "content", "position", "l.line", "l.words")
    hosts = docs.groupBy(F.col(host_col).alias("of")).agg(F.countDistinct(F.xxhash64(text_col)).alias("documents"))
    counts = lines.groupBy("host", "line").agg(F.countDistinct("content").alias("holders")).where(F.col("holders") >= line_documents)
    frequent = counts.join(hosts, F.col("host").eqNullSafe(F.col("of"))).where(F.col("holders") > line_share * F.col("documents")).select(
        F.col("host").alias("frequent_host"), F.col("line").alias("frequent_line")
    )
    return lines.join(
        frequent, (lines.line == frequent.frequent_line) & lines.host.eqNullSafe(frequent.frequent_host), "left_semi"
    ).select("id", "position", "words")


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
    min_words: int = MIN_WORDS, most_repeated: int = MOST_REPEATED,
    line_documents: int = LINE_DOCUMENTS, line_share: float = LINE_SHARE, least_left: float = LEAST_LEFT,
) -> DataFrame:
    """One row per document with its measures and verdict.

    Returns `id_col`, n_words, word_chars, n_symbols, n_dup_lines (lines with a
    word that equal an earlier line), n_repeat_words, base_failed (too short or
    too repetitive), kept, n_frequent_words (words in lines above the limits)
    and frequent_lines (their positions from 0). A NULL text has no words and
    fails. A NULL host is a host of its own. Rows that share an id share their
    frequent lines; repeated rows stay repeated, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = common.with_held(docs.select(F.col(id_col).alias("id"), text.alias("text")), "w", common.word_array(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = repeated_window_words(rows, "w").select(
        "id", F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"), "n_repeat_words",
    )
    removed = (
        frequent_lines(docs, id_col, text_col, host_col, line_documents, line_share).distinct()
        .groupBy(F.col("id").alias("of"))
        .agg(F.sum("words").alias("n_frequent_words"), F.collect_list("position").alias("frequent_lines"))
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("n_frequent_words", F.lit(0))
    return measured.join(removed, F.col("id").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (left >= least_left * F.col("n_words"))).alias("kept"),
        F.coalesce("n_frequent_words", F.lit(0)).alias("n_frequent_words"),
        F.coalesce("frequent_lines", F.expr("CAST(array() AS array<int>)")).alias("frequent_lines"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_documents(common.read(spark, folder, "documents"))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The documents that pass, without their frequent lines; all columns stay."""
    key, kept, lines = (common.fresh(docs, c) for c in ("row_key", "kept_key", "frequent_lines"))
    keyed = docs.withColumn(key, common.row_key(docs, id_col))
    verdicts = judge_documents(keyed, key, text_col, host_col).where("kept").select(
        F.col(key).alias(kept), F.col("frequent_lines").alias(lines)
    ).dropDuplicates([kept])
    good = keyed.join(verdicts, keyed[key] == verdicts[kept])
    return common.select_lines(
        good, text_col, lambda every: F.array_except(F.sequence(F.lit(0), F.size(every) - 1), lines)
    ).select(docs.columns)
