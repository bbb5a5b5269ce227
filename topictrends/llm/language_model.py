"""Log-likelihood of whole documents under word counts and under a recurrent language model.

Words of the training documents are counted exactly, however many there are.
The commonest go to every task; the counts of the others are joined to the documents
that use them. The recurrent model predicts the commonest words one by one and
the rest as one class, within which a word's share follows from its count. It
learns from all training documents: in each round every task fits the model to its
documents, and the parameters are averaged by the tokens behind them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from topictrends.llm import common, gru

# Ends every text; no word contains a space.
END = b" "
# Common words whose counts every task holds, and how many of these the model predicts.
COMMON_WORDS = 150_000
CLASSES, CLASS_WIDTH, HIDDEN = 31, 32, 16
# Training tokens for each task at least: with fewer, an average of models learns little in a round.
TASK_TOKENS = 500_000
PIECE_BYTES = 12_000_000


def held_out_by_id(id_col: str) -> Column:
    """A seventh of the documents, by a checksum of the id; a NULL id is for training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _tokens(text: bytes) -> list[bytes]:
    words = text.lower().split()
    words.append(END)
    return words


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows' `text`."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.pieces(batches, "text", PIECE_BYTES):
            counts: Counter[bytes] = Counter()
            for text in common.utf8(batch.column("text")):
                counts.update(_tokens(text))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_common(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """The commonest words with their counts, commonest first: as many whole steps of frequency as fit in `most`."""
    step = F.floor(4 * F.log2("n"))
    total, least = 0, None
    for r in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        total += r["count"]
        if total > most:
            break
        least = r.step
    rows = [] if least is None else counts.where(step >= least).collect()
    return sorted(((bytes(r.word), r.n) for r in rows), key=lambda x: (-x[1], x[0]))


def fit(training: DataFrame, model_ids: Callable[[bytes], np.ndarray], tokens: int, rounds: int) -> gru.Params:
    """The recurrent model after `rounds` passes over all rows' `text`; only parameters reach the driver."""
    model = gru.new_model(CLASSES, CLASS_WIDTH, HIDDEN)
    tasks = max(1, tokens // TASK_TOKENS)
    for _ in range(rounds if tokens else 0):
        start = training.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            p, n = {k: v.copy() for k, v in start.value.items()}, 0
            for batch in common.pieces(batches, "text", PIECE_BYTES):
                texts = [model_ids(t) for t in common.utf8(batch.column("text"))]
                p, n = gru.train(p, texts, 1), n + sum(map(len, texts))
            if n:
                values = np.concatenate([v.ravel() for v in p.values()]).astype(float)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values * n), pa.array(np.full(len(values), n))], ["at", "value", "n"])

        fitted = training.select("text").coalesce(tasks).mapInArrow(run, "at long, value double, n long")
        means = fitted.groupBy("at").agg((F.sum("value") / F.sum("n")).alias("value")).collect()
        values = np.array([r.value for r in sorted(means, key=lambda r: r["at"])], np.float32)
        cuts = np.cumsum([v.size for v in model.values()])[:-1]
        model = {k: part.reshape(v.shape) for (k, v), part in zip(model.items(), np.split(values, cuts))}
    return model


def score_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out: Column | None = None,
    common_words: int = COMMON_WORDS, epochs: int = 3,
) -> DataFrame:
    """One row per document with its log10 probabilities.

    Returns `id_col`, held_out, n_tokens (words and the end), n_known (tokens
    seen in training), train_tokens, base_score (add-one word counts) and score
    (recurrent model). Training uses the rows where `held_out` is false. NULL and
    empty texts consist of the end alone. Repeated rows stay repeated and other
    columns are ignored; without any training text all words are unknown.
    """
    spark = docs.sparkSession
    held_out = held_out_by_id(id_col) if held_out is None else held_out
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held_out.alias("held_out"))
    training = rows.where(~F.col("held_out"))
    counts = common.keep(count_words(training))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    known = [(END, 0), *(x for x in most_common(counts, common_words) if x[0] != END)]
    known[0] = (END, (counts.where(F.col("word") == F.lit(END)).first() or [0, 0])[1])
    index = {word: i for i, (word, _) in enumerate(known)}
    logs = np.log10(np.array([n for _, n in known], float) + 1)
    predicted = CLASSES * CLASS_WIDTH
    rest_n = totals.n - sum(n for _, n in known[:predicted])
    rest = math.log10(rest_n + max(0, totals.v - predicted) + 1)

    def ids(text: bytes) -> np.ndarray:
        tokens = _tokens(text)
        return np.fromiter(map(shared.value[0].get, tokens, repeat(-1)), np.int32, len(tokens))

    def model_ids(found: np.ndarray) -> np.ndarray:
        return np.where((found < 0) | (found >= predicted), predicted, found)

    shared = spark.sparkContext.broadcast((index, logs))
    model = spark.sparkContext.broadcast(fit(training, lambda text: model_ids(ids(text)), totals.n, epochs))

    def local(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Everything about a text but the counts of its rare words."""
        for batch in common.pieces(batches, "text", PIECE_BYTES):
            texts = common.utf8(batch.column("text"))
            found = [ids(t) for t in texts]
            scores = gru.score(model.value, [model_ids(f) for f in found]) / math.log(10)
            logs = shared.value[1]
            seen = [f[f >= 0] for f in found]
            columns = {
                "id": batch.column("id"), "held_out": batch.column("held_out"),
                "content": pa.array([xxh64_intdigest(t) - (1 << 63) for t in texts], pa.int64()),
                "n_tokens": pa.array([len(f) for f in found], pa.int64()),
                "n_common": pa.array([int((shared.value[1][s] > 0).sum()) for s in seen], pa.int64()),
                "common_logs": pa.array([float(logs[s].sum()) for s in seen], pa.float64()),
                "model_logs": pa.array([
                    float(s + logs[f[f >= predicted]].sum() - rest * ((f < 0) | (f >= predicted)).sum()) for s, f in zip(scores, found)
                ], pa.float64()),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    def rare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(content, word, times) for the words that not every task knows."""
        for batch in common.pieces(batches, "text", PIECE_BYTES):
            index = shared.value[0]
            content, words, times = [], [], []
            for text in common.utf8(batch.column("text")):
                found = Counter(w for w in text.lower().split() if w not in index)
                content += [xxh64_intdigest(text) - (1 << 63)] * len(found)
                words += found.keys()
                times += found.values()
            yield pa.RecordBatch.from_arrays([pa.array(content, pa.int64()), pa.array(words, pa.binary()), pa.array(times, pa.int32())], ["content", "word", "times"])

    texts = common.keep(rows.mapInArrow(local, f"id {rows.schema['id'].dataType.simpleString()}, held_out boolean, content long, "
                                        "n_tokens long, n_common long, common_logs double, model_logs double"))
    # Copies of a text each send their rare words, so the sums are divided by the copies.
    copies = texts.groupBy("content").agg(F.count("*").alias("copies"))
    sums = rows.mapInArrow(rare, "content long, word binary, times int").join(counts, "word").groupBy("content").agg(
        F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs")
    )
    per_text = copies.join(sums, "content", "left").select(
        "content", F.coalesce(F.col("n_rare") / F.col("copies"), F.lit(0.0)).cast("long").alias("n_rare"),
        F.coalesce(F.col("rare_logs") / F.col("copies"), F.lit(0.0)).alias("rare_logs"),
    )
    return texts.join(per_text, "content").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_common") + F.col("n_rare")).alias("n_known"),
        F.lit(totals.n).cast("long").alias("train_tokens"),
        (F.col("common_logs") + F.col("rare_logs") - F.col("n_tokens") * math.log10(totals.n + totals.v + 1)).alias("base_score"),
        (F.col("model_logs") + F.col("rare_logs")).alias("score"),
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document under word counts and the recurrent model."""
    return score_documents(common.read(spark, folder, "documents"))
