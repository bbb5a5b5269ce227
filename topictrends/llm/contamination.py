"""Find documents that contain passages of a test set, word for word.

Each task indexes its share of the documents with a suffix array: the positions
where a run of test-set words starts, sorted by the words that follow. Every
suffix of every test item is then looked up by binary search, which gives all
places where it occurs. Neighbouring matches on one diagonal join into the
longest verbatim match. Only the documents found are reported, nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictrends.llm import common

WINDOW = 10
# Test-set text that one pass over the documents holds in each task.
PASS_BYTES = 32_000_000
SHARD_BYTES = 12_000_000

FOUND = "n_words long, spans array<long>, items array<string>, longest long, longest_item string, longest_start long"

# Letters and digits in lower case and all bytes above ASCII stay; the rest separates words.
_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def split_words(text: bytes) -> list[bytes]:
    """Lower-case words of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_LETTERS).split()


class TestWindows:
    """The windows of a set of test items as sorted-key bounds, with the words they use."""

    __test__ = False

    def __init__(self, rows: list[tuple[str | None, bytes]], window: int):
        ids: dict[tuple[bytes, ...], set[str]] = {}
        for item_id, text in rows:
            ids.setdefault(tuple(split_words(text)), set()).update([] if item_id is None else [item_id])
        ids.pop((), None)
        self.window = window
        self.ids = [sorted(v) for v in ids.values()]
        self.vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for words in ids for w in words), 1)}
        item, offset, width, low, high = [], [], [], [], []
        for k, words in enumerate(ids):
            codes = [self.vocabulary[w] for w in words]
            n = min(window, len(codes))
            for j in range(len(codes) - n + 1):
                item.append(k), offset.append(j), width.append(n)
                low.append(codes[j : j + n] + [0] * (window - n))
                high.append(codes[j : j + n] + [0xFFFFFFFF] * (window - n))
        self.item, self.offset, self.width = (np.array(x, np.int64) for x in (item, offset, width))
        self.low, self.high = sort_keys(np.array(low, np.uint32), window), sort_keys(np.array(high, np.uint32), window)


def sort_keys(codes: np.ndarray, window: int) -> np.ndarray:
    """Rows of word codes as byte strings that sort like the rows."""
    return np.ascontiguousarray(codes.reshape(-1, window).astype(">u4")).view(f"S{4 * window}").ravel()


def occurrences(stream: np.ndarray, tests: TestWindows) -> tuple[np.ndarray, np.ndarray]:
    """(test window, position in `stream`) of every occurrence; code 0 matches nothing."""
    n = len(stream)
    at = np.arange(n)
    run_end = np.minimum.accumulate(np.where(stream == 0, at, n)[::-1])[::-1]
    starts = np.flatnonzero(run_end - at >= tests.width.min())
    padded = np.concatenate([stream, np.zeros(tests.window, stream.dtype)])
    keys = sort_keys(np.lib.stride_tricks.sliding_window_view(padded, tests.window)[starts], tests.window)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = starts[order], keys[order]
    first = np.searchsorted(keys, tests.low, "left")
    count = np.searchsorted(keys, tests.high, "right") - first
    which = np.repeat(np.arange(len(count)), count)
    rank = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + first[which]
    return which, suffixes[rank]


def search_shard(texts: list[bytes], known: list[list[int]], tests: TestWindows) -> list[tuple]:
    """For each text: n_words, hit word spans, matched item ids, and its longest match.

    `known` holds spans already hit, as flat start and end word positions.
    """
    codes, lengths = [], []
    for text in texts:
        words = split_words(text)
        lengths.append(len(words))
        codes.append(np.fromiter(map(tests.vocabulary.get, words, repeat(0)), np.uint32, len(words)))
        codes.append(np.zeros(1, np.uint32))
    begins = np.cumsum([0, *(n + 1 for n in lengths)])
    which, place = occurrences(np.concatenate(codes), tests)
    edges = np.zeros(begins[-1] + 1, np.int64)
    np.add.at(edges, place, 1)
    np.add.at(edges, place + tests.width[which], -1)
    for doc, spans in enumerate(known):
        if spans:
            np.add.at(edges, begins[doc] + np.array(spans[::2]), 1)
            np.add.at(edges, begins[doc] + np.array(spans[1::2]), -1)
    turns = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(edges) > 0]).astype(np.int8)))

    # Windows that follow each other in the item and in the text are one longer match.
    order = np.lexsort((place, place - tests.offset[which], tests.item[which]))
    which, place = which[order], place[order]
    item, diagonal = tests.item[which], place - tests.offset[which]
    breaks = np.flatnonzero(np.concatenate(
        [[True], (np.diff(item) != 0) | (np.diff(diagonal) != 0) | (np.diff(place) != 1)]))[: len(place)]
    ends = np.append(breaks[1:], len(place)) - 1
    length = place[ends] + tests.width[which[ends]] - place[breaks] if len(place) else np.zeros(0, np.int64)
    doc_of = np.searchsorted(begins, place[breaks], "right") - 1
    found: dict[int, list] = {}
    for d, k, n, p in zip(doc_of.tolist(), item[breaks].tolist(), length.tolist(), place[breaks].tolist()):
        entry = found.setdefault(d, [set(), (0, 0, 0)])
        entry[0].add(k)
        entry[1] = max(entry[1], (n, -k, -p))
    rows = []
    for d, n_words in enumerate(lengths):
        lo, hi = np.searchsorted(turns, [begins[d], begins[d + 1]])
        items, (longest, k, p) = found.get(d, [(), (0, 0, 0)])
        rows.append((
            n_words, (turns[lo:hi] - begins[d]).tolist(), sorted({i for x in items for i in tests.ids[x]}), longest,
            next(iter(tests.ids[-k]), None) if longest else None, -p - int(begins[d]) if longest else None,
        ))
    return rows


def find_test_passages(
    docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """One row per document with the words that also stand in a test item.

    A window is `window` consecutive words of an item, or the whole item if it
    is shorter. Returns `id_col`, n_words, n_hit (words inside any occurrence
    of a window), items (sorted ids, as strings, of items with an occurring
    window), longest (words of the longest verbatim match), longest_item and
    longest_start (word position in the document).

    A test set larger than `pass_bytes` is searched in several passes, each
    over all documents, so no task holds more. NULL texts have no words, items
    without words match nothing, items with a NULL id hit words but are not
    listed, repeated rows stay repeated, and other columns are ignored.
    """
    spark = docs.sparkSession
    items = tests.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).where(
        F.col("text").isNotNull()
    )
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // pass_bytes) or 1
    key = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(None).cast("long").alias("n_words"),
        F.expr("CAST(array() AS array<long>)").alias("spans"), F.expr("CAST(array() AS array<string>)").alias("items"),
        F.lit(0).cast("long").alias("longest"), F.lit(None).cast("string").alias("longest_item"),
        F.lit(None).cast("long").alias("longest_start"),
    )
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        windows = spark.sparkContext.broadcast(TestWindows([(r.id, r.text.encode()) for r in part], window))
        rows = rows.mapInArrow(_search(windows, k == passes - 1), f"id {key}, text string, {FOUND}")
    hit = F.aggregate(
        F.sequence(F.lit(0), F.size("spans") - 2, F.lit(2)), F.lit(0).cast("long"),
        lambda total, i: total + F.get("spans", i + 1) - F.get("spans", i),
    )
    return rows.select(
        F.col("id").alias(id_col), "n_words", F.when(F.size("spans") > 0, hit).otherwise(0).alias("n_hit"),
        F.array_sort("items").alias("items"), "longest", "longest_item", "longest_start",
    )


def _search(windows, last: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = windows.value
        for batch in common.pieces(batches, "text", SHARD_BYTES):
            texts, before = common.utf8(batch.column("text")), batch.select(["spans", "items"]).to_pylist()
            best = batch.select(["longest", "longest_item", "longest_start"]).to_pylist()
            if tests.ids:
                rows = search_shard(texts, [b["spans"] for b in before], tests)
            else:
                rows = [(len(split_words(t)), b["spans"], [], 0, None, None) for t, b in zip(texts, before)]
            merged = [
                (n, spans, sorted({*items, *b["items"]}), *(match if match[0] > m["longest"] else m.values()))
                for (n, spans, items, *match), b, m in zip(rows, before, best)
            ]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.int64(), pa.string(), pa.int64()]
            text = pa.nulls(batch.num_rows, pa.string()) if last else batch.column("text").cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), text, *(pa.array([m[i] for m in merged], t) for i, t in enumerate(kinds))],
                ["id", "text", "n_words", "spans", "items", "longest", "longest_item", "longest_start"],
            )

    return run


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words and items of the benchmark."""
    found = find_test_passages(common.read(spark, folder, "documents"), common.read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "longest", "longest_item", "longest_start",
    )
