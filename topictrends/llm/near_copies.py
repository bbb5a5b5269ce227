"""Group near copies of documents by SimHash fingerprints, searched with vantage-point trees.

Two fingerprints that differ in at most k bits differ in at most k // 2 bits in
one of their halves. For each half there is one tree: every level measures the
Hamming distance to a vantage point and splits at a radius. By the triangle
inequality a partner of a point outside the radius can only be inside if the
point is within k // 2 of the boundary, so only such points also go to the inner
branch. The leaves are the shards. Within a shard, blocks of fingerprints are
compared bit for bit on their full length, so every link is found and exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from topictrends.llm import common, graph

SHINGLE = 3
MAX_BITS = 3
# Fingerprints that vantage points and radii are chosen from; all are indexed.
SAMPLE = 2_000
# Fingerprints per shard that the tree depth aims at, and per compared block.
SHARD = 4_096
BLOCK = 4_096


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: max(0, len(words) - shingle)]]
    ends = ends[shingle - 1 :] or ends[-1:]
    hashes = np.fromiter((xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip(starts, ends)), np.uint64, len(ends))
    ones = sum(
        np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16))
    )
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, fp) for every row; fp holds the 64 bits as a long."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in common.pieces([batch], "text", 16_000_000):
                fp = [fingerprint(t, shingle) for t in common.utf8(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(fp, pa.int64())], ["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def halves(fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bits = fp.view(np.uint64)
    return (bits & np.uint64(0xFFFFFFFF)).astype(np.uint32), (bits >> np.uint64(32)).astype(np.uint32)


def plant(sample: np.ndarray, depth: int, reach: int) -> list[tuple[int, int]]:
    """A vantage point and radius for each level: splits with few points near the boundary,
    whose points lie about half the bits apart so that the levels cut in different directions."""
    if not len(sample) or not depth:
        return []
    found = []
    for v in sample[:256]:
        d = np.bitwise_count(sample ^ v)
        radius = int(np.median(d))
        inside = (d <= radius).mean()
        near = ((d > radius) & (d <= radius + reach)).mean()
        found.append((max(inside, 1 - inside) + near, int(v), radius))
    levels: list[tuple[int, int]] = []
    for apart in (14, 10, 0):
        for _, v, radius in sorted(found):
            if len(levels) < depth and all(apart <= (v ^ u).bit_count() <= 32 - apart for u, _ in levels) and (v, radius) not in levels:
                levels.append((v, radius))
    return levels


def shards(half: np.ndarray, levels: list[tuple[int, int]], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the point, shard) for each shard that a point belongs to or overlaps."""
    index, code = np.arange(len(half)), np.zeros(len(half), np.int64)
    for bit, (v, radius) in enumerate(levels):
        d = np.bitwise_count(half[index] ^ np.uint32(v))
        outside = d > radius
        near = np.flatnonzero(outside & (d <= radius + reach))
        index, code = np.concatenate([index, index[near]]), np.concatenate([code + (outside.astype(np.int64) << bit), code[near]])
    return index, code


def block_links(a: np.ndarray, b: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect whatever is within `max_bits` between two blocks, at most a few per fingerprint."""
    left, right = [], []
    for start in range(0, len(a), 64):
        part = a[start : start + 64]
        close = np.bitwise_count(part[:, None].view(np.uint64) ^ b[None, :].view(np.uint64)) <= max_bits
        columns = np.flatnonzero(close.any(axis=0))
        if not len(columns):
            continue
        close = close[:, columns]
        first = close.argmax(axis=0)
        row, column = np.nonzero(close)
        pairs = np.unique(row * 64 + first[column])
        left += [part[first], part[pairs // 64]]
        right += [b[columns], part[pairs % 64]]
    if not left:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = np.concatenate(left), np.concatenate(right)
    return graph.local_stars(a[a != b], b[a != b])


def links(points: DataFrame, max_bits: int, shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints `fp` within `max_bits` of each other."""
    reach = max_bits // 2
    depth = max(0, int(np.ceil(np.log2(max(1, points.count()) / shard))))
    sample = np.array([r.fp for r in points.orderBy(F.xxhash64("fp"), "fp").limit(SAMPLE).collect()], np.int64)
    trees = [plant(half, depth, reach) for half in halves(sample)]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column("fp").to_numpy(zero_copy_only=False)
            for tree, half in enumerate(halves(fp)):
                for start in range(0, len(half), 1024):
                    index, code = shards(half[start : start + 1024], trees[tree], reach)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(code * 2 + tree), pa.array(fp[start : start + 1024][index])], ["shard", "fp"]
                    )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Consecutive fingerprints of one shard as rows of at most `block`."""
        for batch in batches:
            code, fp = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "fp"))
            cuts = np.flatnonzero(np.diff(code)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(fp)]):
                parts = [fp[i : min(i + block, end)] for i in range(start, end, block)]
                if parts:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([code[start]] * len(parts)), pa.array([p[0] for p in parts]), pa.array([p.tobytes() for p in parts])],
                        ["shard", "first", "fps"],
                    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column("fps").to_pylist(), batch.column("other").to_pylist()):
                edges = block_links(np.frombuffer(a, np.int64), np.frombuffer(b, np.int64), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(e) for e in edges], ["a", "b"])

    # A range sort spreads a crowded shard over several tasks.
    sorted_points = points.select("fp").mapInArrow(assign, "shard long, fp long").repartitionByRange("shard", "fp").sortWithinPartitions("shard", "fp")
    blocks = common.keep(sorted_points.mapInArrow(pack, "shard long, first long, fps binary"))
    other = blocks.select("shard", F.col("first").alias("other_first"), F.col("fps").alias("other"))
    pairs = blocks.join(other, "shard").where("first <= other_first")
    return pairs.repartition("first", "other_first").mapInArrow(compare, "a long, b long").distinct()


def near_copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: `id_col`, fingerprint (16 hex digits), component_id.

    Documents are linked if their fingerprints differ in at most `max_bits`
    bits; component_id is the smallest id reachable over links, the document's
    own included. Texts without words, NULL among them, have fingerprint zero and
    are linked like any other. Repeated rows stay repeated, a NULL id is a
    document of its own row but never a component_id unless its whole group has
    none, and other columns are ignored.
    """
    rows = common.keep(fingerprints(docs, id_col, text_col, shingle))
    points = common.keep(rows.groupBy("fp").agg(F.min("id").alias("least")))
    roots = graph.components(links(points, max_bits))
    rooted = points.join(roots, points.fp == roots.node, "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fp", "component_id")
    return rows.join(groups, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return near_copy_groups(common.read(spark, folder, "documents"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near copies: the one with the smallest id of each group stays, once.

    Documents without an id, or with the same one, are still told apart.
    """
    key, kept = common.fresh(docs, "row_key"), common.fresh(docs, "kept_key")
    keyed = docs.withColumn(key, common.row_key(docs, id_col))
    groups = near_copy_groups(keyed, key, text_col)
    first = groups.where(F.col(key) == F.col("component_id")).select(F.col(key).alias(kept)).distinct()
    return keyed.join(first, keyed[key] == first[kept], "left_semi").dropDuplicates([key]).select(docs.columns)
