"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

All vectors are indexed in a multiway hyperplane tree. A node has several split
points and each row belongs to the nearest one, so hyperplanes halfway between
the points separate the branches. For every split point the node keeps the range
of its distances to the rows of every branch. A search window on the inner
product is a ring around the anchor; a branch is left out if, seen from any
split point, the ring and the branch's range can't meet. What remains is scored
exactly, in blocks of anchors against blocks of rows.

The tree's shape comes from a bounded sample, which also gives each search a
first lower bound. Ranges, leaves and scores cover every row, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topictrends.llm import common

SPLITS = 8
# Rows per leaf that the depth of the tree aims at.
LEAF = 4_096
# Rows, and anchors, that one task compares at a time.
BLOCK = 8_192
# Vector components in the sample of rows that shapes the tree.
SAMPLE_VALUES = 1 << 20
# Larger components count as this.
MOST = 1 << 24
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def whole_numbers(vectors: pa.ListArray, scale: float, width: int) -> tuple[np.ndarray, np.ndarray]:
    """floor(scale * x) of every component, short vectors filled with zeros; and which vectors are complete and finite."""
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    good = vectors.is_valid().to_numpy(zero_copy_only=False) & (np.bincount(row[~np.isfinite(values)], minlength=len(sizes)) == 0)
    out = np.zeros((len(sizes), width), np.int32)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, place] = np.clip(np.floor(scale * np.nan_to_num(values)), -MOST, MOST)
    return out, good


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, width)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of `a` with all rows of `b`."""
    if not len(a) or not len(b):
        return np.zeros((len(a), len(b)), np.int64)
    exact = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53
    kind = np.float64 if exact else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def squares(a: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a.astype(np.float64), a.astype(np.float64))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(squares(a)[:, None] + squares(b)[None, :] - 2.0 * products(a, b), 0))


@dataclass
class Node:
    """Split points and, per branch: a node below or a leaf's number, the distances from each split point, the squared lengths."""

    splits: np.ndarray
    below: list = field(default_factory=list)
    near: np.ndarray = None
    far: np.ndarray = None
    short: np.ndarray = None
    long: np.ndarray = None


@dataclass
class Tree:
    root: Node | int
    # For each leaf the nodes above it, with the branch taken.
    paths: list[list[tuple[Node, int]]]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        found = np.zeros(len(vectors), np.int64)
        todo = [(self.root, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if isinstance(node, int):
                found[rows] = node
            elif len(rows):
                branch = distances(vectors[rows], node.splits).argmin(axis=1)
                todo += [(below, rows[branch == j]) for j, below in enumerate(node.below)]
        return found

    def ranges(self, leaf: int, vectors: np.ndarray) -> np.ndarray:
        """Smallest and largest distance from each split point above `leaf`, and squared length."""
        measured = np.hstack([*(distances(vectors, node.splits) for node, _ in self.paths[leaf]), squares(vectors)[:, None]])
        return np.stack([measured.min(axis=0), measured.max(axis=0)])

    def widen(self, leaf: int, low: np.ndarray, high: np.ndarray) -> None:
        """Take a leaf's ranges into those of all branches that lead to it."""
        start = 0
        for node, j in self.paths[leaf]:
            part = slice(start, start := start + len(node.splits))
            node.near[:, j] = np.minimum(node.near[:, j], low[part])
            node.far[:, j] = np.maximum(node.far[:, j], high[part])
            node.short[j], node.long[j] = min(node.short[j], low[-1]), max(node.long[j], high[-1])

    def visits(self, anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(anchor, leaf) for each leaf that may hold a row whose inner product lies in one of the anchor's windows."""
        own, rows, leaves = squares(anchors), [], []
        todo = [(self.root, np.flatnonzero((lows <= highs).any(axis=1)))]
        while todo:
            node, at = todo.pop()
            if isinstance(node, int):
                rows.append(at)
                leaves.append(np.full(len(at), node))
                continue
            to_split = distances(anchors[at], node.splits)
            for j, below in enumerate(node.below):
                if not len(at) or not np.isfinite(node.short[j]):
                    continue
                # The ring around the anchor; a little wider, for rounding.
                inner = np.sqrt(np.maximum(own[at, None] + node.short[j] - 2.0 * highs[at], 0)) * (1 - 1e-9) - 1e-3
                outer2 = own[at, None] + node.long[j] - 2.0 * lows[at]
                outer = np.sqrt(np.maximum(outer2, 0)) * (1 + 1e-9) + 1e-3
                least = np.maximum(to_split - node.far[:, j], node.near[:, j] - to_split).max(axis=1)[:, None]
                most = (to_split + node.far[:, j]).min(axis=1)[:, None]
                meets = (lows[at] <= highs[at]) & (outer2 >= -1e-3) & (least <= outer) & (most >= inner)
                todo.append((below, at[meets.any(axis=1)]))
        return np.concatenate(rows), np.concatenate(leaves)


def plant(sample: np.ndarray, depth: int, splits: int = SPLITS) -> Tree:
    """A tree of at most `depth` levels; split points are sample rows that lie far apart."""
    paths: list[list[tuple[Node, int]]] = []

    def grow(rows: np.ndarray, left: int, path: list[tuple[Node, int]]) -> Node | int:
        chosen = [0]
        if left and len(rows) > splits:
            # Candidates are few, so that single outliers seldom become split points.
            candidates = rows[:: max(1, len(rows) // (8 * splits))]
            apart = distances(candidates, candidates)
            while len(chosen) < splits and (gap := apart[chosen].min(axis=0)).max() > 0:
                chosen.append(int(gap.argmax()))
        if len(chosen) < 2:
            paths.append(path)
            return len(paths) - 1
        m = len(chosen)
        node = Node(candidates[chosen], [], np.full((m, m), np.inf), np.full((m, m), -np.inf), np.full(m, np.inf), np.full(m, -np.inf))
        branch = distances(rows, node.splits).argmin(axis=1)
        node.below = [grow(rows[branch == j], left - 1, [*path, (node, j)]) for j in range(m)]
        return node

    return Tree(grow(sample, depth, []), paths)


def best_of(
    scores: np.ndarray, lows: np.ndarray, highs: np.ndarray, allowed: np.ndarray, best: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(window, row, column) of the `best` allowed scores in each row's windows, earlier columns first among equals."""
    for w in range(lows.shape[1]):
        fits = allowed & (scores >= lows[:, w, None]) & (scores <= highs[:, w, None])
        if scores.shape[1] > best:
            least = np.partition(np.where(fits, scores, LOWEST), -best, axis=1)[:, -best, None]
            fits &= scores >= least
        row, column = np.nonzero(fits)
        order = np.lexsort((column, -scores[row, column], row))
        row, column = row[order], column[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        yield w, row[place < best], column[place < best]


def windows(batch: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    """Lower and upper limits of all windows, one row per anchor; missing windows are filled with empty ones."""
    both = []
    for name, fill in (("lows", HIGHEST), ("highs", LOWEST)):
        lists = batch.column(name).to_pylist()
        most = max(map(len, lists), default=0)
        both.append(np.array([[*x, *[fill] * (most - len(x))] for x in lists], np.int64).reshape(len(lists), most))
    return both


class Index:
    """All rows in the leaves of a tree, ready for searches."""

    def __init__(self, points: DataFrame, width: int, leaf: int = LEAF, block: int = BLOCK):
        self.width, self.block = width, block
        n = points.count()
        depth = int(np.ceil(np.log(max(1, n) / leaf) / np.log(SPLITS))) if n > leaf else 0
        sample = points.orderBy(F.xxhash64("id"), "id").limit(max(SPLITS, SAMPLE_VALUES // width)).toArrow()
        self.sample = [sample.column(c).to_numpy() for c in ("id", "kind")] + [matrix(sample.column("v"), width)]
        tree = self.tree = plant(self.sample[2], depth)

        def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = tree.leaves(matrix(batch.column("v"), width))
                yield pa.RecordBatch.from_arrays([pa.array(found), *batch.columns], ["leaf", *batch.schema.names])

        def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors, leaves = matrix(batch.column("v"), width), batch.column("leaf").to_numpy()
                for x in np.unique(leaves):
                    low, high = tree.ranges(int(x), vectors[leaves == x])
                    m = len(low)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x] * m), pa.array(range(m), pa.int64()), pa.array([int((leaves == x).sum())] * m), pa.array(low), pa.array(high)],
                        ["leaf", "place", "n", "low", "high"])

        self.placed = common.keep(points.select("id", "kind", "v").mapInArrow(assign, "leaf long, id long, kind long, v binary"))
        ranges = self.placed.mapInArrow(measure, "leaf long, place long, n long, low double, high double")
        # One row per leaf and split point above it; the sample bounds how many there are.
        found = ranges.groupBy("leaf", "place").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).orderBy("leaf", "place").collect()
        self.slots: dict[int, int] = {r.leaf: -(-r.n // block) for r in found}
        for x in self.slots:
            tree.widen(x, *(np.array([r[c] for r in found if r.leaf == x]) for c in ("low", "high")))

    def search(self, anchors: DataFrame, same: bool, best: int) -> DataFrame:
        """(anchor, w, id, score): the `best` rows in each window of each anchor, ties by smaller id.

        `anchors` has (id, kind, v, lows, highs), with one lower and upper limit of the
        inner product per window. With `same` only other rows of the anchor's kind count,
        otherwise only rows of another kind.
        """
        width, slots = self.width, self.slots
        shared = anchors.sparkSession.sparkContext.broadcast((self.tree, self.sample))

        def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree, (ids, kinds, vectors) = shared.value
            for batch in batches:
                for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                    own, kind = part.column("id").to_numpy(), part.column("kind").to_numpy()
                    v = matrix(part.column("v"), width)
                    lows, highs = windows(part)
                    # What the sample alone reaches is a lower bound for the best of all rows.
                    scores = products(v, vectors)
                    allowed = ((kind[:, None] == kinds) == same) & (own[:, None] != ids)
                    for w, row, column in best_of(scores, lows, highs, allowed, best):
                        last = np.flatnonzero(np.arange(len(row)) - np.searchsorted(row, row) == best - 1)
                        lows[row[last], w] = scores[row[last], column[last]]
                    row, leaf = tree.visits(v, lows, highs)
                    copies = np.array([slots.get(x, 0) for x in leaf.tolist()], np.int64)
                    slot = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                    row, leaf = np.repeat(row, copies), np.repeat(leaf, copies)
                    limits = [pa.array(x[row].tolist(), pa.list_(pa.int64())) for x in (lows, highs)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(leaf), pa.array(slot), *(part.column(c).take(pa.array(row)) for c in ("id", "kind", "v")), *limits],
                        ["leaf", "slot", "id", "kind", "v", "lows", "highs"])

        def compare(asked: pa.Table, rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("id")
            ids, kinds, vectors = rows.column("id").to_numpy(), rows.column("kind").to_numpy(), matrix(rows.column("v"), width)
            found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 4]
            for part in (asked.slice(i, 256) for i in range(0, asked.num_rows if len(ids) else 0, 256)):
                own, kind = part.column("id").to_numpy(), part.column("kind").to_numpy()
                scores = products(matrix(part.column("v"), width), vectors)
                allowed = ((kind[:, None] == kinds) == same) & (own[:, None] != ids)
                found += [[own[r], np.full(len(r), w), ids[c], scores[r, c]] for w, r, c in best_of(scores, *windows(part), allowed, best)]
            return pa.table(dict(zip(("anchor", "w", "id", "score"), map(np.concatenate, zip(*found)))))

        # Blocks of anchors meet blocks of a leaf's rows; a crowded leaf has several.
        packs = max(1, -(-anchors.count() // self.block))
        routed = anchors.mapInArrow(route, "leaf long, slot long, id long, kind long, v binary, lows array<long>, highs array<long>").withColumn(
            "pack", F.pmod(F.xxhash64("id"), F.lit(packs)))
        sizes = anchors.sparkSession.createDataFrame(list(slots.items()), "leaf long, slots long")
        rows = self.placed.join(F.broadcast(sizes), "leaf").withColumn("slot", F.pmod(F.xxhash64("id"), F.col("slots"))).withColumn(
            "pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1)).cast("array<long>")))
        key = ["leaf", "slot", "pack"]
        close = routed.groupBy(key).cogroup(rows.groupBy(key)).applyInArrow(compare, "anchor long, w long, id long, score long")
        first = Window.partitionBy("anchor", "w").orderBy(F.col("score").desc(), "id")
        return close.withColumn("place", F.row_number().over(first)).where(F.col("place") <= best)


def hard_negatives(
    vectors: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    scale: float = 256, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, leaf: int = LEAF, block: int = BLOCK,
) -> DataFrame:
    """One row per anchor, positive and negative: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Components count as floor(scale * x) and a score is the inner product with the
    anchor. The rows where `anchors` holds are asked for. Positives are the
    `positives` best other rows of the anchor's label; for each, the negatives are the
    first `negatives` rows of another label that score between `low` and `high` percent
    of it, best first, ties by smaller id. A positive without such rows gives none.

    Rows with a NULL id, label or vector, or a NULL or non-finite component take no part.
    Of rows that share an id one counts, repeated rows once. Short vectors are filled
    with zeros, components end at 2^24, and other columns are ignored.
    """
    width = vectors.agg(F.max(F.size(vector_col))).first()[0]
    width = max(1, width or 0)

    def prepare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v, good = whole_numbers(batch.column("v"), scale, width)
            kept = batch.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays(
                [*(kept.column(c) for c in ("id", "kind", "asks")), pa.array([x.tobytes() for x in v[good]], pa.binary())], ["id", "kind", "asks", "v"])

    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("kind"),
        F.coalesce(anchors, F.lit(False)).alias("asks"), F.col(vector_col).alias("v"))
    prepared = rows.mapInArrow(prepare, "id long, kind long, asks boolean, v binary")
    points = common.keep(prepared.groupBy("id").agg(F.min(F.struct("kind", "v", "asks")).alias("row")).select("id", "row.*"))
    index = Index(points, width, leaf, block)

    asked = points.where("asks").select("id", "kind", "v")
    anywhere = asked.select("*", F.array(F.lit(LOWEST)).alias("lows"), F.array(F.lit(HIGHEST)).alias("highs"))
    # Below a score of zero no row can lie between the two percentages.
    found = common.keep(index.search(anywhere, True, positives).where("score >= 0").select(
        "anchor", (F.col("place") - 1).cast("long").alias("w"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    limits = found.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("w", "positive_score"))).alias("p"))
    limits = limits.select(
        "id", F.expr(f"transform(p, x -> (x.positive_score * {low} + 99) div 100)").alias("lows"),
        F.expr(f"transform(p, x -> x.positive_score * {high} div 100)").alias("highs"))
    ranked = index.search(asked.join(limits, "id"), False, negatives)
    return ranked.join(found, ["anchor", "w"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("place").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def vector_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth row of an embeddings table."""
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
