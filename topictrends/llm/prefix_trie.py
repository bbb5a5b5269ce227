"""The trie of conversation prefixes: which openings are shared, how often, and what sharing saves.

Every distinct sequence of first turns is a node. Totals over a node's subtree
would take as many rows as all nodes have ancestors, or as many rounds as the
longest conversation has turns. Here the depths are cut into bands of fixed
height. A node adds to its ancestors within its band only. The sums of whole
bands then form a tree of their own, as many times flatter as a band is high,
which is summed up in the same way; its completed totals go to the band above.
So a row is copied at most once for each level of a band, and the number of
rounds grows with the logarithm of the length. No step gathers a conversation
or a node in one task: one may hold a third of all turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topictrends.llm import common

BAND = 32
# Conversation ids that are joined into one text at a time.
SPAN = 4_096


def numbered(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Adds the place of each row within its group, from 1, in the order of `order`.

    The rows are sorted over all tasks and counted in each, so that a large group
    is shared by many tasks. Equal rows get places of their own.
    """
    part = common.fresh(rows, "part")
    placed = common.keep(rows.repartitionByRange(group, *order).withColumn(part, F.spark_partition_id()))
    counts = placed.groupBy(group, part).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(group, part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(common.fresh(rows, "before")))
    here = F.row_number().over(Window.partitionBy(group, part).orderBy(*order))
    return placed.withColumn(name, here).join(before, [group, part]).select(
        *rows.columns, (F.col(name) + F.col(before.columns[2])).alias(name))


def digest(*parts: Column) -> Column:
    return F.substring(F.sha2(F.concat(*parts), 256), 1, 32)


def band_of(depth: Column, band: int) -> Column:
    return F.floor(depth / band)


def prefix_keys(steps: DataFrame, longest: int, band: int) -> DataFrame:
    """(conv, depth, size, key) for `steps` (conv, depth from 1, turn_key, size): equal keys mean equal first `depth` turns."""
    bands = steps.groupBy("conv", band_of(F.col("depth") - 1, band).alias("band")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "turn_key", "size"))).alias("turns")
    ).withColumn("keys", F.col("turns.turn_key"))
    before = F.lit("")
    if longest > band:
        whole = bands.select("conv", (F.col("band") + 1).alias("depth"), digest(F.array_join("keys", "")).alias("turn_key"), F.lit(0).alias("size"))
        above = prefix_keys(whole, -(-longest // band), band).select("conv", F.col("depth").alias("band"), F.col("key").alias("above"))
        bands = bands.join(above, ["conv", "band"], "left")
        before = F.coalesce("above", F.lit(""))
    found = F.transform("turns", lambda t, i: F.struct(
        t["depth"].alias("depth"), t["size"].alias("size"), digest(before, F.array_join(F.slice("keys", F.lit(1), i + 1), "")).alias("key")))
    return bands.select("conv", F.explode(found).alias("found")).select("conv", "found.*")


def subtree_sums(steps: DataFrame, nodes: DataFrame, sums: Sequence[str], deepest: int, band: int) -> DataFrame:
    """(key, conv, depth, *sums): the columns `sums` of `nodes` added up over the subtree of each node.

    `steps` has the key of every prefix (conv, depth from 0, key), `nodes` each node
    once, by its depth and any one conversation that passes through it.
    """
    paths = steps.groupBy("conv", band_of(F.col("depth"), band).alias("band")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "key"))).alias("path"))
    # A row adds to the first `reach` nodes of its conversation's path through a band.
    rows = nodes.select("conv", band_of(F.col("depth"), band).alias("band"), (F.col("depth") % band + 1).cast("int").alias("reach"), *sums)
    total = [F.sum(c).alias(c) for c in sums]
    if deepest >= band:
        tops = rows.join(paths, ["conv", "band"]).groupBy(F.col("path")[0]["key"].alias("key")).agg(
            F.min("conv").alias("conv"), F.min("band").alias("depth"), *total)
        flat = steps.where(F.col("depth") % band == 0).select("conv", band_of(F.col("depth"), band).alias("depth"), "key")
        done = subtree_sums(flat, common.keep(tops), sums, deepest // band, band)
        rows = rows.union(done.where("depth > 0").select("conv", F.col("depth") - 1, F.lit(band), *sums))
    spread = rows.join(paths, ["conv", "band"]).select("conv", F.explode(F.slice("path", F.lit(1), F.col("reach"))).alias("to"), *sums)
    return spread.groupBy("to.key").agg(F.min("conv").alias("conv"), F.min("to.depth").alias("depth"), *total)


def end_digests(ends: DataFrame) -> DataFrame:
    """(key, ends_sha256) for `ends` (key, conv): SHA-256 of the ids in ascending order, comma-joined.

    Ids are joined in spans and the spans of a node hashed in turn, so that memory stays bounded.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, hashlib.sha256()
        for batch in batches:
            keys, digests = [], []
            for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if key == last:
                    state.update(b",")
                else:
                    if last is not None:
                        keys.append(last)
                        digests.append(state.hexdigest())
                    last, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.string()), "ends_sha256": pa.array(digests, pa.string())})
        if last is not None:
            yield pa.RecordBatch.from_pydict({"key": [last], "ends_sha256": [state.hexdigest()]})

    spans = ends.groupBy("key", F.floor(F.col("conv") / SPAN).alias("span")).agg(F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("ids"))
    return spans.repartition("key").sortWithinPartitions("key", "span").select("key", "ids").mapInArrow(run, "key string, ends_sha256 string")


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text", band: int = BAND,
) -> DataFrame:
    """One row per distinct sequence of first turns (role, text), the empty one included.

    A node is named by conv_id, the smallest conversation that starts with it, and
    depth, its number of turns. parent_conv_id names its parent (NULL for the root).
    n_convs conversations start with it and it has n_children; its subtree, itself
    included, has n_leaves childless nodes and would save saved_tokens characters if
    each text were stored once per node. ends_sha256 is the SHA-256 of the ascending
    ids, comma-joined, of the conversations that end there.

    `conversations` may list ids beyond those in `turns`: conversations without turns.
    Turns are ordered by `turn_col`, NULL first, and then by content; repeated turns count
    as often as they stand. NULL role and text are empty. Rows without an id take no part,
    other columns are ignored, and no conversation at all gives no rows.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
        digest(F.length(role).cast("string"), F.lit(":"), role, text).alias("turn_key"), F.length(text).alias("size"))
    placed = common.keep(numbered(rows, "conv", ["turn", "turn_key"], "depth"))
    deepest = placed.agg(F.max("depth")).first()[0] or 0
    convs = placed.select("conv")
    if conversations is not None:
        convs = convs.union(conversations.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).cast("long")))
    root = convs.distinct().select("conv", F.lit(0).alias("depth"), F.lit(0).alias("size"), F.lit("").alias("key"))
    steps = common.keep(prefix_keys(placed, deepest, band).select(root.columns).union(root))

    nodes = steps.groupBy("key").agg(
        F.min("conv").alias("conv"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("size").alias("size"))
    parents = steps.select("conv", (F.col("depth") + 1).alias("depth"), F.col("key").alias("parent"))
    nodes = common.keep(nodes.join(parents, ["conv", "depth"], "left"))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = common.keep(nodes.join(children, "key", "left").fillna(0, ["n_children"]))

    own = nodes.select("conv", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    totals = subtree_sums(steps.drop("size"), own, ["n_leaves", "saved_tokens"], deepest, band)
    ends = end_digests(steps.groupBy("conv").agg(F.max_by("key", "depth").alias("key")))
    above = nodes.select(F.col("key").alias("parent"), F.col("conv").alias("parent_conv_id"))
    return (
        nodes.join(above, "parent", "left")
        .join(totals.select("key", "n_leaves", "saved_tokens"), "key")
        .join(ends, "key", "left")
        .select(
            F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
            "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
