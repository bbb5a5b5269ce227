"""Mix sources to target weights with balanced sampling by the cube method.

A source whose target is r times its size contributes every document floor(r)
times, and one copy more with probability r - floor(r). Which documents get the
extra copy is drawn by the cube method: the vector of probabilities moves along
directions that leave both the expected number of documents and the expected
number of words unchanged, until at most a few probabilities are still
fractional. Blocks of a source run in parallel; what stays fractional in each
block meets in larger blocks, until a handful per source is left to be rounded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topictrends.llm import common

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK = 20_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Adds `target` to (source, source_size): each source's share of the total size.

    Weights repeat over the sources in code-point order, NULL last. A target
    stops at `most_repeats` times the source's size; the excess is shared by
    weight among the others until none is above.
    """
    # One row per source, so the single-task windows stay small.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(order) - 1
    weighted = sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), place % len(weights)))
    limit = F.col("source_size") * float(most_repeats)
    # Sources reach their limit in the order of limit / weight; before each one,
    # what is left of the total is shared among the weights that are left.
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rate = F.when(F.col("weight") * left / left_weight <= limit, left / left_weight)
    return (
        weighted.withColumn("rate", rate)
        .withColumn("rate", F.first("rate", ignorenulls=True).over(
            filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("source", "source_size", F.least(limit, F.coalesce(F.col("rate") * F.col("weight"), limit)).alias("target"))
    )


def flight(chance: np.ndarray, size: np.ndarray, random: Callable[[], float]) -> np.ndarray:
    """Move probabilities to 0 or 1 while keeping their sum and their size-weighted sum.

    Three fractional units span a direction in which both sums stay constant;
    each step goes along it as far as one unit's end. At most two stay fractional.
    """
    chance = chance.copy()
    held: list[int] = []
    for i in range(len(chance)):
        if not 0 < chance[i] < 1:
            continue
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = held
        u = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(u):
            u = (1.0, -1.0, 0.0)
        p = [chance[k] for k in held]
        up = min((1 - x) / d if d > 0 else x / -d for x, d in zip(p, u) if d)
        down = min(x / d if d > 0 else (1 - x) / -d for x, d in zip(p, u) if d)
        step = up if random() * (up + down) < down else -down
        for k, x, d in zip(held, p, u):
            y = x + step * d
            chance[k] = 0.0 if y < 1e-9 else 1.0 if y > 1 - 1e-9 else y
        held = [k for k in held if 0 < chance[k] < 1]
    return chance


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the last few probabilities so that the size they take is nearest to what was due."""
    open_ = np.flatnonzero((chance > 0) & (chance < 1))
    due = float(chance[open_] @ size[open_])
    picks = [np.array([(k >> j) & 1 for j in range(len(open_))], float) for k in range(1 << len(open_))]
    chance = chance.copy()
    chance[open_] = min(picks, key=lambda x: (abs(float(x @ size[open_]) - due), x.tolist()))
    return chance


def take_balanced(rows: DataFrame, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """Turn `chance` into 0 or 1 for rows (source, key, size, chance); needs distinct keys."""
    schema = "source string, key string, size double, chance double"

    def run(last: bool):
        def one(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values("key", ignore_index=True)
            size = group["size"].to_numpy(float)
            draw = np.random.default_rng([seed, len(group), int(size.sum()) % (1 << 32)]).random
            chance = flight(group["chance"].to_numpy(float), size, draw)
            return group.assign(chance=land(chance, size) if last else chance)[["source", "key", "size", "chance"]]

        return one

    parts = []
    open_ = rows
    while True:
        counts = open_.groupBy("source").count()
        most = counts.agg(F.max("count")).first()[0] or 0
        last = most <= block
        # Blocks of about equal size, by a hash of the key, so reruns build the same ones.
        blocks = F.greatest(F.lit(1), F.ceil(F.col("count") / block)).cast("long")
        dealt = open_.join(counts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
            "source", "key", "size", "chance", F.pmod(F.xxhash64("key", F.lit(len(parts))), blocks).alias("block")
        )
        done = common.keep(dealt.groupBy("source", "block").applyInPandas(run(last), schema))
        if last:
            return _union([*parts, done])
        parts.append(done.where("chance IN (0, 1)"))
        open_ = done.where("chance > 0 AND chance < 1")


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS,
) -> DataFrame:
    """One row per document: `id_col`, source, size, source_size, target, copies, taken.

    size counts words (0 for NULL text), target is the source's due size,
    copies says how often the mix takes the document (at most `most_repeats`
    times) and taken = size * copies. The choice depends on the rows alone, so
    reruns agree. A NULL source is a source of its own. Repeated rows share the
    copies: rows equal in id, source and size count as one unit. Other columns
    are ignored.
    """
    rows = common.keep(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), common.word_count(F.col(text_col)).alias("size")
    ))
    targets = common.keep(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats))
    due = targets.select(F.col("source").alias("of"), "source_size", "target",
                         F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("ratio"))
    units = (
        rows.groupBy("id", "source", "size").agg(F.count("*").alias("rows"))
        .join(due, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("whole", F.floor(F.col("ratio") + 1e-9))
        .withColumn("key", F.to_json(F.struct("id", "size")))
    )
    units = common.keep(units)
    drawn = take_balanced(units.select(
        "source", "key", (F.col("size") * F.col("rows")).cast("double").alias("size"),
        F.greatest(F.lit(0.0), F.col("ratio") - F.col("whole")).alias("chance"),
    )).select(F.col("source").alias("drawn_source"), F.col("key").alias("drawn_key"), "chance")
    copies = units.join(
        drawn, (units.key == drawn.drawn_key) & units.source.eqNullSafe(drawn.drawn_source)
    ).select("id", "source", "size", "source_size", "target", "rows", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))
    return copies.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of all sources takes each document."""
    return mix_sources(common.read(spark, folder, "documents"))
