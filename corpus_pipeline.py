"""Prepare a training corpus from the documents table, stage by stage.

Each stage reads what the one before kept, from Parquet, and returns documents
with the same columns, extra ones included; the last returns the rows of the mix, once
for each time that a document is taken. Rows whose doc_id is missing or repeated are
told apart by their content. An empty table stays empty.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictrends import session
from topictrends.llm import common
from topictrends.llm.contamination import find_test_passages
from topictrends.llm.fuzzy_lines import dedup_lines
from topictrends.llm.mixture import mix_sources
from topictrends.llm.near_copies import keep_one_per_group
from topictrends.llm.quality import keep_good

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Adds a key that tells rows apart whose doc_id is missing or repeated, under a name that `docs` doesn't have."""
    key = common.fresh(docs, "row_key")
    return docs.withColumn(key, common.row_key(docs, "doc_id")), key


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Poor documents go; the others lose the lines that their source repeats everywhere. A NULL text is poor."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each line stays once, near copies of it go. No document goes, and a NULL text stays NULL."""
    keyed, key = with_key(docs)
    return dedup_lines(keyed, key).select(docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays. Texts without words, NULL among them, are copies of each other."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go; a NULL text holds none."""
    keyed, key = with_key(docs)
    hits = find_test_passages(keyed, common.read(spark, folder, "benchmark"), key).where("n_hit > 0")
    hit = common.fresh(keyed, "hit_key")
    hits = hits.select(F.col(key).alias(hit)).distinct()
    return keyed.join(hits, keyed[key] == hits[hit], "left_anti").select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, numbered from 1 in a last column, `repeat` if that name is free. A NULL source is one of its own."""
    keyed, key = with_key(docs)
    of, copies = common.fresh(keyed, "taken_key"), common.fresh(keyed, "copies")
    taken = mix_sources(keyed, key).where("copies > 0").select(F.col(key).alias(of), F.col("copies").cast("int").alias(copies)).dropDuplicates([of])
    times = F.explode(F.sequence(F.lit(1), F.col(copies))).alias(common.fresh(docs, "repeat"))
    return keyed.join(taken, keyed[key] == taken[of]).select(*docs.columns, times)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", quality_rules), ("line dedup", line_dedup), ("near copies", near_copies),
    ("decontamination", decontamination), ("source mix", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`; each writes its result to the shared checkpoint folder."""
    docs = common.read(spark, folder, "documents")
    shared = f"{session.checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{shared}/{i}")
        docs = spark.read.parquet(f"{shared}/{i}")
    return docs
