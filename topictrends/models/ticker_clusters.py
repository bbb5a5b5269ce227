"""Company profiles and KMeans clusters to propose ticker groups (Spark ML).

A company's profile is its average quarterly topic mix and its mean stress
score. Each quarter's mix gives the share of its passages whose first
qualifying catalog tag at threshold 0.9 is each topic, repeats removed, and
all quarters weigh the same. Profiles are standardised and clustered with
Spark ML's KMeans; each cluster is a proposed group.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictrends import schema as S
from topictrends.functions.columns import missing_as_null
from topictrends.plans.market import market_detail_rows


def ticker_profiles(utterances: DataFrame, companies: DataFrame, catalog: DataFrame) -> DataFrame:
    """(ticker, passages, avg_stress, mix) of every company; mix is aligned with catalog display_order.

    Companies without tagged passages have an empty mix, those without a score no avg_stress.
    """
    listed = companies.select("ticker").distinct()
    detail = market_detail_rows(utterances, catalog).join(listed, "ticker", "left_semi")
    x = missing_as_null(F.col(S.SCORE))
    cells = detail.groupBy("ticker", S.QUARTER_LABEL, "topics").agg(
        F.count("*").alias("n"), F.count(x).alias("scored"), F.sum(x).alias("stress"))
    place = catalog.select(F.col("label").alias("topics"), "display_order")
    quarters = cells.join(place, "topics").groupBy("ticker", S.QUARTER_LABEL).agg(
        F.sum("n").alias("n"), F.sum("scored").alias("scored"), F.sum("stress").alias("stress"),
        F.map_from_entries(F.collect_list(F.struct("display_order", "n"))).alias("counts"))
    shares = [
        F.coalesce(F.avg(F.coalesce(F.col("counts")[k], F.lit(0)) / F.col("n")), F.lit(0.0))
        for (k,) in catalog.select("display_order").orderBy("display_order").collect()
    ]
    profiles = quarters.groupBy("ticker").agg(
        F.sum("n").alias("passages"), F.try_divide(F.sum("stress"), F.sum("scored")).alias("avg_stress"), F.array(*shares).alias("mix"))
    return listed.join(profiles, "ticker", "left").select(
        "ticker", F.coalesce("passages", F.lit(0)).alias("passages"), "avg_stress",
        F.coalesce("mix", F.array_repeat(F.lit(0.0), len(shares))).alias("mix"))


def ticker_profile_clusters(
    utterances: DataFrame, companies: DataFrame, catalog: DataFrame, k: int = 5, seed: int = 11
) -> DataFrame:
    """(ticker, cluster, passages, avg_stress) of every company: one proposed group per cluster.

    A missing mean stress counts as the average company's when clustering.
    """
    profiles = ticker_profiles(utterances, companies, catalog).withColumn("mix_vec", array_to_vector("mix"))
    whole = Imputer(inputCol="avg_stress", outputCol="stress").fit(profiles).transform(profiles)
    feats = VectorAssembler(inputCols=["mix_vec", "stress"], outputCol="raw").transform(whole)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(feats)
    scaled = scaler.transform(feats)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(
        "ticker", F.col("cluster").cast("int").alias("cluster"), "passages", "avg_stress"
    ).orderBy("cluster", "ticker")
