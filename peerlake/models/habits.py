"""Cluster peers by their campus attendance habits."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.facts import filter_entry_events, filter_known_peers
from peerlake.functions.clock import HOUR_US
from peerlake.operators.frames import filter_not_null
from peerlake.sources.scratch import materialize
from peerlake.sources.tables import Source, open_tables

FEATURES = ["arrival_hour", "weekend_share", "entries_per_day"]
_SATURDAY = 5


def attendance_habit_clusters(
    spark: SparkSession, source: Source, clusters: int = 4, min_days: int = 5
) -> DataFrame:
    """Cluster regular visitors by arrival time, weekend attendance and re-entries using k-means.

    Features are first scaled to unit variance so that they are weighted equally.
    """
    tables = open_tables(spark, source)
    peer_features = (
        filter_not_null(
            filter_entry_events(tables.door_events), "event_date", "time_us"
        )
        .groupBy("peer", "event_date")
        .agg(
            F.min("time_us").alias("arrival_us"),
            F.count_distinct("id").alias("entries"),
        )
        .groupBy("peer")
        .agg(
            F.count("*").alias("days"),
            (F.avg("arrival_us") / HOUR_US).alias("arrival_hour"),
            F.avg((F.weekday("event_date") >= _SATURDAY).cast("int")).alias(
                "weekend_share"
            ),
            F.avg("entries").alias("entries_per_day"),
        )
        .where(F.col("days") >= min_days)
    )
    peer_features = materialize(
        filter_known_peers(peer_features, tables.peers).select("peer", *FEATURES)
    )
    if peer_features.isEmpty():
        return peer_features.withColumn("cluster_id", F.lit(0))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct feature vectors than clusters.
        KMeans(k=clusters, seed=1, tol=0.01, solver="row", predictionCol="cluster_id"),
    ]
    model = Pipeline(stages=stages).fit(peer_features)
    return model.transform(peer_features).select(*peer_features.columns, "cluster_id")
