"""Climate types of stations by k-means clustering of their monthly means.

Spark ML's distributed k-means runs on a feature vector of the twelve
monthly means; a missing month is filled with the station's annual mean so
that no station is left out.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopile.sources.tables import MONTHS


def climate_clusters(stations: DataFrame, k: int = 6, seed: int = 7,
                     max_iter: int = 50) -> DataFrame:
    """Each station with its cluster, the distance to the cluster centre and the centre's mean."""
    filled = stations.select("Country", "City", "Year",
                             *[F.coalesce(F.col(m), F.col("Year")).alias(m) for m in MONTHS])
    features = VectorAssembler(inputCols=MONTHS, outputCol="features").transform(filled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(features)
    centers = model.clusterCenters()
    spark = stations.sparkSession
    center_rows = [(i, [float(x) for x in c]) for i, c in enumerate(centers)]
    center_df = spark.createDataFrame(center_rows, "cluster INT, center ARRAY<DOUBLE>")
    assigned = model.transform(features).withColumn("cluster", F.col("cluster").cast("int"))
    feats = vector_to_array(F.col("features"))
    distance = F.sqrt(F.aggregate(
        F.zip_with(feats, F.col("center"), lambda a, b: (a - b) * (a - b)), F.lit(0.0),
        lambda acc, x: acc + x))
    mean_of_center = F.aggregate(F.col("center"), F.lit(0.0), lambda acc, x: acc + x) / F.lit(12.0)
    return (assigned.join(F.broadcast(center_df), "cluster")
            .select("Country", "City", "Year", "cluster",
                    distance.alias("center_distance"),
                    mean_of_center.alias("cluster_mean_temp")))
