"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyhouse.plans.model import open_model
from tallyhouse.reports.customers import compute_rfm_metrics

# Log-transform the features so that a few very large accounts don't dominate the clusters.
FEATURES = (
    "array(log1p(recency_days), ln(total_orders), log1p(greatest(total_sales, 0)))"
)


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers who have orders, using k-means on standardized RFM features."""
    rfm_df = compute_rfm_metrics(open_model(spark, data_dir))
    if len(rfm_df.take(2)) < 2:
        return rfm_df.withColumn("segment", lit(0))
    features_df = rfm_df.withColumn("logarithms", array_to_vector(expr(FEATURES)))
    stages = [
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
        KMeans(k=segments, seed=seed, tol=0.01, predictionCol="segment"),
    ]
    segmented_df = Pipeline(stages=stages).fit(features_df).transform(features_df)
    return segmented_df.select(*rfm_df.columns, "segment")
