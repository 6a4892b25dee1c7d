"""Logistic regression on categorical features."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.session import scratch_folder
from tallyhouse.storage.scratch import materialize


def with_probability(
    df: DataFrame,
    output_col: str,
    train_df: DataFrame,
    label_col: str,
    feature_cols: Collection[str],
) -> DataFrame:
    """Train on ``train_df`` and add to ``df`` the probability that ``label_col`` is true.

    Training rows are counted once per combination of the string columns ``feature_cols``, and the
    solver iterates over the counts. If the training data has only one class, the probability is
    that label (0 or 1). If it has no labeled rows, the probability is 0.5.
    """
    label = col(label_col).cast("double").alias("label")
    counts_df = materialize(
        train_df.groupBy(*feature_cols, label).count().where("label IS NOT NULL")
    )
    min_label, max_label = counts_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return df.withColumn(output_col, lit(0.5 if min_label is None else min_label))
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=4096
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.002, maxIter=30, tol=1e-4
    )
    # Save and reload: a freshly fitted model references its session and can't be sent to tasks.
    model_path = scratch_folder(df.sparkSession, f"{output_col}-model")
    regression.fit(hasher.transform(counts_df)).save(model_path)
    predictions_df = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(df)
    )
    return predictions_df.withColumn(output_col, vector_to_array("probability")[1])
