"""Tests for driver memory retention in long-running corpus jobs."""

from __future__ import annotations

import platform

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import col

from tallyhouse.llm import steps
from tallyhouse.llm.secret_scan import TreeNode, SecretForest, fit_secret_forest
from tallyhouse.llm.starter_findings import generate_synthetic_findings
from tallyhouse.session import return_freed_memory
from tests.comparison import create_df


def test_each_step_releases_freed_memory(spark, monkeypatch):
    release_results = []
    monkeypatch.setattr(
        steps,
        "return_freed_memory",
        lambda session: release_results.append(return_freed_memory(session)),
    )
    with steps.passing_steps(spark) as step:
        assert step(steps.stored(spark.range(3))).count() == 3
    assert release_results == [platform.libc_ver()[0] == "glibc"] * 2


def test_forest_training_data_has_truncated_lineage(spark, monkeypatch):
    original_fit = RandomForestClassifier.fit
    plans = []

    def fit_spy(classifier, training_df):
        plans.append(training_df._jdf.queryExecution().analyzed().toString())
        return original_fit(classifier, training_df)

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_spy)
    assert (
        len(
            fit_secret_forest(
                generate_synthetic_findings(spark, 50), trees=2, depth=2
            ).trees
        )
        == 2
    )
    assert len(plans) == 1 and len(plans[0]) < 1000


def test_forest_averages_votes_from_trees_of_different_depths(spark):
    upper_nodes = (
        TreeNode(0, 1.5, 1, 2),
        TreeNode(at_most=1, above=1),
        TreeNode(1, 0.0, 3, 4),
    )
    leaves = TreeNode(at_most=3, above=3, vote=1), TreeNode(at_most=4, above=4)
    forest = SecretForest(((TreeNode(vote=1),), upper_nodes + leaves), 2)
    features = [[1.5, 0.0], [2.0, 0.0], [2.0, 0.1]]
    features_df = create_df(spark, "features array<array<double>>", [(features,)])
    assert features_df.select(forest.votes(col("features"))).first()[0] == [
        0.5,
        1.0,
        0.5,
    ]
