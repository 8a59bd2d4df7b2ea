"""Forests of fully grown trees: what they fit, and that large nodes are split over all tasks."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tillcast.operators import forest


@pytest.fixture
def rows(spark):
    """Labels that follow from two features; the third is noise."""
    frame = spark.range(2000).select("id", (F.col("id") % 40).alias("a"), (F.col("id") % 37).cast("double").alias("b"),
                                     (F.xxhash64("id") % 50).alias("noise"))
    return frame.withColumn("y", F.when(F.col("a") < 20, F.col("b")).otherwise(100.0 - F.col("b")))


def fit(rows, **settings):
    settings = {"n_trees": 8, "max_depth": 30, "feature_subset": "all", "max_bins": 64, "seed": 42} | settings
    return forest.DeepForest(["a", "b", "noise"], "y", "yhat", **settings).fit(rows)


def worst(model, rows):
    return model.transform(rows).agg(F.max(F.abs(F.col("y") - F.col("yhat")))).first()[0]


def test_trees_grow_until_labels_are_alike(rows):
    model = fit(rows)
    assert model.transform(rows).count() == 2000
    assert worst(model, rows) < 1e-9
    assert worst(fit(rows, max_depth=1), rows) > 10


def test_large_nodes_are_split_before_tasks_grow_the_rest(rows, monkeypatch):
    monkeypatch.setattr(forest, "TASK_ROWS", 300)
    model = fit(rows)
    parts = model.trees.where("node >= 0").groupBy("tree").count().collect()
    assert len(parts) == 8 and all(r["count"] > 3 for r in parts)
    assert worst(model, rows) < 1e-9


def test_a_saved_forest_predicts_the_same(rows, tmp_path):
    noisy = rows.withColumn("y", F.col("y") + F.col("id") % 7)
    model = PipelineModel([fit(noisy, feature_subset="sqrt")])
    model.write().save(str(tmp_path / "forest"))
    again = PipelineModel.load(str(tmp_path / "forest"))
    assert sorted(again.transform(noisy).collect()) == sorted(model.transform(noisy).collect())


def test_repeated_rows_are_drawn_each_for_itself():
    import numpy as np
    keys = np.arange(20_000) * 7919
    for copies in (1, 5, 4000):
        drawn = forest.drawn(keys, np.full(len(keys), copies), tree=3, seed=42)
        assert drawn.mean() == pytest.approx(copies, rel=0.02) and drawn.var() == pytest.approx(copies, rel=0.05)


def test_rows_that_fit_in_a_task_are_not_dealt_out_for_every_tree(rows, monkeypatch):
    monkeypatch.setattr(forest.DeepForest, "_dealt", None)
    assert worst(fit(rows, n_trees=60), rows) < 1e-9
