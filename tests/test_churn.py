"""Churn model: objective parity with a NumPy Newton solve, metrics, split and persistence."""

import math
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from basketry.operators import churn as ch


def seeded_rows(n=400, seed=7):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * [1.0, 3.0, 0.5] + [0.0, 10.0, -1.0]
    logits = 0.8 * x[:, 0] - 0.4 * (x[:, 1] - 10) + 1.5 * (x[:, 2] + 1) - 0.3
    y = rng.random(n) < 1 / (1 + np.exp(-logits))
    rows = []
    for i in range(n):
        rows.append((f"c{i:04d}", float(x[i, 0]), float(x[i, 1]), float(x[i, 2]), 1.0, 2.0, 3.0, 4.0, bool(y[i])))
    return rows, x, y


def feature_frame(spark, rows):
    cols = ", ".join(f"{c} double" for c in ch.FEATURES)
    return spark.createDataFrame(rows, f"customer_id string, {cols}, label boolean")


def newton(x, y, c=1.0):
    mean, sd = x.mean(axis=0), x.std(axis=0)
    sd[sd == 0] = 1.0
    z = np.hstack([(x - mean) / sd, np.ones((len(x), 1))])
    w = np.zeros(z.shape[1])
    reg = np.eye(z.shape[1]) / c
    reg[-1, -1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        grad = z.T @ (p - y) + reg @ w
        hess = z.T @ (z * (p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(hess, grad)
    return w


def test_fit_matches_newton(spark):
    rows, x, y = seeded_rows()
    fitted = ch.fit_churn_model(feature_frame(spark, rows))
    full_x = np.array([r[1:8] for r in rows])
    expected = newton(full_x, y.astype(float))
    got = np.array([w for _, w in fitted.coefficients] + [fitted.intercept])
    assert np.allclose(got, expected, atol=1e-5), (got, expected)


def test_fit_fails_clearly(spark):
    rows, _, _ = seeded_rows(20)
    one_class = [r[:-1] + (True,) for r in rows]
    with pytest.raises(ch.TrainingDataError, match="single class"):
        ch.fit_churn_model(feature_frame(spark, one_class))
    with pytest.raises(ch.TrainingDataError, match="no training rows"):
        ch.fit_churn_model(feature_frame(spark, []))


def test_saved_model_scores_the_same(spark):
    rows, _, _ = seeded_rows(120)
    features = feature_frame(spark, rows)
    fitted = ch.fit_churn_model(features)
    before = {r.customer_id: r.churn_probability for r in ch.predict(fitted.model, features).collect()}
    path = tempfile.mkdtemp(prefix="basketry-model-") + "/model"
    fitted.model.write().save(path)
    after = {r.customer_id: r.churn_probability for r in ch.predict(PipelineModel.load(path), features).collect()}
    assert before.keys() == after.keys()
    assert max(abs(before[k] - after[k]) for k in before) <= 1e-12


def test_metrics_fixture(spark):
    scored = spark.createDataFrame(
        [("a", 0.1, False), ("b", 0.6, False), ("c", 0.6, True), ("d", 0.9, True)],
        "customer_id string, churn_probability double, churn_actual boolean",
    ).withColumn("churn_predicted", (F.col("churn_probability") > 0.5).cast("bigint"))
    assert ch.roc_auc(scored) == pytest.approx(0.875)
    report = {r.row_label: r for r in ch.classification_report(scored).collect()}
    assert report["accuracy"].f1 == pytest.approx(0.75) and report["accuracy"].precision is None
    assert report["Churned"].precision == pytest.approx(2 / 3) and report["Churned"].recall == 1.0
    assert report["Active"].recall == 0.5 and report["Active"].support == 2
    assert report["weighted avg"].support == 4


def test_stratified_split(spark):
    rows, _, y = seeded_rows(403)
    features = feature_frame(spark, rows)
    split = ch.stratified_split(features, 0.2, 42)
    n, n_test = 403, math.ceil(0.2 * 403)
    got = split.groupBy("label").agg(F.sum(F.col("is_test").cast("int")).alias("t"), F.count("*").alias("n")).collect()
    assert sum(r.t for r in got) == n_test
    for r in got:
        assert abs(r.t - n_test * r.n / n) <= 1
    again = ch.stratified_split(features.repartition(5).orderBy(F.rand(3)), 0.2, 42)
    assert sorted(split.where("is_test").select("customer_id").collect()) == sorted(
        again.where("is_test").select("customer_id").collect()
    )


def test_split_needs_two_rows_per_label(spark):
    rows, _, _ = seeded_rows(10)
    rows = [r[:-1] + (i == 0,) for i, r in enumerate(rows)]
    with pytest.raises(ch.TrainingDataError, match="at least 2"):
        ch.stratified_split(feature_frame(spark, rows))
