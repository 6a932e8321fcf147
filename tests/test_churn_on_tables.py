"""The churn queries on the sample tables agree with direct NumPy computations."""

import numpy as np
from pyspark.sql import functions as F

from basketry.operators.churn import FEATURES
from basketry.plans import queries
from compare import data_dir


def newton(z, y, c=1.0):
    x = np.hstack([z, np.ones((len(z), 1))])
    w = np.zeros(x.shape[1])
    reg = np.eye(x.shape[1]) / c
    reg[-1, -1] = 0.0
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + reg, x.T @ (p - y) + reg @ w)
    return w


def test_model_fit_matches_newton_on_standardised_features(spark):
    folder = data_dir("sf0.001")
    rows = queries.churn_standardise(spark, folder).orderBy("customer_id").collect()
    z = np.array([[r[c] for c in FEATURES] for r in rows])
    y = np.array([r.label for r in rows], dtype=float)
    expected = dict(zip(FEATURES + ["intercept"], newton(z, y)))
    got = {r.feature: r.coefficient for r in queries.churn_model_fit(spark, folder).collect()}
    assert set(got) == set(expected)
    for name, w in expected.items():
        assert abs(got[name] - w) <= 1e-5 * max(1.0, abs(w)), name


def test_reported_auc_is_the_rank_statistic(spark):
    folder = data_dir("sf0.001")
    split = queries.churn_split(spark, folder).where("is_test").select("customer_id")
    scored = queries.train_and_score_churn(spark, folder).join(split, "customer_id").collect()
    pos = np.array([r.churn_probability for r in scored if r.churn_actual])
    neg = np.array([r.churn_probability for r in scored if not r.churn_actual])
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    report = queries.churn_roc_auc(spark, folder).first()
    assert report.test_rows == len(scored)
    assert abs(report.auc - wins / (len(pos) * len(neg))) <= 1e-9
    importance = queries.churn_feature_importance(spark, folder).orderBy("importance_rank").collect()
    assert [r.coefficient for r in importance] == sorted((r.coefficient for r in importance), reverse=True)
    assert queries.score_with_saved_model(spark, folder).agg(F.count("*")).first()[0] == queries.churn_features(
        spark, folder
    ).count()
