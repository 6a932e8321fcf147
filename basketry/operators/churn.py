"""Churn model: features, a reproducible stratified split, standardisation, an L2
logistic regression fitted by MLlib, hold-out metrics and a reloadable model.

Rows never leave the executors: the split ranks customers by a seeded hash
with the distributed ranking operator, the scaler is a handful of means and
deviations from one aggregation, the fit is MLlib's distributed L-BFGS, and the
metrics are aggregates. The saved model is a `PipelineModel` whose first stage
bakes the scaler statistics into SQL, so scoring needs nothing else.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.ranking import with_global_rank

# Recency and r_score define the label, so they are left out of the features.
FEATURES = [
    "frequency",
    "monetary",
    "avg_order_value",
    "unique_products",
    "customer_age_days",
    "f_score",
    "m_score",
]

FEATURE_ROW_COLUMNS = [
    "customer_id",
    "recency_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "unique_products",
    "customer_age_days",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
]


class TrainingDataError(ValueError):
    """The training rows cannot support a fit (empty, or a class missing)."""


def churn_features(segments: DataFrame, label: Column | None = None) -> DataFrame:
    """Modelling rows: customers older than a day, RFM features and the churn label."""
    label = F.col("is_churned") if label is None else label
    return segments.where(F.col("customer_age_days") > 0).select(
        *FEATURE_ROW_COLUMNS, label.alias("label")
    )


def churn_rate(features: DataFrame) -> DataFrame:
    """Modelling customers and the unrounded share labelled churned (NULL when none)."""
    return features.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("label").cast("double")).alias("churn_rate"),
    )


def feature_matrix(features: DataFrame) -> DataFrame:
    """The seven features as doubles with NULL read as 0, and a 0/1 label."""
    return features.select(
        "customer_id",
        *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES),
        F.col("label").cast("bigint").alias("label"),
    )


# ---------------------------------------------------------------------------
# Split
# ---------------------------------------------------------------------------
def _allocate(counts: dict, test_fraction: float) -> dict:
    """Test rows per label: ceil(f x n) in all, each within 1 of its proportional share."""
    n = sum(counts.values())
    total = math.ceil(Fraction(str(test_fraction)) * n)
    shares = {k: Fraction(total * v, n) for k, v in counts.items()}
    alloc = {k: math.floor(s) for k, s in shares.items()}
    leftover = total - sum(alloc.values())
    for k in sorted(shares, key=lambda k: (-(shares[k] - alloc[k]), str(k)))[:leftover]:
        alloc[k] += 1
    return alloc


def stratified_split(
    features: DataFrame, test_fraction: float = 0.2, seed: int = 42, label: str = "label"
) -> DataFrame:
    """(customer_id, label, is_test): a seeded stratified split, same for any row order.

    Within each label customers are ranked by xxhash64(seed, customer_id) and
    the first ones, up to the label's share of ceil(test_fraction x n), are test.
    """
    counts = {r[0]: r[1] for r in features.groupBy(label).count().collect()}
    if any(k is None for k in counts):
        raise TrainingDataError("labels must not be NULL")
    for value in (False, True):
        if counts.get(value, 0) < 2:
            raise TrainingDataError(
                f"label {value} has {counts.get(value, 0)} rows; a stratified split needs at least 2"
            )
    alloc = _allocate(counts, test_fraction)
    keyed = features.select("customer_id", F.col(label).alias("label")).withColumn(
        "_h", F.xxhash64(F.lit(seed), F.col("customer_id"))
    )
    ranked = with_global_rank(keyed, [F.col("_h").asc(), F.col("customer_id").asc()], "_r", within=["label"])
    cutoff = F.when(F.col("label"), F.lit(alloc[True])).otherwise(F.lit(alloc[False]))
    return ranked.select("customer_id", "label", (F.col("_r") < cutoff).alias("is_test"))


# ---------------------------------------------------------------------------
# Standardisation and the model pipeline
# ---------------------------------------------------------------------------
def scaler_stats(matrix: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each feature (0 deviation -> 1)."""
    row = matrix.agg(
        *(F.avg(c).alias(f"m_{c}") for c in FEATURES),
        *(F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES),
    ).first()
    stats = {}
    for c in FEATURES:
        mean, sd = row[f"m_{c}"], row[f"s_{c}"]
        if mean is None:
            raise TrainingDataError("cannot standardise features of an empty training set")
        stats[c] = (float(mean), float(sd) if sd else 1.0)
    return stats


def _z_sql(stats: dict[str, tuple[float, float]]) -> str:
    parts = [
        f"(COALESCE(CAST({c} AS DOUBLE), 0D) - {mean!r}D) / {sd!r}D AS z_{c}"
        for c, (mean, sd) in stats.items()
    ]
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def standardise(matrix: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """z-scores of the seven features with the given statistics; label unchanged."""
    z = SQLTransformer(statement=_z_sql(stats)).transform(matrix)
    return z.select("customer_id", *(F.col(f"z_{c}").alias(c) for c in FEATURES), "label")


@dataclass
class FittedChurnModel:
    model: PipelineModel
    stats: dict[str, tuple[float, float]]
    train_rows: int

    @property
    def coefficients(self) -> list[tuple[str, float]]:
        lr = self.model.stages[-1]
        return list(zip(FEATURES, lr.coefficients.toArray().tolist()))

    @property
    def intercept(self) -> float:
        return float(self.model.stages[-1].intercept)


def _require_both_labels(matrix: DataFrame) -> int:
    """The number of training rows, which must hold both labels."""
    label_counts = {r[0]: r[1] for r in matrix.groupBy("label").count().collect()}
    if not label_counts:
        raise TrainingDataError("no training rows")
    if len(label_counts) < 2:
        raise TrainingDataError(f"training labels hold a single class: {sorted(label_counts)}")
    return sum(label_counts.values())


def fit_churn_model(
    train: DataFrame, inverse_regularisation: float = 1.0, max_iter: int = 1000, tol: float = 1e-10
) -> FittedChurnModel:
    """Fit scaler and L2 logistic regression on feature rows (churn_features shape).

    Minimises 0.5·|w|² + C·Σ logloss with an unpenalised intercept: MLlib's
    objective (1/n)·Σ logloss + (λ/2)·|w|² with λ = 1 / (C·n).
    """
    matrix = feature_matrix(train)
    n = _require_both_labels(matrix)
    stats = scaler_stats(matrix)
    pipeline = Pipeline(
        stages=[
            SQLTransformer(statement=_z_sql(stats)),
            VectorAssembler(inputCols=[f"z_{c}" for c in FEATURES], outputCol="features"),
            LogisticRegression(
                featuresCol="features",
                labelCol="label_value",
                regParam=1.0 / (inverse_regularisation * n),
                elasticNetParam=0.0,
                standardization=False,
                fitIntercept=True,
                maxIter=max_iter,
                tol=tol,
            ),
        ]
    )
    train_rows = matrix.withColumn("label_value", F.col("label").cast("double"))
    return FittedChurnModel(pipeline.fit(train_rows), stats, n)


def fit_random_forest(train: DataFrame, seed: int = 42, trees: int = 100, depth: int = 6, parts: int = 32) -> PipelineModel:
    """A random forest on the same feature rows, to compare the logistic model with.

    Samples of rows are drawn per partition, so rows are first dealt to `parts` by customer and put in
    order: the same rows and seed give the same forest.
    """
    matrix = feature_matrix(train)
    _require_both_labels(matrix)
    rows = matrix.repartition(parts, "customer_id").sortWithinPartitions("customer_id").withColumn("label_value", F.col("label").cast("double"))
    forest = RandomForestClassifier(featuresCol="features", labelCol="label_value", numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def compare_models(spark, models: dict[str, tuple[list[tuple[str, float]], float]], test_rows: int) -> DataFrame:
    """One row per model and feature from each model's feature importances and hold-out ROC area."""
    rows = []
    for model, (importances, auc) in models.items():
        ordered = sorted(importances, key=lambda kv: (-kv[1], kv[0]))
        rows += [(model, name, float(w), rank, auc, test_rows) for rank, (name, w) in enumerate(ordered, 1)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, importance_rank bigint, auc double, test_rows bigint")


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(customer_id, churn_probability, churn_predicted, churn_actual) for every feature row."""
    matrix = feature_matrix(features).withColumn("churn_actual", F.col("label") == 1)
    scored = model.transform(matrix.withColumnRenamed("label", "label_value"))
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "customer_id",
        prob.alias("churn_probability"),
        F.when(prob > 0.5, 1).otherwise(0).cast("bigint").alias("churn_predicted"),
        "churn_actual",
    )


def coefficients_table(spark, fitted: FittedChurnModel, with_intercept: bool = True) -> DataFrame:
    rows = [(name, float(w)) for name, w in fitted.coefficients]
    if with_intercept:
        rows.append(("intercept", fitted.intercept))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def feature_importance(spark, fitted: FittedChurnModel) -> DataFrame:
    """Coefficients of the standardised features, ranked from most churn-raising."""
    ordered = sorted(fitted.coefficients, key=lambda kv: -kv[1])
    rows = [(name, float(w), i + 1) for i, (name, w) in enumerate(ordered)]
    return spark.createDataFrame(rows, "feature string, coefficient double, importance_rank bigint")


# ---------------------------------------------------------------------------
# Hold-out metrics
# ---------------------------------------------------------------------------
def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def classification_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support for Active and Churned, accuracy, macro and weighted means.

    `scored` needs churn_actual (boolean) and churn_predicted (0/1). A zero
    denominator gives 0.
    """
    actual, pred = F.col("churn_actual"), F.col("churn_predicted") == 1
    c = scored.agg(
        F.count_if(actual & pred).alias("tp"),
        F.count_if(~actual & pred).alias("fp"),
        F.count_if(actual & ~pred).alias("fn"),
        F.count_if(~actual & ~pred).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn

    def f1(p: Column, r: Column) -> Column:
        return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    p0, r0, s0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp), tn + fp
    p1, r1, s1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn), tp + fn
    f0, f1_ = f1(p0, r0), f1(p1, r1)

    def weighted(a: Column, b: Column) -> Column:
        return _ratio(a * s0 + b * s1, n)

    def row(label: str, p, r, f, s) -> Column:
        return F.struct(
            F.lit(label).alias("row_label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("bigint").alias("support"),
        )

    null = F.lit(None).cast("double")
    rows = F.array(
        row("Active", p0, r0, f0, s0),
        row("Churned", p1, r1, f1_, s1),
        row("accuracy", null, null, _ratio(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1_), n),
    )
    return c.select(F.inline(rows))


def roc_auc(scored: DataFrame, label_col: str = "churn_actual", bins: int = 0) -> float:
    """Area under the ROC curve of churn_probability; exact (ties count one half) when bins=0."""
    data = scored.select(
        F.col("churn_probability").alias("score"), F.col(label_col).cast("double").alias("y")
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="y", metricName="areaUnderROC", numBins=bins
    )
    return float(evaluator.evaluate(data))
