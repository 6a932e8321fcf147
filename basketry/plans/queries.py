"""Named queries over a folder of input tables.

Every function takes a session and the folder holding the Parquet tables
(`invoice_lines.parquet`, `invoice_lines_raw.parquet`, `sheet_rows.parquet`,
`campaign_windows.parquet`) and returns a DataFrame, with the run settings in
`settings.DEFAULT`. They are thin compositions of the operators; the work is
planned and run by Spark when the result is consumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.dates import month_ends
from basketry.operators import affinity, flows, lifetime, restatements, returns
from basketry.operators import campaigns as camp
from basketry.operators import churn as ch
from basketry.operators import cohorts as coh
from basketry.operators import customers as cust
from basketry.operators import reports as rep
from basketry.operators import rfm
from basketry.operators import snapshots as snap
from basketry.operators import staging as stg
from basketry.plans import jobs
from basketry.plans.settings import DEFAULT, RetailSettings
from basketry.session import ensure_checkpointing, scratch_folder
from basketry.sources import workbooks as wb
from basketry.sources.tables import Releases, TableStore, read_table


# ---------------------------------------------------------------------------
# Inputs
# ---------------------------------------------------------------------------
def staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def clean(spark: SparkSession, data_dir: str, s: RetailSettings = DEFAULT) -> DataFrame:
    return stg.clean_lines(staged_lines(spark, data_dir), s.cancel_prefix)


def profile(spark: SparkSession, data_dir: str, s: RetailSettings = DEFAULT) -> DataFrame:
    return cust.customer_profile(clean(spark, data_dir, s), s.as_of, s.churn_days)


def scored(spark: SparkSession, data_dir: str, s: RetailSettings = DEFAULT) -> DataFrame:
    return rfm.score_customers(profile(spark, data_dir, s), s.tiles, s.weights)


def holiday_uplift_exact(spark: SparkSession, data_dir: str, s: RetailSettings = DEFAULT) -> DataFrame:
    return camp.campaign_uplift_exact(clean(spark, data_dir, s), s.holiday)


# ---------------------------------------------------------------------------
# Staging and load reports
# ---------------------------------------------------------------------------
def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales lines (customer, not cancelled, positive quantity and price) with exact revenue."""
    return clean(spark, data_dir)


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines per quality status with their share, for the load report."""
    return stg.quality_audit(staged_lines(spark, data_dir), DEFAULT.cancel_prefix)


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last invoice timestamp over lines that carry a customer."""
    return stg.date_range(staged_lines(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five countries with most lines among lines that carry a customer."""
    return stg.top_countries(staged_lines(spark, data_dir), 5)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: raw and clean lines, clean share, customers, leading country share."""
    return stg.dataset_summary(staged_lines(spark, data_dir), DEFAULT.cancel_prefix)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines_raw")


def normalise_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export rows renamed to staged columns with parsed quantity, price and date."""
    return stg.normalise_lines(raw_lines(spark, data_dir), keep=stg.DELIVERY_KEYS)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the quarantine table and returns what was stored."""
    return jobs.write_quarantine(raw_lines(spark, data_dir), _store(spark, "quarantine"))


def validate_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each of the eight required raw columns exists, and its type."""
    return stg.raw_schema_report(raw_lines(spark, data_dir))


def quality_audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality status counts and shares per export delivery, to catch bad files early."""
    return stg.quality_audit_by_delivery(normalise_lines(spark, data_dir), DEFAULT.cancel_prefix)


def merge_export_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges every delivery into a staged table in one commit and returns what was stored."""
    return jobs.merge_delivery_batch(raw_lines(spark, data_dir), _store(spark, "deliveries"))


# ---------------------------------------------------------------------------
# Customer tables
# ---------------------------------------------------------------------------
def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer cohort, recency, frequency, spend, breadth, tenure and churn label."""
    return profile(spark, data_dir)


def customer_profile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer profile as it stood at mid-year, from lines dated up to then."""
    day = DEFAULT.mid_year
    return cust.customer_profile(
        cust.lines_up_to(clean(spark, data_dir), day), day, DEFAULT.churn_days
    )


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's invoice-months tagged with cohort month and months since acquisition."""
    return coh.cohort_activity(clean(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each monthly cohort active in each later month."""
    return coh.cohort_retention(clean(spark, data_dir))


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention pivoted: one row per cohort, periods 0-12 as columns."""
    return coh.retention_matrix(cohort_retention(spark, data_dir))


def cohort_retention_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention from HyperLogLog distinct counts, for very long histories."""
    return coh.cohort_retention_approx(clean(spark, data_dir))


def monthly_activity_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, invoices, active and new customers and lines."""
    return coh.monthly_activity(clean(spark, data_dir))


def monthly_active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active customers per month."""
    return coh.monthly_active_customers_approx(clean(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 1-4 recency, frequency and monetary quartile scores, cell code and weighted score."""
    return rfm.rfm_scores(scored(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's RFM segment with the profile fields the dashboard shows."""
    return rfm.rfm_segments(scored(spark, data_dir))


def rfm_quartile_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartile boundaries of recency, frequency and monetary."""
    return rfm.quartile_bounds(profile(spark, data_dir))


def rfm_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores from approximate quartile boundaries; equal values score alike."""
    # Both steps read the stored metrics, so the lines are aggregated once.
    ensure_checkpointing(spark)
    prof = profile(spark, data_dir).select("customer_id", *rfm.RFM_METRICS).checkpoint()
    bounds = rfm.collect_bounds(rfm.quartile_bounds(prof))
    return rfm.approx_scores(prof, bounds, DEFAULT.weights)


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and percent share per RFM segment."""
    return rep.segment_distribution(rfm_segments(spark, data_dir))


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churned customers and churn percentage per RFM segment."""
    return rep.churn_rate_by(rfm_segments(spark, data_dir), "segment")


def churn_rate_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churned customers and churn percentage per acquisition month."""
    return rep.churn_rate_by(profile(spark, data_dir), "cohort_month")


def net_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's revenue with cancellations netted against the sales they reverse."""
    return returns.net_customer_revenue(staged_lines(spark, data_dir), DEFAULT.cancel_prefix)


def survival_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each segment's customers still buying after so many days."""
    return lifetime.survival_curves(rfm_segments(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend so far and the spend still to come of every customer, from cohort retention."""
    months = coh.customer_month_pairs(clean(spark, data_dir))
    return lifetime.customer_lifetime_value(
        profile(spark, data_dir), months, coh.retention_from_pairs(months), DEFAULT.as_of
    )


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products most often bought by the same customers, for every product."""
    return affinity.product_affinity(affinity.purchases(clean(spark, data_dir)))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products for every customer that go with what they bought and that they never bought."""
    ensure_checkpointing(spark)
    bought = affinity.purchases(clean(spark, data_dir)).checkpoint()
    return affinity.recommend_products(bought, affinity.product_affinity(bought))


def rolling_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, churned, returned and active customers of every month under a rolling 90-day window."""
    return flows.rolling_churn(clean(spark, data_dir), DEFAULT.as_of, DEFAULT.churn_days)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each export delivery changed the revenue of the months already reported."""
    return restatements.revenue_restatements(normalise_lines(spark, data_dir), DEFAULT.cancel_prefix)


# ---------------------------------------------------------------------------
# Campaigns
# ---------------------------------------------------------------------------
def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer orders and revenue before and after the holiday campaign, and the response."""
    return camp.campaign_uplift(clean(spark, data_dir), DEFAULT.holiday)


def campaign_uplift_whole_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holiday comparison with windows covering their whole last day."""
    return camp.campaign_uplift(clean(spark, data_dir), DEFAULT.holiday, whole_end_day=True)


def campaign_uplift_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """The before-and-after comparison for every campaign in the campaign table."""
    campaigns = read_table(spark, data_dir, "campaign_windows")
    return camp.campaign_uplift_by_campaign(clean(spark, data_dir), campaigns)


def uplift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, total and mean revenue uplift per campaign response."""
    return camp.uplift_summary(holiday_uplift_exact(spark, data_dir))


def uplift_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign response per RFM segment: customers, total and mean revenue uplift."""
    joined = rep.uplift_with_segments(
        holiday_uplift_exact(spark, data_dir), rfm_segments(spark, data_dir)
    )
    return camp.uplift_summary(joined, by=["segment"])


# ---------------------------------------------------------------------------
# Snapshots and backtests
# ---------------------------------------------------------------------------
def trend_days(s: RetailSettings = DEFAULT) -> list[dt.date]:
    """Month ends of the trend window plus the analysis day."""
    return sorted(set(month_ends(s.trend_first_month_end, s.trend_last_month_end)) | {s.as_of})


def snapshot_segments(spark: SparkSession, data_dir: str, days: list[dt.date]) -> DataFrame:
    """Segments of every customer at each snapshot day (exact tiles per day)."""
    profiles = snap.snapshot_profiles(clean(spark, data_dir), days, DEFAULT.churn_days)
    scored_days = rfm.score_customers(profiles, DEFAULT.tiles, DEFAULT.weights, within=["as_of"])
    return scored_days.select("as_of", "customer_id", rfm.assign_segment().alias("segment"))


def segment_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment sizes at every month end, re-scoring the base as it stood each time."""
    return (
        snapshot_segments(spark, data_dir, trend_days())
        .groupBy("as_of", "segment")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers moved between segments from mid-year to the analysis day."""
    first, second = DEFAULT.mid_year, DEFAULT.as_of
    segs = snapshot_segments(spark, data_dir, [first, second])
    pairs = segs.groupBy("customer_id").agg(
        F.max(F.when(F.col("as_of") == F.lit(first), F.col("segment"))).alias("segment_from"),
        F.max(F.when(F.col("as_of") == F.lit(second), F.col("segment"))).alias("segment_to"),
    )
    return (
        pairs.where(F.col("segment_to").isNotNull())
        .select(F.coalesce("segment_from", F.lit("(none)")).alias("segment_from"), "segment_to")
        .groupBy("segment_from", "segment_to")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    )


def churn_label_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 90-day churn label at an earlier day against what customers did next."""
    outcomes = snap.churn_label_outcomes(
        clean(spark, data_dir),
        DEFAULT.label_backtest_day,
        DEFAULT.label_horizon_days,
        DEFAULT.churn_days,
    )
    return outcomes.groupBy("is_churned", "returned").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")
    )


# ---------------------------------------------------------------------------
# Workbooks, load and marts jobs (outputs go to a fresh folder under the
# session's shared checkpoint folder)
# ---------------------------------------------------------------------------
def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, scratch_folder(spark, purpose))


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_rows")


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-sheet workbook rows as raw all-string lines, cells matched by header name."""
    return wb.read_workbooks(sheet_rows(spark, data_dir))


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook lines normalised and published as the staged lines table."""
    return jobs.ingest_workbooks(sheet_rows(spark, data_dir), _store(spark, "ingest"))


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines (or workbooks when there are none) normalised and published."""
    return jobs.load_staging(
        raw_lines(spark, data_dir), sheet_rows(spark, data_dir), _store(spark, "staging")
    )


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds and publishes the six customer tables; returns their row counts."""
    return jobs.build_marts(staged_lines(spark, data_dir), _store(spark, "marts"))


# ---------------------------------------------------------------------------
# Churn model
# ---------------------------------------------------------------------------
def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling rows: customers older than a day with RFM features and the churn label."""
    return ch.churn_features(rfm_segments(spark, data_dir))


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling customers and the share labelled churned."""
    return ch.churn_rate(churn_features(spark, data_dir))


def churn_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven model features with NULL as 0, and a 0/1 label."""
    return ch.feature_matrix(churn_features(spark, data_dir))


def churn_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded stratified 80/20 train-test split of the modelling customers."""
    return ch.stratified_split(churn_features(spark, data_dir), DEFAULT.test_fraction, DEFAULT.seed)


def churn_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven features as z-scores over all modelling customers."""
    matrix = churn_feature_matrix(spark, data_dir)
    return ch.standardise(matrix, ch.scaler_stats(matrix))


def churn_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and intercept of the L2 logistic model fitted on all modelling customers."""
    fitted = ch.fit_churn_model(churn_features(spark, data_dir), DEFAULT.inverse_regularisation)
    return ch.coefficients_table(spark, fitted)


def _churn_run(spark: SparkSession, data_dir: str) -> tuple[jobs.ChurnRun, TableStore, DataFrame]:
    """Train on the folder's current lines; returns the run, its stored tables and the features."""
    store = _store(spark, "churn")
    features = store.replace(churn_features(spark, data_dir), "churn_features")
    return jobs.train_and_score_churn(features, store), store, features


def train_and_score_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole churn job: split, fit, evaluate, save the model and publish predictions."""
    return _churn_run(spark, data_dir)[0].predictions


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reloads the saved churn model and scores every modelling customer."""
    _, store, features = _churn_run(spark, data_dir)
    return jobs.score_with_saved_model(features, store)


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised coefficients of the trained model, most churn-raising first."""
    return _churn_run(spark, data_dir)[1].read("churn_feature_importance")


def churn_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out precision, recall, F1 and support per class, accuracy and averages."""
    return _churn_run(spark, data_dir)[1].read("churn_classification_report")


def churn_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact hold-out ROC area of the churn model."""
    return _churn_run(spark, data_dir)[1].read("churn_roc_auc")


def churn_roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out ROC area from scores grouped into 1000 bins."""
    run, store, _ = _churn_run(spark, data_dir)
    split = store.read("churn_split")
    test = run.predictions.join(split.where(F.col("is_test")).select("customer_id"), "customer_id")
    bins = 1000
    auc = ch.roc_auc(test, bins=bins)
    return spark.createDataFrame(
        [(auc, test.count(), bins)], "auc double, test_rows bigint, bins bigint"
    )


def churn_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out ROC area and feature importances of a random forest beside the logistic model."""
    run, store, features = _churn_run(spark, data_dir)
    split = store.read("churn_split").select("customer_id", "is_test")
    labelled = features.join(split, "customer_id")
    forest = ch.fit_random_forest(labelled.where(~F.col("is_test")), DEFAULT.seed)
    logistic = store.read("churn_roc_auc").first()
    forest_auc = ch.roc_auc(ch.predict(forest, labelled.where("is_test")))
    importances = zip(ch.FEATURES, forest.stages[-1].featureImportances.toArray().tolist())
    return ch.compare_models(
        spark,
        {
            "logistic_regression": ([(name, abs(w)) for name, w in run.fitted.coefficients], logistic.auc),
            "random_forest": (list(importances), forest_auc),
        },
        logistic.test_rows,
    )


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer spend, frequency, segment and churn probability."""
    predictions = _churn_run(spark, data_dir)[0].predictions
    return rfm_segments(spark, data_dir).join(predictions, "customer_id").select(
        "customer_id", "monetary", "frequency", "segment", "churn_probability", "churn_predicted"
    )


def churn_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the profile at the backtest day and score who then stayed away for 90 days."""
    day, horizon = DEFAULT.label_backtest_day, DEFAULT.label_horizon_days
    lines = clean(spark, data_dir)
    prof = cust.customer_profile(cust.lines_up_to(lines, day), day, DEFAULT.churn_days)
    segments = rfm.rfm_segments(rfm.score_customers(prof, DEFAULT.tiles, DEFAULT.weights))
    outcomes = snap.churn_label_outcomes(lines, day, horizon, DEFAULT.churn_days).select(
        "customer_id", (~F.col("returned")).alias("lapsed")
    )
    features = ch.churn_features(segments.join(outcomes, "customer_id"), label=F.col("lapsed"))
    store = _store(spark, "churn-backtest")
    features = store.replace(features, "backtest_features")
    split = store.replace(
        ch.stratified_split(features, DEFAULT.test_fraction, DEFAULT.seed), "backtest_split"
    )
    labelled = features.join(split.select("customer_id", "is_test"), "customer_id")
    fitted = ch.fit_churn_model(labelled.where(~F.col("is_test")), DEFAULT.inverse_regularisation)
    test_scored = ch.predict(fitted.model, labelled.where(F.col("is_test")).drop("is_test"))
    auc = ch.roc_auc(test_scored)
    summary = features.agg(
        F.count(F.lit(1)).alias("customers"), F.avg(F.col("label").cast("double")).alias("lapsed_rate")
    ).first()
    test_rows = split.where(F.col("is_test")).count()
    return spark.createDataFrame(
        [(summary["customers"], test_rows, summary["lapsed_rate"], auc)],
        "customers bigint, test_rows bigint, lapsed_rate double, auc double",
    )


def export_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the four dashboard tables as CSV folders; returns rows written."""
    run, store, _ = _churn_run(spark, data_dir)
    marts = _store(spark, "export-marts")
    jobs.build_marts(staged_lines(spark, data_dir), marts)
    marts.write(run.predictions, "churn_predictions")
    return jobs.export_dashboard_tables(marts, scratch_folder(spark, "exports"))


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily run over the raw export deliveries; returns the rows of each published table."""
    return jobs.refresh_dashboard(raw_lines(spark, data_dir), Releases(spark, scratch_folder(spark, "dashboard")))
