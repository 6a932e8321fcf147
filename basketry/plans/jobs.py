"""Whole jobs: load the staged lines, build the customer marts, train and score the
churn model, export dashboard tables.

Each job reads its inputs, publishes its outputs as new versions in a
`TableStore` (so readers never see a partial table and a rerun simply
publishes again), and returns a DataFrame over what it wrote. Reports a job
produces along the way are published as tables next to its outputs.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators import churn as ch
from basketry.operators import cohorts as coh
from basketry.operators import customers as cust
from basketry.operators import rfm
from basketry.operators import staging as stg
from basketry.operators.campaigns import UPLIFT_COLUMNS, campaign_uplift_exact
from basketry.plans.settings import DEFAULT, RetailSettings
from basketry.sources.csv_files import export_csv_tables, read_export_folder
from basketry.sources.deliveries import DeliveryLog
from basketry.sources.tables import Releases, TableStore
from basketry.sources.workbooks import read_workbooks

log = logging.getLogger("basketry")

STAGED_TABLE = "invoice_lines"


def _write_counted(store: TableStore, df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Publish df and return (a reader of the written version, rows stored).

    The count reads only Parquet footers of the written version.
    """
    written = store.replace(df, name)
    return written, written.count()


# ---------------------------------------------------------------------------
# Load
# ---------------------------------------------------------------------------
def load_staging(
    raw: DataFrame | None, sheet_rows: DataFrame | None, store: TableStore, s: RetailSettings = DEFAULT
) -> DataFrame:
    """Normalise the raw export lines (or, when there are none, the workbook lines) and
    replace the staged lines table; publishes the quality audit, date range and top
    countries of the new table as load reports, and raw lines whose values failed
    to parse as quarantined_lines beside it (they stay staged with NULL values)."""
    if raw is not None:
        stg.require_raw_columns(raw)
    quarantine = None
    if raw is not None and not raw.isEmpty():
        source = raw
        quarantine = stg.quarantine_bad_lines(raw)
    elif sheet_rows is not None and not sheet_rows.isEmpty():
        source = read_workbooks(sheet_rows)
    else:
        raise ValueError("no source has rows: both the raw export lines and the workbooks are empty")
    staged, rows = _write_counted(store, stg.normalise_lines(source), STAGED_TABLE)
    log.info("staged %d lines", rows)
    if quarantine is not None:
        store.write(quarantine, "quarantined_lines")
    _write_load_reports(staged, store, s)
    return staged


def _write_load_reports(staged: DataFrame, store: TableStore, s: RetailSettings) -> None:
    store.write(stg.quality_audit(staged, s.cancel_prefix), "load_quality_audit")
    store.write(stg.date_range(staged), "load_date_range")
    store.write(stg.top_countries(staged, 5), "load_top_countries")


def load_csv_exports(folder: str, store: TableStore, s: RetailSettings = DEFAULT, multi_line: bool = True) -> DataFrame:
    """Load every CSV export below a folder as the new staged lines table and print the load report.

    Columns are matched by each file's header. Nothing is replaced if a file lacks a required
    column or the folder has no files (see `read_export_folder`).
    """
    staged = load_staging(read_export_folder(store.spark, folder, multi_line=multi_line), None, store, s)
    print(load_report(store))
    return staged


def load_report(store: TableStore) -> str:
    """The stored report of the last load as text: quality statuses, date range and top countries."""
    statuses = store.read("load_quality_audit").orderBy(F.desc("n"), "status").collect()
    dates = store.read("load_date_range").first()
    countries = store.read("load_top_countries").orderBy(F.desc("n"), F.asc_nulls_last("country")).collect()
    return "\n".join([
        f"{sum(r.n for r in statuses):,} lines staged",
        *(f"  {r.status:<20}{r.n:>14,}{r.pct:>7.1f}%" for r in statuses),
        f"invoices from {dates.first_invoice_date} to {dates.last_invoice_date}",
        *(f"  {r.country or '(none)':<20}{r.n:>14,}" for r in countries),
    ])


def ingest_workbooks(sheet_rows: DataFrame, store: TableStore) -> DataFrame:
    """Decode every workbook's first sheet into staged lines, keeping workbook and row_index."""
    lines = stg.normalise_lines(read_workbooks(sheet_rows), keep=["workbook", "row_index"])
    staged, rows = _write_counted(store, lines, STAGED_TABLE)
    log.info("staged %d workbook lines", rows)
    return staged


def merge_delivery_batch(batch_raw: DataFrame, store: TableStore) -> DataFrame:
    """Add whole export deliveries to the staged lines and return the lines now in force.

    Only lines of deliveries newer than the stored one of the same file are written, so merging a
    delivery again writes nothing. All files of the batch take over together.
    """
    log = DeliveryLog(store)
    batch = stg.latest_deliveries(stg.normalise_lines(batch_raw, keep=stg.DELIVERY_KEYS))
    if store.part_count(log.lines):
        known = log.complete().select("source_file", F.col("loaded_at").alias("known"))
        batch = batch.join(known, "source_file", "left").where("known IS NULL OR loaded_at > known").drop("known")
    run = uuid.uuid4().hex
    log.append(batch, run, "whole")
    log.close(run)
    return log.read()


def write_quarantine(raw: DataFrame, store: TableStore) -> DataFrame:
    """Publish the raw lines that failed parsing beside the staged table."""
    return store.replace(stg.quarantine_bad_lines(raw), "quarantined_lines")


# ---------------------------------------------------------------------------
# Marts
# ---------------------------------------------------------------------------
MART_TABLES = (
    "int_customers",
    "int_cohort_orders",
    "fct_rfm_scores",
    "fct_cohort_retention",
    "fct_campaign_uplift",
    "rfm_segments",
)


def build_marts(lines: DataFrame, store: TableStore, s: RetailSettings = DEFAULT) -> DataFrame:
    """Build and publish the six customer tables in dependency order; (table_name, row_count).

    The clean-line filter is defined once; the profile is written first and
    every later table reads the stored profile instead of recomputing it. The
    three independent chains after it (cohorts, scores, campaign) run as
    concurrent Spark jobs, so the cluster is not idle while one chain writes.
    """
    clean = stg.clean_lines(lines, s.cancel_prefix)
    counts: dict[str, int] = {}

    profile, counts["int_customers"] = _write_counted(
        store, cust.customer_profile(clean, s.as_of, s.churn_days), "int_customers"
    )

    def cohorts() -> dict[str, int]:
        activity, n_activity = _write_counted(
            store, coh.cohort_activity(clean, cohorts=profile), "int_cohort_orders"
        )
        _, n_retention = _write_counted(
            store, coh.cohort_retention_from_activity(activity, profile), "fct_cohort_retention"
        )
        return {"int_cohort_orders": n_activity, "fct_cohort_retention": n_retention}

    def scores() -> dict[str, int]:
        scored = rfm.score_customers(profile, s.tiles, s.weights)
        _, n_scores = _write_counted(store, rfm.rfm_scores(scored), "fct_rfm_scores")
        _, n_segments = _write_counted(store, rfm.rfm_segments(scored), "rfm_segments")
        return {"fct_rfm_scores": n_scores, "rfm_segments": n_segments}

    def campaign() -> dict[str, int]:
        uplift = campaign_uplift_exact(clean, s.holiday).select(*UPLIFT_COLUMNS)
        return {"fct_campaign_uplift": _write_counted(store, uplift, "fct_campaign_uplift")[1]}

    with ThreadPoolExecutor(max_workers=3, thread_name_prefix="marts") as pool:
        for chain in [pool.submit(f) for f in (cohorts, scores, campaign)]:
            counts.update(chain.result())
    rows = [(name, counts[name]) for name in MART_TABLES]
    return lines.sparkSession.createDataFrame(rows, "table_name string, row_count bigint")


# ---------------------------------------------------------------------------
# Churn model
# ---------------------------------------------------------------------------
@dataclass
class ChurnRun:
    predictions: DataFrame
    fitted: ch.FittedChurnModel
    model_path: str


def train_and_score_churn(features: DataFrame, store: TableStore, s: RetailSettings = DEFAULT) -> ChurnRun:
    """Split, fit on the train rows, evaluate on the test rows, save the model and
    replace churn_predictions with scores for every feature row.

    Reports published beside the predictions: churn_rate, churn_classification_report,
    churn_roc_auc and churn_feature_importance.
    """
    spark = features.sparkSession
    store.write(ch.churn_rate(features), "churn_rate")
    split = ch.stratified_split(features, s.test_fraction, s.seed)
    split = store.replace(split, "churn_split")
    labelled = features.join(split.select("customer_id", "is_test"), "customer_id")
    train = labelled.where(~F.col("is_test")).drop("is_test")
    test = labelled.where(F.col("is_test")).drop("is_test")

    fitted = ch.fit_churn_model(train, s.inverse_regularisation)
    model_path = store.new_version_path("churn_model")
    fitted.model.write().save(model_path)
    store.mark_committed(model_path)

    test_scored = ch.predict(fitted.model, test)
    store.write(ch.classification_report(test_scored), "churn_classification_report")
    auc = ch.roc_auc(test_scored)
    test_rows = split.where(F.col("is_test")).count()
    store.write(spark.createDataFrame([(auc, test_rows)], "auc double, test_rows bigint"), "churn_roc_auc")
    store.write(ch.feature_importance(spark, fitted), "churn_feature_importance")
    predictions = store.replace(ch.predict(fitted.model, features), "churn_predictions")
    return ChurnRun(predictions, fitted, model_path)


def score_with_saved_model(features: DataFrame, store: TableStore) -> DataFrame:
    """Load the newest saved churn model and replace churn_predictions; never refits."""
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(store.path("churn_model"))
    return store.replace(ch.predict(model, features), "churn_predictions")


# ---------------------------------------------------------------------------
# Export
# ---------------------------------------------------------------------------
def export_dashboard_tables(marts: TableStore, folder: str) -> DataFrame:
    """Export rfm_segments, fct_cohort_retention (sorted), churn_predictions and
    fct_campaign_uplift as one CSV folder each, in place of earlier exports; (table_name, row_count)."""
    retention = marts.read("fct_cohort_retention").orderBy(
        F.asc_nulls_last("cohort_month"), F.asc_nulls_last("period_number")
    )
    tables = {
        "rfm_segments": marts.read("rfm_segments"),
        "fct_cohort_retention": retention,
        "churn_predictions": marts.read("churn_predictions"),
        "fct_campaign_uplift": marts.read("fct_campaign_uplift"),
    }
    return export_csv_tables(tables, folder)


# ---------------------------------------------------------------------------
# The whole daily run
# ---------------------------------------------------------------------------
def refresh_dashboard(raw: DataFrame, releases: Releases, s: RetailSettings = DEFAULT) -> DataFrame:
    """From raw export deliveries to staged lines, customer tables, churn predictions and dashboard files.

    All of it is written to a new release, which takes the place of the last one in a single step at
    the end. If anything fails, readers keep all tables of the last release. The dashboard's CSV folders lie in
    `exports` below the release. Prints the load report and the churn model's hold-out figures, and
    returns (table_name, row_count) for the eight tables.
    """
    stg.require_raw_columns(raw)
    store = releases.start()
    lines = stg.latest_deliveries(stg.normalise_lines(raw, keep=stg.DELIVERY_KEYS))
    staged, rows = _write_counted(store, lines, "stg_transactions")
    _write_load_reports(staged, store, s)
    marts = build_marts(staged, store, s)
    features = store.replace(ch.churn_features(store.read("rfm_segments")), "churn_features")
    predictions = train_and_score_churn(features, store, s).predictions.count()
    export_dashboard_tables(store, f"{store.root}/exports")
    releases.publish(store)
    print(load_report(store))
    auc = store.read("churn_roc_auc").first()
    print(f"churn model: ROC area {auc.auc:.3f} on {auc.test_rows:,} customers held out")
    for r in store.read("churn_classification_report").collect():
        figures = "".join(f"{name} {r[name]:.3f}  " for name in ("precision", "recall", "f1") if r[name] is not None)
        print(f"  {r.row_label:<14}{figures}of {r.support:,}")
    counts = [("stg_transactions", rows), *map(tuple, marts.collect()), ("churn_predictions", predictions)]
    return raw.sparkSession.createDataFrame(counts, "table_name string, row_count bigint")


# ---------------------------------------------------------------------------
# Incremental profile maintenance
# ---------------------------------------------------------------------------
PROFILE_VALUES_SCHEMA = "customer_id string, kind string, value string"


def current_profiles(store: TableStore, s: RetailSettings = DEFAULT) -> DataFrame:
    """The profiles of all stored customers as they stand on the day of analysis."""
    return cust.finish_profile(store.newest("profile_totals", ["customer_id"]), s.as_of, s.churn_days)


def upsert_profiles(
    batch_lines: DataFrame, store: TableStore, batch_id: str, s: RetailSettings = DEFAULT
) -> DataFrame:
    """Merge a batch of staged lines into the stored profiles, rewriting only its customers.

    Two tables are kept: the distinct (customer, kind, value) rows behind the distinct counts, of which
    a batch appends those never seen before, and the totals and counts of each customer, of
    which it appends the customers it touches. What depends on the day of analysis is
    computed on reading. Every part is tagged with batch_id, so merging the same batch again
    changes nothing, also after a failure between the two.
    """
    if not store.has_part("profile_totals", batch_id):
        clean = stg.clean_lines(batch_lines, s.cancel_prefix)
        if not store.has_part("profile_values", batch_id):
            known = store.read_parts("profile_values", PROFILE_VALUES_SCHEMA)
            new = cust.profile_distinct_values(clean).join(known, ["customer_id", "kind", "value"], "left_anti")
            store.append_part(new, "profile_values", batch_id)
        counts = cust.distinct_counts(store.read_part("profile_values", batch_id))
        batch = cust.profile_totals(clean).join(counts, "customer_id", "left")
        if store.part_count("profile_totals"):
            stored = store.newest("profile_totals", ["customer_id"])
            batch = batch.unionByName(stored.join(batch.select("customer_id"), "customer_id", "left_semi"))
        store.upsert(cust.merge_totals(batch), "profile_totals", ["customer_id"], batch_id)
    return current_profiles(store, s)
