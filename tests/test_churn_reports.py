"""Results of the churn reports and the workbook load, recomputed from plain rows."""

import pytest

from basketry.operators import staging as stg
from basketry.plans import queries as q
from basketry.sources.tables import read_table
from compare import data_dir, same_rows


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def held_out(spark, folder):
    """(probability, churned) of the customers held out of the churn model."""
    test = {r.customer_id for r in q.churn_split(spark, folder).where("is_test").collect()}
    return [(r.churn_probability, r.churn_actual) for r in q.train_and_score_churn(spark, folder).collect() if r.customer_id in test]


def rank_area(scores):
    """The share of pairs of a churned and an active customer that the scores order rightly; ties count half."""
    churned, active = [p for p, y in scores if y], [p for p, y in scores if not y]
    return sum((a > b) + (a == b) / 2 for a in churned for b in active) / (len(churned) * len(active))


def test_classification_report(spark, folder, held_out):
    got = {r.row_label: r for r in q.churn_classification_report(spark, folder).collect()}
    assert set(got) == {"Active", "Churned", "accuracy", "macro avg", "weighted avg"}
    for label, churned in (("Churned", True), ("Active", False)):
        found = [y == churned for p, y in held_out if (p > 0.5) == churned]
        wanted = [(p > 0.5) == churned for p, y in held_out if y == churned]
        assert got[label].precision == pytest.approx(sum(found) / len(found))
        assert got[label].recall == pytest.approx(sum(wanted) / len(wanted)) and got[label].support == len(wanted)
    assert got["accuracy"].f1 == pytest.approx(sum((p > 0.5) == y for p, y in held_out) / len(held_out))


def test_binned_roc_area_is_close_to_the_exact_one(spark, folder, held_out):
    got = q.churn_roc_auc_binned(spark, folder).first()
    assert got.test_rows == len(held_out) and got.auc == pytest.approx(rank_area(held_out), abs=0.02)


def test_model_comparison(spark, folder, held_out):
    rows = q.churn_model_comparison(spark, folder).collect()
    assert len(rows) == 14 and {r.test_rows for r in rows} == {len(held_out)}
    logistic, forest = ([r for r in rows if r.model == m] for m in ("logistic_regression", "random_forest"))
    assert all(r.auc == pytest.approx(rank_area(held_out)) for r in logistic)
    assert sum(r.importance for r in forest) == pytest.approx(1) and len({r.auc for r in forest}) == 1 and forest[0].auc > 0.7
    for model in (logistic, forest):
        assert [r.importance for r in sorted(model, key=lambda r: r.importance_rank)] == sorted((r.importance for r in model), reverse=True)
    again = {(r.model, r.feature): r for r in q.churn_model_comparison(spark, folder).collect()}
    for r in rows:
        same = again[r.model, r.feature]
        assert (same.importance, same.auc) == (pytest.approx(r.importance), pytest.approx(r.auc)) and same.importance_rank == r.importance_rank


def test_churn_risk_joins_segments_and_predictions(spark, folder):
    segments = {r.customer_id: r for r in q.rfm_segments(spark, folder).collect()}
    scores = {r.customer_id: r for r in q.train_and_score_churn(spark, folder).collect()}
    rows = q.churn_risk(spark, folder).collect()
    assert {r.customer_id for r in rows} == {c for c, s in segments.items() if s.customer_age_days > 0} and len(rows) == len(scores)
    for r in rows:
        s, p = segments[r.customer_id], scores[r.customer_id]
        assert (r.monetary, r.frequency, r.segment) == (s.monetary, s.frequency, s.segment)
        assert r.churn_probability == pytest.approx(p.churn_probability) and r.churn_predicted == p.churn_predicted


def test_backtest_counts_customers_who_stayed_away(spark, folder):
    got = q.churn_model_backtest(spark, folder).first()
    outcomes = q.churn_label_backtest(spark, folder).collect()
    customers = sum(r.customers for r in outcomes)
    # Customers acquired on the day itself are not modelled.
    assert customers * 0.98 <= got.customers <= customers and got.test_rows == -(-got.customers // 5)
    lapsed = sum(r.customers for r in outcomes if not r.returned)
    assert got.lapsed_rate == pytest.approx(lapsed / customers, abs=0.02) and 0.5 < got.auc <= 1


def test_ingested_workbooks_are_the_normalised_sheet_rows(spark, folder):
    got = q.ingest_workbooks(spark, folder)
    sheets = read_table(spark, folder, "sheet_rows").collect()
    headers = {r.workbook: r.cells for r in sheets if r.sheet_index == 0 and r.row_index == 0}
    names = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    rows = []
    for r in sheets:
        if r.sheet_index == 0 and r.row_index > 0:
            cells = dict(zip(headers[r.workbook], r.cells, strict=False))
            rows.append((r.workbook, r.row_index, *(cells.get(n) for n in names)))
    raw = spark.createDataFrame(rows, "workbook string, row_index int, " + ", ".join(f"{n} string" for n in names))
    assert same_rows(got, stg.normalise_lines(raw, keep=["workbook", "row_index"])) and got.count() == len(rows)
