"""RFM scores (recency, frequency, monetary quartiles) and customer segments.

Exact scores use the distributed n-tile of `ranking`, ordered by the metric
and broken by customer_id, so 4 is best on every axis and the result is
reproducible. Scores are joined back to the profile, so segments carry every
profile column.

Approximate scores instead share one set of quantile boundaries computed with
`percentile_approx` in a single aggregation; equal values always score alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.ranking import exact_ntile
from basketry.session import ensure_checkpointing

SCORE_COLUMNS = [
    "customer_id",
    "recency_days",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_cell",
    "rfm_score",
]

SEGMENT_COLUMNS = [
    "customer_id",
    "recency_days",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "cohort_month",
    "first_purchase_date",
    "last_purchase_date",
    "avg_order_value",
    "unique_products",
    "customer_age_days",
    "is_churned",
    "segment",
]

DEFAULT_WEIGHTS = (Decimal("0.4"), Decimal("0.3"), Decimal("0.3"))


def default_segment_rules() -> list[tuple[str, Column]]:
    """The seven segment rules for 4 tiles, in priority order (first match wins)."""
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return [
        ("High Value", (r >= 3) & (f >= 3) & (m >= 3)),
        ("Loyal", (r >= 3) & (f >= 3)),
        ("At-Risk", (r <= 2) & (f >= 3)),
        ("Lapsed", r == 1),
        ("Promising", (r >= 3) & (f <= 2)),
        ("New", F.col("frequency") <= 2),
    ]


FALLBACK_SEGMENT = "Needs Attention"


def _cell_and_score(weights: Sequence[Decimal]) -> list[Column]:
    wr, wf, wm = (F.lit(Decimal(str(w))) for w in weights)
    weighted = F.col("r_score") * wr + F.col("f_score") * wf + F.col("m_score") * wm
    return [
        F.concat(
            F.col("r_score").cast("string"),
            F.col("f_score").cast("string"),
            F.col("m_score").cast("string"),
        ).alias("rfm_cell"),
        F.round(weighted, 2).cast("double").alias("rfm_score"),
    ]


def score_customers(
    profile: DataFrame,
    tiles: int = 4,
    weights: Sequence[Decimal] = DEFAULT_WEIGHTS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Profile rows plus r/f/m scores, rfm_cell and rfm_score (every profile column kept).

    r_score tiles recency_days descending with NULL last; f_score frequency and
    m_score the rounded monetary ascending; ties break by customer_id. With
    `within`, tiles are computed separately per group (e.g. per snapshot day).

    Each tile is computed on narrow (key, metric) rows, so only those move
    through the range shuffles and checkpoints; the three scores are then
    joined back to the profile on its key.
    """
    keys = [*within, "customer_id"]
    cid = F.col("customer_id").asc()
    # Materialise the input once: each ranking samples it before its shuffle,
    # which would otherwise recompute the whole profile aggregate.
    ensure_checkpointing(profile.sparkSession)
    base = profile.checkpoint(eager=True)
    orders = {
        "r_score": ("recency_days", F.col("recency_days").desc_nulls_last()),
        "f_score": ("frequency", F.col("frequency").asc_nulls_last()),
        "m_score": ("monetary", F.col("monetary").asc_nulls_last()),
    }

    def tile(score: str) -> DataFrame:
        metric, order = orders[score]
        return exact_ntile(base.select(*keys, metric), [order, cid], tiles, score, within)

    # The three tiles are independent: their layout jobs run concurrently.
    with ThreadPoolExecutor(max_workers=3, thread_name_prefix="rfm") as pool:
        tiled = dict(zip(orders, pool.map(tile, orders)))
    scored = base
    for score in orders:
        scored = scored.join(tiled[score].select(*keys, score), keys)
    return scored.select("*", *_cell_and_score(weights))


def assign_segment(rules: list[tuple[str, Column]] | None = None, fallback: str = FALLBACK_SEGMENT) -> Column:
    """Segment label from the first matching rule."""
    rules = rules or default_segment_rules()
    expr = None
    for label, cond in rules:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(fallback)


def rfm_scores(scored: DataFrame) -> DataFrame:
    """The published score table from `score_customers` output."""
    return scored.select(*SCORE_COLUMNS)


def rfm_segments(scored: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Every scored customer with the dashboard's profile fields and a segment label."""
    return scored.select(*SEGMENT_COLUMNS[:-1], assign_segment(rules).alias("segment"))


# ---------------------------------------------------------------------------
# Approximate quartiles
# ---------------------------------------------------------------------------
RFM_METRICS = ("recency_days", "frequency", "monetary")


def quartile_bounds(
    profile: DataFrame,
    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantile boundaries per metric: (metric, q, value).

    One global aggregation of mergeable quantile sketches (partial per task),
    with rank error at most 1/accuracy of the non-NULL count.
    """
    probs = F.array(*(F.lit(float(p)) for p in probabilities))
    sketch = profile.agg(
        *(
            F.percentile_approx(F.col(m).cast("double"), probs, accuracy).alias(m)
            for m in RFM_METRICS
        )
    )
    rows = F.array(
        *(
            F.struct(
                F.lit(m).alias("metric"),
                F.lit(float(p)).alias("q"),
                F.col(m)[i].alias("value"),
            )
            for m in RFM_METRICS
            for i, p in enumerate(probabilities)
        )
    )
    return sketch.select(F.inline(rows))


def approx_scores(profile: DataFrame, bounds: dict[str, list[float]], weights=DEFAULT_WEIGHTS) -> DataFrame:
    """Scores from quartile boundaries: equal metric values always get equal scores.

    A customer without a dated purchase has the recency score 4, as in the exact scores.
    """

    def above(col: str) -> Column:
        return sum(((F.col(col) > F.lit(b)).cast("bigint") for b in bounds[col]), F.lit(0))

    recency_better = sum(((F.lit(b) > F.col("recency_days")).cast("bigint") for b in bounds["recency_days"]), F.lit(0))
    scored = profile.select(
        "customer_id",
        F.when(F.col("recency_days").isNull(), F.lit(4))
        .otherwise(1 + recency_better)
        .cast("bigint")
        .alias("r_score"),
        (1 + above("frequency")).cast("bigint").alias("f_score"),
        (1 + above("monetary")).cast("bigint").alias("m_score"),
    )
    return scored.select("customer_id", "r_score", "f_score", "m_score", *_cell_and_score(weights))


def collect_bounds(bounds: DataFrame) -> dict[str, list[float]]:
    """Bring the handful of boundary values (metrics x quantiles) to the driver."""
    out: dict[str, list[float]] = {m: [] for m in RFM_METRICS}
    for row in bounds.orderBy("metric", "q").collect():
        if row["value"] is not None:
            out[row["metric"]].append(float(row["value"]))
    return out
