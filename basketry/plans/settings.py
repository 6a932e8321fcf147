"""Run settings of the retail jobs: analysis day, churn horizon, tiles, campaign windows."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

from basketry.operators.campaigns import Window2
from basketry.operators.rfm import DEFAULT_WEIGHTS


@dataclass(frozen=True)
class RetailSettings:
    """Parameters shared by the marts; the defaults describe the current trading year."""

    as_of: dt.date = dt.date(2024, 12, 9)
    churn_days: int = 90
    tiles: int = 4
    weights: tuple[Decimal, Decimal, Decimal] = DEFAULT_WEIGHTS
    cancel_prefix: str = "C"
    # The holiday campaign: pre window, then post window, first and last day inclusive.
    holiday: Window2 = field(
        default_factory=lambda: Window2.of(("2024-09-02", "2024-10-31"), ("2024-11-01", "2024-12-31"))
    )
    # Backtests and trend snapshots.
    mid_year: dt.date = dt.date(2024, 6, 30)
    label_backtest_day: dt.date = dt.date(2024, 9, 9)
    label_horizon_days: int = 90
    trend_first_month_end: dt.date = dt.date(2023, 12, 31)
    trend_last_month_end: dt.date = dt.date(2024, 11, 30)
    # Churn model.
    test_fraction: float = 0.2
    seed: int = 42
    inverse_regularisation: float = 1.0


DEFAULT = RetailSettings()
