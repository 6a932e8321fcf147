"""Line-level quality rules shared by the audit and the cleaning filter.

The two are deliberately separate: the audit labels every line by the first
rule it breaks and lets NULL quantities or prices through as 'clean', while
the cleaning filter needs every condition to be true, so NULLs fail it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Audit statuses, in rule order (first match wins).
STATUSES = ("null_customer_id", "cancellation", "non_positive_qty", "non_positive_price", "clean")


def is_cancellation(invoice_no: Column, cancel_prefix: str = "C") -> Column:
    """Invoice numbers starting with the case-sensitive cancellation prefix."""
    return invoice_no.startswith(cancel_prefix)


def is_clean_line(cancel_prefix: str = "C") -> Column:
    """A valid sales line: a customer, not a cancellation, quantity and price > 0.

    Any NULL makes the condition NULL, which a filter drops and `count_if`
    does not count. Kept as a plain conjunction so every part is pushed down to
    the Parquet scan.
    """
    return (
        F.col("customer_id").isNotNull()
        & ~is_cancellation(F.col("invoice_no"), cancel_prefix)
        & (F.col("quantity") > 0)
        & (F.col("unit_price") > 0)
    )


def quality_status(cancel_prefix: str = "C") -> Column:
    """The first broken rule of a line, or 'clean'. NULL quantity or price breaks nothing."""
    return (
        F.when(F.col("customer_id").isNull(), "null_customer_id")
        .when(is_cancellation(F.col("invoice_no"), cancel_prefix), "cancellation")
        .when(F.col("quantity") <= 0, "non_positive_qty")
        .when(F.col("unit_price") <= 0, "non_positive_price")
        .otherwise("clean")
    )
