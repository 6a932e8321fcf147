"""Staging: raw export text to typed lines, quality audits and the clean-line filter.

All of these are narrow projections or small aggregates: normalising is a
single map stage with no shuffle, and the audits pre-aggregate on the map side
before a tiny shuffle keyed by status or country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.money import half_up_percent, line_revenue
from basketry.functions.parsing import (
    NA_TOKENS,
    RAW_COLUMNS,
    RAW_TO_STAGED,
    STAGED_COLUMNS,
    clean_customer_id,
    null_na,
    parse_invoice_date,
    parse_price,
    parse_quantity,
    unparseable,
)
from basketry.functions.quality import is_clean_line, quality_status

# Lineage columns an export delivery carries next to the eight raw columns.
DELIVERY_KEYS = ["source_file", "loaded_at", "line_no"]


# ---------------------------------------------------------------------------
# Schema checks
# ---------------------------------------------------------------------------
def raw_schema_report(raw: DataFrame, required: list[str] = RAW_COLUMNS) -> DataFrame:
    """One row per required raw column: whether it exists and its SQL type name."""
    types = {f.name: f.dataType.simpleString().lower() for f in raw.schema.fields}
    rows = [(name, name in types, types.get(name)) for name in required]
    return raw.sparkSession.createDataFrame(
        rows, "column_name string, present boolean, data_type string"
    )


def require_raw_columns(raw: DataFrame, required: list[str] = RAW_COLUMNS) -> None:
    """Stop a load before it starts when required raw columns are missing."""
    present = set(raw.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"raw export is missing required columns: {', '.join(missing)}")


# ---------------------------------------------------------------------------
# Normalising raw text
# ---------------------------------------------------------------------------
def normalise_lines(
    raw: DataFrame, keep: list[str] | None = None, na_tokens: tuple[str, ...] = NA_TOKENS
) -> DataFrame:
    """Rename the eight raw columns to staged names and parse their values.

    NA tokens become NULL in every column; quantity, price and date are parsed
    (unparseable text becomes NULL); the customer id loses edge white space.
    Columns listed in `keep` (lineage such as source_file) pass through first;
    `na_tokens` lists the exact texts that mean "no value".
    """
    require_raw_columns(raw)
    na = na_tokens
    parsed = {
        "invoice_no": null_na(F.col("InvoiceNo"), na),
        "stock_code": null_na(F.col("StockCode"), na),
        "description": null_na(F.col("Description"), na),
        "quantity": parse_quantity(F.col("Quantity"), na),
        "invoice_date": parse_invoice_date(F.col("InvoiceDate"), na),
        "unit_price": parse_price(F.col("UnitPrice"), na),
        "customer_id": clean_customer_id(F.col("CustomerID"), na),
        "country": null_na(F.col("Country"), na),
    }
    return raw.select(*(keep or []), *(parsed[c].alias(c) for c in STAGED_COLUMNS))


def quarantine_bad_lines(
    raw: DataFrame, keys: list[str] = DELIVERY_KEYS, na_tokens: tuple[str, ...] = NA_TOKENS
) -> DataFrame:
    """Raw lines whose Quantity, InvoiceDate or UnitPrice text could not be parsed.

    bad_fields lists the failing raw field names in that order, comma-joined.
    NA tokens and NULLs are missing values, not failures. Of `keys`, the columns that
    the lines have are returned.
    """
    checks = [
        ("Quantity", parse_quantity(F.col("Quantity"), na_tokens)),
        ("InvoiceDate", parse_invoice_date(F.col("InvoiceDate"), na_tokens)),
        ("UnitPrice", parse_price(F.col("UnitPrice"), na_tokens)),
    ]
    flags = [
        F.when(unparseable(F.col(name), parsed, na_tokens), F.lit(name)) for name, parsed in checks
    ]
    bad = F.concat_ws(",", *flags)
    present = [k for k in keys if k in raw.columns]
    return raw.select(*present, bad.alias("bad_fields")).where(F.col("bad_fields") != "")


# ---------------------------------------------------------------------------
# Deliveries: a re-sent export file replaces its earlier delivery
# ---------------------------------------------------------------------------
def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Keep only rows of each source_file's newest delivery (latest loaded_at).

    The newest loaded_at per file comes from a map-side-combined aggregate, so
    a large file costs no more than its row count; the semi join keeps every
    row of that delivery, repeated lines included.
    """
    newest = lines.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
    return lines.join(newest, ["source_file", "loaded_at"], "left_semi")


def merge_deliveries(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert delivery rows into stored staged rows, by source_file.

    For every file only the delivery with the latest loaded_at survives,
    wherever its rows are; rows of that delivery are united by their key
    (source_file, loaded_at, line_no). A delivery split over several batches
    is completed, an older delivery arriving late is ignored, and replaying a
    delivery changes nothing.
    """
    cols = existing.columns
    union = existing.unionByName(batch.select(*cols))
    return latest_deliveries(union).dropDuplicates(DELIVERY_KEYS).select(*cols)


# ---------------------------------------------------------------------------
# Clean lines and audits over staged lines
# ---------------------------------------------------------------------------
def clean_lines(lines: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """Valid sales lines with their exact revenue; repeated lines are kept."""
    return lines.where(is_clean_line(cancel_prefix)).withColumn("revenue", line_revenue())


def quality_audit(lines: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """Row count and percentage (1 dp, half up) per quality status, largest first."""
    counts = lines.groupBy(quality_status(cancel_prefix).alias("status")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # At most five rows: the total is a window over a bounded, tiny result.
    total = F.sum("n").over(Window.partitionBy())
    audit = counts.select("status", "n", half_up_percent(F.col("n"), total, 1).alias("pct"))
    return audit.orderBy(F.desc("n"), "status")


def quality_audit_by_delivery(lines: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """Quality status counts and shares per export delivery (source_file, loaded_at)."""
    counts = lines.groupBy("source_file", "loaded_at", quality_status(cancel_prefix).alias("status")).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy("source_file", "loaded_at"))
    return counts.select(
        "source_file", "loaded_at", "status", "n", half_up_percent(F.col("n"), total, 1).alias("pct")
    )


def date_range(lines: DataFrame) -> DataFrame:
    """First and last invoice timestamp over lines that carry a customer."""
    return lines.where(F.col("customer_id").isNotNull()).agg(
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
    )


def top_countries(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k countries with most lines among lines with a customer (ties by name)."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_last("country"))
        .limit(k)
    )


def dataset_summary(lines: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """Headline figures: raw and clean lines, clean share, customers, leading country share.

    Lines are first reduced per (country, customer) on the map side; both the
    distinct customer count and the per-country totals come from that compact
    table, so the raw lines are scanned once.
    """
    clean = is_clean_line(cancel_prefix)
    per_pair = lines.groupBy("country", "customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(clean).alias("clean_rows"),
    )
    per_country = per_pair.groupBy("country").agg(
        F.sum("rows").alias("rows"),
        F.sum("clean_rows").alias("clean_rows"),
        F.sum(F.when(F.col("customer_id").isNotNull(), F.col("rows")).otherwise(0)).alias(
            "with_customer"
        ),
    )
    customers = per_pair.where(F.col("clean_rows") > 0).agg(
        F.count_distinct("customer_id").alias("customers")
    )
    figures = per_country.agg(
        F.sum("rows").alias("raw_lines"),
        F.sum("clean_rows").alias("clean_lines"),
        F.sum("with_customer").alias("with_customer"),
        F.min_by(
            F.col("country"),
            F.struct((-F.col("with_customer")).alias("neg_n"), F.col("country").alias("name")),
        ).alias("top_country"),
        F.max("with_customer").alias("top_n"),
        F.lit(None).cast("bigint").alias("customers"),
    )
    # Two single-row aggregates: stack them and keep each column's non-NULL value.
    one_row = figures.unionByName(customers, allowMissingColumns=True).agg(
        *(F.max(c).alias(c) for c in figures.columns)
    )
    return one_row.select(
        F.coalesce(F.col("raw_lines"), F.lit(0)).cast("bigint").alias("raw_lines"),
        F.coalesce(F.col("clean_lines"), F.lit(0)).cast("bigint").alias("clean_lines"),
        half_up_percent(F.col("clean_lines"), F.col("raw_lines"), 1).alias("clean_pct"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        F.when(F.col("top_n") > 0, F.col("top_country")).alias("top_country"),
        half_up_percent(F.col("top_n"), F.col("with_customer"), 1).alias("top_country_pct"),
    )


__all__ = [
    "DELIVERY_KEYS",
    "NA_TOKENS",
    "RAW_COLUMNS",
    "RAW_TO_STAGED",
    "clean_lines",
    "dataset_summary",
    "date_range",
    "latest_deliveries",
    "merge_deliveries",
    "normalise_lines",
    "quality_audit",
    "quality_audit_by_delivery",
    "quarantine_bad_lines",
    "raw_schema_report",
    "require_raw_columns",
    "top_countries",
]
