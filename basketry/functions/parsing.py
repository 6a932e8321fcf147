"""Parsing of raw export text into typed invoice-line values.

Raw exports carry every value as text. These column expressions turn the
text into typed values without throwing: anything that does not match the
accepted shapes becomes NULL, and the caller can tell a missing value (an
NA token) from a broken one (see `unparseable`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw export columns, in export order, and the staged names they load into.
RAW_TO_STAGED = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}
RAW_COLUMNS = list(RAW_TO_STAGED)
STAGED_COLUMNS = list(RAW_TO_STAGED.values())

# Spreadsheet and pandas spellings of "no value"; matched exactly, case-sensitive.
NA_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "#N/A", "n/a", "None")

PRICE_TYPE = "decimal(18,4)"

_SPACE = " \t\n\x0b\f\r"
# Optionally signed integer, or a number whose fraction is all zeros ('6.0').
_INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?\z"
# Optionally signed plain decimal with at most four significant fraction digits.
_PRICE_TEXT = r"^[+-]?([0-9]+(\.[0-9]{0,4}0*)?|\.[0-9]{1,4}0*)$"
# 'M/d/yyyy H:mm', e.g. '10/28/2024 13:22'.
_US_MINUTES = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
# 'yyyy-MM-dd HH:mm:ss', e.g. '2024-12-01 10:00:00'.
_ISO_SECONDS = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def null_na(c: Column, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """NULL for an NA token, the value unchanged otherwise."""
    return F.when(~c.isin(*tokens) | c.isNull(), c)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(_SPACE))


def parse_quantity(text: Column, na_tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """Integer quantity from text such as '6', ' -3 ' or '6.0'; NULL otherwise."""
    t = strip_space(null_na(text, na_tokens))
    return F.when(t.rlike(_INTEGER_TEXT), F.substring_index(t, ".", 1).try_cast("bigint"))


def parse_price(text: Column, na_tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """Exact decimal(18,4) price from plain decimal text; NULL for '1,25', '£2.10', 'NaN'."""
    t = strip_space(null_na(text, na_tokens))
    return F.when(t.rlike(_PRICE_TEXT), t.try_cast(PRICE_TYPE))


def parse_invoice_date(text: Column, na_tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """Zone-free timestamp from 'M/d/yyyy H:mm' or 'yyyy-MM-dd HH:mm:ss'.

    The shape is checked with one anchored pattern per format. The text is then cast once, after
    plain cuts have brought it to the second format: taking the numbers out one by one
    would split the text again for each of them. Impossible calendar values
    ('2/30/2024 8:26', '31/12/2024 10:00') and any other text give NULL.
    """
    t = null_na(text, na_tokens)
    day, clock = F.substring_index(t, " ", 1), F.substring_index(t, " ", -1)
    year, month_day = F.substring_index(day, "/", -1), F.substring_index(day, "/", 2)
    hour, minute = F.substring_index(clock, ":", 1), F.substring(F.substring_index(clock, ":", -1), 1, 2)
    us = F.concat(year, F.lit("-"), F.replace(month_day, F.lit("/"), F.lit("-")), F.lit(" "), hour, F.lit(":"), minute, F.lit(":00"))
    return F.when(t.rlike(_US_MINUTES), us).when(t.rlike(_ISO_SECONDS), F.substring(t, 1, 19)).try_cast("timestamp_ntz")


def clean_customer_id(text: Column, na_tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """Customer id with edge white space removed; whitespace-only becomes ''."""
    return strip_space(null_na(text, na_tokens))


def unparseable(raw: Column, parsed: Column, na_tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """True when a raw value was present (not NULL, not an NA token) yet parsed to NULL."""
    return raw.isNotNull() & ~raw.isin(*na_tokens) & parsed.isNull()
