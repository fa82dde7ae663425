"""Content fingerprints: the ledger's key.

A line's identity is its content. Eight fields are rendered canonically and
joined with ``||``; the key is the MD5 of that text. A missing quantity,
date or price drops out together with its separator, and a missing
customer gives empty text. Canonical rendering means that copies differing
only in case, outer spaces, null versus empty text, sub-cent price or
sub-second time share a key, while a changed quantity or a price change
visible at two decimals gives a new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import (
    hash_fields,
    iso_second_text,
    money_text,
    normalize_text,
    plain_number_text,
)


def fingerprint_fields() -> list[Column]:
    """The eight canonical renderings, in hashing order, over the raw column names."""
    return [
        normalize_text("InvoiceNo"),
        normalize_text("StockCode"),
        normalize_text("Description"),
        plain_number_text("Quantity"),
        iso_second_text("InvoiceDate"),
        money_text("UnitPrice"),
        F.coalesce(plain_number_text("CustomerID"), F.lit("")),
        normalize_text("Country"),
    ]


def fingerprint_text() -> Column:
    """The canonical text that is hashed."""
    return F.concat_ws("||", *fingerprint_fields())


def fingerprint() -> Column:
    """Lower-case hex MD5 of :func:`fingerprint_text`."""
    return hash_fields("||", *fingerprint_fields())


def row_fingerprint(df: DataFrame) -> DataFrame:
    """Add ``unique_row_id`` as the first column; stored values stay as they came."""
    return df.select(fingerprint().alias("unique_row_id"), *df.columns)
