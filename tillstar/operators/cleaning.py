"""The ingest's cleaning rules, as null-aware predicates.

A missing quantity passes both quantity rules (the export tool compares
with pandas semantics, where a missing value is neither zero nor negative),
and only a capital ``C`` marks a cancellation. All rules are narrow
filters: no shuffle, and Catalyst pushes them into the Parquet scan where
it can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_customer() -> Column:
    """CustomerID is neither null nor NaN."""
    c = F.col("CustomerID")
    return c.isNotNull() & ~F.isnan(c)


def nonzero_quantity() -> Column:
    """Quantity is not zero (negative zero included); a null quantity passes."""
    return F.coalesce(F.col("Quantity") != 0, F.lit(True))


def valid_sign() -> Column:
    """Not (negative quantity on an invoice that does not start with capital C).

    A null, lower-case ``c`` or space-led invoice number is not a cancellation;
    a null quantity passes."""
    negative = F.coalesce(F.col("Quantity") < 0, F.lit(False))
    cancellation = F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False))
    return ~(negative & ~cancellation)


def keep_row() -> Column:
    """All three rules together: the rows the ingest keeps."""
    return has_customer() & nonzero_quantity() & valid_sign()


def drop_missing_customer(df: DataFrame) -> DataFrame:
    return df.where(has_customer())


def drop_zero_quantity(df: DataFrame) -> DataFrame:
    return df.where(nonzero_quantity())


def drop_invalid_negatives(df: DataFrame) -> DataFrame:
    return df.where(valid_sign())


def clean_transactions(df: DataFrame) -> DataFrame:
    """Drop lines without a customer, zero quantities, and negative quantities
    that are not cancellations. Kept rows are unchanged; repeats stay."""
    return df.where(keep_row())


def cleaning_audit(df: DataFrame) -> DataFrame:
    """One row: rows before cleaning, rows kept, rows removed (one scan)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(keep_row()).alias("rows_after"),
    ).select(
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
    )


def cleaning_metrics() -> list[Column]:
    """Aggregates for ``DataFrame.observe``: the audit's counts, collected as a
    side effect of the job that loads the batch, without another scan."""
    return [
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(keep_row()).alias("rows_after"),
    ]
