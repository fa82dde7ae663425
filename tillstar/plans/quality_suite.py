"""The project's data-quality suite on the star, and related key reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.quality import (
    Check,
    check_relationship,
    check_unique,
    enforce,
    quality_report,
    value_text,
)
from tillstar.plans.star import Star
from tillstar.plans.warehouse import exports_warehouse

log = logging.getLogger(__name__)

# The active checks: unique and not-null keys on the staging view and each
# dimension (warnings only for the time key), and the fact's product key
# against the product dimension (a warning).
KEY_COLUMNS = [
    ("stg_transactions", "transaction_id", "error"),
    ("dim_product", "product_key", "error"),
    ("dim_product", "product_code", "error"),
    ("dim_customer", "customer_key", "error"),
    ("dim_date", "date_key", "error"),
    ("dim_time", "time_key", "warn"),
]

SUITE = [
    *[Check(m, c, name, sev) for m, c, sev in KEY_COLUMNS for name in ("unique", "not_null")],
    Check("fact_sales", "product_key", "relationships", "warn", "dim_product", "product_key"),
]

# Presence checks reported by column, including the fact's invoice number.
NOT_NULL_COLUMNS = [(m, c) for m, c, _ in KEY_COLUMNS] + [("fact_sales", "invoice_number")]

# Foreign keys of the fact and the dimension key each must exist in.
RELATIONSHIPS = [
    ("product_key", "dim_product", "product_key"),
    ("customer_key", "dim_customer", "customer_key"),
    ("date_key", "dim_date", "date_key"),
]


def _star(spark: SparkSession, tables_dir: str) -> Star:
    return exports_warehouse(spark, tables_dir).star()


def run_suite(star: Star, fail_on_error: bool = False) -> DataFrame:
    """Run the suite; with ``fail_on_error`` a failed error check raises
    ``QualityError`` after the report has been computed and logged."""
    report = quality_report(star.tables(), SUITE)
    if fail_on_error:
        rows = [r.asDict() for r in report.collect()]
        for r in rows:
            log.info("%s.%s %s: %s (%d)", r["model"], r["column_name"], r["check_name"], r["status"], r["failures"])
        enforce(rows)
    return report


def quality_test_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per active check with its failure count and status."""
    return run_suite(_star(spark, tables_dir))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _star(spark, tables_dir).tables()
    parts = [
        check_unique(tables[m], c).select(
            F.lit(m).alias("model"), F.lit(c).alias("column_name"), value_text("value").alias("value"), "n_records"
        )
        for m, c, _ in KEY_COLUMNS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _star(spark, tables_dir).tables()
    parts = [
        tables[m].agg(F.count_if(F.col(c).isNull()).alias("null_rows")).select(
            F.lit(m).alias("model"), F.lit(c).alias("column_name"), "null_rows"
        )
        for m, c in NOT_NULL_COLUMNS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _star(spark, tables_dir).tables()
    fact = tables["fact_sales"]
    parts = [
        check_relationship(fact, c, tables[parent], pc)
        .groupBy(value_text(c).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(c).alias("child_column"), "value", "n_rows")
        for c, parent, pc in RELATIONSHIPS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_transaction_unique_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions repeated in the fact, the uniqueness check the suite lacks."""
    fact = _star(spark, tables_dir).table("fact_sales")
    return check_unique(fact, "transaction_id").select(F.col("value").alias("transaction_id"), "n_records")
