"""Star-schema jobs: the staging view, each dimension, the full rebuild, and
the corrected fact matched on customer number and country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.ledger import Ledger
from tillstar.plans.star import STAGING_VIEW_SQL, build_star, stg_transactions as stg_of
from tillstar.plans.warehouse import exports_warehouse, read_exports, table_path
from tillstar.session import new_run_folder

# Rows in the opt-in test-run view.
SAMPLE_ROWS = 100


def stg_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, renamed view of the current ledger with the line amount."""
    stg = stg_of(exports_warehouse(spark, tables_dir).ledger.table())
    stg.createOrReplaceTempView("stg_transactions")
    return stg


def stg_sample_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The opt-in test-run view: the first hundred transactions in
    transaction_id order (a per-task top-k, never a full sort)."""
    return stg_of(exports_warehouse(spark, tables_dir).ledger.table(), limit=SAMPLE_ROWS)


def _dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return exports_warehouse(spark, tables_dir).star().table(name)


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension(spark, tables_dir, "dim_customer")


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension(spark, tables_dir, "dim_product")


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension(spark, tables_dir, "dim_date")


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension(spark, tables_dir, "dim_time")


def star_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the whole star from one ledger version into a fresh folder,
    registering the staging view and the five tables, and return the fact."""
    wh = exports_warehouse(spark, tables_dir)
    manifest = wh.ledger.current()
    star = build_star(
        spark,
        wh.ledger.table(manifest),
        new_run_folder(spark, "star-build"),
        match="id",
        database=wh.ledger.database,
    )
    star.register()
    return star.table("fact_sales")


def fact_sales_by_id_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact with customers matched on number and country: one row per line."""
    return exports_warehouse(spark, tables_dir, match="id_country").star().table("fact_sales")


def staging_view_after_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Define the staging view over ``sales.transactions`` once, merge the redelivery, and
    query the view by name: it shows the ledger as it is after the merge."""
    ledger = Ledger(spark, new_run_folder(spark, "live-ledger"), view="sales.transactions")
    ledger.ensure_tables()
    ledger.show_current()
    ledger.ingest(read_exports(spark, table_path(tables_dir, "invoice_lines")))
    spark.sql(f"CREATE OR REPLACE VIEW sales.stg_transactions AS {STAGING_VIEW_SQL.format(ledger='sales.transactions')}")
    ledger.ingest(read_exports(spark, table_path(tables_dir, "next_day_lines")))
    return spark.sql("SELECT * FROM sales.stg_transactions")
