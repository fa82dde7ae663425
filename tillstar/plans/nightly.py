"""The nightly jobs: merge the redelivery, then rebuild the star and report monthly
revenue, or publish the star only if it passes its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import revenue
from tillstar.plans.checked_star import CheckedStar
from tillstar.plans.ledger import Ledger
from tillstar.plans.warehouse import Warehouse, read_exports, table_path
from tillstar.session import configure, new_run_folder


def nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the daily export and merge the next-day redelivery (each
    version published after its key check), rebuild the star on that
    published version, and report revenue per month of the fact's date. Every
    call does the whole job in a folder of its own."""
    configure(spark)
    folder = new_run_folder(spark, "nightly")
    ledger = Ledger(spark, f"{folder}/ledger")
    for feed in ("invoice_lines", "next_day_lines"):
        ledger.ingest(read_exports(spark, table_path(tables_dir, feed)), tag=feed)
    star = Warehouse(spark, ledger, f"{folder}/star").star()
    dates = star.table("dim_date").where("date_key IS NOT NULL").select("date_key", "year", "month_number")
    rows = star.table("fact_sales").join(F.broadcast(dates), "date_key", "left")
    return rows.groupBy("year", "month_number").agg(revenue().alias("revenue"))


def nightly_checked_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the redelivery and publish the star over the new ledger, if no error check
    fails. Ledger lines without a product code or date are quarantined first."""
    configure(spark)
    folder = new_run_folder(spark, "nightly-checked")
    ledger = Ledger(spark, f"{folder}/ledger")
    for feed in ("invoice_lines", "next_day_lines"):
        ledger.ingest(read_exports(spark, table_path(tables_dir, feed)), tag=feed)
    published = CheckedStar(spark, f"{folder}/star")
    published.refresh(ledger.table())
    return published.star().table("fact_sales")
