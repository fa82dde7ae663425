"""Audits of what landed and what the ledger made of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import line_amount, money
from tillstar.operators.cleaning import has_customer, keep_row, nonzero_quantity
from tillstar.operators.fingerprint import fingerprint, fingerprint_fields
from tillstar.plans.ledger import Ledger, dedup_batch, prepare_batch
from tillstar.plans.warehouse import exports_warehouse, read_exports, read_table, table_path
from tillstar.session import configure, new_run_folder

FEEDS = ("invoice_lines", "next_day_lines")


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return reduce(DataFrame.unionByName, [read_table(spark, tables_dir, feed) for feed in FEEDS])


def late_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices that first landed in a file dated after the sale, by till and days of delay."""
    name = r"(\d{4}-\d{2}-\d{2})/[^/]*_\d{8}_(\d{3})[^/]*$"
    lines = _landed(spark, tables_dir).where("InvoiceNo IS NOT NULL").select(
        F.regexp_extract("source_file", name, 2).alias("till"), "InvoiceNo",
        F.try_to_date(F.regexp_extract("source_file", name, 1)).alias("landed"), F.col("InvoiceDate").cast("date").alias("sold"),
    )
    invoices = lines.where("till <> '' AND landed IS NOT NULL").groupBy("till", "InvoiceNo").agg(
        F.date_diff(F.min("landed"), F.min("sold")).alias("delay_days"), F.count("*").alias("lines")
    )
    late = invoices.where("delay_days >= 1").groupBy("till", "delay_days")
    return late.agg(F.count("*").alias("invoices"), F.sum("lines").alias("lines"))


def file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each landing file's rows: dropped by a rule, replaced by a later copy, or in the ledger."""
    rows = _landed(spark, tables_dir)
    fate = (
        F.when(~has_customer(), "missing_customer").when(~nonzero_quantity(), "zero_quantity").when(~keep_row(), "invalid_negative").otherwise("kept")
    )
    fates = ("missing_customer", "zero_quantity", "invalid_negative", "kept")
    landed = rows.withColumn("fate", fate).groupBy("source_file").agg(F.count("*").alias("landed"), *(F.count_if(F.col("fate") == f).alias(f) for f in fates))
    last = rows.where(keep_row()).groupBy(fingerprint().alias("key")).agg(F.max_by("source_file", "ingest_seq").alias("source_file"))
    current = last.groupBy("source_file").agg(F.count("*").alias("in_ledger"))
    held = F.coalesce("in_ledger", F.lit(0))
    return landed.join(current, "source_file", "left").select(
        "source_file", "landed", *fates[:3], (F.col("kept") - held).alias("replaced"), held.alias("in_ledger")
    )


def ledger_month_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger months that the daily ingest and the later merge each rewrote."""
    ledger = Ledger(spark, new_run_folder(spark, "month-versions"))
    for feed in FEEDS:
        ledger.ingest(read_exports(spark, table_path(tables_dir, feed)))
    return ledger.month_versions()


def _all_but_quantity() -> Column:
    """The fingerprint's fields without the quantity, a missing one told from an empty one."""
    fields = [f for i, f in enumerate(fingerprint_fields()) if i != 3]
    return F.concat_ws("||", *(F.coalesce(f, F.lit("\u0000")) for f in fields))


def corrected_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New lines of the redelivery that differ from ledger lines only in the quantity."""
    ledger = exports_warehouse(spark, tables_dir).ledger.table()
    batch = dedup_batch(prepare_batch(read_exports(spark, table_path(tables_dir, "next_day_lines"))))
    new = batch.join(ledger.select("unique_row_id"), "unique_row_id", "left_anti")
    new = new.select("unique_row_id", F.col("Quantity").alias("new_quantity"), _all_but_quantity().alias("rest"))
    earlier = ledger.groupBy(_all_but_quantity().alias("rest")).agg(
        F.count("*").alias("earlier_lines"), F.sum("Quantity").alias("earlier_quantity"), F.sum(money(line_amount("UnitPrice", "Quantity"))).alias("earlier_value")
    )
    return new.join(earlier, "rest").drop("rest")
