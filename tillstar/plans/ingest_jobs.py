"""Ingest jobs over exported invoice lines: cleaning steps, fingerprints,
de-duplication, the daily ingest and its replay, and the next-day merge.

Every job takes the session and the folder holding the exported tables
(``invoice_lines.parquet``, ``next_day_lines.parquet``) and returns a
DataFrame. Jobs that write put their tables below the session's shared
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import decimal_cast, line_amount, money, revenue
from tillstar.operators import cleaning, dedup
from tillstar.operators.fingerprint import row_fingerprint as add_fingerprint
from tillstar.operators.quality import key_check
from tillstar.plans.ledger import Ledger, dedup_batch, prepare_batch
from tillstar.plans.warehouse import exports_warehouse, read_exports, read_table, table_path
from tillstar.schemas import CUSTOMER_ID_TYPE, LEDGER_COLUMNS, RAW_COLUMNS
from tillstar.session import configure, new_run_folder

log = logging.getLogger(__name__)


def _exports(spark: SparkSession, tables_dir: str, name: str = "invoice_lines") -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, name)


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines kept by the cleaning rules, all ten columns unchanged."""
    return cleaning.clean_transactions(_exports(spark, tables_dir))


def drop_missing_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_missing_customer(_exports(spark, tables_dir))


def drop_zero_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_zero_quantity(_exports(spark, tables_dir))


def drop_invalid_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_invalid_negatives(_exports(spark, tables_dir))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(_exports(spark, tables_dir))


def _fingerprinted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_fingerprint(cleaning.clean_transactions(_exports(spark, tables_dir)))


def row_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned line's arrival number and content fingerprint."""
    return _fingerprinted(spark, tables_dir).select("ingest_seq", "unique_row_id")


def dedup_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fingerprint, the arrival number of its last copy."""
    kept = dedup.dedup_keep_last(_fingerprinted(spark, tables_dir), "unique_row_id", ["ingest_seq"])
    return kept.select("unique_row_id", "ingest_seq")


def duplicate_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.duplicate_copy_report(_fingerprinted(spark, tables_dir))


def staging_load_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the cleaned batch into an emptied staging table, then count the
    loaded rows that carry an invoice number."""
    ledger = Ledger(spark, new_run_folder(spark, "staging-load"))
    ledger.ensure_tables()
    ledger.load_staging(prepare_batch(read_exports(spark, table_path(tables_dir, "invoice_lines"))))
    return ledger.staging().agg(F.count("InvoiceNo").alias("rows_loaded"))


def daily_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily ingest of ``invoice_lines`` into a new, empty ledger."""
    configure(spark)
    ledger = Ledger(spark, new_run_folder(spark, "daily-ingest"))
    ledger.ingest(read_exports(spark, table_path(tables_dir, "invoice_lines")))
    return ledger.table()


def ingest_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily ingest run twice on the same export; the second run must
    neither add nor change a row."""
    configure(spark)
    ledger = Ledger(spark, new_run_folder(spark, "ingest-replay"))
    src = table_path(tables_dir, "invoice_lines")
    ledger.ingest(read_exports(spark, src))
    first = ledger.current()
    ledger.ingest(read_exports(spark, src))
    second = ledger.current()
    if content_checksum(ledger.table(first)) != content_checksum(ledger.table(second)):
        raise AssertionError("replaying a batch changed the ledger")
    return ledger.table(second)


def content_checksum(df: DataFrame) -> tuple:
    """(rows, order-independent sum of row hashes): one scan, no shuffle.

    Two versions with equal checksums hold the same rows, up to a hash
    collision; a replay that changed any stored value would show."""
    h = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in df.columns])
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("s")).first()
    return (row["n"], row["s"])


def two_day_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily export, then the next-day redelivery merged into the same ledger."""
    configure(spark)
    ledger = Ledger(spark, new_run_folder(spark, "two-day-merge"))
    ledger.ingest(read_exports(spark, table_path(tables_dir, "invoice_lines")))
    ledger.ingest(read_exports(spark, table_path(tables_dir, "next_day_lines")))
    return ledger.table()


def withdraw_landing_file(spark: SparkSession, tables_dir: str, file: str | None = None) -> DataFrame:
    """Merge both deliveries, then take one landing file back: the last one by name, if none is given."""
    configure(spark)
    ledger = Ledger(spark, new_run_folder(spark, "withdraw-file"))
    for feed in ("invoice_lines", "next_day_lines"):
        ledger.ingest(read_exports(spark, table_path(tables_dir, feed)))
    ledger.withdraw(file or read_table(spark, tables_dir, "next_day_lines").agg(F.max("source_file")).first()[0])
    return ledger.table()


def merge_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each de-duplicated line of the redelivery: update or insert, and
    whether an update changes any stored field."""
    ledger = exports_warehouse(spark, tables_dir).ledger.table()
    batch = dedup_batch(prepare_batch(read_exports(spark, table_path(tables_dir, "next_day_lines"))))
    stored = ledger.select(F.col("unique_row_id").alias("_key"), *[F.col(c).alias("_old_" + c) for c in RAW_COLUMNS])
    joined = batch.join(stored, batch["unique_row_id"] == stored["_key"], "left")
    differs = None
    for c in RAW_COLUMNS:
        d = ~F.col(c).eqNullSafe(F.col("_old_" + c))
        differs = d if differs is None else differs | d
    is_update = F.col("_key").isNotNull()
    return joined.select(
        "unique_row_id",
        F.when(is_update, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        (is_update & differs).alias("changed"),
    )


def ledger_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The primary-key check every ledger version passes before publication
    (the ingest runs it on the months it rewrites), here over the whole ledger."""
    return key_check(exports_warehouse(spark, tables_dir).ledger.table())


def customer_country_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers seen under two or more countries (exact text, null a value),
    and the fact rows they contribute when matched on number only."""
    ledger = exports_warehouse(spark, tables_dir).ledger.table()
    per = (
        ledger.where(F.col("CustomerID").isNotNull())
        .groupBy(decimal_cast("CustomerID", CUSTOMER_ID_TYPE.precision, CUSTOMER_ID_TYPE.scale).alias("customer_id"))
        .agg(
            # A struct is never null, so a null country counts as a value.
            F.count_distinct(F.struct("Country")).alias("countries"),
            F.count(F.lit(1)).alias("ledger_lines"),
        )
        .where("countries >= 2")
    )
    return per.select("customer_id", "countries", "ledger_lines", (F.col("ledger_lines") * F.col("countries")).alias("fact_rows"))


def ledger_revenue(ledger: DataFrame) -> DataFrame:
    """Monthly revenue straight from ledger rows, each line once."""
    return ledger.groupBy(
        F.year("InvoiceDate").alias("year"), F.month("InvoiceDate").alias("month_number")
    ).agg(revenue(line_amount("UnitPrice", "Quantity")).alias("revenue"))


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """Revenue, orders, lines and customers over ledger rows, each line once."""
    return ledger.agg(
        F.sum(money(line_amount("UnitPrice", "Quantity"))).alias("revenue"),
        F.count_distinct("InvoiceNo").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("CustomerID").alias("customers"),
    )


__all__ = [
    "LEDGER_COLUMNS",
    "clean_transactions",
    "cleaning_audit",
    "customer_country_conflicts",
    "daily_ingest",
    "dedup_keep_last",
    "drop_invalid_negatives",
    "drop_missing_customer",
    "drop_zero_quantity",
    "duplicate_copy_report",
    "ingest_replay",
    "ledger_key_check",
    "ledger_revenue",
    "ledger_totals",
    "merge_actions",
    "row_fingerprint",
    "staging_load_count",
    "two_day_merge",
    "withdraw_landing_file",
]
