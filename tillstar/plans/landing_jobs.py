"""Jobs over the landing area (``landed_files``: a binary-file listing of
workbook archives and CSV drops): unpacking, decoding, strict CSV loads,
the CSV layer round trip, and ingest of everything landed into a ledger."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.cleaning import clean_transactions
from tillstar.plans.ledger import Ledger, landed_arrival
from tillstar.plans.warehouse import read_table
from tillstar.schemas import EXPORT_SCHEMA, RAW_COLUMNS
from tillstar.session import configure, new_run_folder
from tillstar.sources import archives, csv_drops

log = logging.getLogger(__name__)

# Rejected files that are named in the log; the table of them has all.
LOGGED_FILES = 100


def run_database(run: str) -> str:
    """A catalog namespace private to one run folder."""
    return "tillstar_" + hashlib.sha1(run.encode()).hexdigest()[:12]


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "landed_files")


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.archive_members(_landed(spark, tables_dir))


def read_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.read_workbooks(_landed(spark, tables_dir))


def quarantine_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.quarantine_members(_landed(spark, tables_dir))


def read_csv_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_drops.read_csv_inferred(csv_drops.csv_files(_landed(spark, tables_dir)))


def decoded_workbooks(spark: SparkSession, landed: DataFrame, folder: str) -> DataFrame:
    """Decode every workbook once and keep the result (rows and quarantine
    entries) in ``folder``, so both are read without decoding again."""
    archives.decode_members(archives.unpacked(landed)).write.mode("errorifexists").parquet(folder)
    decoded = spark.read.parquet(folder)
    for r in archives.quarantined(decoded).collect():
        log.warning("quarantined %s in %s: %s", r["member"], r["archive"], r["error"])
    return decoded


def load_csv_drops(spark: SparkSession, landed: DataFrame, run: str, database: str) -> tuple[DataFrame, DataFrame]:
    """Load accepted CSV drops into an emptied staging table; report rejected
    files. Returns the loaded staging table and the rejected files (path, error)."""
    csv_drops.parse_typed(csv_drops.csv_files(landed)).write.parquet(f"{run}/csv_parsed")
    parsed = spark.read.parquet(f"{run}/csv_parsed")
    rejected = csv_drops.rejected_files(parsed)
    for r in rejected.limit(LOGGED_FILES).collect():
        log.warning("rejected %s: %s", r["path"], r["error"])
    rows = csv_drops.accepted_rows(parsed)
    staging = csv_drops.CsvStaging(spark, f"{database}.csv_staging", f"{run}/csv_staging")
    return staging.load(rows), rejected


def csv_drop_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV drops loaded with the fixed schema, whole files only."""
    run = new_run_folder(spark, "csv-drop-load")
    loaded, _ = load_csv_drops(spark, _landed(spark, tables_dir), run, run_database(run))
    return loaded


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines written as a headed CSV layer and read back with the fixed schema."""
    configure(spark)
    schema = EXPORT_SCHEMA
    cleaned = clean_transactions(read_table(spark, tables_dir, "invoice_lines")).select("ingest_seq", *RAW_COLUMNS)
    path = f"{new_run_folder(spark, 'csv-layer')}/cleaned"
    csv_drops.write_csv_layer(cleaned, path)
    fixed = type(schema)([f for f in schema.fields if f.name != "source_file"])
    return csv_drops.read_csv_layer(spark, path, fixed)


def archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable workbook of the landed archives ingested into an empty ledger."""
    run = new_run_folder(spark, "archive-ingest")
    decoded = decoded_workbooks(spark, _landed(spark, tables_dir), f"{run}/decoded")
    ledger = Ledger(spark, f"{run}/ledger")
    ledger.ingest(landed_arrival(archives.workbook_rows(decoded)))
    return ledger.table()


def landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks and accepted CSV drops ingested together into an empty ledger;
    the last copy of a line is the greatest (path, member, row)."""
    run = new_run_folder(spark, "landing-ingest")
    landed = _landed(spark, tables_dir)
    ledger = Ledger(spark, f"{run}/ledger")
    ledger.ensure_tables()
    decoded = decoded_workbooks(spark, landed, f"{run}/decoded")
    loaded, _ = load_csv_drops(spark, landed, run, ledger.database)
    books = landed_arrival(archives.workbook_rows(decoded))
    drops = landed_arrival(
        loaded.withColumn("member", F.lit("")), path="source_path", member="member", row="line_no"
    )
    ledger.ingest(books.unionByName(drops))
    return ledger.table()
