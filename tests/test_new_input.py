"""New files and odd numbers must not be lost."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from tillstar.functions.text import plain_number_text
from tillstar.plans import dashboard, nightly
from tillstar.plans.warehouse import input_identity, read_table
from tillstar.streaming.incremental import IncrementalIngest


def test_file_added_to_an_existing_subfolder_changes_the_input(spark, tmp_path):
    path = str(tmp_path / "export.parquet")
    spark.range(3).withColumn("day", F.lit(1)).write.partitionBy("day").parquet(path)
    before = input_identity(spark, path)
    assert input_identity(spark, path) == before
    spark.range(2).write.mode("append").parquet(f"{path}/day=1")
    assert input_identity(spark, path) != before


def test_plain_numbers_read_back_as_the_same_double(spark):
    values = [s * m * 10.0**e for e in range(-300, 301, 7) for m in (1.0, 1.2345678901234567, 9.87) for s in (1, -1)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_number_text("v").alias("t")).collect()
    for v, t in rows:
        assert float(t) == v and "E" not in t and "e" not in t
        assert t == "0" or Decimal(t) == 0 or not (("." in t) and t.endswith("0"))


def test_old_landing_files_are_loaded(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "invoice_lines")
    landing = tmp_path / "landing"
    ingest = IncrementalIngest(spark, f"{landing}/*/*.parquet", str(tmp_path / "ledger"), str(tmp_path / "checkpoint"))
    lines.where("ingest_seq % 2 = 0").coalesce(1).write.parquet(f"{landing}/first")
    ingest.run()
    loaded = ingest.ledger.table().count()
    lines.where("ingest_seq % 2 = 1").coalesce(1).write.parquet(f"{landing}/second")
    for name in os.listdir(landing / "second"):
        os.utime(landing / "second" / name, (1_600_000_000, 1_600_000_000))
    ingest.run()
    assert ingest.ledger.table().count() > loaded


def test_customer_estimates_are_exact_for_small_groups(spark, sf001):
    found = {(r[0], r[1]): r[2] for r in dashboard.approx_customers_by_month(spark, sf001).collect()}
    exact = {(r[0], r[1]): r[2] for r in dashboard.kpis_by_month(spark, sf001).select("year", "month_number", "customers").collect()}
    assert {k: v for k, v in found.items() if k in exact} == exact


def test_nightly_refresh_rebuilds_each_time(spark, sf001):
    first, second = (nightly.nightly_refresh(spark, sf001) for _ in range(2))
    assert set(first.inputFiles()).isdisjoint(second.inputFiles())
