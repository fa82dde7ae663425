import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillstar.operators.quality import KeyCheckError, key_check, keys_differ
from tillstar.plans import ledger as ledgers
from tillstar.plans.ledger import Ledger, exports_arrival, gathered, prepare_batch
from tillstar.plans.star import build_star
from tillstar.schemas import EXPORT_SCHEMA
from tillstar.session import new_run_folder
from tests.golden import GOLDEN_PRODUCT_KEYS, golden


def ledger(spark):
    return Ledger(spark, new_run_folder(spark, "test-ledger"))


def test_golden_ingest_keeps_last_copy(spark):
    led = ledger(spark)
    report = led.ingest(exports_arrival(golden(spark)))
    assert (report.rows_before, report.rows_after) == (12, 8)
    rows = led.table().collect()
    assert len(rows) == 6
    mug = [r for r in rows if r.InvoiceNo == "700001"]
    assert len(mug) == 1 and mug[0].Description == " red mug "


def test_few_parts_of_months_meet_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(ledgers, "ROWS_PER_PART", 100)
    # Made-up lines: 400 in each month of a year.
    lines = spark.range(4800).selectExpr("CAST(202401 + id % 12 AS INT) AS ym", "CAST(id AS STRING) AS InvoiceNo", "CAST(id AS STRING) AS unique_row_id")
    sizes = [r["count"] for r in gathered(lines, 4800, 12).groupBy(F.spark_partition_id().alias("n")).count().collect()]
    assert sum(sizes) == 4800 and max(sizes) < 500


def test_replay_changes_nothing(spark):
    led = ledger(spark)
    led.ingest(exports_arrival(golden(spark)))
    before = led.table().collect()
    led.ingest(exports_arrival(golden(spark)))
    assert sorted(before) == sorted(led.table().collect())
    assert led.current().version == 2


def _line(seq, desc, price, qty=6.0):
    # Made-up redelivered line.
    return (seq, "f2", "700001", "10001", desc, qty, dt.datetime(2011, 5, 1, 5, 59, 59), price, 12001.0, "France")


def test_case_change_updates_and_price_change_adds(spark):
    led = ledger(spark)
    led.ingest(exports_arrival(golden(spark)))
    later = spark.createDataFrame(
        [_line(100, "Red Mug", 2.5), _line(101, "RED MUG", 2.51), _line(102, "RED MUG", 2.5, qty=7.0)], EXPORT_SCHEMA
    )
    led.ingest(exports_arrival(later))
    mugs = sorted((r.Description, r.UnitPrice, r.Quantity) for r in led.table().where("InvoiceNo = '700001'").collect())
    assert mugs == [("RED MUG", 2.5, 7.0), ("RED MUG", 2.51, 6.0), ("Red Mug", 2.5, 6.0)]
    assert led.table().count() == 8


def test_overlapping_ingests_keep_both_batches(spark, monkeypatch):
    led = ledger(spark)
    led.ingest(exports_arrival(golden(spark)))
    start = led.current()
    led.ingest(exports_arrival(spark.createDataFrame([_line(100, "Red Mug", 2.51)], EXPORT_SCHEMA)))
    # The second run has read the same version as the first and finds it replaced.
    late = Ledger(spark, led.root)
    seen = iter([start])
    monkeypatch.setattr(late, "current", lambda: next(seen, None) or Ledger.current(late))
    report = late.ingest(exports_arrival(spark.createDataFrame([_line(101, "Red Mug", 2.52)], EXPORT_SCHEMA)))
    assert report.version == led.current().version == 3
    assert {float(r.UnitPrice) for r in led.table().where("InvoiceNo = '700001'").collect()} == {2.5, 2.51, 2.52}


def test_staged_rows_survive_the_next_load(spark):
    led = ledger(spark)
    led.ensure_tables()
    staged = led.load_staging(prepare_batch(exports_arrival(golden(spark))))
    led.empty_staging()
    assert (staged.count(), led.staging().count()) == (8, 0)


def test_staged_files_hold_no_keys(spark):
    led = ledger(spark)
    led.ensure_tables()
    batch = prepare_batch(exports_arrival(golden(spark)))
    staged = led.load_staging(batch)
    assert "unique_row_id" not in spark.read.parquet(led.staged).columns
    keys = sorted(r.unique_row_id for r in batch.collect())
    assert sorted(r.unique_row_id for r in staged.collect()) == sorted(r.unique_row_id for r in led.staging().collect()) == keys


def test_older_replay_does_not_roll_back(spark):
    led = ledger(spark)
    newer = spark.createDataFrame([_line(200, "Red Mug", 2.5)], EXPORT_SCHEMA)
    older = spark.createDataFrame([_line(100, "RED MUG", 2.5)], EXPORT_SCHEMA)
    led.ingest(exports_arrival(newer))
    led.ingest(exports_arrival(older))
    assert [r.Description for r in led.table().collect()] == ["Red Mug"]


def test_tagged_batch_applies_once(spark):
    led = ledger(spark)
    led.ingest(exports_arrival(golden(spark)), tag="day-1")
    again = led.ingest(exports_arrival(golden(spark)), tag="day-1")
    assert again.skipped and led.current().version == 1


def test_failed_load_leaves_ledger(spark):
    led = ledger(spark)
    led.ingest(exports_arrival(golden(spark)))
    before = led.current()
    bad = golden(spark).withColumn("Quantity", F.when(F.col("ingest_seq") == 4, F.lit(3e10)).otherwise(F.col("Quantity")))
    # An impossible cast raises inside the load; the published version stays.
    bad = bad.withColumn("Quantity", F.col("Quantity").cast("int").cast("double"))
    with pytest.raises(Exception):
        led.ingest(exports_arrival(bad))
    assert led.current().version == before.version
    assert led.table().count() == 6


def test_key_check_flags_null_and_repeated_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "unique_row_id string")
    row = key_check(df).first()
    assert (row.rows, row.distinct_keys, row.null_keys, row.passed) == (4, 2, 1, False)
    assert issubclass(KeyCheckError, Exception)


@pytest.mark.parametrize("match,rows,revenue", [("id", 8, Decimal("43.52")), ("id_country", 6, Decimal("31.51"))])
def test_golden_star(spark, match, rows, revenue):
    led = ledger(spark)
    led.ingest(exports_arrival(golden(spark)))
    star = build_star(spark, led.table(), new_run_folder(spark, "test-star"), match=match)
    fact = star.table("fact_sales")
    assert fact.count() == rows
    total = fact.agg(F.sum(F.col("total_amount").cast("decimal(18,4)"))).first()[0]
    assert total == revenue
    customers = [(r.customer_key, int(r.customer_id), r.country) for r in star.table("dim_customer").orderBy("customer_key").collect()]
    assert customers == [(1, 12001, "France"), (2, 12002, "Belgium"), (3, 12002, "Spain"), (4, 12003, "France")]
    products = {r.product_code: r.product_key for r in star.table("dim_product").collect()}
    assert products == GOLDEN_PRODUCT_KEYS
    assert star.table("dim_date").count() == 5 and star.table("dim_time").count() == 6
    flags = {r.invoice_number: r.is_return for r in fact.collect()}
    assert flags["C700005"] == 1 and flags["700001"] == 0


def test_sub_second_times_share_a_time_row(spark):
    from tillstar.plans.star import dim_time

    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1, 8, 0, 1, 100),), (dt.datetime(2020, 1, 1, 8, 0, 1, 900000),), (None,)],
        "invoice_date timestamp_ntz",
    )
    rows = dim_time(df).collect()
    assert len(rows) == 2
    null_row = [r for r in rows if r.time_key is None][0]
    assert null_row.day_period == "Evening" and null_row.time is None


def test_empty_input_gives_empty_tables(spark):
    led = ledger(spark)
    led.ingest(exports_arrival(spark.createDataFrame([], EXPORT_SCHEMA)))
    star = build_star(spark, led.table(), new_run_folder(spark, "test-empty"))
    assert star.table("fact_sales").count() == 0
    assert star.table("fact_sales").columns[0] == "transaction_id"


def test_merge_gathers_months_and_invoices_in_one_shuffle(spark):
    ledger = Ledger(spark, new_run_folder(spark, "test-gathered"))
    # Made-up lines: the first two have one fingerprint, though their invoice numbers differ.
    day = dt.datetime(2024, 5, 1, 9)
    rows = [(1, "f", "a||b", "c", "d", 1.0, day, 1.0, 1.0, "x"), (2, "f", "a", "b||c", "d", 1.0, day, 1.0, 1.0, "x"), (3, "f", None, "c", "d", 1.0, day, 1.0, 1.0, "x")]
    batch = prepare_batch(exports_arrival(spark.createDataFrame(rows, EXPORT_SCHEMA))).localCheckpoint()
    merged = ledger.merge(batch, ledger.read_store())
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "hashpartitioning(ym" in plan
    assert sorted(r["ingest_seq"] for r in merged.collect()) == [2, 3]
    assert not keys_differ(batch) and keys_differ(merged)
    assert not keys_differ(merged.withColumn("unique_row_id", F.lit(None).cast("string")).limit(1))


def test_merge_shuffles_lines_without_their_keys(spark):
    ledger = Ledger(spark, new_run_folder(spark, "test-keys"))
    batch = prepare_batch(exports_arrival(golden(spark))).localCheckpoint()
    merged = ledger.merge(batch, ledger.read_store())
    shuffles = merged._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")
    assert len(shuffles) == 2 and "md5" in shuffles[0] and "md5" not in shuffles[1]
    assert {r["unique_row_id"] for r in merged.collect()} == {r["unique_row_id"] for r in batch.collect()}


def test_lines_of_an_invoice_are_stored_side_by_side(spark):
    ledger = Ledger(spark, new_run_folder(spark, "test-side-by-side"))
    # Made-up lines: three invoices, dealt out in turn.
    lines = [(i, "f", f"{i % 3}", f"p{i}", "d", 1.0, dt.datetime(2024, 5, 1, 9), 1.0, 1.0, "x") for i in range(60)]
    ledger.ingest(exports_arrival(spark.createDataFrame(lines, EXPORT_SCHEMA)))
    invoices = [r["InvoiceNo"] for r in ledger.table().collect()]
    assert len(invoices) == 60 and sum(a != b for a, b in zip(invoices, invoices[1:])) == 2
