"""Taking back a landing file, and skipping batches that were applied before."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, rows
from tests.golden import golden
from tillstar.plans import ingest_jobs, reference_sql as R
from tillstar.plans.ledger import Ledger, Manifest, exports_arrival
from tillstar.session import new_run_folder


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_ledger_without_a_file_matches_reference(spark, sf001, tables):
    folder = os.path.join(os.path.dirname(sf001), tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables here")
    assert_same(ingest_jobs.withdraw_landing_file(spark, folder), folder, R.LEDGER_WITHOUT_LAST_FILE_SQL)


def made_up(spark, file, description, seq, day=None):
    line = golden(spark).where("ingest_seq = 4").withColumns({"source_file": F.lit(file), "ingest_seq": F.lit(seq).cast("bigint")})
    line = line.withColumn("StockCode", F.lit(description)) if day else line.withColumn("Country", F.lit(description))
    return exports_arrival(line.withColumn("InvoiceDate", F.lit(day).cast("timestamp_ntz")) if day else line)


def test_withdrawn_file_leaves_no_trace_and_stays_out(spark):
    ledger = Ledger(spark, new_run_folder(spark, "test-withdraw"))
    ledger.ingest(exports_arrival(golden(spark)))
    before = rows(ledger.table().collect())
    # The second file overwrites one line's text and brings a line of a month of its own.
    faulty = made_up(spark, "f2", " SPAIN", 20).unionByName(made_up(spark, "f2", "NEW", 21, "2030-01-01 08:00:00"))
    ledger.ingest(faulty)
    assert rows(ledger.table().collect()) != before and 203001 in ledger.current().months
    assert sorted(ledger.withdraw("f2").months) == [201105, 203001]
    assert rows(ledger.table().collect()) == before and 203001 not in ledger.current().months
    version = ledger.current().version
    assert ledger.withdraw("f2").skipped and ledger.current().version == version
    ledger.ingest(faulty)
    assert rows(ledger.table().collect()) == before
    assert ledger.month_versions().count() == 6


def test_withdrawal_follows_rows_without_a_sequence(spark):
    texts = [("a", "Spain", 5), ("b", "SPAIN", None), ("c", "spain", 3), ("d", " Spain", 2), ("e", "Spain ", None)]
    ledger = Ledger(spark, new_run_folder(spark, "test-withdraw-mixed"))
    for file, text, seq in texts:
        ledger.ingest(made_up(spark, file, text, seq))
    for file, left in (("e", "spain"), ("c", " Spain"), ("d", "SPAIN"), ("b", "Spain")):
        ledger.withdraw(file)
        assert [r["Country"] for r in ledger.table().collect()] == [left]
    ledger.withdraw("a")
    assert ledger.table().count() == 0


def test_every_batch_of_a_feed_is_applied_once(spark):
    ledger = Ledger(spark, new_run_folder(spark, "test-feeds"))
    lines = exports_arrival(golden(spark))
    reports = [ledger.ingest(lines, tag=feed, number=n) for feed, n in (("x", 0), ("x", 1), ("y", 0), ("x", 0), ("x", 1))]
    assert [r.skipped for r in reports] == [False, False, False, True, True]
    assert reports[-1].months == reports[1].months != []
    assert ledger.current().tags == {"x": 1, "y": 0}
    assert Manifest.from_json('{"version": 3, "months": {}, "tags": ["x#8", "x#9", "day"]}').tags == {"x": 9, "day": 0}


def test_withdrawal_shuffles_lines_once(spark):
    ledger = Ledger(spark, new_run_folder(spark, "test-withdraw-once"))
    ledger.ingest(exports_arrival(golden(spark)))
    copies = ledger._staged_batches(ledger.current())
    restored = ledger._restored(copies, ledger.read_store(), "f1", 1)
    plan = restored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
