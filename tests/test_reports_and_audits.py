"""Reports, audits and published tables against independent DuckDB statements."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.golden import golden
from tillstar.operators.quality import Check, QualityError
from tillstar.plans import ledger_audits, nightly, reference_sql as R, sales_reports, star_jobs
from tillstar.plans.checked_star import CheckedStar
from tillstar.plans.ledger import Ledger, exports_arrival
from tillstar.session import new_run_folder

CASES = [
    (sales_reports.price_history, R.PRICE_HISTORY_SQL),
    (sales_reports.returned_sales, R.RETURNED_SALES_SQL),
    (sales_reports.bought_together, R.BOUGHT_TOGETHER_SQL),
    (sales_reports.customer_retention, R.CUSTOMER_RETENTION_SQL),
    (sales_reports.customer_rfm_scores, R.CUSTOMER_SCORES_SQL),
    (ledger_audits.late_lines_report, R.LATE_LINES_SQL),
    (ledger_audits.file_reconciliation, R.FILE_RECONCILIATION_SQL),
    (ledger_audits.corrected_quantities, R.CORRECTED_QUANTITIES_SQL),
    (lambda spark, d: ledger_audits.ledger_month_versions(spark, d).drop("folder"), R.LEDGER_MONTH_VERSIONS_SQL),
    (star_jobs.staging_view_after_merge, R.MERGED_STAGING_VIEW_SQL),
    (nightly.nightly_checked_star, R.CHECKED_SALES_FACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=range(len(CASES)))
def test_job_matches_reference(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_month_versions_count_changes_without_matching_keys(spark):
    ledger = Ledger(spark, new_run_folder(spark, "test-versions"))
    ledger.ingest(exports_arrival(golden(spark)))
    # Made-up redelivery: one known line in other case, twice, and one new line of the same month.
    known = golden(spark).where("ingest_seq = 1")
    again = [known.withColumns({"Description": F.lower("Description"), "ingest_seq": F.lit(n).cast("bigint")}) for n in (90, 91)]
    new = known.withColumns({"StockCode": F.lit("NEW"), "ingest_seq": F.lit(92).cast("bigint")})
    ledger.ingest(exports_arrival(again[0].union(again[1]).union(new)))
    versions = ledger.month_versions()
    assert [(r.inserted, r.updated) for r in versions.where("version = 2").collect()] == [(1, 1)]
    assert "Window" not in versions._jdf.queryExecution().optimizedPlan().toString()


def test_failed_check_keeps_the_former_star(spark):
    ledger = Ledger(spark, new_run_folder(spark, "test-ledger"))
    rows = golden(spark).withColumn("StockCode", F.when(F.col("ingest_seq") != 6, F.col("StockCode")))
    ledger.ingest(exports_arrival(rows))
    published = CheckedStar(spark, new_run_folder(spark, "test-checked-star"))
    assert published.star() is None
    published.refresh(ledger.table())
    before = published.star()
    facts, held = before.table("fact_sales"), published.quarantine()
    assert [r["reason"] for r in held.collect()] == ["no product code"]
    keys = {r["transaction_id"] for r in facts.collect()}, {r["unique_row_id"] for r in held.collect()}
    assert not keys[0] & keys[1] and keys[0] | keys[1] == {r["unique_row_id"] for r in ledger.table().collect()}
    # Customers in two countries repeat their lines, which this check does not allow.
    with pytest.raises(QualityError, match="fact_sales.transaction_id unique"):
        published.refresh(ledger.table(), [Check("fact_sales", "transaction_id", "unique")])
    assert published.star().root == before.root
    assert published.reports().where("status = 'fail'").count() == 1


def test_view_follows_the_ledger(spark):
    ledger = Ledger(spark, new_run_folder(spark, "test-live"), view="till_test.transactions")
    ledger.ensure_tables()
    assert spark.table("till_test.transactions").count() == 0
    spark.sql("CREATE OR REPLACE VIEW till_test.mugs AS SELECT Description FROM till_test.transactions WHERE StockCode = '10001'")
    ledger.ingest(exports_arrival(golden(spark)))
    started = spark.table("till_test.transactions")
    ledger.ingest(exports_arrival(golden(spark).where("ingest_seq = 1").withColumn("Description", F.lit("Red Mug")).withColumn("ingest_seq", F.lit(99).cast("bigint"))))
    assert "Red Mug" in {r[0] for r in spark.sql("SELECT * FROM till_test.mugs").collect()}
    assert "Red Mug" not in {r["Description"] for r in started.collect()}


def test_forecast_reads_nothing_from_the_cutoff_on(spark):
    day = lambda n: dt.datetime(2025, 3, 1, 9) + dt.timedelta(days=n)
    # Made-up sales: 10 units every week, one code sold once, one only returned.
    rows = [("1", "steady", 10, day(-7 * i - 1)) for i in range(40)] + [("1", "new", 4, day(-3)), ("C1", "back", -5, day(-2)), (None, "odd", None, day(-90))]
    schema = "invoice_number string, product_code string, quantity int, invoice_date timestamp_ntz"
    later = [("2", "steady", 10_000, day(0)), ("2", "unseen", 3, day(5))]
    found = [sorted(map(tuple, sales_reports.forecast_units(spark.createDataFrame(r, schema), day(0).date()).collect())) for r in (rows, rows + later)]
    assert found[0] == found[1] == [("new", 4, 4.0), ("odd", 0, 0.0), ("steady", 40, pytest.approx(40.0))]
