"""Each job against an independent DuckDB statement of the same result,
over the whole sf0.01 tables."""

import pytest

from tillstar.plans import dashboard, ingest_jobs, nightly, reference_sql as R, star_jobs
from tests.compare import assert_same

CASES = [
    (ingest_jobs.clean_transactions, R.CLEANED_LINES_SQL),
    (ingest_jobs.drop_missing_customer, R.LINES_WITH_CUSTOMER_SQL),
    (ingest_jobs.drop_zero_quantity, R.LINES_WITHOUT_ZERO_QUANTITY_SQL),
    (ingest_jobs.drop_invalid_negatives, R.LINES_WITHOUT_INVALID_NEGATIVES_SQL),
    (ingest_jobs.row_fingerprint, R.LINE_FINGERPRINTS_SQL),
    (ingest_jobs.dedup_keep_last, R.LAST_COPY_SQL),
    (ingest_jobs.duplicate_copy_report, R.DUPLICATE_COPIES_SQL),
    (ingest_jobs.cleaning_audit, R.CLEANING_COUNTS_SQL),
    (ingest_jobs.staging_load_count, R.LOADED_INVOICE_ROWS_SQL),
    (ingest_jobs.daily_ingest, R.DAILY_LEDGER_SQL),
    (ingest_jobs.ingest_replay, R.DAILY_LEDGER_SQL),
    (ingest_jobs.two_day_merge, R.TWO_DAY_LEDGER_SQL),
    (ingest_jobs.ledger_key_check, R.LEDGER_KEY_CHECK_SQL),
    (ingest_jobs.customer_country_conflicts, R.CUSTOMER_COUNTRY_CONFLICTS_SQL),
    (dashboard.ledger_revenue_by_month, R.LEDGER_MONTHLY_REVENUE_SQL),
    (star_jobs.stg_transactions, R.STAGED_TRANSACTIONS_SQL),
    (star_jobs.stg_sample_limit, R.FIRST_HUNDRED_TRANSACTIONS_SQL),
    (star_jobs.dim_customer, R.CUSTOMER_DIMENSION_SQL),
    (star_jobs.dim_product, R.PRODUCT_DIMENSION_SQL),
    (star_jobs.dim_date, R.DATE_DIMENSION_SQL),
    (star_jobs.dim_time, R.TIME_DIMENSION_SQL),
    (star_jobs.star_build, R.SALES_FACT_SQL),
    (star_jobs.fact_sales_by_id_country, R.SALES_FACT_BY_ID_COUNTRY_SQL),
    (dashboard.revenue_by_month, R.MONTHLY_REVENUE_SQL),
    (dashboard.total_revenue, R.TOTAL_REVENUE_SQL),
    (dashboard.total_sales, R.TOTAL_SALES_SQL),
    (dashboard.dashboard_kpis, R.HEADLINE_KPIS_SQL),
    (dashboard.kpis_by_country, R.COUNTRY_KPIS_SQL),
    (dashboard.kpis_by_month, R.MONTH_KPIS_SQL),
    (dashboard.top_products, R.TOP_PRODUCTS_SQL),
    (dashboard.top_customers, R.TOP_CUSTOMERS_SQL),
    (dashboard.customers_per_country, R.CUSTOMERS_PER_COUNTRY_SQL),
    (star_jobs.dim_customer, R.CUSTOMER_DIMENSION_SQL),
    (nightly.nightly_refresh, R.NIGHTLY_MONTHLY_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__name__}" for j, _ in CASES])
def test_job_matches_reference(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_fact_repeats_only_multi_country_customers(spark, sf01):
    from tillstar.plans import quality_suite

    assert_same(quality_suite.fact_transaction_unique_check(spark, sf01), sf01, R.REPEATED_FACT_TRANSACTIONS_SQL)
