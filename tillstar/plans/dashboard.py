"""Dashboard queries over the star built from the daily ingest.

The fact is joined only to the dimensions a query needs. Date and time
dimensions are bounded by the calendar and broadcast; customer and product
lookups are left to adaptive execution, which broadcasts them when their
measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import revenue
from tillstar.operators.metrics import average_order_value as average_order_value_of
from tillstar.operators.metrics import (
    kpis_by,
    returns_columns,
    top_k,
    top_k_per_group,
)
from tillstar.plans.star import Star, stg_transactions
from tillstar.plans.warehouse import exports_warehouse


def star_rows(
    star: Star,
    customer: bool = True,
    date: bool = False,
    product: bool = False,
    time: bool = False,
) -> DataFrame:
    """Fact rows with the attributes of the requested dimensions."""
    f = star.table("fact_sales")
    if customer:
        f = f.join(star.table("dim_customer").select("customer_key", "customer_id", "country"), "customer_key", "left")
    if date:
        d = star.table("dim_date").where("date_key IS NOT NULL")
        f = f.join(F.broadcast(d), "date_key", "left")
    if product:
        p = star.table("dim_product").select("product_key", "product_code", "product_description")
        f = f.join(p, "product_key", "left")
    if time:
        t = star.table("dim_time").where("time_key IS NOT NULL").select("time_key", "hour", "day_period")
        f = f.join(F.broadcast(t), "time_key", "left")
    return f


def _star(spark: SparkSession, tables_dir: str, match: str = "id") -> Star:
    return exports_warehouse(spark, tables_dir, match=match).star()


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis_by(star_rows(_star(spark, tables_dir)))


def dashboard_kpis_by_id_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures over the fact matched on customer number and country."""
    return kpis_by(star_rows(_star(spark, tables_dir, match="id_country")))


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_rows(_star(spark, tables_dir), customer=False).agg(revenue().alias("revenue"))


def total_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_rows(_star(spark, tables_dir), customer=False).agg(
        F.count_distinct("invoice_number").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def average_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = star_rows(_star(spark, tables_dir), customer=False)
    totals = rows.agg(revenue().alias("revenue"), F.count_distinct("invoice_number").alias("orders"))
    return totals.select(average_order_value_of("revenue", "orders").alias("average_order_value"))


def customer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = star_rows(_star(spark, tables_dir))
    return rows.agg(F.count_distinct("customer_id").alias("customers"))


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = star_rows(_star(spark, tables_dir), customer=False, date=True)
    return rows.groupBy("year", "month_number").agg(revenue().alias("revenue"))


def ledger_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue from the staging view of the ledger, without the
    customer join: each line once."""
    stg = stg_transactions(exports_warehouse(spark, tables_dir).ledger.table())
    return stg.groupBy(
        F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month_number")
    ).agg(revenue().alias("revenue"))


def top_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    rows = star_rows(_star(spark, tables_dir), customer=False, product=True).where("product_key IS NOT NULL")
    per = rows.groupBy("product_code", "product_description").agg(revenue().alias("revenue"))
    top = top_k(per, k, [F.col("revenue").desc_nulls_last(), F.col("product_code").asc_nulls_last()])
    return top.select("rank", "product_code", "product_description", "revenue")


def top_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    rows = star_rows(_star(spark, tables_dir)).where("customer_key IS NOT NULL")
    per = rows.groupBy("customer_id").agg(revenue().alias("revenue"))
    top = top_k(per, k, [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_last()])
    return top.select("rank", "customer_id", "revenue")


def kpis_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis_by(star_rows(_star(spark, tables_dir)), ["country"])


def kpis_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis_by(star_rows(_star(spark, tables_dir), date=True), ["year", "month_number"])


def kpis_by_quarter_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis_by(star_rows(_star(spark, tables_dir), date=True), ["year", "quarter", "country"])


def kpis_by_day_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis_by(star_rows(_star(spark, tables_dir), time=True), ["day_period"])


def kpis_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis_by(star_rows(_star(spark, tables_dir), date=True), ["day_of_week_number", "day_of_week_name"])


def revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = star_rows(_star(spark, tables_dir), customer=False, date=True)
    return rows.groupBy("date_key", "date").agg(
        revenue().alias("revenue"),
        F.count_distinct("invoice_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )


def revenue_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = star_rows(_star(spark, tables_dir), customer=False, time=True)
    return rows.groupBy("hour").agg(revenue().alias("revenue"), F.count(F.lit(1)).alias("lines"))


def top_products_per_country(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    rows = star_rows(_star(spark, tables_dir), product=True).where(
        "customer_key IS NOT NULL AND product_key IS NOT NULL"
    )
    per = rows.groupBy("country", "product_code").agg(revenue().alias("revenue"))
    top = top_k_per_group(per, ["country"], k, [F.col("revenue").desc_nulls_last(), F.col("product_code").asc_nulls_last()])
    return top.select("country", "rank", "product_code", "revenue")


def returns_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = star_rows(_star(spark, tables_dir), customer=False, date=True)
    return rows.groupBy("year", "month_number").agg(*returns_columns())


def customers_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim = _star(spark, tables_dir).table("dim_customer")
    return dim.groupBy("country").agg(
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("dimension_rows")
    )


def top_customers_per_month(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    rows = star_rows(_star(spark, tables_dir), date=True).where("customer_key IS NOT NULL AND date_key IS NOT NULL")
    per = rows.groupBy("year", "month_number", "customer_id").agg(revenue().alias("revenue"))
    top = top_k_per_group(
        per, ["year", "month_number"], k, [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    )
    return top.select("year", "month_number", "rank", "customer_id", "revenue")


# Sketches of 2^14 entries count up to about 16,000 customers exactly and larger
# numbers within one percent.
CUSTOMER_SKETCH_BITS = 14


def approx_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per month, undated lines included, from one pass that
    keeps a theta sketch for each month."""
    stg = stg_transactions(exports_warehouse(spark, tables_dir).ledger.table())
    sketch = F.expr(f"theta_sketch_agg(cast(customer_id as bigint), {CUSTOMER_SKETCH_BITS})")
    return (
        stg.groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month_number"))
        .agg(sketch.alias("customers"))
        .select("year", "month_number", F.expr("theta_sketch_estimate(customers)").cast("double").alias("customers_estimate"))
    )


def approx_median_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of the invoice's first line: invoice count and an approximate
    median invoice value (rank error at most 1e-4 of the count)."""
    stg = stg_transactions(exports_warehouse(spark, tables_dir).ledger.table())
    invoices = (
        stg.where(F.col("invoice_number").isNotNull())
        .groupBy("invoice_number")
        .agg(F.sum("total_amount").alias("value"), F.min("invoice_date").alias("first_date"))
        .where(F.col("first_date").isNotNull())
    )
    return invoices.groupBy(
        F.year("first_date").alias("year"), F.month("first_date").alias("month_number")
    ).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.percentile_approx("value", 0.5, 10000).cast("double").alias("median_estimate"),
    )


__all__ = [
    "approx_customers_by_month",
    "approx_median_order_value",
    "average_order_value",
    "customer_count",
    "customers_per_country",
    "dashboard_kpis",
    "dashboard_kpis_by_id_country",
    "kpis_by_country",
    "kpis_by_day_period",
    "kpis_by_month",
    "kpis_by_quarter_country",
    "kpis_by_weekday",
    "ledger_revenue_by_month",
    "returns_by_month",
    "revenue_by_day",
    "revenue_by_hour",
    "revenue_by_month",
    "star_rows",
    "top_customers",
    "top_customers_per_month",
    "top_products",
    "top_products_per_country",
    "total_revenue",
    "total_sales",
]
