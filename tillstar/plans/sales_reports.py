"""What sells, to whom, with what, and what comes back: reports over the staged ledger.

Cancelled invoices start with a capital C; every other line, one without an invoice
number included, is a sale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions import money
from tillstar.operators.metrics import top_k_per_group
from tillstar.operators.numbering import sequential_key
from tillstar.plans.star import stg_transactions
from tillstar.plans.warehouse import exports_warehouse
from tillstar.session import new_run_folder

# Days that a forecast covers, and the weight of each four weeks before it, latest first.
FORECAST_DAYS = 28
FORECAST_WEIGHTS = (0.25, 0.2, 0.15, 0.12, 0.1, 0.08, 0.06, 0.04)


def is_sale() -> Column:
    return ~F.coalesce(F.col("invoice_number").startswith("C"), F.lit(False))


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stg_transactions(exports_warehouse(spark, tables_dir).ledger.table())


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price at which each product code was sold, with its first and last sale."""
    sales = _staged(spark, tables_dir).where(is_sale() & F.col("unit_price").isNotNull())
    return sales.groupBy("product_code", "unit_price").agg(F.min("invoice_date").alias("first_sale"), F.max("invoice_date").alias("last_sale"))


def latest_sales(stg: DataFrame) -> DataFrame:
    """Each returned line with the latest earlier sale of the same product to the same customer.

    Sales and returns of a customer and product are read once in time order, and each
    return takes the sale seen last, so no return meets all sales before it.
    """
    can_match = F.col("product_code").isNotNull() & F.col("invoice_date").isNotNull() & F.col("customer_id").isNotNull()
    lines = stg.select("transaction_id", "customer_id", "product_code", "invoice_date", is_sale().alias("sale"), can_match.alias("can_match"))
    # At equal times sales come first, the smallest id last of them.
    in_time = Window.partitionBy("customer_id", "product_code").orderBy("invoice_date", F.desc("sale"), F.desc("transaction_id"))
    sale = F.when(F.col("sale"), F.struct("transaction_id", "invoice_date"))
    matched = lines.where("can_match").withColumn("last_sale", F.last(sale, ignorenulls=True).over(in_time)).where("NOT sale")
    days = F.date_diff(F.col("invoice_date").cast("date"), F.col("last_sale.invoice_date").cast("date"))
    found = matched.select("transaction_id", F.col("last_sale.transaction_id").alias("sale_transaction_id"), days.alias("days_to_return"))
    alone = lines.where("NOT can_match AND NOT sale")
    return found.union(alone.select("transaction_id", F.lit(None).cast("string"), F.lit(None).cast("int")))


def returned_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cancelled line with the sale it most likely reverses, and the days between."""
    return latest_sales(_staged(spark, tables_dir))


def companions(stg: DataFrame, k: int = 5) -> DataFrame:
    """For each product code, the ``k`` others on the most invoices with it.

    Pairs are counted one way round while an invoice is read, so only one row for each
    pair and task is shuffled, however large an invoice is.
    """
    baskets = stg.where(is_sale() & F.col("invoice_number").isNotNull() & F.col("product_code").isNotNull()).select("invoice_number", "product_code").distinct()
    first = baskets.select("invoice_number", F.col("product_code").alias("a"))
    second = baskets.select("invoice_number", F.col("product_code").alias("b"))
    pairs = first.join(second, "invoice_number").where("a < b").groupBy("a", "b").agg(F.count("*").alias("baskets"))
    way = lambda one, other: F.struct(F.col(one).alias("product_code"), F.col(other).alias("other_code"))
    both = pairs.select(F.explode(F.array(way("a", "b"), way("b", "a"))).alias("pair"), "baskets")
    ranked = top_k_per_group(both.select("pair.*", "baskets"), ["product_code"], k, [F.desc("baskets"), F.col("other_code")])
    held = baskets.groupBy("product_code").agg(F.count("*").alias("held"))
    share = F.col("baskets") / F.col("held")
    return ranked.join(held, "product_code").select("product_code", "rank", "other_code", "baskets", share.alias("share"))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the five products most often bought on the same invoice."""
    return companions(_staged(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each month after it."""
    sales = _staged(spark, tables_dir).where(is_sale() & F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
    months = sales.groupBy("customer_id").agg(F.collect_set(F.trunc("invoice_date", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counted = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("customers"))
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return counted.withColumn("retention", F.col("customers") / size)


def with_score(customers: DataFrame, value: str, name: str) -> DataFrame:
    """Add a score from 1 to 5: one more than five times the share of customers with a smaller value."""
    numbered = sequential_key(customers.select(F.col(value).alias("value")), "value", [F.col("value")], "number")
    worse = numbered.groupBy("value").agg((F.min("number") - 1).alias("worse"))
    score = (1 + F.floor(5 * F.col("worse") / F.lit(customers.count()))).cast("int")
    return customers.join(worse, F.col(value) == F.col("value")).select(*customers.columns, score.alias(name))


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's last sale, orders and revenue, each with a score from 1 to 5."""
    lines = _staged(spark, tables_dir).where("customer_id IS NOT NULL")
    sale = is_sale()
    customers = lines.groupBy("customer_id").agg(
        F.max(F.when(sale, F.col("invoice_date").cast("date"))).alias("last_sale"),
        F.count_distinct(F.when(sale, F.col("invoice_number"))).alias("orders"),
        F.coalesce(F.sum(money("total_amount")), F.lit(0)).cast("decimal(28,4)").alias("revenue"),
    )
    path = f"{new_run_folder(spark, 'customer-scores')}/customers"
    customers.where("last_sale IS NOT NULL").withColumn("day", F.unix_date("last_sale")).write.parquet(path)
    scored = spark.read.parquet(path)
    for value, name in (("day", "recency_score"), ("orders", "frequency_score"), ("revenue", "monetary_score")):
        scored = with_score(scored, value, name)
    return scored.drop("day")


def forecast_units(stg: DataFrame, cutoff: dt.date, days: int = FORECAST_DAYS) -> DataFrame:
    """Units of each product expected in the ``days`` from ``cutoff`` on, next to those of the days before.

    The forecast is a weighted mean of the product's past periods of that length, the
    latest counting most. A product sold for a shorter time is judged by that time only.
    Lines from the cutoff on are not read.
    """
    age = F.floor((F.date_diff(F.lit(cutoff), F.col("invoice_date").cast("date")) - 1) / days)
    past = stg.where(is_sale() & F.col("product_code").isNotNull() & (F.col("invoice_date").cast("date") < F.lit(cutoff)))
    units = F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint")
    weights = F.array(*map(F.lit, FORECAST_WEIGHTS))
    by_period = past.groupBy("product_code", F.least(age, F.lit(len(FORECAST_WEIGHTS))).cast("int").alias("age")).agg(F.sum(units).alias("units"))
    weight = F.when(F.col("age") < len(FORECAST_WEIGHTS), F.get(weights, F.col("age"))).otherwise(0.0)
    totals = by_period.groupBy("product_code").agg(
        F.coalesce(F.sum(F.when(F.col("age") == 0, F.col("units"))), F.lit(0)).alias("previous_units"),
        F.sum(weight * F.col("units")).alias("weighted"), F.max("age").alias("oldest"),
    )
    known = F.aggregate(F.slice(weights, 1, F.least(F.col("oldest") + 1, F.lit(len(FORECAST_WEIGHTS)))), F.lit(0.0), lambda total, w: total + w)
    return totals.select("product_code", "previous_units", F.greatest(F.lit(0.0), F.col("weighted") / known).alias("forecast_units"))


def demand_forecast(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2025, 11, 3)) -> DataFrame:
    """How many units of each product will sell in the four weeks from ``cutoff`` on."""
    return forecast_units(_staged(spark, tables_dir), cutoff)
