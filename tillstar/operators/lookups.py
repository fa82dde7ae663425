"""Dimension lookups used by the sales fact.

The date and time dimensions are bounded by the calendar (at most 366 days
a year, at most 86,401 clock times), so they are broadcast. Customer and
product dimensions grow with the business; their joins are left to the
planner and adaptive execution, which broadcasts them when their measured
size is small and otherwise shuffles with skew splitting for hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import time_key, truncate_to_day


def lookup_customer(stg: DataFrame, dim_customer: DataFrame, match: str = "id") -> DataFrame:
    """Left join to the customer dimension; adds ``customer_key``.

    ``match="id"`` joins on the customer number only, as the warehouse model
    defines the fact, so a customer seen under several countries repeats each line once
    per country. ``match="id_country"`` also requires an equal country (two
    nulls match) and yields exactly one row per line.
    """
    d = dim_customer.select(
        F.col("customer_key"),
        F.col("customer_id").alias("_dim_customer_id"),
        F.col("country").alias("_dim_country"),
    )
    cond = stg["customer_id"] == d["_dim_customer_id"]
    if match == "id_country":
        cond = cond & stg["country"].eqNullSafe(d["_dim_country"])
    elif match != "id":
        raise ValueError(f"unknown customer match {match!r}")
    return stg.join(d, cond, "left").drop("_dim_customer_id", "_dim_country")


def lookup_date(stg: DataFrame, dim_date: DataFrame, ts: str = "invoice_date") -> DataFrame:
    """Left join of the line's day to the date dimension; adds ``date_key``."""
    d = dim_date.select(F.col("date").alias("_dim_date"), "date_key").where("_dim_date IS NOT NULL")
    return stg.join(F.broadcast(d), truncate_to_day(ts) == F.col("_dim_date"), "left").drop("_dim_date")


def lookup_product(stg: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Left join on the exact product code; adds ``product_key`` (null for a null code)."""
    d = dim_product.select(F.col("product_code").alias("_dim_code"), "product_key")
    return stg.join(d, stg["product_code"] == d["_dim_code"], "left").drop("_dim_code")


def lookup_time(stg: DataFrame, dim_time: DataFrame, ts: str = "invoice_date") -> DataFrame:
    """Left join of the line's whole-second time to the time dimension; adds ``time_key``."""
    d = dim_time.select(F.col("time_key").alias("_dim_time_key")).where("_dim_time_key IS NOT NULL")
    joined = stg.join(F.broadcast(d), time_key(ts) == F.col("_dim_time_key"), "left")
    return joined.withColumnRenamed("_dim_time_key", "time_key")
