"""The star schema over the ledger: a typed staging view, four dimensions and
the sales fact.

Dimensions are written first and read back, so the fact's joins are
planned with their real sizes. The whole star for one ledger version lives
in its own folder and is reused until the ledger changes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import (
    calendar_columns,
    day_period,
    decimal_cast,
    integer_cast,
    line_amount,
    plain_number_text,
    return_flag,
    surrogate_key,
    time_key,
    truncate_to_day,
)
from tillstar.operators.lookups import lookup_customer, lookup_date, lookup_product, lookup_time
from tillstar.operators.numbering import sequential_key
from tillstar.schemas import CUSTOMER_ID_TYPE, FACT_COLUMNS, PRICE_TYPE, STG_COLUMNS
from tillstar.session import configure
from tillstar.storage import Storage

log = logging.getLogger(__name__)

DIMENSIONS = ["dim_customer", "dim_product", "dim_date", "dim_time"]
STAR_TABLES = [*DIMENSIONS, "fact_sales"]


def stg_transactions(ledger: DataFrame, limit: int | None = None) -> DataFrame:
    """Rename and type the ledger and add the line amount.

    ``quantity`` rounds half to even (an out-of-range value raises);
    ``total_amount`` uses the unrounded quantity. ``limit`` gives the opt-in
    test-run view: the first rows in transaction_id order.
    """
    stg = ledger.select(
        F.col("unique_row_id").alias("transaction_id"),
        F.col("InvoiceNo").alias("invoice_number"),
        F.col("StockCode").alias("product_code"),
        F.col("Description").alias("product_description"),
        integer_cast("Quantity").alias("quantity"),
        F.col("InvoiceDate").alias("invoice_date"),
        decimal_cast("UnitPrice", PRICE_TYPE.precision, PRICE_TYPE.scale).alias("unit_price"),
        decimal_cast("CustomerID", CUSTOMER_ID_TYPE.precision, CUSTOMER_ID_TYPE.scale).alias("customer_id"),
        line_amount("UnitPrice", "Quantity").alias("total_amount"),
        F.col("Country").alias("country"),
    )
    if limit is not None:
        stg = stg.orderBy("transaction_id").limit(limit)
    return stg


# :func:`stg_transactions` as SQL, for a view over a ledger that has a name in the catalog.
STAGING_VIEW_SQL = f"""
SELECT unique_row_id AS transaction_id, InvoiceNo AS invoice_number, StockCode AS product_code,
       Description AS product_description, CAST(rint(Quantity) AS INT) AS quantity, InvoiceDate AS invoice_date,
       CAST(UnitPrice AS {PRICE_TYPE.simpleString()}) AS unit_price,
       CAST(CustomerID AS {CUSTOMER_ID_TYPE.simpleString()}) AS customer_id,
       UnitPrice * Quantity AS total_amount, Country AS country
FROM {{ledger}}"""


def dim_customer_pairs(stg: DataFrame) -> DataFrame:
    """Distinct (customer number, country) pairs, before numbering."""
    return stg.select("customer_id", "country").distinct()


def dim_customer(pairs: DataFrame) -> DataFrame:
    """Number the distinct pairs 1..n by customer number, then country in
    code-point order, nulls last in both. ``pairs`` should be materialised."""
    return sequential_key(
        pairs,
        lead="customer_id",
        order=[F.col("customer_id").asc_nulls_last(), F.col("country").asc_nulls_last()],
        key_name="customer_key",
    ).select("customer_key", "customer_id", "country")


def dim_product(stg: DataFrame) -> DataFrame:
    """One row per product code (null codes form one group) with the description
    and price of its earliest line: invoice_date ascending with nulls last,
    ties by transaction_id.

    The earliest line is a ``min`` over a struct, an aggregate with map-side
    partial aggregation, so a code carrying a large share of all lines is
    reduced inside each task instead of being sorted in one.
    """
    first = stg.groupBy("product_code").agg(
        F.min(
            F.struct(
                F.col("invoice_date").isNull().alias("undated"),
                F.col("invoice_date").alias("invoice_date"),
                F.col("transaction_id").alias("transaction_id"),
                F.col("product_description").alias("product_description"),
                F.col("unit_price").alias("unit_price"),
            )
        ).alias("first")
    )
    return first.select(
        surrogate_key(
            F.col("product_code"),
            F.col("first.product_description"),
            plain_number_text(F.col("first.unit_price").cast("double")),
        ).alias("product_key"),
        F.col("product_code"),
        F.col("first.product_description").alias("product_description"),
        F.col("first.unit_price").alias("product_price"),
    )


def dim_date(stg: DataFrame, ts: str = "invoice_date") -> DataFrame:
    """One row per observed day (a null date gives one all-null row)."""
    days = stg.select(truncate_to_day(ts).alias("_day")).distinct()
    return days.select(*calendar_columns("_day"))


def dim_time(stg: DataFrame, ts: str = "invoice_date") -> DataFrame:
    """One row per observed whole-second time of day (a null time gives one
    row of nulls with day period Evening)."""
    keys = stg.select(time_key(ts).alias("time_key")).distinct()
    h = (F.col("time_key") / 10000).cast("int")
    m = (F.col("time_key") / 100 % 100).cast("int")
    s = (F.col("time_key") % 100).cast("int")
    return keys.select(
        "time_key",
        F.when(F.col("time_key").isNotNull(), F.format_string("%02d:%02d:%02d", h, m, s)).alias("time"),
        h.alias("hour"),
        m.alias("minute"),
        s.alias("second"),
        day_period(h).alias("day_period"),
    )


def fact_sales(stg: DataFrame, dims: dict[str, DataFrame], match: str = "id") -> DataFrame:
    """Lines with their four dimension keys, quantity, amount and return flag."""
    x = lookup_customer(stg, dims["dim_customer"], match)
    x = lookup_date(x, dims["dim_date"])
    x = lookup_product(x, dims["dim_product"])
    x = lookup_time(x, dims["dim_time"])
    return x.select(
        "transaction_id",
        "invoice_number",
        "date_key",
        "customer_key",
        "product_key",
        "time_key",
        "quantity",
        "total_amount",
        return_flag("invoice_number").alias("is_return"),
    )


@dataclass
class Star:
    spark: SparkSession
    root: str
    stg: DataFrame

    def table(self, name: str) -> DataFrame:
        if name == "stg_transactions":
            return self.stg
        return self.spark.read.parquet(f"{self.root}/{name}")

    def tables(self) -> dict[str, DataFrame]:
        out = {name: self.table(name) for name in STAR_TABLES}
        out["stg_transactions"] = self.stg
        return out

    def register(self, prefix: str = "") -> None:
        """Publish the staging view and the star tables as temporary views."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)


def build_star(
    spark: SparkSession,
    ledger: DataFrame,
    root: str,
    match: str = "id",
    database: str | None = None,
) -> Star:
    """Rebuild the four dimensions and the fact from one ledger version.

    ``ledger`` must be a fixed version (all tables are read from it). Each
    table is replaced as a whole under ``root``; with ``database`` it is also
    registered in the catalog as ``database.name``. A ``_BUILT`` marker is
    written last; a star whose marker exists is reused as it is.
    """
    configure(spark)
    fs = Storage(spark)
    stg = stg_transactions(ledger)
    star = Star(spark, root, stg)
    if fs.exists(f"{root}/_BUILT"):
        return star

    def save(df: DataFrame, name: str) -> DataFrame:
        path = f"{root}/{name}"
        if database:
            df.write.mode("overwrite").option("compression", "zstd").option("path", path).saveAsTable(f"{database}.{name}")
        else:
            df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    pairs = save(dim_customer_pairs(stg), "_customer_pairs")
    dims = {
        "dim_customer": save(dim_customer(pairs), "dim_customer"),
        "dim_product": save(dim_product(stg), "dim_product"),
        "dim_date": save(dim_date(stg), "dim_date"),
        "dim_time": save(dim_time(stg), "dim_time"),
    }
    save(fact_sales(stg, dims, match), "fact_sales")
    fs.write_text(f"{root}/_BUILT", ",".join(STAR_TABLES))
    log.info("star built under %s", root)
    return star


__all__ = [
    "DIMENSIONS",
    "FACT_COLUMNS",
    "STAR_TABLES",
    "STG_COLUMNS",
    "Star",
    "build_star",
    "dim_customer",
    "dim_customer_pairs",
    "dim_date",
    "dim_product",
    "dim_time",
    "fact_sales",
    "stg_transactions",
]
