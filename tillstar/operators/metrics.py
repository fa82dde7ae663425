"""Dashboard measures over the star: revenue, orders, units, lines, customers.

Revenue sums each line amount cast to decimal(18,4), so totals are exact
and independent of partitioning. All aggregations are hash aggregates with
map-side partial aggregation, so a hot country, product or customer is
combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions import money, revenue


def kpi_columns() -> list[Column]:
    """revenue, orders, units, lines, customers over a star with ``customer_id``."""
    return [
        revenue("total_amount").alias("revenue"),
        F.count_distinct("invoice_number").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
    ]


KPI_OUTPUT = ["revenue", "orders", "units", "lines", "average_order_value", "customers"]


def average_order_value(rev="revenue", orders="orders") -> Column:
    """Revenue per distinct invoice as a double; null when there are no orders."""
    r = F.col(rev) if isinstance(rev, str) else rev
    o = F.col(orders) if isinstance(orders, str) else orders
    return F.try_divide(r, o.cast("decimal(20,0)")).cast("double")


def kpis_by(star: DataFrame, dims: Sequence[str] = (), where: Column | None = None) -> DataFrame:
    """Headline figures for every slice of ``dims`` (all rows when empty)."""
    if where is not None:
        star = star.where(where)
    grouped = star.groupBy(*dims) if dims else star
    out = grouped.agg(*kpi_columns())
    return out.select(
        *dims,
        "revenue",
        "orders",
        "units",
        "lines",
        average_order_value().alias("average_order_value"),
        "customers",
    )


def revenue_by(star: DataFrame, dims: Sequence[str]) -> DataFrame:
    return star.groupBy(*dims).agg(revenue("total_amount").alias("revenue"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    Sort plus limit plans as a per-task top-k followed by one small merge,
    never a full sort of the input.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(
        rank_name, F.row_number().over(Window.orderBy(*order)).cast("int")
    )


def top_k_per_group(
    df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column], rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k.

    A window group limit keeps at most ``k`` rows per group inside each task
    before the shuffle, so a large group never travels whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)


def returns_columns() -> list[Column]:
    """Cancellations next to gross sales; sums over no rows are 0."""
    is_ret = F.col("is_return") == 1
    zero = F.lit(0).cast("decimal(28,4)")
    return [
        F.count_if(is_ret).alias("return_lines"),
        (-F.coalesce(F.sum(F.when(is_ret, F.col("quantity"))), F.lit(0))).cast("bigint").alias("returned_units"),
        (-F.coalesce(F.sum(F.when(is_ret, money("total_amount"))), zero)).cast("decimal(28,4)").alias("returned_value"),
        F.coalesce(F.sum(F.when(F.col("is_return") == 0, money("total_amount"))), zero)
        .cast("decimal(28,4)")
        .alias("gross_value"),
    ]
