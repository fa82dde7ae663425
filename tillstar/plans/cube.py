"""The dashboard's figures, stored so that any filter is answered without the fact.

Sums of finer slices add up, but distinct invoices and customers do not: one customer can
buy in several months. The cube therefore numbers them and stores, for each month, country
and day period, bitmaps of the numbers that occur there. Bitmaps of several slices merge
with a bitwise or, and the merged bits are counted exactly. Numbers follow the date (for
invoices) and the customer number, so the bits of a slice lie close together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import revenue
from tillstar.operators.metrics import KPI_OUTPUT, average_order_value
from tillstar.operators.numbering import sequential_key
from tillstar.plans.dashboard import star_rows
from tillstar.plans.star import Star
from tillstar.plans.warehouse import exports_warehouse
from tillstar.session import new_run_folder

# What a filter or a slice can name, and the columns that each stands for.
ATTRIBUTES = {"month": ["year", "month_number"], "country": ["country"], "day_period": ["day_period"]}
CELL = [column for columns in ATTRIBUTES.values() for column in columns]


def build_cube(star: Star, folder: str) -> DataFrame:
    """Write the cube of a star to ``folder`` and return it.

    A row holds either a cell's ``revenue``, ``units`` and ``lines``, or the bitmap ``bits``
    of the ``counted`` invoices or customers whose numbers fall into one ``bucket``.
    """
    spark = star.spark
    facts = star_rows(star, date=True, time=True)

    def numbered(name: str, members: DataFrame, lead: str, column: str) -> DataFrame:
        members.write.parquet(f"{folder}/{name}")
        stored = spark.read.parquet(f"{folder}/{name}")
        order = [F.col(lead).asc_nulls_last(), F.col(column)]
        return sequential_key(stored, lead, order, "number").select("number", column)

    def bitmaps(name: str, column: str, numbers: DataFrame) -> DataFrame:
        found = facts.where(F.col(column).isNotNull()).select(*CELL, column).distinct().join(numbers, column)
        bits = F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")
        return found.groupBy(*CELL, F.bitmap_bucket_number("number").alias("bucket")).agg(bits).withColumn("counted", F.lit(name))

    invoices = facts.where("invoice_number IS NOT NULL").groupBy("invoice_number").agg(F.min("date_key").alias("first_day"))
    customers = star.table("dim_customer").where("customer_id IS NOT NULL").select("customer_id").distinct()
    sums = facts.groupBy(*CELL).agg(
        revenue().alias("revenue"), F.sum("quantity").cast("bigint").alias("units"), F.count("*").alias("lines")
    )
    cube = sums.unionByName(
        bitmaps("orders", "invoice_number", numbered("invoices", invoices, "first_day", "invoice_number")).unionByName(
            bitmaps("customers", "customer_id", numbered("customers", customers, "customer_id", "customer_id"))
        ),
        allowMissingColumns=True,
    )
    cube.write.parquet(f"{folder}/cube")
    return spark.read.parquet(f"{folder}/cube")


def cube_figures(cube: DataFrame, slices: Sequence[Sequence[str]] = ((),), where: Column | None = None) -> DataFrame:
    """Headline figures of the cells that ``where`` selects, from the cube alone.

    ``where`` may use ``year``, ``month_number``, ``country`` and ``day_period``. Each of
    ``slices`` lists attributes (``month``, ``country``, ``day_period``) to split the figures
    by; ``sliced_by`` names them, or says ``total``. Other attributes are null in its rows.
    """
    cells = cube if where is None else cube.where(where)
    named = F.create_map(*(F.lit(x) for s in slices for x in (_slice_id(s), ",".join(a for a in ATTRIBUTES if a in s) or "total")))
    sets = [[F.col(c) for a in ATTRIBUTES if a in s for c in ATTRIBUTES[a]] + [F.col("counted"), F.col("bucket")] for s in slices]
    # Merge the bitmaps of each bucket first, then add up the buckets' counts.
    merged = cells.groupingSets(sets, *CELL, "counted", "bucket").agg(
        F.grouping_id(*CELL, "counted", "bucket").alias("slice"),
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
        F.sum("lines").alias("lines"),
        F.bitmap_count(F.bitmap_or_agg("bits")).alias("members"),
    )
    count = lambda name: F.coalesce(F.sum(F.when(F.col("counted") == name, F.col("members"))), F.lit(0)).alias(name)
    figures = merged.groupBy("slice", *CELL).agg(
        F.sum("revenue").cast("decimal(28,4)").alias("revenue"), F.sum("units").alias("units"), F.sum("lines").alias("lines"), count("orders"), count("customers")
    )
    columns = [average_order_value().alias(c) if c == "average_order_value" else F.col(c) for c in KPI_OUTPUT]
    return figures.select(named[F.col("slice")].alias("sliced_by"), *CELL, *columns)


def _slice_id(attributes: Sequence[str]) -> int:
    """Spark's grouping id of a slice: a set bit for each cell column left out, the first one highest."""
    kept = {c for a in attributes for c in ATTRIBUTES[a]}
    return int("".join("0" if c in kept else "1" for c in CELL) + "00", 2)


ALL_SLICES = [[a for i, a in enumerate(ATTRIBUTES) if n >> i & 1] for n in range(2 ** len(ATTRIBUTES))]


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the cube of the current star and return its figures for every combination of
    month, country and day period."""
    cube = build_cube(exports_warehouse(spark, tables_dir).star(), new_run_folder(spark, "cube"))
    return cube_figures(cube, ALL_SLICES)
