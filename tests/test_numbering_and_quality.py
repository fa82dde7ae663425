import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillstar.operators.numbering import sequential_key
from tillstar.operators.quality import Check, check_relationship, quality_report


def test_bucketed_numbering_equals_global_row_number(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None] + list(range(50))), rng.choice([None, "a", "B", "é", "b "])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "customer_id int, country string").distinct()
    order = [F.col("customer_id").asc_nulls_last(), F.col("country").asc_nulls_last()]
    got = sequential_key(df, "customer_id", order, "k", rows_per_bucket=20)
    want = df.select(F.row_number().over(Window.orderBy(*order)).alias("k"), "customer_id", "country")
    assert sorted(got.collect()) == sorted(want.collect())


def test_injected_violations_are_reported(spark):
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "key int, v string")
    fact = spark.createDataFrame([(1,), (3,), (None,), (3,)], "fk int")
    checks = [
        Check("dim", "key", "unique"),
        Check("dim", "key", "not_null"),
        Check("fact", "fk", "relationships", "warn", "dim", "key"),
    ]
    report = {r.check_name: (r.failures, r.status) for r in quality_report({"dim": dim, "fact": fact}, checks).collect()}
    assert report == {"unique": (1, "fail"), "not_null": (1, "fail"), "relationships": (2, "warn")}
    assert check_relationship(fact, "fk", dim, "key").count() == 2
