import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstar.functions import (
    calendar_columns,
    clock_columns,
    integer_cast,
    money_text,
    plain_number_text,
    surrogate_key,
)
from tillstar.operators.cleaning import clean_transactions, cleaning_audit
from tillstar.operators.dedup import duplicate_copy_report
from tillstar.operators.fingerprint import fingerprint_text, row_fingerprint
from tests.golden import GOLDEN_KEYS, golden


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize(
    "value,text",
    [(6.0, "6"), (2.5, "2.5"), (-3.0, "-3"), (1000040.0, "1000040"), (1e7, "10000000"),
     (1e-7, "0.0000001"), (123456789.125, "123456789.125"), (1.005, "1.005"), (0.0, "0"), (None, None)],
)
def test_plain_number_text(spark, value, text):
    assert one(spark, plain_number_text("v"), value, "v double") == text


@pytest.mark.parametrize("value,text", [(1.005, "1.01"), (-3.5, "-3.50"), (0.96, "0.96"), (2.0, "2.00"), (0.0, "0.00")])
def test_money_text(spark, value, text):
    assert one(spark, money_text("v"), value, "v double") == text


def test_integer_cast_rounds_half_even_and_raises(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (None,)], "v double")
    assert [r[0] for r in df.select(integer_cast("v")).collect()] == [2, 4, -2, None]
    with pytest.raises(Exception):
        spark.createDataFrame([(3e10,)], "v double").select(integer_cast("v")).collect()


def test_calendar_and_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2011, 5, 1, 8, 26, 5, 500000),)], "ts timestamp_ntz")
    cal = df.select(*calendar_columns(F.col("ts").cast("date"))).first().asDict()
    assert cal["date_key"] == 20110501 and cal["day_of_week_number"] == 0
    assert cal["month_name"] == "May      " and cal["day_of_week_name"] == "Sunday   "
    assert cal["day_of_year"] == 121 and cal["quarter"] == 2
    clock = df.select(*clock_columns("ts")).first().asDict()
    assert clock == {"time_key": 82605, "time": "08:26:05", "hour": 8, "minute": 26, "second": 5, "day_period": "Morning"}


@pytest.mark.parametrize("hour,period", [(0, "Night"), (5, "Night"), (6, "Morning"), (10, "Morning"),
                                         (11, "Afternoon"), (15, "Afternoon"), (16, "Evening"), (23, "Evening")])
def test_day_period_bounds(spark, hour, period):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, hour, 0, 0),)], "ts timestamp_ntz")
    assert df.select(*clock_columns("ts")).first()["day_period"] == period


def test_golden_cleaning_and_fingerprints(spark):
    kept = clean_transactions(golden(spark))
    assert sorted(r.ingest_seq for r in kept.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]
    keys = {r.ingest_seq: r.unique_row_id for r in row_fingerprint(kept).collect()}
    for seq, key in GOLDEN_KEYS.items():
        assert keys[seq] == key
    assert keys[1] == keys[2] == keys[3]
    text = {r.ingest_seq: r.t for r in kept.select("ingest_seq", fingerprint_text().alias("t")).collect()}
    assert text[4] == '700002||10002A||7" FRAME, OAK||2||2011-05-02T06:00:00||1.01||12002||SPAIN'
    assert text[6] == "700004||10003||||3.5||2011-09-07T11:00:00||2.00||12003||FRANCE"


def test_null_quantity_kept_and_left_out_of_the_text(spark):
    # Made-up line with a missing quantity.
    df = spark.createDataFrame(
        [(1, "f", "1", "A", "X", None, dt.datetime(2020, 1, 1), 1.0, 5.0, "UK")],
        golden(spark).schema,
    )
    kept = clean_transactions(df)
    assert kept.count() == 1
    assert kept.select(fingerprint_text()).first()[0] == "1||A||X||2020-01-01T00:00:00||1.00||5||UK"


def test_cleaning_audit_counts(spark):
    row = cleaning_audit(golden(spark)).first()
    assert (row.rows_before, row.rows_after, row.rows_removed) == (12, 8, 4)


def test_surrogate_key_null_part(spark):
    df = spark.createDataFrame([("10003", None, "2")], "a string, b string, c string")
    assert df.select(surrogate_key("a", "b", "c")).first()[0] == "60524d45f264354e7dde85d425fb9019"


def test_text_that_is_no_such_time_stops_the_job(spark):
    from tillstar.functions.calendar import parse_timestamp

    read = lambda text: spark.createDataFrame([(text,)], "t string").select(parse_timestamp("t", "M/d/yyyy H:mm")).first()[0]
    assert read("12/1/2023 8:06") == dt.datetime(2023, 12, 1, 8, 6) and read(None) is None
    for text in ("13/1/2023 8:06", "2/30/2024 8:06", "2024-02-03", "", "01/2/2024 8:06"):
        with pytest.raises(Exception, match=f"'{text}'"):
            read(text)


def test_duplicate_report_shuffles_once(spark):
    # Made-up copies: one key with three texts, null among them, and one key held once.
    rows = [("a", 3, "Mug"), ("a", 1, "MUG"), ("a", 2, None), ("a", 5, "Mug"), ("b", 4, "Cup")]
    report = duplicate_copy_report(spark.createDataFrame(rows, "unique_row_id string, ingest_seq bigint, Description string"))
    assert report._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert [tuple(r) for r in report.collect()] == [("a", 4, 1, 5, 3)]
