"""The stored dashboard cube and the PostgreSQL load files."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, rows
from tillstar.operators.metrics import KPI_OUTPUT, kpis_by
from tillstar.plans import cube, reference_sql as R
from tillstar.plans.dashboard import star_rows
from tillstar.plans.warehouse import exports_warehouse
from tillstar.session import new_run_folder
from tillstar.sources.postgres import copy_records, write_load_files


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_cube_matches_reference(spark, sf001, tables):
    folder = os.path.join(os.path.dirname(sf001), tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables here")
    assert_same(cube.dashboard_cube(spark, folder), folder, R.CUBE_SQL)


def test_cube_answers_filters_like_the_fact(spark, sf001):
    star = exports_warehouse(spark, sf001).star()
    stored = cube.build_cube(star, new_run_folder(spark, "test-cube"))
    wanted = F.expr("month_number IN (3, 4, 11) AND day_period <> 'Morning' AND country LIKE 'U%'")
    facts = star_rows(star, date=True, time=True)
    assert rows(cube.cube_figures(stored, where=wanted).select(*KPI_OUTPUT).collect()) == rows(kpis_by(facts, where=wanted).collect())
    by_period = cube.cube_figures(stored, [["day_period"]], wanted).select("day_period", *KPI_OUTPUT)
    assert rows(by_period.collect()) == rows(kpis_by(facts, ["day_period"], wanted).collect())


def test_load_files_hold_values_as_they_are(spark):
    table = spark.sql(
        """SELECT * FROM VALUES (' a "b", c\nd ', 1, 2.5BD, 1e-7D, DATE'2024-02-03'), ('', -20, 20BD, 1.5e16D, NULL), (NULL, NULL, 0BD, -0D, NULL),
           ('é', 0, -0.0000000001BD, 100D, NULL), ('é', 0, -0.0000000001BD, 100D, NULL) AS t(name, n, price, x, d)"""
    ).selectExpr("name", "n", "CAST(price AS DECIMAL(28,10)) AS price", "x", "d")
    lines = sorted(r[0] for r in copy_records(table).collect())
    same = '"é",0,-0.0000000001,100,'
    assert lines == sorted(['" a ""b"", c\nd ",1,2.5,0.0000001,2024-02-03', '"",-20,20,15000000000000000,', ",,0,0,", same, same])
    folder = new_run_folder(spark, "test-load")
    script = write_load_files({"odd": table}, folder)
    files = sorted(glob.glob(f"{folder.removeprefix('file:')}/odd/part-*"))
    assert files and all(f"'odd/{os.path.basename(f)}'" in script for f in files)
    assert 'CREATE TABLE "odd" ("name" text, "n" integer, "price" numeric(28,10), "x" double precision, "d" date);' in script
    assert script.index("BEGIN;") < script.index("DROP TABLE") < script.index("COMMIT;")
    read = [record for f in files for record in csv.reader(open(f, encoding="utf-8", newline=""))]
    assert len(read) == 5 and [' a "b", c\nd ', "1", "2.5", "0.0000001", "2024-02-03"] in read
