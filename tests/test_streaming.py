import datetime as dt

from tillstar.plans.ledger import Ledger, exports_arrival
from tillstar.schemas import EXPORT_SCHEMA
from tillstar.session import new_run_folder
from tillstar.streaming.incremental import IncrementalIngest
from tests.golden import GOLDEN_ROWS


def _later_rows():
    # Made-up redelivery: a case change of row 3 and a new line.
    return [
        (50, "f9", "700001", "10001", "Red Mug", 6.0, dt.datetime(2011, 5, 1, 5, 59, 59), 2.5, 12001.0, "France"),
        (51, "f9", "800001", "10009", "NEW", 1.0, dt.datetime(2012, 6, 1, 12, 0, 0), 9.0, 12009.0, "Norway"),
    ]


def test_stream_resumes_and_matches_batch_merge(spark):
    run = new_run_folder(spark, "test-stream")
    landing = f"{run}/landing"
    for i, rows in enumerate([GOLDEN_ROWS[:6], GOLDEN_ROWS[6:]]):
        spark.createDataFrame(rows, EXPORT_SCHEMA).coalesce(1).write.parquet(f"{landing}/day{i}")
    job = IncrementalIngest(spark, f"{landing}/*/*.parquet", f"{run}/ledger", f"{run}/cp", max_files_per_trigger=1,
                            rollups=f"{run}/rollups")
    assert len(job.run()) == 2
    assert job.run() == []  # nothing new: nothing read or written
    version = job.ledger.current().version
    spark.createDataFrame(_later_rows(), EXPORT_SCHEMA).coalesce(1).write.parquet(f"{landing}/day2")
    # A restarted job on the same checkpoint picks up only the new file.
    again = IncrementalIngest(spark, f"{landing}/*/*.parquet", f"{run}/ledger", f"{run}/cp", rollups=f"{run}/rollups")
    assert len(again.run()) == 1 and again.ledger.current().version == version + 1

    batch = Ledger(spark, new_run_folder(spark, "test-batch"))
    batch.ingest(exports_arrival(spark.createDataFrame(GOLDEN_ROWS, EXPORT_SCHEMA)))
    batch.ingest(exports_arrival(spark.createDataFrame(_later_rows(), EXPORT_SCHEMA)))
    assert sorted(again.ledger.table().collect()) == sorted(batch.table().collect())

    kpis = again.rollups.kpis().first()
    assert kpis.lines == 7 and kpis.orders == 7 and kpis.customers == 4
    months = {(r.year, r.month_number): r.revenue for r in again.rollups.revenue_by_month().collect()}
    assert months[(2011, 5)] == batch.table().where("InvoiceDate < '2011-06-01'").selectExpr(
        "sum(cast(UnitPrice * Quantity as decimal(18,4)))").first()[0]


def test_a_run_merges_all_landed_files_at_once(spark):
    run = new_run_folder(spark, "test-many-files")
    rows = spark.createDataFrame(GOLDEN_ROWS[:1], EXPORT_SCHEMA).crossJoin(spark.range(300).withColumnRenamed("id", "file"))
    rows.repartition(4).write.partitionBy("file").parquet(f"{run}/landing")
    job = IncrementalIngest(spark, f"{run}/landing/*/*.parquet", f"{run}/ledger", f"{run}/cp")
    assert len(job.run()) == 1
    assert job.ledger.current().version == 1 and job.ledger.table().count() == 1
