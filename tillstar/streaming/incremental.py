"""Recurring ingest of a landing folder with Structured Streaming.

New export files are picked up by a file stream; each micro-batch runs the
daily ingest against the ledger (clean, fingerprint, de-duplicate, upsert,
key check, publish). The stream checkpoint is the durable record of
processed files; each batch is tagged in the ledger manifest, so a batch
replayed after a failure is recognised and changes nothing. With
``availableNow`` a run processes what has landed and stops; a run that
finds no new file reads and writes nothing.

After each batch the month rollups are recomputed for the months the batch
touched, from the ledger itself, so an upserted line replaces its earlier
contribution instead of adding to it. Monthly revenue and the headline
figures are read from those rollups.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import line_amount, money
from tillstar.plans.ledger import IngestReport, Ledger, exports_arrival
from tillstar.schemas import EXPORT_SCHEMA
from tillstar.session import configure

log = logging.getLogger(__name__)


class MonthRollups:
    """Per-month figures of a ledger, stored partitioned by month."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def refresh(self, ledger: Ledger, months: list[int]) -> None:
        """Recompute the rollups of ``months`` from the current ledger version."""
        if not months:
            return
        rows = ledger.read_store(months=months).withColumn(
            "ym", F.coalesce(F.year("InvoiceDate") * 100 + F.month("InvoiceDate"), F.lit(0))
        )
        outputs = {
            "monthly": rows.groupBy("ym").agg(
                F.sum(money(line_amount("UnitPrice", "Quantity"))).alias("revenue"),
                F.count(F.lit(1)).alias("lines"),
            ),
            "invoices": rows.where(F.col("InvoiceNo").isNotNull()).select("ym", "InvoiceNo").distinct(),
            "customers": rows.where(F.col("CustomerID").isNotNull()).select("ym", "CustomerID").distinct(),
        }
        for name, df in outputs.items():
            (
                df.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("ym")
                .parquet(f"{self.root}/{name}")
            )

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def revenue_by_month(self) -> DataFrame:
        m = self.read("monthly")
        dated = F.col("ym") != 0
        return m.select(
            F.when(dated, (F.col("ym") / 100).cast("int")).alias("year"),
            F.when(dated, (F.col("ym") % 100).cast("int")).alias("month_number"),
            F.col("revenue").cast("decimal(28,4)").alias("revenue"),
        )

    def kpis(self) -> DataFrame:
        """Revenue and lines summed over months; orders and customers counted
        distinct across months. One aggregation over the three rollups."""
        m = self.read("monthly").select(
            "revenue", "lines", F.lit(None).cast("string").alias("inv"), F.lit(None).cast("double").alias("cust")
        )
        i = self.read("invoices").select(
            F.lit(None).cast("decimal(28,4)").alias("revenue"), F.lit(None).cast("bigint").alias("lines"),
            F.col("InvoiceNo").alias("inv"), F.lit(None).cast("double").alias("cust"),
        )
        c = self.read("customers").select(
            F.lit(None).cast("decimal(28,4)").alias("revenue"), F.lit(None).cast("bigint").alias("lines"),
            F.lit(None).cast("string").alias("inv"), F.col("CustomerID").alias("cust"),
        )
        return m.unionByName(i).unionByName(c).agg(
            F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
            F.count_distinct("inv").alias("orders"),
            F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
            F.count_distinct("cust").alias("customers"),
        )


class IncrementalIngest:
    """A restartable file-stream ingest from ``landing`` into a ledger.

    ``landing`` is a glob of Parquet export files (columns of
    ``EXPORT_SCHEMA``). Files are taken oldest first. A run merges all that have
    landed as one micro-batch, because each merge rewrites the months it touches:
    many small batches would write the ledger many times over.
    ``max_files_per_trigger`` sets a limit to the files of a micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        ledger_root: str,
        checkpoint: str,
        max_files_per_trigger: int | None = None,
        rollups: str | None = None,
    ):
        self.spark = configure(spark)
        self.landing = landing
        self.ledger = Ledger(spark, ledger_root)
        self.checkpoint = checkpoint.rstrip("/")
        self.max_files = max_files_per_trigger
        self.rollups = MonthRollups(spark, rollups) if rollups else None
        self.reports: list[IngestReport] = []

    def source(self) -> DataFrame:
        # The source ignores files much older than the newest one unless told otherwise.
        stream = self.spark.readStream.schema(EXPORT_SCHEMA).option("maxFileAge", "100000d")
        if self.max_files is not None:
            stream = stream.option("maxFilesPerTrigger", self.max_files)
        return stream.parquet(self.landing)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        report = self.ledger.ingest(exports_arrival(batch), tag=self.checkpoint, number=batch_id)
        if self.rollups is not None:
            self.rollups.refresh(self.ledger, report.months)
        self.reports.append(report)
        log.info("micro-batch %d: ledger version %d, months %s", batch_id, report.version, report.months)

    def run(self, on_batch: Callable[[IngestReport], None] | None = None) -> list[IngestReport]:
        """Process every file landed since the last run, then stop."""
        self.ledger.ensure_tables()
        start = len(self.reports)
        query = (
            self.source()
            .writeStream.foreachBatch(self._apply)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        new = self.reports[start:]
        if on_batch:
            for r in new:
                on_batch(r)
        return new
