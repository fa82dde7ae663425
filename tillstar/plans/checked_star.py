"""A star that readers see only after it has passed its checks.

Each refresh builds the four dimensions and the fact in a folder of its own, next to the
quarantined ledger lines and the check report. If no error check fails, one small file
makes all five tables current together. Otherwise the run ends in an error, and readers
keep the former star.
"""

from __future__ import annotations

import json
import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.quality import Check, enforce, quality_report
from tillstar.plans.quality_suite import SUITE
from tillstar.plans.star import Star, build_star, stg_transactions
from tillstar.session import configure
from tillstar.storage import Storage

log = logging.getLogger(__name__)


def held_back_reason() -> Column:
    """Why a ledger line would break a dimension's key check; null if it would not."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"no {what}")) for c, what in (("StockCode", "product code"), ("InvoiceDate", "invoice date"))]
    return F.nullif(F.concat_ws(", ", *missing), F.lit(""))


class CheckedStar:
    """The published star below ``root``, and how to replace it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.fs = configure(spark), root.rstrip("/"), Storage(spark)

    def _published(self) -> list[str]:
        return [n for n in self.fs.list_names(f"{self.root}/published") if n.startswith("v") and n.endswith(".json")]

    def _current(self) -> dict | None:
        names = self._published()
        return json.loads(self.fs.read_text(f"{self.root}/published/{max(names)}")) if names else None

    def star(self) -> Star | None:
        """The current star, all tables from one refresh; none before the first."""
        current = self._current()
        if current is None:
            return None
        sound = self.spark.read.parquet(f"{current['folder']}/sound_lines")
        return Star(self.spark, f"{current['folder']}/star", stg_transactions(sound))

    def quarantine(self) -> DataFrame:
        """The ledger lines that the current star leaves out, with the reason."""
        return self.spark.read.parquet(f"{self._current()['folder']}/quarantine")

    def reports(self) -> DataFrame:
        """The check reports of all refreshes, failed ones too, by ``run``."""
        return self.spark.read.option("basePath", f"{self.root}/reports").parquet(f"{self.root}/reports")

    def refresh(self, ledger: DataFrame, checks: list[Check] = SUITE) -> Star:
        """Build a star from one ledger version, check it, and publish it if it passes.

        Raises ``QualityError`` when an error check fails; warnings are only reported.
        """
        run = uuid.uuid4().hex[:12]
        folder = f"{self.root}/runs/{run}"
        version = len(self._published()) + 1
        judged = ledger.withColumn("reason", held_back_reason())
        judged.where("reason IS NOT NULL").write.parquet(f"{folder}/quarantine")
        judged.where("reason IS NULL").drop("reason").write.parquet(f"{folder}/sound_lines")
        star = build_star(self.spark, self.spark.read.parquet(f"{folder}/sound_lines"), f"{folder}/star")
        quality_report(star.tables(), checks).coalesce(1).write.parquet(f"{self.root}/reports/run={run}")
        report = self.spark.read.parquet(f"{self.root}/reports/run={run}").collect()
        for r in report:
            log.info("%s.%s %s: %s (%d)", r["model"], r["column_name"], r["check_name"], r["status"], r["failures"])
        enforce(report)
        pointer = json.dumps({"folder": folder, "run": run})
        if not self.fs.write_new_text(f"{self.root}/published/v{version:06d}.json", pointer):
            raise RuntimeError(f"another refresh has published star {version} in the meantime")
        return star
