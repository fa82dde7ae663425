"""The warehouse for one set of exported invoice lines: its ledger and star.

Dashboard and quality jobs read the star that the nightly build leaves
behind instead of rebuilding it. The warehouse folder is named after the
input (the path, size and time of all its files), ingesting the export is
tagged so that it happens once, and the star is built once per ledger
version. A changed input gets a new warehouse.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans.ledger import Ledger, exports_arrival
from tillstar.plans.star import Star, build_star
from tillstar.session import code_digest, configure, shared_folder


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Exported invoice lines with their arrival columns."""
    return exports_arrival(spark.read.parquet(path))


def input_identity(spark: SparkSession, *paths: str) -> str:
    """A digest of every data file below ``paths``: its path, length and time.

    Spark lists the files and sums their hashes, so a file added anywhere in a
    partitioned export gives another digest. File contents are not read.
    """
    parts = [code_digest()]
    for path in paths:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        one = F.xxhash64("path", "length", "modificationTime")
        parts.append(str(tuple(files.agg(F.count("*"), F.sum("length"), F.bit_xor(one)).first())))
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


@dataclass
class Warehouse:
    spark: SparkSession
    ledger: Ledger
    star_root: str
    match: str = "id"

    def star(self) -> Star:
        """The star over the current ledger version, built on first use."""
        manifest = self.ledger.current()
        root = f"{self.star_root}/{self.match}/v{manifest.version:06d}"
        return build_star(self.spark, self.ledger.table(manifest), root, match=self.match)


def exports_warehouse(
    spark: SparkSession,
    tables_dir: str,
    match: str = "id",
    feeds: tuple[str, ...] = ("invoice_lines",),
) -> Warehouse:
    """The warehouse holding the ingest of the export ``feeds`` of ``tables_dir``,
    applied in order (each once), starting from an empty ledger."""
    configure(spark)
    srcs = [table_path(tables_dir, f) for f in feeds]
    root = f"{shared_folder(spark)}/tillstar/warehouse-{input_identity(spark, *srcs)}"
    ledger = Ledger(spark, f"{root}/ledger")
    for feed, src in zip(feeds, srcs):
        ledger.ingest(read_exports(spark, src), tag=feed)
    return Warehouse(spark, ledger, f"{root}/star", match)
