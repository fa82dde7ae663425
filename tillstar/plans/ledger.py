"""The transaction ledger: a versioned, month-partitioned Parquet table with an
idempotent upsert (the daily ingest).

Layout below ``root``::

    staging/                        the staging table (catalog table, external)
    versions/v000003-<run>/ym=YYYYMM/   months written by version 3
    manifests/v000003.json          version 3: for each month, the folder that holds it

Plain Parquet has no MERGE, so a batch is merged by rewriting only the
months it touches into a new folder and publishing a new manifest that
points those months at it. The key includes the invoice time to the
second, so a key lives in exactly one month: merging, de-duplicating and
checking the key per touched month is enough, and untouched months are
neither read nor rewritten. Readers always see a published manifest, so a
failed run leaves the previous ledger in place.

Staged batches are kept, so that a landing file can be withdrawn after it was merged.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions import normalize_text, year_month
from tillstar.operators.cleaning import cleaning_metrics, keep_row
from tillstar.operators.dedup import keep_first_by
from tillstar.operators.fingerprint import fingerprint
from tillstar.operators.quality import KeyCheckError, key_check, keys_differ
from tillstar.schemas import LEDGER_COLUMNS, LEDGER_STORE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from tillstar.session import configure, spread
from tillstar.storage import Storage

log = logging.getLogger(__name__)

# Staging holds one cleaned batch with its arrival order: ``ingest_seq`` for
# sequenced exports, else (file, member, row) of the landed file it came from.
# Keys follow from the content and take more room than all of it, so they are
# worked out when staged rows are read (see :func:`with_keys`).
STAGING_SCHEMA = T.StructType(
    [
        *RAW_SCHEMA.fields,
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("arrival_file", T.StringType()),
        T.StructField("arrival_member", T.StringType()),
        T.StructField("arrival_row", T.LongType()),
        T.StructField("ym", T.IntegerType()),
    ]
)

_LONG_MAX = (1 << 63) - 1
_LONG_MIN = -(1 << 63)


@dataclass
class Manifest:
    version: int = 0
    months: dict[int, str] = field(default_factory=dict)
    # The number of the last batch applied from each tagged feed.
    tags: dict[str, int] = field(default_factory=dict)
    # Months rewritten by the batch that produced this version.
    touched: list[int] = field(default_factory=list)
    # Folder with the staged rows of that batch.
    staged: str | None = None
    # Tag and number of that batch.
    batch: tuple[str, int] | None = None
    # Landing files taken back, whose rows no batch may bring again.
    withdrawn: list[str] = field(default_factory=list)

    def has(self, tag: str | None, number: int) -> bool:
        return tag is not None and self.tags.get(tag, -1) >= number

    def to_json(self) -> str:
        return json.dumps(
            {
                "version": self.version,
                "months": {str(k): v for k, v in sorted(self.months.items())},
                "tags": self.tags,
                "touched": self.touched,
                "staged": self.staged,
                "batch": self.batch,
                "withdrawn": self.withdrawn,
            }
        )

    @staticmethod
    def from_json(text: str) -> Manifest:
        d = json.loads(text)
        return Manifest(
            d["version"],
            {int(k): v for k, v in d["months"].items()},
            _last_numbers(d.get("tags", {})),
            [int(m) for m in d.get("touched", [])],
            d.get("staged"),
            tuple(d["batch"]) if d.get("batch") else None,
            d.get("withdrawn", []),
        )


def _last_numbers(tags: dict[str, int] | list[str]) -> dict[str, int]:
    """Ledgers of earlier releases list every batch, as ``feed`` or ``feed#number``."""
    if isinstance(tags, dict):
        return tags
    last: dict[str, int] = {}
    for tag in tags:
        feed, _, number = tag.rpartition("#") if "#" in tag else (tag, "", "0")
        last[feed] = max(int(number), last.get(feed, 0))
    return last


@dataclass
class IngestReport:
    version: int
    rows_before: int = 0
    rows_after: int = 0
    months: list[int] = field(default_factory=list)
    skipped: bool = False


def ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def exports_arrival(df: DataFrame) -> DataFrame:
    """Arrival columns for sequenced exports (``ingest_seq``, ``source_file``)."""
    return df.select(
        *RAW_COLUMNS,
        F.col("ingest_seq").cast("bigint").alias("ingest_seq"),
        F.col("source_file").alias("arrival_file"),
        F.lit(None).cast("string").alias("arrival_member"),
        F.lit(None).cast("bigint").alias("arrival_row"),
    )


def landed_arrival(df: DataFrame, path: str = "archive", member: str = "member", row: str = "row_no") -> DataFrame:
    """Arrival columns for landed files: no sequence, order by (path, member, row)."""
    return df.select(
        *RAW_COLUMNS,
        F.lit(None).cast("bigint").alias("ingest_seq"),
        F.col(path).alias("arrival_file"),
        F.coalesce(F.col(member), F.lit("")).alias("arrival_member"),
        F.col(row).cast("bigint").alias("arrival_row"),
    )


def arrival_order(source_flag: str | None = None) -> list:
    """Window order that puts the surviving copy first.

    Within a batch the latest arrival wins. Against the ledger the batch row
    wins, unless both carry a sequence and the stored one is newer; that
    keeps a re-applied older batch from rolling values back.
    """
    seq = F.col("ingest_seq")
    if source_flag is None:
        prio = F.coalesce(seq, F.lit(_LONG_MAX))
        order = [prio.desc()]
    else:
        is_batch = F.col(source_flag) == 1
        prio = F.when(is_batch, F.coalesce(seq, F.lit(_LONG_MAX))).otherwise(F.coalesce(seq, F.lit(_LONG_MIN)))
        order = [prio.desc(), F.col(source_flag).desc()]
    return order + [
        F.col("arrival_file").desc_nulls_last(),
        F.col("arrival_member").desc_nulls_last(),
        F.col("arrival_row").desc_nulls_last(),
    ]


def prepare_batch(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Clean and fingerprint a batch with arrival columns into staging's shape."""
    raw = spread(raw)
    if observation is not None:
        raw = raw.observe(observation, *cleaning_metrics())
    kept = raw.where(keep_row())
    return kept.select(
        fingerprint().alias("unique_row_id"),
        *RAW_COLUMNS,
        "ingest_seq",
        "arrival_file",
        "arrival_member",
        "arrival_row",
        year_month("InvoiceDate").cast("int").alias("ym"),
    )


class Ledger:
    """A ledger below ``root``. With ``view`` (``database.name``), the current version can
    be queried in SQL under that name, and views over it follow each merge."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None, view: str | None = None):
        self.spark = configure(spark)
        self.staged: str | None = None
        self.root = root.rstrip("/")
        self.fs = Storage(spark)
        self.view = view
        self.database = database or "tillstar_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]

    # -- tables -----------------------------------------------------------
    @property
    def staging_table(self) -> str:
        return f"{self.database}.transactions_staging"

    def ensure_tables(self) -> None:
        """Create the namespace, the staging table and the ledger folders if absent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.staging_table} ({ddl(STAGING_SCHEMA)}) "
            f"USING parquet LOCATION '{self.root}/staging'"
        )
        self.fs.mkdirs(f"{self.root}/versions")
        self.fs.mkdirs(f"{self.root}/manifests")
        if self.view and not self.spark.catalog.tableExists(self.view):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.view.split('.')[0]}")
            self.show_current()

    def show_current(self) -> None:
        """Point the SQL view at the current version, in one statement.

        The view names the folders of that version, so a query that has started
        keeps reading the version it started with.
        """
        manifest = self.current()
        months: dict[str, list[int]] = {}
        for month, folder in sorted(manifest.months.items()):
            months.setdefault(folder, []).append(month)
        columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in LEDGER_STORE_SCHEMA.fields if f.name in LEDGER_COLUMNS)
        parts = [
            f"SELECT {columns} FROM parquet.`{self.root}/versions/{folder}` WHERE ym IN ({', '.join(map(str, held))})"
            for folder, held in months.items()
        ]
        nulls = ", ".join(f"NULL AS {name}" for name in LEDGER_COLUMNS)
        parts = parts or [f"SELECT {columns} FROM (SELECT {nulls}) WHERE false"]
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view} AS {' UNION ALL '.join(parts)}")

    def empty_staging(self) -> None:
        self.load_staging(self.spark.createDataFrame([], STAGING_SCHEMA))

    def load_staging(self, batch: DataFrame) -> DataFrame:
        """Replace the staged rows by the batch: all rows or none.

        Each load writes a folder of its own and then points the staging table at it.
        The rows returned come from that folder, so that a load by another run does not
        change them.
        """
        folder = f"{self.root}/staged/{uuid.uuid4().hex}"
        batch.select(*STAGING_SCHEMA.fieldNames()).write.mode("errorifexists").option("compression", "zstd").parquet(folder)
        self.staged = folder
        self.spark.sql(f"ALTER TABLE {self.staging_table} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(self.staging_table)
        return with_keys(self.spark.read.schema(STAGING_SCHEMA).parquet(folder))

    def staging(self) -> DataFrame:
        return with_keys(self.spark.table(self.staging_table))

    # -- versions ---------------------------------------------------------
    def current(self) -> Manifest:
        names = [n for n in self.fs.list_names(f"{self.root}/manifests") if n.startswith("v") and n.endswith(".json")]
        if not names:
            return Manifest()
        return Manifest.from_json(self.fs.read_text(f"{self.root}/manifests/{max(names)}"))

    def _month_paths(self, manifest: Manifest, months: Sequence[int] | None = None) -> list[str]:
        keep = manifest.months if months is None else {m: manifest.months[m] for m in months if m in manifest.months}
        return [f"{self.root}/versions/{folder}/ym={ym}" for ym, folder in sorted(keep.items())]

    def read_store(self, manifest: Manifest | None = None, months: Sequence[int] | None = None) -> DataFrame:
        """Stored rows (key, eight fields, ingest_seq) of a version, optionally some months."""
        manifest = manifest if manifest is not None else self.current()
        paths = self._month_paths(manifest, months)
        if not paths:
            return self.spark.createDataFrame([], LEDGER_STORE_SCHEMA)
        return self.spark.read.schema(LEDGER_STORE_SCHEMA).parquet(*paths)

    def table(self, manifest: Manifest | None = None) -> DataFrame:
        """The ledger as published: key and the eight fields as received."""
        return self.read_store(manifest).select(*LEDGER_COLUMNS)

    # -- ingest -----------------------------------------------------------
    def ingest(self, raw: DataFrame, tag: str | None = None, number: int = 0) -> IngestReport:
        """Clean, fingerprint, de-duplicate and upsert one batch.

        ``raw`` has the eight content columns and the arrival columns (see
        :func:`exports_arrival`, :func:`landed_arrival`). ``tag`` names the feed and
        ``number``, which must rise, its batch. A batch that was already applied is
        skipped, so a replayed stream batch changes nothing. Rows of withdrawn files
        are left out. Steps: create tables if absent; empty staging and load the
        batch into it; log row counts before and after cleaning; merge the
        touched months into a new version; reject it on a null or repeated
        key; only then publish it. If another run has published in the meantime, the
        batch is merged again, into that run's version.
        """
        self.ensure_tables()
        base = self.current()
        if base.has(tag, number):
            log.info("batch %d of %s already in ledger version %d; skipped", number, tag, base.version)
            # A caller that stopped before it used the months of this batch gets them again.
            months = next((m.touched for m in reversed(self.history()) if m.batch == (tag, number)), [])
            return IngestReport(version=base.version, months=months, skipped=True)

        obs = Observation("cleaning")
        batch = self.load_staging(prepare_batch(without_files(raw, base.withdrawn), obs))
        counts = obs.get
        report = IngestReport(
            version=base.version + 1,
            rows_before=int(counts.get("rows_before", 0)),
            rows_after=int(counts.get("rows_after", 0)),
        )
        log.info("cleaning kept %d of %d rows", report.rows_after, report.rows_before)

        months = sorted(r["ym"] for r in batch.select("ym").distinct().collect())
        report.months = months
        while not self._merge_into(base, batch, report, tag, number):
            log.info("ledger version %d was published by another run; merging again", report.version)
            base = self.current()
            if base.has(tag, number):
                return IngestReport(version=base.version, months=[], skipped=True)
            report.version = base.version + 1
        return report

    def _merge_into(self, base: Manifest, batch: DataFrame, report: IngestReport, tag: str | None, number: int) -> bool:
        """Upsert the batch over ``base`` and publish the result; false if its version is taken."""
        merged = self.merge(without_files(batch, base.withdrawn), self.read_store(base, report.months), len(report.months))
        changes = {"staged": self.staged}
        if tag is not None:
            changes |= {"tags": {**base.tags, tag: number}, "batch": (tag, number)}
        return self._publish_months(base, merged, report, changes)

    def _publish_months(self, base: Manifest, rows: DataFrame, report: IngestReport, changes: dict) -> bool:
        """Replace the report's months of ``base`` by ``rows``, check the keys, and publish.

        Rows come gathered by month (see :func:`gathered`), so that a version has a few files
        of good size instead of one for each task and month. Months left without rows are dropped.
        """
        months = {m: folder for m, folder in base.months.items() if m not in report.months}
        folder = f"v{report.version:06d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.root}/versions/{folder}"
        if report.months:
            rows.write.mode("errorifexists").option("compression", "zstd").partitionBy("ym").parquet(target)
            held = [int(n.removeprefix("ym=")) for n in self.fs.list_names(target) if n.startswith("ym=")]
            months |= dict.fromkeys(held, folder)
            if held:
                written = self.spark.read.schema(LEDGER_STORE_SCHEMA).parquet(target)
                check = None if keys_differ(written) else key_check(written).first()
                if check and not check["passed"]:
                    self.fs.delete_tree(target)
                    raise KeyCheckError(
                        f"ledger version {report.version} rejected: {check['rows']} rows, "
                        f"{check['distinct_keys']} distinct keys, {check['null_keys']} null keys"
                    )
        new = replace(base, version=report.version, months=months, touched=report.months, staged=None, batch=None)
        if self.publish(replace(new, **changes)):
            return True
        if report.months:
            self.fs.delete_tree(target)
        return False

    # -- withdrawal -------------------------------------------------------
    def withdraw(self, file: str) -> IngestReport:
        """Take back a landing file: the ledger becomes what it would be without it.

        Lines that only this file brought disappear. Lines that it overwrote get back the
        values of the copy that would be current without it, found in the staged batches.
        Only months with a line of the file are rewritten. The file stays on record, so
        later batches can't bring its rows again; withdrawing it twice changes nothing.
        """
        self.ensure_tables()
        while True:
            base = self.current()
            if file in base.withdrawn:
                return IngestReport(version=base.version, skipped=True)
            withdrawn = [*base.withdrawn, file]
            arrived = self._staged_batches(base)
            brought = arrived.where(F.col("arrival_file") == file)
            report = IngestReport(base.version + 1, months=sorted(r["ym"] for r in brought.select("ym").distinct().collect()))
            copies = without_files(arrived.where(F.col("ym").isin(report.months)), base.withdrawn)
            rows = self._restored(copies, self.read_store(base, report.months), file, len(report.months))
            if self._publish_months(base, rows, report, {"withdrawn": withdrawn}):
                log.info("withdrew %s from %d months", file, len(report.months))
                return report

    def _restored(self, copies: DataFrame, stored: DataFrame, file: str, months: int) -> DataFrame:
        """The stored rows of some months as they would be without ``file``, in one shuffle.

        ``copies`` are all staged rows of these months. They replace the stored row of a key
        that the file brought; all other stored rows stay.
        """
        columns = ["batch", *SHUFFLE_COLUMNS]
        both = copies.select(*columns, "unique_row_id").unionByName(arrived_earlier(stored).withColumn("batch", F.lit(None).cast("int")))
        from_file = F.coalesce(F.col("arrival_file") == file, F.lit(False))
        found = keyed(gathered(both, 2 * stored.count(), months, columns)).withColumn("_from_file", from_file)
        # Each later step can use the order of the first one, or has fewer rows to sort.
        heads = keep_first_by(found, [*KEY_PLACE, "batch", "_from_file"], arrival_order())
        heads = heads.withColumn("_affected", F.max("_from_file").over(Window.partitionBy(*KEY_PLACE)))
        left = heads.where(F.when(F.col("_affected"), F.col("batch").isNotNull() & ~F.col("_from_file")).otherwise(F.col("batch").isNull()))
        return last_of_batches(left, KEY_PLACE).select(*LEDGER_STORE_SCHEMA.fieldNames(), "ym")

    def _staged_batches(self, manifest: Manifest) -> DataFrame:
        """The staged rows of all batches up to a version, with that of each batch as ``batch``."""
        staged = {m.staged: m.version for m in self.history() if m.staged and m.version <= manifest.version}
        if not staged:
            return with_keys(self.spark.createDataFrame([], STAGING_SCHEMA)).withColumn("batch", F.lit(None).cast("int"))
        rows = self.spark.read.schema(STAGING_SCHEMA).parquet(*staged)
        folder = F.regexp_extract("_metadata.file_path", r"/staged/([0-9a-f]+)/", 1)
        numbers = self.spark.createDataFrame([(f.rsplit("/", 1)[1], v) for f, v in staged.items()], "folder string, batch int")
        numbered = rows.withColumn("folder", folder).join(F.broadcast(numbers), "folder")
        return with_keys(numbered, "batch")

    def merge(self, batch: DataFrame, stored: DataFrame, months: int = 1) -> DataFrame:
        """Keep-last de-duplication of the batch and upsert over the stored rows
        of the same months, in one shuffle. Never deletes a row.

        A key lives in one month and one invoice, so rows gathered by these already have
        all copies of a key together. Keys are as long as the rest of a line and don't
        compress, so lines are shuffled without them and get them again from their content.
        """
        incoming = batch.select(*SHUFFLE_COLUMNS, "unique_row_id", F.lit(1).alias("_from_batch"))
        existing = arrived_earlier(stored).withColumn("_from_batch", F.lit(0))
        parts = gathered(incoming.unionByName(existing), batch.count() + stored.count(), months, ["_from_batch", *SHUFFLE_COLUMNS])
        kept = keep_first_by(keyed(parts), KEY_PLACE, arrival_order("_from_batch"))
        return kept.select(*LEDGER_STORE_SCHEMA.fieldNames(), "ym")

    def publish(self, manifest: Manifest) -> bool:
        """Make a version current; false if another run has published that version."""
        new = self.fs.write_new_text(f"{self.root}/manifests/v{manifest.version:06d}.json", manifest.to_json())
        if new:
            log.info("published ledger version %d", manifest.version)
            if self.view:
                self.show_current()
        return new

    def history(self) -> list[Manifest]:
        """The manifests of all versions, oldest first."""
        names = [n for n in self.fs.list_names(f"{self.root}/manifests") if n.startswith("v") and n.endswith(".json")]
        return [Manifest.from_json(self.fs.read_text(f"{self.root}/manifests/{n}")) for n in sorted(names)]

    def _month_counts(self, manifest: Manifest, months: Sequence[int], name: str) -> DataFrame:
        """How many rows a version has in each of some months."""
        stored = self.read_store(manifest, months)
        return stored.groupBy(year_month("InvoiceDate").cast("int").alias("ym")).agg(F.count("*").alias(name))

    def month_versions(self) -> DataFrame:
        """Which months each version rewrote: year, month_number, version, inserted, updated,
        ledger_rows, is_current and folder.

        A month counts as rewritten when the version's batch has a row dated in it. Rows
        without a date form a month of their own, without year and number.
        """
        out, before, current = None, Manifest(), self.current()
        for manifest in self.history():
            if manifest.touched and manifest.staged:
                # A merge never deletes a row, so what a month gained was inserted, and the batch's other keys were updated.
                known = [m for m in manifest.touched if m in before.months]
                rows = self._month_counts(manifest, manifest.touched, "ledger_rows")
                held = self._month_counts(before, known, "held")
                staged = without_files(with_keys(self.spark.read.schema(STAGING_SCHEMA).parquet(manifest.staged)), manifest.withdrawn)
                brought = staged.where(F.col("ym").isin(known)).groupBy("ym").agg(F.count_distinct("unique_row_id").alias("brought"))
                inserted = F.col("ledger_rows") - F.coalesce("held", F.lit(0))
                changes = rows.join(held, "ym", "left").join(brought, "ym", "left").select(
                    "ym", inserted.alias("inserted"), F.coalesce(F.col("brought") - inserted, F.lit(0)).alias("updated"), "ledger_rows"
                )
                place = {m: (manifest.months[m], current.months.get(m) == manifest.months[m]) for m in manifest.touched if m in manifest.months}
                folders = self.spark.createDataFrame([(m, manifest.version, now, f"{self.root}/versions/{f}/ym={m}") for m, (f, now) in place.items()], "ym int, version int, is_current boolean, folder string")
                part = changes.join(F.broadcast(folders), "ym")
                out = part if out is None else out.unionByName(part)
            before = manifest
        if out is None:
            schema = "year int, month_number int, version int, inserted bigint, updated bigint, ledger_rows bigint, is_current boolean, folder string"
            return self.spark.createDataFrame([], schema)
        dated = lambda value: F.when(F.col("ym") > 0, value).cast("int")
        year, month = dated(F.floor(F.col("ym") / 100)).alias("year"), dated(F.col("ym") % 100).alias("month_number")
        return out.select(year, month, "version", "inserted", "updated", "ledger_rows", "is_current", "folder")


# Rows of a month that are written to one file.
ROWS_PER_PART = 500_000


# The columns of a line that a merge shuffles. Texts of varying length come last: they shift
# what follows them, and rows that differ in fewer places compress better.
SHUFFLE_COLUMNS = [
    *("ym", "Quantity", "UnitPrice", "ingest_seq", "arrival_row", "InvoiceDate", "CustomerID"),
    *("arrival_member", "arrival_file", "InvoiceNo", "Country", "StockCode", "Description"),
]


def invoice_text() -> Column:
    """A text that lines with equal fingerprints share, and mostly only lines of one invoice.

    Fingerprints join their fields by ``||``, so equal ones have equal text before the first bar.
    """
    return F.nullif(F.substring_index(normalize_text("InvoiceNo"), "|", 1), F.lit(""))


def gathered(rows: DataFrame, count: int, months: int, columns: Sequence[str] | None = None) -> DataFrame:
    """Bring the rows of each month together, in parts (``_part``) that hold whole invoices.

    ``count`` and ``months`` say about how many rows there are in how many months. Neighbours then share most of their values,
    so they take little room in shuffles and files, and figures per invoice are mostly added
    up before they are shuffled. Lines without an invoice number are spread by their key.
    There are about four partitions for each part, so that few parts meet in one task, which can then
    sort its rows in memory however large the ledger is. Only ``columns`` are kept, if given.
    """
    parts = max(1, round(count / max(1, months) / ROWS_PER_PART))
    part = F.pmod(F.xxhash64(F.coalesce(invoice_text(), F.col("unique_row_id"))), F.lit(parts)).cast("int")
    partitions = max(rows.sparkSession.sparkContext.defaultParallelism, 4 * count // ROWS_PER_PART)
    return rows.select(part.alias("_part"), *(columns or rows.columns)).repartition(partitions, "ym", "_part")


# Where all copies of a key are after :func:`keyed`. The invoice comes before the key, so that
# its lines are written side by side.
KEY_PLACE = ["ym", "_part", "_invoice", "unique_row_id"]


def keyed(parts: DataFrame) -> DataFrame:
    """Give gathered lines their keys, which follow from their content."""
    return parts.withColumns({"unique_row_id": fingerprint(), "_invoice": invoice_text()})


def arrived_earlier(stored: DataFrame) -> DataFrame:
    """Stored rows with the columns of a merge; which file they came from is not stored."""
    unknown = {"arrival_file": F.lit(None).cast("string"), "arrival_member": F.lit(None).cast("string"), "arrival_row": F.lit(None).cast("bigint")}
    return stored.withColumns(unknown | {"ym": year_month("InvoiceDate").cast("int")}).select(*SHUFFLE_COLUMNS, "unique_row_id")


def with_keys(staged: DataFrame, *others: str) -> DataFrame:
    """Staged rows with their keys first, and any ``others`` of their columns last."""
    return staged.select(fingerprint().alias("unique_row_id"), *STAGING_SCHEMA.fieldNames(), *others)


def dedup_batch(batch: DataFrame) -> DataFrame:
    """Keep-last de-duplication of a prepared batch on its own (no ledger)."""
    return keep_first_by(batch, "unique_row_id", arrival_order())


def without_files(rows: DataFrame, files: Sequence[str]) -> DataFrame:
    """Rows that did not arrive in one of ``files``."""
    return rows.where(~F.coalesce(F.col("arrival_file").isin(list(files)), F.lit(False))) if files else rows


def last_of_batches(heads: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key: the copy that stays when the batches, numbered by ``batch``, are merged in turn.

    ``heads`` has one row for each key and batch. A row without a sequence replaces what is
    stored, whatever that is, and is replaced by any later batch. Among rows with one, the
    greatest stays.
    """
    unnumbered = F.max(F.when(F.col("ingest_seq").isNull(), F.col("batch"))).over(Window.partitionBy(*key))
    left = heads.withColumn("_from", unnumbered).where("_from IS NULL OR batch >= _from").drop("_from")
    return keep_first_by(left, key, [F.col("ingest_seq").desc_nulls_last(), F.col("batch").desc()])
