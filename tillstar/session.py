"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import hashlib
import io
import os
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings that change results or plans. Timestamps are wall-clock values
# without a zone, so formatting must run in UTC; ANSI mode makes bad casts
# raise instead of turning into nulls.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Java's own full Unicode case mapping (``ß`` to ``SS``) gives the same
    # upper-case text as ICU here and is several times faster.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Java never compiles methods of more than 8,000 bytes. Above that, Spark
    # generates smaller ones instead; fingerprints then take half the time.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs write one table after another. Without this, the shuffle files of all
    # of them stay on disk until the driver's next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs. Safe to call repeatedly."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has
    cores (a file with one row group is read by one task) before heavy
    per-row work. Inputs already split finely are left as they are."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Ledger versions, star tables and stream checkpoints live below it, so
    every executor and a restarted driver can reach them.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/tillstar/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()
_DIGEST: list[str] = []


def package_sources() -> tuple[str, list[tuple[str, bytes]]]:
    """(digest, [(archive name, bytes)]) of this package's Python sources."""
    root = os.path.dirname(os.path.abspath(__file__))
    files = []
    digest = hashlib.sha1()
    for folder, _, names in sorted(os.walk(root)):
        for name in sorted(names):
            if not name.endswith(".py"):
                continue
            full = os.path.join(folder, name)
            arc = os.path.join("tillstar", os.path.relpath(full, root))
            with open(full, "rb") as f:
                data = f.read()
            digest.update(arc.encode() + data)
            files.append((arc, data))
    return digest.hexdigest()[:12], files


def code_digest() -> str:
    """A short digest of the package sources; stored results derived by one
    version of the code are not reused by another."""
    if not _DIGEST:
        _DIGEST.append(package_sources()[0])
    return _DIGEST[0]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for ``mapInPandas``).

    The package is zipped into the shared folder, named by a hash of its
    sources, and added with ``addPyFile`` once per application.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    from tillstar.storage import Storage

    digest, files = package_sources()
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for arc, data in files:
            z.writestr(arc, data)
    target = f"{shared_folder(spark)}/tillstar/pyfiles/tillstar-{digest}.zip"
    fs = Storage(spark)
    if not fs.exists(target):
        fs.write_bytes(target, buf.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
