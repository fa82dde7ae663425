"""Data-quality checks. Each check is a distributed query that returns the
offending rows or values; an empty result is a pass. Only the one-row
failure counts of a suite reach the driver."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_text(c) -> F.Column:
    """A key value as text; integers print in plain decimal."""
    return F.col(c).cast("string")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values that occur more than once, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where("n_records > 1")
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is null."""
    return df.where(F.col(column).isNull())


def check_relationship(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null key has no parent row (a null key is no orphan)."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where("_parent_key IS NOT NULL")
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    name: str  # unique, not_null or relationships
    severity: str = "error"  # error or warn
    parent_model: str | None = None
    parent_column: str | None = None


def failures(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    """One row with the check's failure count: distinct repeated values for
    ``unique``, null rows for ``not_null``, orphan rows for ``relationships``."""
    df = tables[check.model]
    if check.name == "unique":
        bad = check_unique(df, check.column)
    elif check.name == "not_null":
        bad = check_not_null(df, check.column)
    elif check.name == "relationships":
        bad = check_relationship(df, check.column, tables[check.parent_model], check.parent_column)
    else:
        raise ValueError(f"unknown check {check.name!r}")
    return bad.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check.model).alias("model"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.name).alias("check_name"),
        F.lit(check.severity).alias("severity"),
        F.col("failures"),
    )


def quality_report(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """One row per check with failures and status: pass, warn or fail."""
    parts = [failures(c, tables) for c in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "status",
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail")),
    )


class QualityError(Exception):
    """Raised when an error-severity check fails."""


def enforce(report_rows: list) -> None:
    """Fail the run when any error check failed; warnings are only reported."""
    failed = [r for r in report_rows if r["status"] == "fail"]
    if failed:
        names = ", ".join(f"{r['model']}.{r['column_name']} {r['check_name']}" for r in failed)
        raise QualityError(f"quality checks failed: {names}")


def key_check(df: DataFrame, key: str = "unique_row_id") -> DataFrame:
    """One row: rows, distinct non-null keys, null keys, and whether the key is a
    valid primary key (present and unique on every row)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(key).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
    ).withColumn(
        "passed", (F.col("null_keys") == 0) & (F.col("distinct_keys") == F.col("rows"))
    )


def keys_differ(df: DataFrame, key: str = "unique_row_id") -> bool:
    """True if every row has a key of its own, told by eight-byte hashes.

    False if a key is null or two hashes are equal; :func:`key_check` then says whether the
    keys are, too. Hashes take a fraction of the room that the keys take in a shuffle.
    """
    hashes = df.groupBy(F.xxhash64(key).alias("hash")).agg(F.count("*").alias("rows"), F.count(key).alias("keys"))
    return hashes.where("rows > 1 OR keys = 0").isEmpty()


class KeyCheckError(Exception):
    """Raised when a ledger version has a null or repeated key."""
