"""Keep-last de-duplication and the report of collapsed copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions._cols import as_col


def keep_first_by(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``.

    ``row_number() == 1`` is planned as a window group limit, which keeps
    one row per key inside each map task before the shuffle, so a key held
    by millions of copies shrinks to one row per task instead of landing
    whole in one reducer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def dedup_keep_last(df: DataFrame, key: str = "unique_row_id", order: Sequence[str] = ("ingest_seq",)) -> DataFrame:
    """Among rows sharing ``key`` keep the one that arrived last (greatest
    ``order``). Copies whose stored text differs in case or spacing vanish too."""
    return keep_first_by(df, key, [as_col(c).desc_nulls_last() for c in order])


def duplicate_copy_report(df: DataFrame, key: str = "unique_row_id", seq: str = "ingest_seq") -> DataFrame:
    """Fingerprints held by two or more rows: copies, first and last arrival,
    and how many distinct descriptions (null counting as one) they carried.

    Most keys are held by one row, so adding up before the shuffle would only fill memory.
    Rows are brought together by key first; both steps of the distinct count then need no other shuffle."""
    return (
        df.select(key, seq, "Description")
        .repartition(key)
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(seq).alias("first_seq"),
            F.max(seq).alias("last_seq"),
            # A struct is never null, so a null description counts as a value.
            F.count_distinct(F.struct("Description")).alias("description_variants"),
        )
        .where("copies >= 2")
    )
