"""What several corpus steps share: stored intermediate tables and word rules."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import configure, new_run_folder, ship_package

# White space that ends a word: space, tab, line feed, vertical tab, form feed
# and carriage return. Every other character belongs to a word.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = str.maketrans(UPPER, UPPER.lower())


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings, and this package on the Python workers' path."""
    configure(spark)
    ship_package(spark)
    return spark


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names.

    The folder must exist under the same path on every executor.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the cluster's shared storage and read it back.

    Later steps then start from files that outlive any executor.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Just the id (as bigint) and the text, a missing text as empty."""
    return docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )


def free_name(name: str, columns: list[str]) -> str:
    """``name``, led by as many underscores as it takes to differ from all ``columns``."""
    taken = {c.lower() for c in columns}
    while name in taken:
        name = f"_{name}"
    return name


def bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once for each row.

    Inside a lambda, an outer expression is computed again for every element; the
    element of a one-element array is not.
    """
    return F.transform(F.array(value), use)[0]
