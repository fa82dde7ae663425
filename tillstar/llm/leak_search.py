"""Finding benchmark items inside training documents.

An item counts as leaked when at least 80 % of its distinct five-word shingles
occur in a document, however long that is. The search keeps a MinHash sketch of
each item only: items are partitioned by size, and each partition keeps as many
of the smallest shingle hashes as its size needs. A document that holds most of an
item holds most of its sketch, so counting sketch hits finds the candidates.
Candidates are then confirmed on all shingles of both texts.

Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.common import SPACE_PATTERN, UPPER, bind, prepare, saved

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Sketch size for items of up to so many shingles. A leaked item has each sketch
# member with a chance of 0.8 or more; fewer than three of twelve has odds of one
# in 200,000, and of sixteen less than one in 30 million.
SKETCH_SIZES = {64: 12, None: 16}
MIN_HITS = 3
# Rows of a sketch that may be sent to every executor (about 24 bytes each).
MAX_BROADCAST_ROWS = 2_000_000


def lower_words(text: Column) -> Column:
    """The words of a text, A to Z in lower case."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lower, SPACE_PATTERN), "")


def shingle_hashes(text: Column, shorter: tuple[int, ...] = ()) -> Column:
    """Hashes of all five-word windows; the whole text if it has fewer words.

    Windows of as many words as ``shorter`` lists come on top.
    """

    def windows(w: Column) -> Column:
        whole = F.when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))

        def runs(n: int, otherwise: Column) -> Column:
            starts = F.sequence(F.lit(0), F.size(w) - n)
            return F.when(F.size(w) < n, otherwise).otherwise(F.transform(starts, lambda i: F.xxhash64(*(w[i + k] for k in range(n)))))

        found = runs(SHINGLE_WORDS, whole)
        return F.concat(found, *(runs(n, F.array().cast("array<bigint>")) for n in shorter)) if shorter else found

    return bind(lower_words(text), windows)


def item_sketches(items: DataFrame) -> DataFrame:
    """The smallest shingle hashes of each item, as many as its size partition keeps."""
    size = F.size("shingles")
    kept = F.when(size <= 64, SKETCH_SIZES[64]).otherwise(SKETCH_SIZES[None])
    # Hash values are as good as random, so their order is that of a random permutation.
    return items.select(
        "item_id",
        F.least(F.lit(MIN_HITS), F.ceil(size * MIN_CONTAINMENT)).alias("needed"),
        F.explode(F.slice(F.sort_array("shingles"), F.lit(1), kept)).alias("shingle"),
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains: doc_id, item_id, containment.

    Items and documents without an id or without words are in no pair. Rows with the
    same id count as one document that holds what any of them holds best. Empty
    tables give no pairs. Other columns are ignored.
    """
    prepare(docs.sparkSession)
    items = saved(
        benchmark.where(F.col(item_col).isNotNull())
        .select(F.col(item_col).alias("item_id"), F.array_distinct(shingle_hashes(F.col(item_text_col))).alias("shingles"))
        .where(F.size("shingles") > 0),
        "benchmark-shingles",
    )
    # An item of fewer than five words is one short window, to be found inside longer texts too.
    n_words = F.size(lower_words(F.col(item_text_col)))
    lengths = benchmark.select(n_words.alias("n")).where(F.col("n").between(1, SHINGLE_WORDS - 1)).distinct().collect()
    shorter = tuple(sorted(r["n"] for r in lengths))
    sketches = saved(item_sketches(items), "benchmark-sketches")
    if sketches.count() <= MAX_BROADCAST_ROWS:
        sketches = F.broadcast(sketches)

    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    hits = texts.select("doc_id", F.explode(shingle_hashes(F.col("text"), shorter)).alias("shingle")).join(sketches, "shingle")
    candidates = saved(
        hits.groupBy("doc_id", "item_id", "needed")
        .agg(F.count_distinct("shingle").alias("found"))
        .where(F.col("found") >= F.col("needed"))
        .select("doc_id", "item_id"),
        "leak-candidates",
    )
    pairs = candidates.join(items, "item_id").join(texts, "doc_id")
    shared = F.size(F.array_intersect("shingles", shingle_hashes(F.col("text"), shorter)))
    return (
        pairs.select("doc_id", "item_id", (shared / F.size("shingles")).alias("containment"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
        .where(F.col("containment") >= MIN_CONTAINMENT)
    )


def drop_leaked(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that contain no benchmark item, all columns as they are.

    Documents without an id are kept.
    """
    leaked = find_leaks(docs, benchmark, id_col).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(leaked, id_col, "left_anti").select(*docs.columns)
