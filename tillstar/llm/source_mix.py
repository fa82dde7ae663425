"""Mixing sources to target weights, in an order that keeps to the weights all along.

The mix is a schedule of slots of equally many words. Slot times are van der Corput
points: time ``i`` goes to the place that ``i``'s reversed bits name. Each source owns as
many neighbouring places as it has slots, so it gets exactly those, spread evenly over
time. Within a source, slots are ranked by time and take its blocks in turn. Blocks are
stretches of equally many words of the source's documents in shuffled order. When a source
runs out, it starts again in another order of its blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.common import SPACE_PATTERN, prepare, saved

BLOCK_WORDS = 1024
# How often a source may be repeated.
MOST_REPEATS = 3
# Documents, and slots, that one task puts in order.
BUCKET_DOCS = 5_000
CHUNK_SLOTS = 1 << 16


def count_words(text: str) -> Column:
    """Words between ASCII white space; none in a missing text."""
    parts = F.split(F.coalesce(F.col(text), F.lit("")), SPACE_PATTERN)
    return F.size(F.filter(parts, lambda part: part != ""))


def share_targets(sizes: Sequence[int], weights: Sequence[float], repeats: int = MOST_REPEATS) -> list[float]:
    """Share the sum of all sizes by weight, no source above ``repeats`` times its size.

    What is above goes to the others by their weights, until none is above.
    """
    targets, open_, pool = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        share = {i: pool * weights[i] / weight if weight else 0.0 for i in open_}
        above = {i for i in open_ if share[i] > repeats * sizes[i]}
        for i in above or open_:
            targets[i] = float(repeats * sizes[i]) if above else share[i]
        if not above:
            break
        pool -= sum(targets[i] for i in above)
        open_ -= above
    return targets


@dataclass(frozen=True)
class Source:
    name: str | None
    size: int
    target: float
    block_words: int

    @property
    def blocks(self) -> int:
        return -(-self.size // self.block_words)

    @property
    def slots(self) -> int:
        """Slots that together hold the target. Only a source's last block is shorter, and it comes last each time."""
        if not self.size:
            return 0
        full, rest = divmod(round(self.target), self.size)
        return full * self.blocks + -(-rest // self.block_words)


def _pick(places: Column, values: Sequence[int]) -> Column:
    return F.element_at(F.array(*(F.lit(v).cast("bigint") for v in values)), places)


def schedule(spark: SparkSession, sources: Sequence[Source]) -> DataFrame:
    """The slots of the mix: time, source (its number from 1), rank, block and words.

    A slot takes the first ``words`` words of its source's block. Times rise with the order of the mix
    and have gaps.
    """
    ends = [sum(s.slots for s in sources[: i + 1]) for i in range(len(sources))]
    bits = max(1, (max(ends, default=0) - 1).bit_length())
    time = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("bigint")
    bounds = F.array(*(F.lit(e).cast("bigint") for e in ends))
    number = F.size(F.filter(bounds, lambda end: end <= F.col("id"))) + 1
    slots = spark.range(max(ends, default=0)).select(time.alias("time"), number.alias("source"))

    # Ranks over a whole source, by counting in chunks of time first.
    slots = slots.withColumn("chunk", F.floor(F.col("time") / CHUNK_SLOTS))
    before = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = slots.groupBy("source", "chunk").agg(F.count("*").alias("n")).select("source", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    within = F.row_number().over(Window.partitionBy("source", "chunk").orderBy("time"))
    slots = slots.join(chunks, ["source", "chunk"]).select("time", "source", (F.col("ahead") + within - 1).alias("rank"))

    # All blocks but the last trade places, by steps near the golden section that meet each once.
    steps = []
    for s in sources:
        full = max(1, s.blocks - 1)
        steps.append(next(k for k in range(max(1, round(full * 0.618)), 2 * full + 2) if math.gcd(k, full) == 1))
    at = lambda values: _pick(F.col("source"), values)
    blocks, full = at([max(1, s.blocks) for s in sources]), at([max(1, s.blocks - 1) for s in sources])
    turn, place = F.floor(F.col("rank") / blocks), F.col("rank") % blocks
    moved = (place * at(steps) + turn * F.floor(full / 3)) % full
    block = F.when(place == blocks - 1, place).otherwise(moved)
    words = at([s.block_words for s in sources])
    taken_before = turn * at([s.size for s in sources]) + place * words
    last = F.least(words, at([s.size for s in sources]) - place * words, at([round(s.target) for s in sources]) - taken_before)
    return slots.select("time", "source", "rank", block.alias("block"), last.alias("words"))


@dataclass(frozen=True)
class Mix:
    """``slots`` is the schedule. ``pieces`` has the stretches of documents in each block:
    source, block, doc_id, doc_row, from_word (in the block) and n_words. ``documents``
    has a row for each document: doc_id, doc_row, source, size."""

    sources: list[Source]
    slots: DataFrame
    pieces: DataFrame
    documents: DataFrame

    def taken(self) -> DataFrame:
        """Each document with its source's size and target, and the words that the mix takes of it."""
        overlap = F.greatest(F.lit(0), F.least(F.col("from_word") + F.col("n_words"), "words") - F.col("from_word"))
        met = self.pieces.join(self.slots.select("source", "block", "words"), ["source", "block"])
        words = met.groupBy("source", "doc_row").agg(F.sum(overlap).alias("taken"))
        at = lambda values, kind: F.element_at(F.array(*(F.lit(v).cast(kind) for v in values)), F.col("source"))
        return self.documents.join(words, ["source", "doc_row"], "left").select(
            "doc_id", "size", at([s.size for s in self.sources] or [0], "bigint").alias("source_size"),
            at([s.target for s in self.sources] or [0.0], "double").alias("target"), F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"),
        )


def mix_sources(
    docs: DataFrame, weigh, block_words: int = BLOCK_WORDS, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> Mix:
    """Mix the documents' sources by weight, as much text as there is.

    ``weigh`` takes the names of all sources, by code point and a missing name last, and
    returns their weights; sources are few enough for a person to weigh. No source is
    repeated more than three times. A document without words is never taken. Rows that
    share an id are documents of their own. The same rows give the same mix, whatever
    their order.
    """
    spark = prepare(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = saved(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).alias("name"), count_words(text_col).cast("bigint").alias("size"),
            F.xxhash64(F.col(id_col), text).alias("place"),
        ),
        "sized-documents",
    )
    found = sized.groupBy("name").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    found.sort(key=lambda r: (r["name"] is None, r["name"] or ""))
    sizes = [r["size"] for r in found]
    targets = share_targets(sizes, weigh([r["name"] for r in found]))
    sources = [Source(r["name"], r["size"], t, block_words) for r, t in zip(found, targets)]
    numbers = spark.createDataFrame([(s.name, i) for i, s in enumerate(sources, 1)], "of string, source int")
    buckets = max(1, sum(r["docs"] for r in found) // BUCKET_DOCS)
    numbered = sized.join(numbers, sized["name"].eqNullSafe(numbers["of"])).select("doc_id", "source", "size", "place")
    numbered = numbered.withColumn("bucket", F.pmod("place", F.lit(buckets)))

    # Where each document starts in its source, by adding up buckets first.
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = numbered.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
    ahead = [F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_ahead") for c in ("words", "docs")]
    shuffled = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size")
    so_far = F.sum("size").over(shuffled.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = numbered.withColumn("start", so_far).withColumn("row", F.row_number().over(shuffled))
    placed = placed.join(sums.select("source", "bucket", *ahead), ["source", "bucket"]).select(
        "doc_id", (F.col("docs_ahead") + F.col("row")).alias("doc_row"), "source", "size", (F.col("words_ahead") + F.col("start")).alias("start")
    )
    placed = saved(placed, "placed-documents")

    end = F.col("start") + F.col("size")
    block = F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)))
    cut = placed.where("size > 0").withColumn("block", block)
    first = F.greatest("start", F.col("block") * block_words)
    n_words = F.least(end, (F.col("block") + 1) * block_words) - first
    pieces = cut.select("source", "block", "doc_id", "doc_row", (first - F.col("block") * block_words).alias("from_word"), n_words.alias("n_words"))
    return Mix(sources, schedule(spark, sources), pieces, placed.drop("start"))
