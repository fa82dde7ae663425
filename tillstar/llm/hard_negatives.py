"""Hard negatives for contrastive training: rows that look like an anchor but are not.

An anchor's positives are its nearest rows with the same label. A hard negative of one
of them has another label and a score inside a window below that positive's: close
enough to be hard, far enough not to be a mislabelled positive.

Anchors meet all rows in blocks, and each block keeps only what can be in the result: the
best positives first, then, with the positives known, the first rows of each window. What
is left gets a key of anchor, descending score and id. One shuffle brings an anchor's
keys together in order, and an iterator reads them once: a positive opens its window, a
row of another label goes to the windows that are open for its score. No anchor's rows
are held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.common import prepare, saved

# Rows and anchors that meet in one task: tens of megabytes of vectors at most.
PART_ROWS = 1 << 15
FEWEST_PART_ROWS = 1 << 11
BLOCK_ANCHORS = 1 << 14
# Scores held at a time.
SCORES = 1 << 22


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, label: Column, component=lambda x: x) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that have a label and a finite vector.

    ``component`` is applied to each component, as a double.
    """
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    named = rows.select(F.col(id_col).cast("bigint").alias("id"), label.alias("label"), vector.alias("vector"), finite.alias("finite"))
    return named.where("id is not null and label is not null and finite").select("id", "label", F.transform("vector", component).alias("vector"))


def _matrix(table: pa.Table, size: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(table), size)


def _first(places: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Of the places, the ``n`` with the highest scores; of equal ones the leftmost."""
    if len(places) <= n:
        return places
    found = scores[places]
    least = np.partition(found, len(found) - n)[len(found) - n]
    above = places[found > least]
    return np.concatenate([above, places[found == least][: n - len(above)]])


def _meet(anchors: DataFrame, rows: DataFrame, parts: int, blocks: int, size: int, pick) -> DataFrame:
    """Score all anchors against all rows, and keep of each anchor's what ``pick`` takes from a part."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # New columns, so that anchors that come from the same rows can meet them.
    anchors = anchors.select(*(F.col(c).alias(c) for c in anchors.columns), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    anchors = anchors.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("id")
        ids, labels = right["id"].to_numpy(), right["label"].to_numpy()
        own_ids, own_labels = left["id"].to_numpy(), left["label"].to_numpy()
        taken = []
        if len(left) and len(right):
            vectors, others = _matrix(left, size), _matrix(right, size).T
            limits = left["limits"].to_pylist() if "limits" in left.column_names else [None] * len(left)
            step = max(1, SCORES // len(right))
            for at in range(0, len(left), step):
                for i, scores in enumerate(vectors[at : at + step] @ others, at):
                    places = pick(scores, labels == own_labels[i], ids != own_ids[i], limits[i])
                    taken.append((np.full(len(places), own_ids[i]), ids[places], scores[places].astype(np.int64)))
        columns = [np.concatenate([np.zeros(0, np.int64), *(t[k] for t in taken)]) for k in range(3)]
        return pa.table(dict(zip(("anchor", "id", "score"), columns)))

    pairs = anchors.groupBy("block", "part").cogroup(rows.groupBy("block", "part"))
    return pairs.applyInArrow(score, "anchor bigint, id bigint, score bigint")


def _open_windows(negatives: int, low: int, high: int):
    """Read keys in order of anchor, descending score and id, and give each window its first rows."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for key, descending, other, row in zip(*(batch[name].to_pylist() for name in ("anchor", "descending", "other", "id"))):
                if key != anchor:
                    anchor, windows = key, []
                score = -descending
                if not other:
                    windows.append([row, score, 0])
                    continue
                for window in windows:
                    positive, best, n = window
                    if n < negatives and low * best <= 100 * score <= high * best:
                        window[2] = n + 1
                        out.append((anchor, positive, n + 1, row, best, score))
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*out) if out else [()] * 6
            names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return read


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """For each anchor and positive, the first rows of another label in the positive's window.

    ``vectors`` has ``id``, ``label`` (a number) and ``vector``, whose components are whole
    numbers, as :func:`usable_vectors` gives them; shorter vectors count as ending in
    zeros. Scores are inner products. Higher scores come first, then smaller ids. An
    anchor's positives are its first ``positives`` other rows of the same label; their
    window reaches from ``low`` to ``high`` percent of their score, both included. Returns
    anchor_id, positive_id, rank, negative_id, positive_score and negative_score. Anchors
    without a positive or without a negative give no rows. Ids are expected to be unique:
    rows that share one are candidates of their own, and the anchor with it is one of them.
    """
    spark = prepare(vectors.sparkSession)
    counted = vectors.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors"), F.max(F.size("vector")).alias("size")).first()
    size = counted["size"] or 0
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector")))
    rows = vectors.select("id", F.col("label").cast("bigint").alias("label"), padded.alias("vector"))
    anchors = rows.where(is_anchor).dropDuplicates(["id"])
    fine = min(-(-counted["rows"] // FEWEST_PART_ROWS), 4 * spark.sparkContext.defaultParallelism)
    parts = max(1, -(-counted["rows"] // PART_ROWS), fine)
    blocks = max(1, -(-counted["anchors"] // BLOCK_ANCHORS))

    def nearest(scores, same, others, _):
        return _first(np.flatnonzero(same & others), scores, positives)

    def in_windows(scores, same, others, limits):
        candidates = np.flatnonzero(~same & (100 * scores <= high * max(limits)) & (100 * scores >= low * min(limits)))
        scaled = 100 * scores[candidates]
        found = [_first(candidates[(scaled <= high * best) & (scaled >= low * best)], scores, negatives) for best in set(limits)]
        return np.unique(np.concatenate(found))

    best_first = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = _meet(anchors, rows, parts, blocks, size, nearest).withColumn("place", F.row_number().over(best_first))
    near = saved(near.where(F.col("place") <= positives).drop("place"), "positives")
    limits = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("limits"))
    hard = _meet(anchors.join(limits, "id"), rows, parts, blocks, size, in_windows)

    # A positive comes before other rows of its score, so that its window is open for them.
    keys = near.withColumn("other", F.lit(False)).union(hard.withColumn("other", F.lit(True)))
    keys = keys.select("anchor", (-F.col("score")).alias("descending"), "other", "id")
    ordered = keys.repartition("anchor").sortWithinPartitions("anchor", "descending", "other", "id")
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    return ordered.mapInArrow(_open_windows(negatives, low, high), schema)
