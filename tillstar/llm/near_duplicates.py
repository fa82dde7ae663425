"""Near-duplicate documents: MinHash with banding, exact confirmation, components.

Every document becomes a set of word shingles. Documents with equal sets are one
class, represented by the smallest id, before anything else happens; a thousand
copies therefore cost as much as one. Representatives get a signature of many
universal-hash minima. Those that share a band of minima meet in a bucket, where each
is first compared with one centre, so a large group of near copies costs one
comparison for each member. The signatures sort out hopeless pairs, and the full sets
decide.

Members of a bucket that are still in different components are then compared in full,
once: pair by pair in small buckets, block by block in large ones. Before that, a count
of shingles leaves out the members of large buckets that cannot have a partner in
another component. No link depends on the choice of centres, and the number of steps
does not grow with the data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.common import id_and_text, prepare, saved
from tillstar.llm.components import connected_components
from tillstar.llm.shingles import mixed, shingle_sets

# A pair at similarity 0.8 misses all 32 bands of 5 minima once in 300,000.
BANDS, BAND_SIZE = 32, 5
N_HASHES = BANDS * BAND_SIZE
# Signatures of pairs at 0.8 agree in 128 of 160 places, give or take 5. They keep the
# low byte of each minimum, which can only make more places agree.
MIN_AGREEING = 96
# Members of a bucket that are all compared with each other.
SMALL_BUCKET = 24
# Shingles in a block of a large bucket's members; two blocks are compared at a time.
BLOCK_SHINGLES = 1 << 20

_RANDOM = np.random.default_rng(7)
_A = _RANDOM.integers(1, 2**63, N_HASHES, dtype=np.uint64) | np.uint64(1)
_B = _RANDOM.integers(0, 2**63, N_HASHES, dtype=np.uint64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minima of ``N_HASHES`` universal hashes over each non-empty set, a row for each."""
    out = np.full((len(sets), N_HASHES), 2**32 - 1, np.uint32)
    first = 0
    while first < len(sets):
        last, total = first, 0
        while last < len(sets) and (last == first or total + len(sets[last]) <= 1 << 15):
            total += len(sets[last])
            last += 1
        flat = np.concatenate(sets[first:last])
        starts = np.cumsum([0, *map(len, sets[first : last - 1])])
        for h in range(N_HASHES):
            out[first:last, h] = np.minimum.reduceat((flat * _A[h] + _B[h]) >> np.uint64(32), starts)
        first = last
    return out


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One hash for each band of minima; equal bands at different places differ."""
    bands = minima.reshape(-1, BANDS, BAND_SIZE).astype(np.uint64)
    return mixed((bands * _A[:BAND_SIZE]).sum(axis=2) + _B[:BANDS]).view(np.int64)


def _summaries(shingle_words: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                sets = shingle_sets(rows["text"].to_pylist(), shingle_words)
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                minima = signatures([s for s in sets if len(s)])
                bands, low_bytes = iter(band_keys(minima)), iter(minima.astype(np.uint8).view(np.int8))
                columns = [
                    rows["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    pa.array([next(low_bytes) if len(s) else None for s in sets], pa.list_(pa.int8())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "bands", "signature"])

    return summarise


class _Comparison:
    """Decides which class representatives are linked. ``signed`` has the signature of
    each, ``sets`` the full shingle sets of those that can have a partner."""

    def __init__(self, signed: DataFrame, sets: DataFrame, percent: int):
        self.signed, self.sets, self.percent = signed, sets, percent

    def links(self, pairs: DataFrame) -> DataFrame:
        """Of the pairs (u, v), those similar enough."""
        percent = self.percent
        a = self.signed.select(F.col("doc_id").alias("u"), F.col("signature").alias("a"))
        b = self.signed.select(F.col("doc_id").alias("v"), F.col("signature").alias("b"))
        agreeing = F.size(F.filter(F.zip_with("a", "b", lambda x, y: x == y), lambda same: same))
        likely = pairs.distinct().join(a, "u").join(b, "v").where(agreeing >= MIN_AGREEING).select("u", "v")

        def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = []
                for x, y in zip(batch["a"], batch["b"]):
                    x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                    merged = np.sort(np.concatenate([x, y]), kind="stable")
                    shared = int((merged[1:] == merged[:-1]).sum())
                    keep.append(100 * shared >= percent * (len(merged) - shared))
                yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

        a = self.sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("a"))
        b = self.sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("b"))
        return saved(likely.join(a, "u").join(b, "v").mapInArrow(confirm, "u bigint, v bigint"), "links")

    def within_reach(self, members: DataFrame) -> DataFrame:
        """Of the members (doc_id, component), those that can be linked with another component, with their size.

        A link needs ``percent`` of the member's own shingles in one text of another
        component, so at least that many must occur in other components at all.
        """
        percent = self.percent

        def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 64):
                    rows = batch.slice(at, 64)
                    sets = [np.frombuffer(x.as_buffer(), np.int64) for x in rows["shingles"]]
                    row = pa.array(np.repeat(np.arange(len(sets)), [len(x) for x in sets]))
                    columns = [rows[name].take(row) for name in ("doc_id", "component", "size")] + [pa.array(np.concatenate(sets))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "component", "size", "shingle"])

        schema = "doc_id bigint, component bigint, size bigint, shingle bigint"
        single = members.join(self.sets, "doc_id").select("doc_id", "component", "size", "shingles").mapInArrow(spell_out, schema)
        shared = single.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        found = single.join(shared.select("shingle"), "shingle").groupBy("doc_id", "size").agg(F.count("*").alias("shared"))
        return found.where(100 * F.col("shared") >= percent * F.col("size")).select("doc_id", "size")

    def links_in_large_buckets(self, large: DataFrame) -> DataFrame:
        """Links between different components that share a large bucket, found in full.

        Of two such members, at least one is outside the bucket's largest component.
        Blocks of those outside meet blocks of all members, each two blocks in a group of
        their own. A member's link to another component is given once for each group.
        """
        sized = saved(large.join(self.within_reach(large.select("doc_id", "component").distinct()), "doc_id"), "within-reach")
        parts = sized.groupBy("bucket", "component").agg(F.sum("size").alias("size"))
        whole = parts.groupBy("bucket").agg(
            F.max(F.struct("size", "component")).alias("largest"), F.sum("size").alias("total"), F.count("*").alias("components")
        )
        member_blocks = F.ceil(F.col("total") / BLOCK_SHINGLES)
        outside_blocks = F.ceil((F.col("total") - F.col("largest.size")) / BLOCK_SHINGLES)
        members = sized.join(whole.where("components > 1"), "bucket").select(
            "bucket", "doc_id", "component", member_blocks.alias("columns"), outside_blocks.alias("rows"),
            (F.col("component") != F.col("largest.component")).alias("outside"),
        )
        place = F.xxhash64("doc_id", F.lit("block"))
        own_row, own_column = F.pmod(place, "rows") + 1, F.pmod(place, "columns") + 1
        across = F.transform(F.sequence(F.lit(1), "rows"), lambda row: F.struct(row.alias("row"), own_column.alias("column")))
        down = F.transform(F.sequence(F.lit(1), "columns"), lambda column: F.struct(own_row.alias("row"), column.alias("column")))
        met = F.explode(F.when(F.col("outside"), F.array_union(across, down)).otherwise(across)).alias("block")
        placed = members.select("bucket", "doc_id", "component", "outside", met)
        blocks = placed.join(self.sets.select("doc_id", "shingles"), "doc_id").groupBy("bucket", "block")
        percent = self.percent
        return blocks.applyInArrow(lambda block: _block_links(block, percent), "u bigint, v bigint")


def _shingle_sets(texts: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The shingles of the documents ``ids``, as ascending 64-bit hashes."""

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                sets = shingle_sets(rows["text"].to_pylist(), size)
                columns = [rows["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "shingles"])

    chosen = texts.join(ids, "doc_id").dropDuplicates(["doc_id"])
    return saved(chosen.mapInArrow(to_sets, "doc_id bigint, size bigint, shingles binary"), "shingle-sets")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their shared shingles are at least ``percent`` of all
    shingles of the two. ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the document that has it. Texts without words are linked with
    nothing. Rows without an id come back without a component and are kept. Ids are
    expected to be unique; rows that share one share its component. An empty table
    gives no rows. Other columns are ignored.
    """
    prepare(docs.sparkSession)
    texts = id_and_text(docs, id_col, text_col)
    schema = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, signature array<tinyint>"
    summaries = saved(texts.mapInArrow(_summaries(shingle_words), schema), "signatures")
    classes = saved(
        summaries.where("doc_id is not null and digest is not null").groupBy("digest").agg(F.min("doc_id").alias("representative")), "classes"
    )
    signed = saved(
        summaries.join(classes.select("digest", F.col("representative").alias("doc_id")), ["digest", "doc_id"])
        .select("doc_id", "bands", "signature")
        .dropDuplicates(["doc_id"]),
        "representatives",
    )

    keys = signed.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = keys.groupBy("bucket").agg(F.count("*").alias("members"), F.min("doc_id").alias("centre")).where("members > 1")
    buckets = saved(keys.join(sizes, "bucket"), "buckets")

    sets = _shingle_sets(texts, buckets.select("doc_id").distinct(), shingle_words)
    comparison = _Comparison(signed, sets, percent)
    links = comparison.links(buckets.where("doc_id <> centre").select(F.col("doc_id").alias("u"), F.col("centre").alias("v")))
    groups = saved(connected_components(links), "groups")
    apart = _members_apart(buckets, groups)
    more = comparison.links(_pairs_in_small_buckets(apart)).union(comparison.links_in_large_buckets(apart.where(F.col("members") > SMALL_BUCKET)))
    groups = _joined_groups(groups, more)

    groups = groups.select(F.col("node").alias("representative"), "component")
    grouped = classes.join(groups, "representative", "left").select("digest", F.coalesce("component", "representative").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        summaries.select("doc_id", "n_shingles", "digest")
        .join(grouped, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _members_apart(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of buckets that hold more than one component, each set of members once."""
    placed = buckets.join(groups.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
    placed = placed.select("bucket", "doc_id", "members", F.coalesce("component", "doc_id").alias("component"))
    mixed = placed.groupBy("bucket", "members").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.bit_xor(F.xxhash64("doc_id")).alias("set")
    )
    once = mixed.where("low < high and members > 2").groupBy("set", "members").agg(F.min("bucket").alias("bucket")).select("bucket")
    return saved(placed.join(once, "bucket"), "members-apart")


def _pairs_in_small_buckets(apart: DataFrame) -> DataFrame:
    small = apart.where(F.col("members") <= SMALL_BUCKET)
    a = small.select("bucket", F.col("doc_id").alias("u"), F.col("component").alias("a"))
    b = small.select("bucket", F.col("doc_id").alias("v"), F.col("component").alias("b"))
    return a.join(b, "bucket").where("u > v and a <> b").select("u", "v")


def _joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups (node, component) after further links, which join whole components."""
    at = [groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component")) for end in ("u", "v")]
    ends = [F.coalesce(f"{end}_component", end).alias(end) for end in ("u", "v")]
    joined = connected_components(links.join(at[0], "u", "left").join(at[1], "v", "left").select(*ends))
    joined = joined.select(F.col("node").alias("component"), F.col("component").alias("joined"))
    moved = groups.join(joined, "component", "left").select("node", F.coalesce("joined", "component").alias("component"))
    new = joined.join(groups.select("component").distinct(), "component", "left_anti")
    return moved.union(new.select(F.col("component").alias("node"), F.col("joined").alias("component")))


def _block_links(block: pa.Table, percent: int) -> pa.Table:
    """For each member outside the largest component, one link to each other component it is linked with."""
    ids, components, outside = (block[name].to_numpy() for name in ("doc_id", "component", "outside"))
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in block["shingles"]]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    known, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(known), bool)
    u, v = [], []
    for i in np.flatnonzero(outside):
        own = shingles[starts[i] : starts[i] + sizes[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[shingles], starts, dtype=np.int64)
        marked[own] = False
        linked = np.flatnonzero((100 * shared >= percent * (sizes + sizes[i] - shared)) & (components != components[i]))
        for j in linked[np.unique(components[linked], return_index=True)[1]]:
            u.append(max(ids[i], ids[j]))
            v.append(min(ids[i], ids[j]))
    return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})
