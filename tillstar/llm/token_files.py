"""Token-id files for training: Re-Pair compressed shards with random access.

Documents are encoded, ended by an end id, and written in ascending id order.
A shard holds whole documents; its ids are compressed in blocks of about a million.
In each block, Re-Pair replaces frequent pairs of ids by new symbols again and
again, until no pair saves more than its rule takes. A pass replaces the most frequent
pairs together, from left to right where they overlap. Stored are the two sides of every rule, how many ids each symbol
expands to, and the remaining sequence. The running sum of those lengths finds any
range of ids without decoding what stands before it.

The files are Parquet, so that an interrupted write leaves nothing behind and any
storage that Spark reads will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.common import id_and_text, prepare
from tillstar.llm.tokens import encoder

BLOCK_IDS = 1 << 20
# A rule is stored as three numbers and saves one for each pair that it replaces.
MIN_PAIR_COUNT = 4
RULES_PER_PASS = 4096

BLOCK = "struct<n_ids: bigint, first_rule: bigint, left: binary, right: binary, expands_to: binary, sequence: binary>"
SHARD_SCHEMA = f"part int, shard int, n_ids bigint, doc_ids array<bigint>, n_tokens array<bigint>, blocks array<{BLOCK}>"
_BLOCK_TYPE = pa.struct(
    [("n_ids", pa.int64()), ("first_rule", pa.int64()), *((c, pa.binary()) for c in ("left", "right", "expands_to", "sequence"))]
)


def compress(ids: np.ndarray) -> dict:
    """One block: the ids' pairs replaced by rules while that shortens the sequence."""
    sequence = ids.astype(np.uint64)
    first_rule = int(sequence.max()) + 1 if len(sequence) else 0
    left, right = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    apart = False
    while len(sequence) > 1:
        pairs = (sequence[:-1] << np.uint64(32)) | sequence[1:]
        # A run of one symbol holds half as many pairs as neighbours.
        number = np.arange(len(pairs))
        head = np.maximum.accumulate(np.where(np.diff(pairs, prepend=~pairs[:1]) != 0, number, 0))
        ordered = np.sort(pairs[(number - head) % 2 == 0])
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        counts = np.diff(starts, append=len(ordered))
        frequent = np.flatnonzero(counts >= MIN_PAIR_COUNT)
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")[:RULES_PER_PASS]]
        if not len(frequent):
            break
        if apart:
            frequent = frequent[_without_overlaps(ordered[starts[frequent]])]
        chosen = np.sort(ordered[starts[frequent]])
        sides = np.zeros((2, int(sequence.max()) + 1), bool)
        sides[0, chosen >> np.uint64(32)] = True
        sides[1, chosen & np.uint64(0xFFFFFFFF)] = True
        at = np.flatnonzero(sides[0, sequence[:-1]] & sides[1, sequence[1:]])
        rule = np.searchsorted(chosen, pairs[at])
        rule[rule == len(chosen)] = 0
        hit = chosen[rule] == pairs[at]
        at, rule = at[hit], rule[hit]
        # Of overlapping pairs, the first, third, ... of each run of neighbours.
        number = np.arange(len(at))
        head = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, number, 0))
        taken = (number - head) % 2 == 0
        at, rule = at[taken], rule[taken]
        # Pairs that lost too many places to others have no rule, or not yet.
        pays = np.bincount(rule, minlength=len(chosen)) >= MIN_PAIR_COUNT
        apart = apart or 2 * pays.sum() < len(chosen)
        at, rule, chosen = at[pays[rule]], (np.cumsum(pays) - 1)[rule[pays[rule]]], chosen[pays]
        sequence[at] = (first_rule + len(left) + rule).astype(np.uint64)
        keep = np.ones(len(sequence), bool)
        keep[at + 1] = False
        sequence = sequence[keep]
        left = np.concatenate([left, chosen >> np.uint64(32)])
        right = np.concatenate([right, chosen & np.uint64(0xFFFFFFFF)])
    block = {"n_ids": len(ids), "first_rule": first_rule}
    arrays = {"left": left, "right": right, "expands_to": _expansion_lengths(first_rule, left, right), "sequence": sequence}
    return block | {name: a.astype("<u4").tobytes() for name, a in arrays.items()}


def _without_overlaps(pairs: np.ndarray) -> list[int]:
    """Places of pairs, the first among them, of which none can begin where another ends."""
    lefts, rights, kept = set(), set(), []
    for n, pair in enumerate(pairs.tolist()):
        a, b = pair >> 32, pair & 0xFFFFFFFF
        if a not in rights and b not in lefts and (a != b or not n):
            lefts.add(a)
            rights.add(b)
            kept.append(n)
    return kept


def _expansion_lengths(first_rule: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Ids that each rule stands for. A rule's sides are ids or earlier rules."""
    lengths = np.zeros(len(left), np.int64)
    for n, (a, b) in enumerate(zip(left.tolist(), right.tolist())):
        lengths[n] = (lengths[a - first_rule] if a >= first_rule else 1) + (lengths[b - first_rule] if b >= first_rule else 1)
    return lengths


def decompress(block: dict, start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``end`` of a block, all by default."""
    first_rule, end = block["first_rule"], block["n_ids"] if end is None else end
    left, right, lengths, sequence = (np.frombuffer(block[c], "<u4") for c in ("left", "right", "expands_to", "sequence"))

    def expanded(symbols: np.ndarray) -> np.ndarray:
        sizes = np.ones(len(symbols), np.int64)
        rules = symbols >= first_rule
        sizes[rules] = lengths[symbols[rules] - first_rule]
        return np.cumsum(sizes)

    if start > 0 or end < block["n_ids"]:
        ends = expanded(sequence)
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left")
        skipped = int(ends[first - 1]) if first else 0
        sequence, start, end = sequence[first : last + 1], start - skipped, end - skipped
    while (rules := sequence >= first_rule).any():
        places = np.arange(len(sequence)) + np.cumsum(rules) - rules
        wider = np.empty(len(sequence) + int(rules.sum()), np.uint32)
        wider[places] = sequence
        used = sequence[rules] - first_rule
        wider[places[rules]], wider[places[rules] + 1] = left[used], right[used]
        sequence = wider
    return sequence[start:end]


def _shard_row(part: int, shard: int, docs: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    ids = np.concatenate([d for _, d in docs])
    blocks = [compress(ids[i : i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
    columns = {
        "part": pa.array([part], pa.int32()),
        "shard": pa.array([shard], pa.int32()),
        "n_ids": pa.array([len(ids)], pa.int64()),
        "doc_ids": pa.array([[d for d, _ in docs]], pa.list_(pa.int64())),
        "n_tokens": pa.array([[len(d) for _, d in docs]], pa.list_(pa.int64())),
        "blocks": pa.array([blocks], pa.list_(_BLOCK_TYPE)),
    }
    return pa.RecordBatch.from_pydict(columns)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode all documents and write them to ``path`` in ascending id order.

    A missing or empty text is the end id alone. Rows without an id come first;
    rows with the same id follow each other. An empty table gives no shards.
    Columns other than id and text are not read.
    """
    prepare(docs.sparkSession)

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode_all
        part, shard, held, n_held = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), encode(rows["text"].to_pylist())):
                    held.append((doc_id, np.append(ids, end_id)))
                    n_held += len(ids) + 1
                    if n_held >= BLOCK_IDS:
                        yield _shard_row(part, shard, held)
                        shard, held, n_held = shard + 1, [], 0
        if held:
            yield _shard_row(part, shard, held)

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(to_shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def _documents(row: dict) -> Iterator[tuple[int, np.ndarray]]:
    ids = np.concatenate([decompress(b) for b in row["blocks"]])
    end = 0
    for doc_id, n in zip(row["doc_ids"], row["n_tokens"]):
        yield doc_id, ids[end : end + n]
        end += n


def _read(spark: SparkSession, path: str, columns: dict[str, pa.DataType], schema: str, of_document) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                start, out = 0, []
                for doc_id, ids in _documents(row):
                    out.append((row["part"], row["shard"], doc_id, start, len(ids), of_document(ids)))
                    start += len(ids)
                types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *columns.values()]
                names = ["part", "shard", "doc_id", "start_in_shard", "n_tokens", *columns]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    head = "part int, shard int, doc_id bigint, start_in_shard bigint, n_tokens bigint, "
    shards = prepare(spark).read.schema(SHARD_SCHEMA).parquet(path)
    return _with_start(shards, shards.mapInArrow(decode, head + schema))


def _with_start(shards: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the number of ids in all documents before each one.

    Parts are as many as the write had tasks, so their totals fit one window.
    """
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = shards.select("part", "shard", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    starts = sizes.withColumn("shard_start", F.coalesce(F.sum("n_ids").over(within), F.lit(0))).join(parts, "part")
    starts = starts.select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("shard_start"))
    start = (F.col("shard_start") + F.col("start_in_shard")).alias("start")
    rest = [c for c in docs.columns if c not in ("part", "shard", "doc_id", "start_in_shard")]
    return docs.join(starts, ["part", "shard"]).select("doc_id", start, *rest)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids, decoded: doc_id, start, n_tokens, ids."""
    return _read(spark, path, {"ids": pa.list_(pa.int32())}, "ids array<int>", lambda ids: ids.astype(np.int32))


def token_file_checksums(spark: SparkSession, path: str) -> DataFrame:
    """The same with a CRC-32 over the ids (little-endian unsigned 32-bit) instead
    of the ids, to compare a copy with its source."""
    return _read(spark, path, {"ids_crc32": pa.int64()}, "ids_crc32 bigint", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
