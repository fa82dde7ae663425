"""Packing documents into training sequences of a fixed length with little padding.

Documents longer than a sequence are cut into full pieces, and only they. The
remaining pieces are packed by best-two-fit: a sequence is filled greedily with
the longest piece that still fits; then its smallest piece gives way to two
unpacked ones if those fill the gap more tightly.

Packing works inside groups of pieces dealt out by hash, each packed by one
task. A group leaves at most a few sequences part-filled, so groups of a hundred
thousand pieces cost next to no padding, and no task ever sees all pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.common import id_and_text, prepare, saved
from tillstar.llm.tokens import encoder

PIECES_PER_GROUP = 100_000
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PACKED_SCHEMA = PIECE_SCHEMA + ", sequence_id bigint, offset bigint"


def piece_lengths(n_ids: int, size: int) -> list[int]:
    """Lengths of a document's pieces: full ones, then the rest."""
    return [size] * (n_ids // size) + [n_ids % size] * (n_ids % size > 0)


def best_two_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Pack items of the given lengths (1 to ``size``) into bins; returns item numbers.

    Which lengths are still unpacked is one integer with a bit for each length,
    so the longest that fits a gap is found with two bit operations.
    """
    waiting: list[list[int]] = [[] for _ in range(size + 1)]
    for item, length in enumerate(lengths):
        waiting[length].append(item)
    present = sum(1 << n for n in range(size + 1) if waiting[n])

    def longest(gap: int) -> int:
        return (present & ((2 << gap) - 1)).bit_length() - 1 if gap > 0 else -1

    def take(length: int) -> int:
        nonlocal present
        item = waiting[length].pop()
        if not waiting[length]:
            present ^= 1 << length
        return item

    bins = []
    while present:
        held, gap = [], size
        while (length := longest(gap)) > 0:
            held.append((length, take(length)))
            gap -= length
        if gap and len(held) > 1 and present:
            smallest, item = held[-1]
            pair = _tightest_pair(waiting, longest, smallest + gap, smallest)
            if pair:
                held.pop()
                held += [(n, take(n)) for n in pair]
                waiting[smallest].append(item)
                present |= 1 << smallest
        bins.append([item for _, item in held])
    return bins


def _tightest_pair(waiting, longest, room: int, beat: int) -> tuple[int, int] | None:
    """Two unpacked lengths of at most ``room`` together and more than ``beat``."""
    best, found = beat, None
    first = longest(room - 1)
    while first > 0 and 2 * first > best:
        second = longest(min(first, room - first))
        if second == first and len(waiting[first]) < 2:
            second = longest(first - 1)
        if second > 0 and first + second > best:
            best, found = first + second, (first, second)
            if best == room:
                break
        first = longest(first - 1)
    return found


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    size: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of ``size`` ids.

    Returns one row for each piece: where it starts in its document, its length
    and CRC-32 (ids as little-endian unsigned 32-bit integers), its sequence and
    the place there. Pieces of a sequence follow each other without gaps from 0.

    A missing or empty text is a document of the end id alone. Rows with the same
    or no id are documents of their own. Other columns are ignored. An empty table
    gives no sequences.
    """
    spark = prepare(docs.sparkSession)

    def to_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode_all
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                rows = batch.slice(part, 256)
                out = []
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), encode(rows["text"].to_pylist())):
                    data = np.append(ids, end_id).astype("<u4")
                    start = 0
                    for piece, length in enumerate(piece_lengths(len(data), size)):
                        crc = zlib.crc32(data[start : start + length].tobytes())
                        out.append((doc_id, piece, start, length, crc))
                        start += length
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    pieces = saved(id_and_text(docs, id_col, text_col).mapInArrow(to_pieces, PIECE_SCHEMA), "pieces")

    def to_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = [b for b in batches if b.num_rows]
        if not group:
            return
        table = pa.Table.from_batches(group)
        bins = best_two_fit(table["length"].to_pylist(), size)
        order = np.fromiter((i for b in bins for i in b), np.int64, table.num_rows)
        held = np.fromiter(map(len, bins), np.int64, len(bins))
        length = table["length"].to_numpy()[order]
        before = np.cumsum(length) - length
        first = np.repeat(before[np.cumsum(held) - held], held)
        sequence = (TaskContext.get().partitionId() << 40) + np.repeat(np.arange(len(bins)), held)
        packed = table.take(order).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(before - first))
        yield from packed.to_batches(max_chunksize=10_000)

    groups = max(1, -(-pieces.count() // pieces_per_group))
    dealt = pieces.repartition(groups, F.xxhash64("doc_id", "piece", "ids_crc32")).sortWithinPartitions(*pieces.columns)
    return saved(dealt.mapInArrow(to_sequences, PACKED_SCHEMA), "sequences")
