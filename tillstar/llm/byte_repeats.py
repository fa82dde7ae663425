"""Removing long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts anywhere else is
found, with suffix arrays over the parts of the corpus that can hold repeats.

To bring equal strings together, each string belongs to an anchor: the 64-byte gram
in it with the smallest hash. Equal strings have equal anchors at equal places, and
neighbouring strings mostly share theirs, so an anchor owns a short piece of text.
Only pieces whose anchor occurs more than once are looked at again. They are dealt
out by anchor, and each task sorts the suffixes of its pieces and compares neighbours.

Equal pieces are counted by hash first, so that only one of them is read and dealt
out, and the suffix array holds each piece once. An anchor that still has very many
different pieces is resolved string by string: all its strings are counted by
digest, which spreads them over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.common import prepare, saved
from tillstar.llm.shingles import run_hashes, window_hashes
from tillstar.llm.suffix_array import repeated_starts

LENGTH = 400
ANCHOR_BYTES = 64
CHUNK_BYTES = 1 << 20
# Anchors with more different pieces than this are resolved string by string.
CROWDED_PIECES = 50_000

_KEY = ["doc_id", "text_hash"]


def _chunks(texts: list[str | None], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """About a megabyte of text at a time: its bytes, the starts in it that have
    ``length`` bytes of one text before them, and the row and place of each start.

    A long text is cut so that every start falls in one chunk.
    """
    held: list[tuple[int, int, bytes]] = []
    size = 0

    def chunk():
        data = np.frombuffer(b"".join(part for _, _, part in held), np.uint8)
        firsts = np.cumsum([0, *(len(part) for _, _, part in held[:-1])])
        counts = np.array([len(part) - length + 1 for _, _, part in held])
        skip = np.repeat(np.cumsum(counts) - counts, counts)
        within = np.arange(counts.sum()) - skip
        rows = np.repeat([row for row, _, _ in held], counts)
        return data, np.repeat(firsts, counts) + within, rows, np.repeat([at for _, at, _ in held], counts) + within

    for row, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        for at in range(0, max(0, len(data) - length + 1), CHUNK_BYTES):
            part = data[at : at + CHUNK_BYTES + length - 1]
            held.append((row, at, part))
            size += len(part)
            if size >= CHUNK_BYTES:
                yield chunk()
                held, size = [], 0
    if held:
        yield chunk()


def _anchors(length: int):
    """For each anchor of a text: its hash, and the run of starts that belong to it."""
    window = length - ANCHOR_BYTES + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, starts, rows, places in _chunks(batch["text"].to_pylist(), length):
                grams = window_hashes(data, ANCHOR_BYTES)
                # The hash above, the place below: the smallest is the leftmost minimum.
                least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
                width = 1
                while 2 * width <= window:
                    least = np.minimum(least[:-width], least[width:])
                    width *= 2
                least = np.minimum(least[: len(least) - window + width], least[window - width :])
                owner = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
                first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (rows[1:] != rows[:-1]) | (np.diff(places) != 1)]))
                found, counts = rows[first], np.diff(first, append=len(owner))
                begin = starts[first]
                columns = {name: batch[name].take(pa.array(found)) for name in _KEY}
                columns |= {
                    "anchor": pa.array(grams[owner[first]].view(np.int64)),
                    "start": pa.array(places[first]),
                    "starts": pa.array(counts.astype(np.int32)),
                    "piece": pa.array(run_hashes(data, begin, begin + counts + length - 1).view(np.int64)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return find


def _utf8(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


def _cut_pieces(length: int, units: Callable[[str], np.ndarray]):
    """The units of each listed piece, or the digest of each string of a crowded one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "piece", "copies", "offset", "digest", "bytes"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                data, out = units(row["text"]), []
                for p in row["pieces"]:
                    head, start = (p["anchor"], p["piece"], p["copies"]), p["start"]
                    if not p["crowded"]:
                        out.append((*head, 0, None, data[start : start + p["starts"] + length - 1].tobytes()))
                        continue
                    for at in range(p["starts"]):
                        string = data[start + at : start + at + length].tobytes()
                        out.append((*head, at, hashlib.blake2b(string, digest_size=16).digest(), None))
                for at in range(0, len(out), 10_000):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out[at : at + 10_000]), types)], names)

    return cut


def _sort_pieces(length: int, unit: type, mark: Callable[[np.ndarray, np.ndarray, int], np.ndarray]):
    """The runs of starts in each piece whose strings occur elsewhere.

    Pieces come in the order of their anchors; whole anchors are sorted together.
    """

    def resolve(pieces: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        sizes = np.fromiter((len(p[-1]) for p in pieces), np.int64, len(pieces)) // np.dtype(unit).itemsize
        firsts = np.cumsum(sizes) - sizes
        usable = np.arange(sizes.sum()) <= np.repeat(firsts + sizes - length, sizes)
        marked = mark(np.frombuffer(b"".join(p[-1] for p in pieces), unit), usable, length)
        marked |= usable & np.repeat([copies > 1 for _, _, copies, _ in pieces], sizes)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
        begin, end = edges[::2], edges[1::2]
        piece = np.searchsorted(firsts, begin, "right") - 1
        anchors, hashes = (pa.array([pieces[i][c] for i in piece], pa.int64()) for c in (0, 1))
        columns = {"anchor": anchors, "piece": hashes, "from": pa.array(begin - firsts[piece]), "to": pa.array(end - firsts[piece])}
        return pa.RecordBatch.from_pydict(columns)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for piece in zip(*(batch[c].to_pylist() for c in ("anchor", "piece", "copies", "bytes"))):
                if size >= CHUNK_BYTES and piece[0] != last:
                    yield resolve(held)
                    held, size = [], 0
                held.append(piece)
                size, last = size + len(piece[-1]), piece[0]
        if held:
            yield resolve(held)

    return sort


def repeated_runs(texts: DataFrame, length: int, anchors_of=_anchors, units=_utf8, unit: type = np.uint8, mark=repeated_starts) -> DataFrame:
    """Runs of repeated starts for each text: doc_id, text_hash, start, end.

    Texts are compared by bytes, or by other ``units``: a function from a text to an array
    of type ``unit``, with the anchors of such arrays and the marks that their suffix array gives.
    """
    schema = "doc_id bigint, text_hash bigint, anchor bigint, start bigint, starts int, piece bigint"
    anchors = saved(texts.mapInArrow(anchors_of(length), schema), "anchors")
    place = F.min(F.struct(*_KEY, "start", "starts")).alias("place")
    kinds = saved(anchors.groupBy("anchor", "piece").agg(F.count("*").alias("copies"), place), "piece-kinds")
    repeated = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("places")).where("places > 1")
    crowded = (F.col("kinds") > CROWDED_PIECES).alias("crowded")
    listed = kinds.join(repeated, "anchor").select(
        "place.doc_id", "place.text_hash", F.struct("anchor", "piece", "copies", "place.start", "place.starts", crowded).alias("piece")
    )
    # At most as many pieces as the text has anchors, however many texts there are.
    listed = listed.groupBy(*_KEY).agg(F.collect_list("piece").alias("pieces"))
    schema = "anchor bigint, piece bigint, copies bigint, offset bigint, digest binary, bytes binary"
    pieces = saved(texts.join(listed, _KEY).select("text", "pieces").mapInArrow(_cut_pieces(length, units), schema), "pieces")

    ordered = pieces.where("digest is null").repartition("anchor").sortWithinPartitions("anchor", "piece")
    runs = ordered.mapInArrow(_sort_pieces(length, unit, mark), "anchor bigint, piece bigint, from bigint, to bigint")
    strings = pieces.where("digest is not null")
    common = strings.groupBy("digest").agg(F.sum("copies").alias("total")).where("total > 1").select("digest")
    runs = runs.union(strings.join(common, "digest").select("anchor", "piece", "offset", F.col("offset") + 1))
    start, end = (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end")
    return anchors.join(runs, ["anchor", "piece"]).select(*_KEY, start, end)


def remove_repeats(docs: DataFrame, length: int = LENGTH, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes`` to each row of ``docs``.

    Texts are compared as UTF-8 bytes. A byte is removed if it is in a string of
    ``length`` bytes that also starts elsewhere, in the same text or another; all its
    occurrences go, the first included. ``removed_spans`` are the maximal removed runs
    as byte offsets (start, end), and ``kept_bytes`` is the rest. A missing text counts as empty, and
    texts shorter than ``length`` stay as they are. Repeated rows are texts of their own,
    so they remove each other. Columns with the names added here are replaced.
    """
    prepare(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() not in ("removed_spans", "kept_bytes")]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = [F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(2**63)).cast("bigint")).alias("doc_id"), F.xxhash64(text).alias("text_hash")]
    texts = docs.select(*key, text.alias("text"))
    runs = repeated_runs(texts, length)
    spans = runs.groupBy(*_KEY).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("runs"))
    schema = "removed_spans array<struct<start: bigint, end: bigint>>, kept_bytes binary"

    @F.pandas_udf(schema)
    def remove(texts, runs):
        import pandas as pd

        out = []
        for text, found in zip(texts, runs):
            data, spans = text.encode("utf-8", "surrogatepass"), []
            for run in [] if found is None else found:
                start, end = run["start"], run["end"] + length - 1
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(end, spans[-1][1])
                else:
                    spans.append([start, end])
            edges = [0, *(e for s in spans for e in s), len(data)]
            out.append(([{"start": s, "end": e} for s, e in spans], b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
        return pd.DataFrame(out, columns=["removed_spans", "kept_bytes"])

    named = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), *key, text.alias("text"))
    cut = named.join(spans, _KEY, "left").select("row", remove("text", "runs").alias("cut"))
    return cut.select("row.*", "cut.*")
