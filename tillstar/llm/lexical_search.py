"""Ranked search for the documents that share the rarest terms with a query.

Documents are read once. Only their terms that a query may hold are kept; a bit table of
fixed size, filled from all queries, tells which. Document and term counts follow from
that. Then parts of the documents meet the queries, and every part finds its own best
documents for a query, term at a time, rarest first. A document gets an accumulator when
a term first finds it. Once the remaining terms together cannot lift a new document to
the score of the last one wanted, no more accumulators are created, and the remaining,
frequent terms only update those there are. Scores are exact, so the best of all parts
are the best of all documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.common import ASCII_LOWER, prepare, saved

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_TERM_BYTES = bytes(chr(b).translate(ASCII_LOWER).encode("latin-1")[0] if b > 127 or chr(b).isalnum() else 32 for b in range(256))
# Places in the table of query terms, a byte for each.
TABLE_BITS = 20
# Documents that a task ranks, and queries that it ranks them for.
PART_DOCS = 1 << 14
BLOCK_QUERIES = 1 << 10


def term_counts(text: str | None) -> Counter:
    """How often each term occurs in a text, with A to Z as a to z."""
    return Counter((text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split())


def _place(term: bytes) -> int:
    return zlib.crc32(term) >> (32 - TABLE_BITS)


def _text(terms) -> list[str]:
    return [t.decode("utf-8", "replace") for t in terms]


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted(term_counts(t)) for t in batch["text"].to_pylist()]
        columns = [batch["item"], pa.array(map(_text, found), pa.list_(pa.string())), pa.array([list(map(_place, t)) for t in found], pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, ["item", "terms", "places"])


def _documents(wanted: bytes):
    """Each document's length in terms, and its terms that a query may hold with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                lengths, terms, counts = [], [], []
                for text in rows["text"].to_pylist():
                    found = term_counts(text)
                    lengths.append(found.total())
                    held = [t for t in found if wanted[zlib.crc32(t) >> (32 - TABLE_BITS)]]
                    terms.append(_text(held))
                    counts.append([found[t] for t in held])
                columns = [rows["doc_id"], pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.string())), pa.array(counts, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "terms", "counts"])

    return count


def best_documents(impacts: list[tuple[int, np.ndarray, np.ndarray]], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents that can be among the ``k`` best of a query, and their scores.

    ``impacts`` has for each term its number of documents in the corpus, and the documents
    here that hold it, ascending, with what it adds to each one's score. Documents with
    the same score as the last are all returned.
    """
    impacts = sorted(impacts, key=lambda term: term[0])
    most = [int(added.max(initial=0)) for _, _, added in impacts]
    left = np.cumsum([0, *most[::-1]])[::-1]
    scores = np.zeros(n_docs, np.int64)
    survivors = None
    for (_, docs, added), reach in zip(impacts, left):
        if survivors is None:
            held = np.flatnonzero(scores)
            if len(held) >= k and np.partition(scores[held], len(held) - k)[len(held) - k] > reach:
                survivors = held
        if survivors is None:
            scores[docs] += added
        elif len(docs):
            at = np.searchsorted(docs, survivors).clip(max=len(docs) - 1)
            met = docs[at] == survivors
            scores[survivors[met]] += added[at[met]]
    held = np.flatnonzero(scores)
    if len(held) > k:
        held = held[scores[held] >= np.partition(scores[held], len(held) - k)[len(held) - k]]
    return held, scores[held]


def _rank_part(n_docs: int, n_terms: int, k: int):
    def rank(docs: pa.Table, queries: pa.Table) -> pa.Table:
        out: dict[str, list] = {"item": [], "doc_id": [], "score": []}
        if len(docs) and len(queries):
            ids = docs["doc_id"].combine_chunks()
            norm = 50 + (50 * n_docs * docs["length"].to_numpy()) // n_terms
            terms, counts = docs["terms"].combine_chunks(), docs["counts"].combine_chunks()
            wanted = queries["terms"].combine_chunks().flatten()
            vocabulary = pc.unique(wanted.field("term"))
            code = pc.fill_null(pc.index_in(terms.flatten(), value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
            row = pc.list_parent_indices(terms).to_numpy(zero_copy_only=False)
            often = counts.flatten().to_numpy(zero_copy_only=False)
            order = np.argsort(code, kind="stable")
            starts = np.searchsorted(code[order], np.arange(len(vocabulary) + 1))
            number = {t: i for i, t in enumerate(vocabulary.to_pylist())}
            share = (1_000_000_000 * often) // (1000 * often + 20 * norm[row])
            for item, query in zip(queries["item"].to_pylist(), queries["terms"].to_pylist()):
                impacts = []
                for term in query:
                    places = order[starts[number[term["term"]]] : starts[number[term["term"]] + 1]]
                    impacts.append((term["docs"], row[places], term["weight"] * share[places]))
                found, scores = best_documents(impacts, len(docs), k)
                out["item"].append(np.full(len(found), item))
                out["doc_id"].append(ids.take(pa.array(found)))
                out["score"].append(scores)
        item, score = (np.concatenate([np.zeros(0, np.int64), *out[name]]) for name in ("item", "score"))
        return pa.table({"item": item, "doc_id": pa.chunked_array(out["doc_id"], pa.int64()), "score": score})

    return rank


def search(
    docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """Each query's ``k`` best documents: the query's id, rank, doc_id and score.

    A term's weight is ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` for ``df`` of ``N``
    documents with terms. It is multiplied by a share that grows with the term's count in
    the document and falls with the document's length, in whole numbers. Documents
    without a term of the query are left out; equal scores are ranked by ascending id,
    a missing id first. Repeated documents are ranked one by one. Repeated rows of
    ``queries`` are one query, and so are rows that share an id but not their text ranked
    apart. Missing texts have no terms. Empty tables give no rows.
    """
    spark = prepare(docs.sparkSession)
    named = queries.select(F.col(query_col).alias("id"), F.coalesce(F.col(query_text), F.lit("")).alias("text")).distinct()
    named = saved(named.withColumn("item", F.monotonically_increasing_id()), "queries")
    items = saved(named.select("item", "text").mapInArrow(_query_terms, "item bigint, terms array<string>, places array<int>"), "query-terms")

    wanted = bytearray(1 << TABLE_BITS)
    for place in items.select(F.explode("places")).distinct().toPandas().iloc[:, 0]:
        wanted[place] = 1
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id bigint, length bigint, terms array<string>, counts array<bigint>"
    found = saved(texts.mapInArrow(_documents(bytes(wanted)), schema).where("length > 0"), "query-terms-of-documents")
    total = found.agg(F.count("*").alias("docs"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).first()

    weight = F.floor(1000 * F.ln((2 * F.lit(total["docs"]) + 2).cast("double") / (2 * F.col("docs") + 1)))
    frequency = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("docs")).withColumn("weight", weight)
    weighted = items.select("item", F.explode("terms").alias("term")).join(frequency, "term")
    weighted = weighted.groupBy("item").agg(F.collect_list(F.struct("term", "docs", "weight")).alias("terms"))

    parts = max(1, -(-total["docs"] // PART_DOCS), min(-(-total["docs"] // 1024), 4 * spark.sparkContext.defaultParallelism))
    blocks = max(1, -(-items.count() // BLOCK_QUERIES))
    part, block = F.pmod(F.xxhash64("doc_id", "terms", "length"), F.lit(parts)), F.pmod(F.xxhash64("item"), F.lit(blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    left = found.where(F.size("terms") > 0).withColumn("part", part).withColumn("block", every(blocks))
    right = weighted.withColumn("block", block).withColumn("part", every(parts))
    pairs = left.groupBy("part", "block").cogroup(right.groupBy("part", "block"))
    ranked = pairs.applyInArrow(_rank_part(total["docs"], total["terms"], k), "item bigint, doc_id bigint, score bigint")

    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    best = ranked.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return best.join(named.select("item", "id"), "item").select(F.col("id").alias(query_col), "rank", "doc_id", "score")
