"""Log-probability of texts under a subword model that sums over all segmentations.

The pieces come from an existing subword vocabulary, whose scores give their first
probabilities. One expectation-maximisation pass over the corpus' word counts fits
them to the text at hand. A word's probability is the sum over every way to cut it
into pieces, by a forward recursion in log space, so a rare word is no surprise when
its parts are common. Single bytes are pieces too; every text has a probability.

Each distinct word is scored once. The most frequent words are then looked up where a
text is read; the rest meet their scores in a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.common import id_and_text, prepare, saved

# Distinct words sent to every executor, most frequent first (about 50 bytes each).
FREQUENT_WORDS = 200_000
SMOOTHING = 0.1
# Stands for the end of a text among words and pieces.
END = b""


def tokens(text: str) -> list[bytes]:
    """Words in lower-case UTF-8, without the end token."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def vocabulary_pieces(path: str) -> dict[bytes, float]:
    """Log-probabilities of a vocabulary's pieces from the order of its scores.

    A space begins each word. Scores of merge-based vocabularies only rank their
    pieces, so ranks become probabilities by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ordinary = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ordinary.sort(key=lambda i: -model.get_score(i))
    pieces = dict.fromkeys(model.id_to_piece(i).replace("▁", " ").encode().lower() for i in ordinary)
    pieces |= dict.fromkeys(bytes([b]) for b in range(256) if bytes([b]) not in pieces)
    pieces[END] = None
    total = sum(1 / (rank + 3) for rank in range(len(pieces)))
    return {p: -math.log((rank + 3) * total) for rank, p in enumerate(pieces)}


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return a + math.log1p(math.exp(b - a)) if a > b else b + math.log1p(math.exp(a - b))


def _arcs(word: bytes, pieces: dict[bytes, float], longest: int) -> list[tuple[int, int, float]]:
    """Every piece found in the word: where it starts and ends, and its log-probability."""
    n, get = len(word), pieces.get
    return [(i, j, p) for i in range(n) for j in range(i + 1, min(n, i + longest) + 1) if (p := get(word[i:j])) is not None]


def forward(n: int, arcs: list[tuple[int, int, float]]) -> list[float]:
    """Log-probability of each beginning of a word, over all its segmentations."""
    reached = [0.0] + [-math.inf] * n
    for i, j, p in arcs:
        reached[j] = _add(reached[i] + p, reached[j]) if reached[j] > -math.inf else reached[i] + p
    return reached


def word_log_probability(word: bytes, pieces: dict[bytes, float], longest: int) -> float:
    spaced = b" " + word if word else word
    return forward(len(spaced), _arcs(spaced, pieces, longest))[-1] if word else pieces[END]


def expected_pieces(word: bytes, pieces: dict[bytes, float], longest: int) -> dict[bytes, float]:
    """How often each piece is used, on average over the word's segmentations."""
    if not word:
        return {END: 1.0}
    spaced = b" " + word
    n, arcs = len(spaced), _arcs(spaced, pieces, longest)
    reached = forward(n, arcs)
    left = [-math.inf] * n + [0.0]
    for i, j, p in reversed(arcs):
        left[i] = _add(left[j] + p, left[i]) if left[i] > -math.inf else left[j] + p
    used: dict[bytes, float] = {}
    for i, j, p in arcs:
        used[spaced[i:j]] = used.get(spaced[i:j], 0.0) + math.exp(reached[i] + p + left[j] - reached[n])
    return used


def count_words(texts: DataFrame) -> DataFrame:
    """Each distinct word of all texts, how often it occurs, and how often in training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {False: Counter(), True: Counter()}

        def flush() -> pa.RecordBatch:
            words = list(found[False].keys() | found[True].keys())
            trained = [found[True][w] for w in words]
            total = [found[False][w] + t for w, t in zip(words, trained)]
            found[False].clear(), found[True].clear()
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(total, pa.int64()), pa.array(trained, pa.int64())], ["word", "total", "trained"])

        for batch in batches:
            for text, held_out in zip(batch["text"].to_pylist(), batch["held_out"].to_pylist()):
                words = found[not held_out]
                words.update(tokens(text))
                words[END] += 1
                if len(found[False]) + len(found[True]) > 300_000:
                    yield flush()
        yield flush()

    rows = texts.mapInArrow(count, "word binary, total bigint, trained bigint")
    return saved(rows.groupBy("word").agg(F.sum("total").alias("total"), F.sum("trained").alias("trained")), "word-counts")


def fit_pieces(words: DataFrame, pieces: dict[bytes, float]) -> dict[bytes, float]:
    """One expectation-maximisation pass over the training counts of all words."""
    longest = max(map(len, pieces))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used: dict[bytes, float] = {}
        for batch in batches:
            for word, n in zip(batch["word"].to_pylist(), batch["trained"].to_pylist()):
                for piece, share in expected_pieces(word, pieces, longest).items():
                    used[piece] = used.get(piece, 0.0) + n * share
        yield pa.RecordBatch.from_arrays([pa.array(list(used), pa.binary()), pa.array(list(used.values()), pa.float64())], ["piece", "n"])

    counted = words.where("trained > 0").select("word", "trained").mapInArrow(expect, "piece binary, n double")
    # No more rows than the vocabulary has pieces.
    found = {bytes(r["piece"]): r["n"] for r in counted.groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    total = sum(found.values()) + SMOOTHING * len(pieces)
    return {p: math.log((found.get(p, 0.0) + SMOOTHING) / total) for p in pieces}


def score_texts(docs: DataFrame, vocabulary_path: str, folds: int = 7, held_out_fold: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every whole text, learned from the texts not held out.

    A text is held out if the CRC-32 of its id, written as text, leaves the remainder
    ``held_out_fold`` when divided by ``folds``. ``base_score`` is a plain word model
    with add-one smoothing, to compare with. Words are lower-cased from A to Z, and each
    text ends with one more token, so an empty or missing text has one. Rows without an
    id are in training. Every row has a score of its own, repeated rows as well.
    """
    spark = prepare(docs.sparkSession)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out_fold, F.lit(False))
    texts = id_and_text(docs, id_col, text_col).withColumn("held_out", held_out)
    words = count_words(texts)
    pieces = fit_pieces(words, vocabulary_pieces(vocabulary_path))
    longest = max(map(len, pieces))
    train_tokens, distinct = words.where("trained > 0").agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count("*")).first()
    # One more than the distinct words, for all words that training has not seen.
    base_total = math.log10(train_tokens + distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [word_log_probability(w, pieces, longest) / math.log(10) for w in batch["word"].to_pylist()]
            yield batch.append_column("score", pa.array(scores, pa.float64()))

    scored = saved(words.mapInArrow(score, "word binary, total bigint, trained bigint, score double"), "word-scores")
    top = scored.orderBy(F.desc("total"), "word").limit(FREQUENT_WORDS).collect()
    frequent = spark.sparkContext.broadcast({bytes(r["word"]): (r["trained"], r["score"]) for r in top})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums over frequent words for each text, and a row for each other word."""
        known = frequent.value
        types = (pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
        names = ["doc_id", "row", "held_out", "word", "n", "n_known", "base", "score"]
        # Numbers each row of the table; they are stored with the counts.
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            out = []
            for doc_id, text, held in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "held_out"))):
                key, row = (doc_id, row, held), row + 1
                counts = Counter(tokens(text))
                counts[END] = 1
                n_all = n_known = 0
                base = total = 0.0
                for word, n in counts.items():
                    found = known.get(word)
                    if found is None:
                        out.append((*key, word, n, 0, 0.0, 0.0))
                        continue
                    n_all += n
                    n_known += n * (found[0] > 0)
                    base += n * math.log10(found[0] + 1)
                    total += n * found[1]
                out.append((*key, None, n_all, n_known, base, total))
                if len(out) > 50_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                    out = []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    schema = "doc_id bigint, row bigint, held_out boolean, word binary, n bigint, n_known bigint, base double, score double"
    parts = saved(texts.mapInArrow(read, schema), "text-words")
    rare = parts.where("word is not null").select("doc_id", "row", "held_out", "word", "n").join(scored, "word")
    rare = rare.select(
        "doc_id", "row", "held_out", "n", (F.col("n") * (F.col("trained") > 0).cast("int")).alias("n_known"),
        (F.col("n") * F.log10(F.col("trained") + 1)).alias("base"), (F.col("n") * F.col("score")).alias("score"),
    )
    sums = parts.where("word is null").drop("word").union(rare).groupBy("doc_id", "row", "held_out").agg(
        F.sum("n").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.sum("base").alias("base"), F.sum("score").alias("score")
    )
    base_score = (F.col("base") - F.col("n_tokens") * base_total).alias("base_score")
    return sums.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("bigint").alias("train_tokens"), base_score, "score")
