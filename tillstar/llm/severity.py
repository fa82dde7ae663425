"""Toxicity as an ordered grade, by a cumulative-link model on the words of a text.

The model has one weight for each word and a threshold between each two grades:
``P(grade > k) = sigmoid(words * weights - threshold[k])``. Weights are shared by all
thresholds, so few severe examples are enough to order the grades. The expected
grade is the sum of those probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.common import prepare, saved

_WORD = re.compile(r"[^\W\d_]+")
MAX_FEATURES = 2_000
MIN_TEXTS = 8
# How surely a word's share of toxic and clean texts must differ, in standard errors.
MIN_Z = 3
STEM_LETTERS = (4, 5, 7)


def _stems(word: str) -> list[str]:
    return [word[:letters] + "-" for letters in STEM_LETTERS if len(word) > letters]


def word_counts(text: str | None) -> Counter:
    """Words of letters in lower case, and the beginnings of longer ones.

    Beginnings (``xxxxx-``) let a stem count in all its inflected and compound forms.
    """
    words = Counter(_WORD.findall((text or "").lower()))
    stems = Counter()
    for word, n in words.items():
        for stem in _stems(word):
            stems[stem] += n
    return words + stems


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def expected(self, words: Counter) -> float:
        """Expected grade of a text, from 0 to the number of thresholds."""
        known = self.weights.keys() & words.keys()
        score = sum(self.weights[w] * (1 + np.log(words[w])) for w in sorted(known))
        return float(sum(1 / (1 + np.exp(t - score)) for t in self.thresholds))

    def expected_of(self, texts: Iterable[str | None]) -> list[float]:
        """The expected grade of each text. Only words that begin like one with a weight are looked up."""
        shortest = min(STEM_LETTERS)
        begins = {w[:shortest] for w in self.weights}
        out = []
        for text in texts:
            counts = Counter()
            for word in _WORD.findall((text or "").lower()):
                if word[:shortest] in begins:
                    counts.update(w for w in (word, *_stems(word)) if w in self.weights)
            out.append(self.expected(counts))
        return out


def fit_cumulative_link(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, n_columns: int, steps: int = 400, penalty: float = 5e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds for a sparse matrix given by its entries.

    Gradient ascent on the likelihood with momentum and per-parameter step sizes.
    """
    top = int(grades.max(initial=0))
    n = len(grades)
    share = np.array([(grades > k).mean() for k in range(top)]).clip(1e-4, 1 - 1e-4)
    parameters = np.concatenate([np.zeros(n_columns), np.log((1 - share) / share)])
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    sigmoid = lambda x: 1 / (1 + np.exp(-x.clip(-30, 30)))
    for step in range(1, steps + 1):
        weights, thresholds = parameters[:n_columns], parameters[n_columns:]
        score = np.bincount(rows, values * weights[columns], n)
        above = np.column_stack([np.ones(n), *(sigmoid(score - t) for t in thresholds), np.zeros(n)])
        at = np.arange(n)
        high, low = above[at, grades], above[at, grades + 1]
        chance = (high - low).clip(1e-9)
        by_high, by_low = high * (1 - high) / chance, low * (1 - low) / chance
        by_score = by_high - by_low
        by_threshold = [(by_low[grades == k].sum() - by_high[grades == k + 1].sum()) / n for k in range(top)]
        by_weight = np.bincount(columns, values * by_score[rows], n_columns) / n - penalty * weights
        gradient = np.concatenate([by_weight, by_threshold])
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        parameters += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        parameters[n_columns:] = np.maximum.accumulate(parameters[n_columns:])
    return parameters[:n_columns], parameters[n_columns:]


def telling_words(labelled: DataFrame, label: str, limit: int = MAX_FEATURES) -> list[str]:
    """Words whose share of texts differs most between the two labels, by z-score."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, marked in zip(batch["text"].to_pylist(), batch[label].to_pylist()):
                found[int(marked > 0)].update(word_counts(text).keys())
                found[int(marked > 0)][""] += 1
            words = list(found[0].keys() | found[1].keys())
            columns = [words, [found[0][w] for w in words], [found[1][w] for w in words]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["word", "clean", "marked"])

    totals = labelled.select("text", label).mapInArrow(count, "word string, clean bigint, marked bigint")
    totals = saved(totals.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("marked").alias("marked")), "word-labels")
    n = totals.where("word = ''").first()
    if n is None or not n["clean"] or not n["marked"]:
        return []
    p, q = (F.col("marked") + 0.5) / n["marked"], (F.col("clean") + 0.5) / n["clean"]
    z = F.abs(p - q) / F.sqrt(p / n["marked"] + q / n["clean"])
    rows = totals.where((F.col("word") != "") & (F.col("clean") + F.col("marked") >= MIN_TEXTS) & (z > MIN_Z)).orderBy(z.desc(), "word").limit(limit)
    return [r["word"] for r in rows.select("word").collect()]


def fit_severity(labelled: DataFrame, label: str, grades: int = 3) -> SeverityModel:
    """Fit the model on labelled texts, a bounded sample of one row for each text.

    A label above 0 marks a toxic text. Labels that only say so are spread over
    ``grades`` grades of equal size by how toxic a first fit finds the texts; labels
    above 1 are grades already. Rows without a label are left out.
    Without texts of both kinds, every text has severity 0.
    """
    prepare(labelled.sparkSession)
    labelled = saved(labelled.where(F.col(label).isNotNull()).select("text", label).dropDuplicates(["text"]), "labelled-texts")
    words = telling_words(labelled, label)
    if not words:
        return SeverityModel({}, ())
    number = {w: i for i, w in enumerate(words)}

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, grade in zip(batch["text"].to_pylist(), batch[label].to_pylist()):
                counts = word_counts(text)
                known = sorted(number[w] for w in counts.keys() & number.keys())
                out.append((int(grade), known, [counts[words[i]] for i in known]))
            types = (pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["grade", "known", "counts"])

    found = labelled.mapInArrow(features, "grade int, known array<int>, counts array<bigint>").collect()
    found.sort()
    entries = [(i, c, n) for i, r in enumerate(found) for c, n in zip(r["known"], r["counts"])]
    rows, columns, counts = np.array(entries, np.int64).reshape(-1, 3).T
    values = 1 + np.log(counts)
    grade = np.array([r["grade"] for r in found])
    if grade.max() == 1 and grades > 1:
        # Grades that follow the same score as the model leave room between clean and mild texts.
        weights, _ = fit_cumulative_link(rows, columns, values, grade, len(words))
        score = np.bincount(rows, values * weights[columns], len(found))
        cuts = np.quantile(score[grade == 1], np.arange(1, grades) / grades)
        grade = np.where(grade == 1, 1 + np.searchsorted(cuts, score, "right"), 0)
    weights, thresholds = fit_cumulative_link(rows, columns, values, grade, len(words))
    return SeverityModel({w: float(x) for w, x in zip(words, weights)}, tuple(map(float, thresholds)))


def score_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """Add ``severity``, the expected grade of each text.

    Whole texts are scored. A missing or empty text has no words and gets the
    severity that the thresholds alone give. A column named ``severity`` is replaced.
    """
    prepare(docs.sparkSession)

    @F.pandas_udf("double")
    def severity(texts):
        import pandas as pd

        return pd.Series(model.expected_of(texts), dtype="float64")

    return docs.withColumn("severity", severity(F.col(text_col).cast("string")))
