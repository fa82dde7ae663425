"""Keeping good text with a short list of readable rules learned from labels.

Each text gets a handful of statistics. From labelled texts, sequential covering
learns an ordered decision list: a rule is a conjunction of thresholds on those
statistics, grown condition by condition on two thirds of the rows and pruned on
the rest. Rows that it covers are set aside, and the next rule is learned. The list
is applied as one conditional Spark expression, so scoring runs in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.common import SPACE_PATTERN, bind, free_name, prepare

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Statistics that rules may test, all free of the text's length.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capitals_per_letter": "n_capitals / greatest(word_chars, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
}


def _repeated_words(all_words: Column) -> Column:
    """Words inside windows of five that occur twice or more, each word once."""

    def windows(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
        hashes = F.transform(starts, lambda i: F.xxhash64(*(words[i + k] for k in range(REPEAT_WINDOW))))
        return F.when(F.size(words) < REPEAT_WINDOW, F.array().cast("array<bigint>")).otherwise(hashes)

    def repeated_places(ordered: Column) -> Column:
        """Starts of windows that share their hash with a neighbour in hash order."""
        same = lambda a, b: F.coalesce(F.get(ordered, a)["h"] == F.get(ordered, b)["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, lambda _, k: same(k, k - 1) | same(k, k + 1)), lambda r: r["i"]))

    def covered(places: Column) -> Column:
        whole = F.lit(REPEAT_WINDOW)
        gaps = F.transform(places, lambda p, k: F.least(F.coalesce(F.get(places, k + 1) - p, whole), whole))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(bind(ordered, repeated_places), covered)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(repeated)

    return bind(bind(all_words, windows), count)


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word, symbol, line and repetition counts (bigint) to each row.

    A missing text counts as empty: no words and no lines. Columns with the names
    added here are replaced.
    """
    prepare(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    added = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")
    kept = [c for c in docs.columns if c.lower() not in added]
    words = F.array_remove(F.split(text, SPACE_PATTERN), "")
    has_word = r"[^\x20\x09-\x0D]"
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(has_word))
    count = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("bigint")
    all_words, all_lines = free_name("_words", docs.columns), free_name("_lines", docs.columns)
    parts = docs.select(
        *kept,
        words.alias(all_words),
        lines.alias(all_lines),
        count(r"[^#*$%&|<>]+").alias("n_symbols"),
        count(r"[^\p{Lu}]+").alias("n_capitals"),
    )
    return parts.select(
        *kept,
        F.size(all_words).cast("bigint").alias("n_words"),
        F.length(F.array_join(all_words, "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        "n_capitals",
        F.size(all_lines).cast("bigint").alias("n_lines"),
        (F.size(all_lines) - F.size(F.array_distinct(all_lines))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col(all_words)).cast("bigint").alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def expression(self) -> str:
        return f"({FEATURES[self.feature]}) {'>=' if self.at_least else '<'} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _mask(flags) -> int:
    return int("0" + "".join("1" if f else "0" for f in flags), 2)


def learn_rules(
    rows: list[tuple], names: list[str], max_rules: int = 12, max_conditions: int = 3, min_precision: float = 0.8
) -> list[Rule]:
    """Rules that single out bad rows; each row is its features, then whether it is good.

    Sets of rows are integers with a bit for each row, so a conjunction is one ``&``
    and a count one ``bit_count``.
    """
    if not rows:
        return []
    bad = _mask(not r[-1] for r in rows)
    grow = _mask(i % 3 != 0 for i in range(len(rows)))
    tests: list[tuple[Condition, int]] = []
    for f, name in enumerate(names):
        values = sorted({r[f] for r in rows})
        cuts = {values[len(values) * k // 64] for k in range(1, 64)} if len(values) > 1 else set()
        for cut in sorted(cuts - {values[0]}):
            above = _mask(r[f] >= cut for r in rows)
            tests += [(Condition(name, True, float(cut)), above), (Condition(name, False, float(cut)), ~above & (1 << len(rows)) - 1)]

    def worth(covered: int) -> float:
        """Precision, drawn towards one half when few rows are covered."""
        return ((covered & bad).bit_count() + 1) / (covered.bit_count() + 2)

    rules: list[Rule] = []
    left = (1 << len(rows)) - 1
    while len(rules) < max_rules and left & bad:
        chosen: list[tuple[Condition, int]] = []
        covered = left & grow
        while len(chosen) < max_conditions:
            gain = lambda t: (covered & t[1] & bad).bit_count() * (worth(covered & t[1]) - worth(covered))
            best = max(tests, key=gain, default=None)
            if best is None or gain(best) <= 0:
                break
            chosen.append(best)
            covered &= best[1]
        if not chosen:
            break
        # Prune: the shortest beginning of the rule that does best on unseen rows.
        kept, best_worth, held = 0, 0.0, left & ~grow
        for n, (_, rows_of_test) in enumerate(chosen, 1):
            held &= rows_of_test
            if worth(held) > best_worth + 1e-3:
                kept, best_worth = n, worth(held)
        if best_worth < min_precision:
            break
        rules.append(tuple(c for c, _ in chosen[:kept]))
        covered = left
        for _, rows_of_test in chosen[:kept]:
            covered &= rows_of_test
        left &= ~covered
    return rules


def fit_rules(labelled: DataFrame, good: str, **limits) -> list[Rule]:
    """Learn a decision list from rows with :func:`text_statistics` and a label.

    The rows come to Spark's driver as five numbers each; pass a bounded sample.
    Rows without a label are left out; without rows of both kinds there are no rules.
    """
    features = [F.expr(f"cast({e} as double)").alias(n) for n, e in FEATURES.items()]
    rows = sorted(map(tuple, labelled.where(F.col(good).isNotNull()).select(*features, F.col(good).cast("boolean")).collect()))
    return learn_rules(rows, list(FEATURES), **limits)


def kept_by(rules: list[Rule]) -> Column:
    """The decision list as a conditional expression: false at the first rule that fits."""
    verdict = None
    for rule in rules:
        fits = F.expr(" and ".join(c.expression() for c in rule))
        verdict = F.when(fits, False) if verdict is None else verdict.when(fits, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_col: str = "doc_id") -> DataFrame:
    """Up to ``rows`` labelled documents, chosen by a hash of their id.

    The bound keeps the sample small enough to send to every executor.
    """
    chosen = labels.where(F.col(label).isNotNull()).select(id_col, label).orderBy(F.xxhash64(id_col), id_col, label).limit(rows)
    return docs.select(id_col, "text").join(F.broadcast(chosen), id_col)
