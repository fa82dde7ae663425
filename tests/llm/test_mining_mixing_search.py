"""Hard negatives, source mixing and lexical search against brute-force versions.

All rows here are made up for the tests.
"""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillstar.llm import hard_negatives, jobs, lexical_search, source_mix

DOCS = "doc_id bigint, text string, source string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(rng, n):
    return " ".join(rng.choice(["the", "of", "a"]) if rng.random() < 0.5 else f"w{int(rng.paretovariate(0.5)) % 500}" for _ in range(n))


def expected_negatives(rows, anchors, positives, negatives):
    out = []
    for i, label, v in rows:
        if i not in anchors:
            continue
        score = {k: sum(a * b for a, b in zip(v, w)) for k, (_, _, w) in enumerate(rows)}
        order = sorted(score, key=lambda k: (-score[k], rows[k][0]))
        for p in [k for k in order if rows[k][1] == label and rows[k][0] != i][:positives]:
            inside = [k for k in order if rows[k][1] != label and 30 * score[p] <= 100 * score[k] <= 90 * score[p]]
            out += [(i, rows[p][0], r, rows[k][0], score[p], score[k]) for r, k in enumerate(inside[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("part_rows", [1 << 11, 40])
def test_hard_negatives_match_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(hard_negatives, "FEWEST_PART_ROWS", part_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = random.Random(part_rows)
    # Few different components, so that many scores are equal, zero or negative.
    rows = [(i, rng.randrange(3), [float(rng.randrange(-1, 4)) for _ in range(3)]) for i in range(150)]
    rows += [(150 + i, 1, [2.0, 2.0, 2.0]) for i in range(30)] + [(200, 9, [1.0, 1.0, 1.0]), (210, 2, [0.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "id bigint, label int, vector array<double>")
    found = hard_negatives.mine_hard_negatives(table, table["id"] % 10 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == expected_negatives(rows, set(range(0, 300, 10)), 3, 4)


def test_rows_without_a_usable_vector_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[0.5, 0.25], None, [None, 1.0], [nan, 1.0], [inf, 1.0], [1.0, 1.0]]
    rows = spark.createDataFrame([(i, v, 1, "other") for i, v in enumerate(vectors)] + [(9, [1.0, 1.0], None, "")], "k int, v array<float>, l int, id string")
    kept = hard_negatives.usable_vectors(rows, "k", "v", rows["l"], lambda x: x * 4).orderBy("id").collect()
    assert [(r["id"], r["vector"]) for r in kept] == [(0, [2.0, 1.0]), (5, [4.0, 4.0])]
    empty = hard_negatives.usable_vectors(rows.limit(0), "k", "v", rows["l"])
    assert hard_negatives.mine_hard_negatives(empty, empty["id"] == 0).count() == 0


def test_targets_share_all_words_and_stop_at_three_times_a_source():
    assert source_mix.share_targets([100, 100, 100], [1, 1, 1]) == [100, 100, 100]
    assert source_mix.share_targets([10, 100, 290], [5, 2, 1]) == pytest.approx([30, 740 / 3, 370 / 3])
    assert source_mix.share_targets([10, 10, 380], [5, 5, 1]) == [30, 30, 340]
    assert source_mix.share_targets([], []) == [] and source_mix.share_targets([0, 4], [5, 1]) == [0, 4]


def test_mix_reaches_its_targets_evenly(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BUCKET_DOCS", 20)
    monkeypatch.setattr(source_mix, "CHUNK_SLOTS", 16)
    rng = random.Random(8)
    texts = [prose(rng, rng.choice([0, 1, 30, 400])) for _ in range(150)] + [None, "", "  ", "\ttwo\n words "]
    rows = [(i, t, rng.choice(["b", "a", "c", None])) for i, t in enumerate(texts)] + [(3, "again the same id", "a")] * 2
    docs = spark.createDataFrame(rows, DOCS)
    mix = source_mix.mix_sources(docs, lambda names: [(5, 2, 1)[i % 3] for i in range(len(names))], block_words=64)
    taken = mix.taken().collect()
    size = Counter((i, len((t or "").split())) for i, t, _ in rows)
    assert Counter((r["doc_id"], r["size"]) for r in taken) == size
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in taken)
    assert [s.name for s in mix.sources] == ["a", "b", "c", None]
    by_target = defaultdict(int)
    for r in taken:
        by_target[r["target"], r["source_size"]] += r["taken"]
    assert all(abs(words - target) <= 0.5 for (target, _), words in by_target.items())
    assert sum(by_target.values()) == pytest.approx(sum(n for _, n in size.elements()), abs=2)
    # At any time, the mix so far is close to the weights.
    slots = mix.slots.orderBy("time").collect()
    share = Counter(s["source"] for s in slots)
    for end in range(40, len(slots), 40):
        so_far = Counter(s["source"] for s in slots[:end])
        assert all(abs(so_far[k] - end * share[k] / len(slots)) < 8 for k in share)
    assert sorted(map(tuple, mix.taken().collect())) == sorted(
        map(tuple, source_mix.mix_sources(docs.repartition(3), lambda names: [5, 2, 1, 5], block_words=64).taken().collect())
    )


def test_mix_of_nothing(spark):
    weigh = lambda names: [1] * len(names)
    assert source_mix.mix_sources(spark.createDataFrame([], DOCS), weigh).taken().count() == 0
    only_empty = source_mix.mix_sources(spark.createDataFrame([(1, None, "a"), (2, " ", None)], DOCS), weigh).taken().collect()
    assert sorted(r["doc_id"] for r in only_empty) == [1, 2] and all(r["taken"] == 0 for r in only_empty)


def expected_ranking(docs, items, k):
    texts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t, _ in docs]
    texts = [(i, c) for i, c in texts if c]
    n, total, df = len(texts), sum(c.total() for _, c in texts), Counter()
    for _, c in texts:
        df.update(c.keys())
    out = []
    for item, text in items:
        terms = set(TERM.findall((text or "").translate(LOWER)))
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in terms}
        scores = []
        for i, c in texts:
            m = 50 + (50 * c.total() * n) // total
            scores.append((-sum(weight[t] * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in terms if c[t]), i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return sorted(out)


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PART_DOCS", 90)
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 4)
    rng = random.Random(6)
    texts = [prose(rng, rng.choice([1, 5, 60, 300])) for _ in range(300)] + ["copy of the w7"] * 30 + [None, "", "-.-", "W7! É7, é7 ñ", "w7" * 5000]
    docs = [(i, t, None) for i, t in enumerate(texts)]
    items = [(i, prose(rng, n)) for i, n in enumerate([40, 12, 3, 1, 25, 8])] + [(90, "É7 W7"), (91, None), (92, "nowhere"), (93, "the of a")]
    table = spark.createDataFrame(items + items[:1], "item_id bigint, text string")
    found = lexical_search.search(spark.createDataFrame(docs, DOCS), table, k=10)
    assert sorted(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect())) == expected_ranking(docs, items, 10)
    assert lexical_search.search(spark.createDataFrame([], DOCS), table).count() == 0
    assert lexical_search.search(spark.createDataFrame(docs, DOCS), table.limit(0)).count() == 0


def test_no_new_accumulators_when_the_rest_is_too_weak():
    docs = np.arange(100)
    rare, frequent = (1, docs[:3], np.array([90, 80, 70])), (100, docs, np.full(100, 9))
    found, scores = lexical_search.best_documents([frequent, rare], 100, 2)
    assert (found.tolist(), scores.tolist()) == ([0, 1], [99, 89])


@pytest.mark.parametrize("job", [jobs.embedding_hard_negatives, jobs.mixed_sources, jobs.benchmark_search])
def test_jobs_cover_their_tables(spark, sf001, job):
    rows = job(spark, sf001)
    ids = {jobs.mixed_sources: ("documents", "doc_id"), jobs.benchmark_search: ("benchmark", "item_id")}.get(job)
    if ids:
        missing = jobs.table(spark, sf001, ids[0]).join(rows, ids[1], "left_anti")
        assert missing.count() == 0
    assert rows.count() > 0
