"""Corpus steps against brute-force versions, round trips and held-out labels.

All texts here are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tillstar.llm import byte_repeats, components, jobs, lattice_lm, leak_search, near_duplicates, packing, page_text
from tillstar.llm import quality_rules, severity, token_files, url_rules
from tillstar.llm.common import tokenizer_file
from tillstar.llm.suffix_array import repeated_starts, repeated_word_starts, suffix_array
from tillstar.llm.tokens import PieceEncoder

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD_TEXTS = [None, "", "  ", "one", "a\tb  c\n\nd .e", "x" * 30_000, "é ß ñ \U0001f600 7 77", "same text " * 60, "same text " * 60]


def words(rng, n):
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi".split()) + str(rng.randrange(90)) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, None, "made up", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    base = [words(rng, n) for n in (200, 300, 40, 7, 1500)]
    near = [b.replace(b.split()[5], "changed", 1) for b in base[:3]]
    return frame(spark, ODD_TEXTS + base + near + [base[0], words(rng, 30) + " " + base[1][:900]])


def test_suffix_array_matches_sorted_suffixes():
    rng = random.Random(1)
    for _ in range(200):
        text = bytes(rng.choice(b"ab\0c") for _ in range(rng.randrange(1, 60)))
        order = suffix_array(np.frombuffer(text, np.uint8), 16)
        prefixes = [(text + b"\0" * 16)[i : i + 16] for i in order]
        assert sorted(order.tolist()) == list(range(len(text))) and prefixes == sorted(prefixes)
        strings = [text[i : i + 5] for i in range(len(text) - 4)]
        usable = np.arange(len(text)) <= len(text) - 5
        found = repeated_starts(np.frombuffer(text, np.uint8), usable, 5)
        assert np.flatnonzero(found).tolist() == [i for i, s in enumerate(strings) if strings.count(s) > 1]


@pytest.mark.parametrize("crowded", [50_000, 0])
def test_repeated_bytes_match_brute_force(docs, monkeypatch, crowded):
    monkeypatch.setattr(byte_repeats, "CROWDED_PIECES", crowded)
    rows = byte_repeats.remove_repeats(docs, length=400).collect()
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in rows}
    seen = Counter(t[i : i + 400] for t in texts.values() for i in range(len(t) - 399))
    assert len(rows) == docs.count()
    for r in rows:
        text = texts[r["doc_id"]]
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        covered = bytearray(len(text))
        for s in r["removed_spans"]:
            covered[s["start"] : s["end"]] = b"\1" * (s["end"] - s["start"])
        assert covered == gone
        assert bytes(r["kept_bytes"]) == bytes(b for b, c in zip(text, covered) if not c)


def test_suffix_array_of_words_marks_repeated_runs():
    codes = np.random.default_rng(5).integers(0, 3, 400).astype(np.uint64)
    for n in (1, 5, 6):
        usable = np.arange(len(codes)) <= len(codes) - n
        runs = [tuple(codes[i : i + n]) for i in range(len(codes) - n + 1)]
        seen = Counter(runs)
        marked = repeated_word_starts(codes, usable, n)
        assert marked[usable].tolist() == [seen[r] > 1 for r in runs] and not marked[~usable].any()


def test_encoder_equals_the_tokenizer():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = PieceEncoder(tokenizer_file(name))
        texts = [t or "" for t in ODD_TEXTS] + ["<|endoftext|> a. b,c 1.5 it's \n .x", " lead", "trail ", "a \nb"]
        texts += ["a\n\n\nb\tc\td", "a\n\t\tb", "a\n\t\nb\tc"]
        for text, ids in zip(texts, encoder.encode_all(texts)):
            assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer_file("byte_bpe_50k.json"))
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect())
    encoder, start = PieceEncoder(tokenizer_file("byte_bpe_50k.json")), 0
    assert len(rows) == docs.count()
    for row, doc in zip(rows, docs.orderBy("doc_id").collect()):
        assert row["ids"] == [*encoder.encode_all([doc["text"] or ""])[0].tolist(), 0] and row["start"] == start
        start += row["n_tokens"]
    ids = np.random.default_rng(1).integers(0, 9, 5_000)
    block = token_files.compress(ids)
    assert len(block["sequence"]) < 4 * len(ids)
    assert token_files.decompress(block, 1234, 2345).tolist() == ids[1234:2345].tolist()


def test_compression_goes_on_while_a_pair_pays_for_its_rule():
    rng = np.random.default_rng(2)
    for ids in (np.tile(rng.permutation(3_000), 4), rng.integers(0, 40, 20_000), np.zeros(1_000, np.int64), np.arange(3)):
        block = token_files.compress(ids)
        assert token_files.decompress(block).tolist() == ids.tolist()
        left, counts = np.frombuffer(block["sequence"], "<u4").tolist(), Counter()
        last = None
        for pair in zip(left, left[1:]):
            last = None if pair == last else pair
            counts[last] += last is not None
        assert max(counts.values(), default=0) < 4


def test_packing_is_gapless_and_tight(docs):
    rows = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), size=64).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= sum(r["length"] for r in rows) / 64 * 1.02 + 2
    # Greedy filling alone leaves 7 + 2 in a bin of ten; the pair 5 + 5 or 7 + 3 is tighter.
    assert sorted(sum([7, 2, 3, 5, 5, 8][i] for i in b) for b in packing.best_two_fit([7, 2, 3, 5, 5, 8], 10)) == [10, 10, 10]


def test_near_duplicates_match_brute_force(docs):
    rows = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs, shingle_words=4).collect()}
    sets = {}
    for d in docs.collect():
        w = (d["text"] or "").lower().split()
        sets[d["doc_id"]] = {tuple(w[i : i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set())
    parent = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in rows.items()} == {k: (len(s), parent[k]) for k, s in sets.items()}


def test_a_large_group_linked_only_through_one_member(spark, monkeypatch):
    # Copies differ from the original in one passage each. Each is close enough to the
    # original, no two are close enough to each other, and the original has the last id.
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 50_000)
    rng = random.Random(11)
    original = [f"w{rng.randrange(10**6)}" for _ in range(800)]
    copies = []
    for i in range(400):
        at = rng.randrange(0, 710)
        copies.append(" ".join(original[:at] + [f"c{i}x{j}" for j in range(80)] + original[at + 80 :]))
    found = near_duplicates.near_duplicate_groups(frame(spark, [*copies, " ".join(original)])).collect()
    assert {r["component_id"] for r in found} == {0}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(60, 50), (50, 50)], "u bigint, v bigint")
    found = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {50: 50, 60: 50}


def test_url_rules(spark):
    urls = ["https://A.Example.org/es/x?q", "http://example.org/en/12", "http://example.org", "x://b.com/fr/", "no url", None, "http://xcom/fr/"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "id int, url string, host string")
    rules = spark.createDataFrame(jobs.CRAWL_RULES, url_rules.RULE_SCHEMA)
    rows = [tuple(r) for r in url_rules.judge_urls(pages, rules).drop("url").orderBy("id").collect()]
    assert rows == [
        (0, "a.example.org", "/es/x", "example.org/es/", "block"),
        (1, "example.org", "/en/12", "example.org/en/1", "block"),
        (2, "example.org", "", None, "allow"),
        (3, "b.com", "/fr/", "com/fr/", "allow"),
        (4, "", "", None, "allow"),
        (5, "", "", None, "allow"),
        (6, "xcom", "/fr/", None, "allow"),
    ]


def test_statistics_and_learned_rules(spark, docs):
    for r in quality_rules.text_statistics(docs).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeated = {i + k for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for k in range(5)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(repeated))
    rng = random.Random(5)
    rows = [(rng.random(), rng.random()) for _ in range(600)]
    rules = quality_rules.learn_rules([(a, b, not (a > 0.7 and b > 0.5)) for a, b in rows], ["symbols_per_word", "chars_per_word"])
    assert rules and {c.feature for c in rules[0]} == {"symbols_per_word", "chars_per_word"}
    assert quality_rules.learn_rules([], []) == []


def test_leaks(spark, docs):
    rng = random.Random(9)
    items = [words(rng, n) for n in (30, 60, 5)]
    texts = [words(rng, 400) + " " + items[0] + " " + words(rng, 400), items[1].upper(), "before " + items[2], None, "", words(rng, 50)]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate([*items, None, ""])], "item_id bigint, text string")
    found = leak_search.find_leaks(frame(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1), (2, 2)}
    assert {r["doc_id"] for r in leak_search.drop_leaked(frame(spark, texts), benchmark).collect()} == {3, 4, 5}


def test_leaks_of_items_with_few_words(spark):
    benchmark = spark.createDataFrame([(0, "Red fox"), (1, "one two three four"), (2, "lone")], "item_id bigint, text string")
    texts = ["a b c d e red  FOX f", "one two three four", "x one two three four", "red a fox", "lone", "red foxes and one two three"]
    found = leak_search.find_leaks(frame(spark, texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 0), (1, 1), (2, 1), (4, 2)]


def test_severity_orders_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(words(rng, 40) + " vile" * (i % 3) + " " + words(rng, 5), i % 3) for i in range(300)]
    model = severity.fit_severity(spark.createDataFrame(rows, "text string, toxic int"), "toxic")
    mild, fair, severe = (model.expected(severity.word_counts(words(rng, 40) + " vile" * k)) for k in range(3))
    assert mild < 0.5 < fair < severe
    empty = severity.fit_severity(spark.createDataFrame([], "text string, toxic int"), "toxic")
    scored = severity.score_severity(frame(spark, [None, "vile"]), empty)
    assert [r["severity"] for r in scored.collect()] == [0.0, 0.0]


def test_lattice_sums_over_all_segmentations():
    pieces = {p: -float(len(p)) - 0.5 for p in (b" ", b"a", b"b", b" a", b"ab", b" ab")}
    chance = lambda w: 1.0 if not w else sum(np.exp(pieces[w[:n]]) * chance(w[n:]) for n in range(1, len(w) + 1) if w[:n] in pieces)
    assert np.isclose(np.exp(lattice_lm.word_log_probability(b"abab", pieces, 3)), chance(b" abab"))
    used = lattice_lm.expected_pieces(b"abab", pieces, 3)
    assert np.isclose(sum(len(p) * n for p, n in used.items()), 5)


def test_text_scores(docs):
    rows = lattice_lm.score_texts(docs, tokenizer_file("piece_bpe_32k.model")).collect()
    assert len(rows) == docs.count() and all(r["score"] < 0 for r in rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 7 == 2) for r in rows)
    texts = {d["doc_id"]: [*(d["text"] or "").encode().lower().split(), b""] for d in docs.collect()}
    trained = Counter(w for r in rows if not r["held_out"] for w in texts[r["doc_id"]])
    total = sum(trained.values()) + len(trained) + 1
    for r in rows:
        assert np.isclose(r["base_score"], sum(np.log10((trained[w] + 1) / total) for w in texts[r["doc_id"]]))


def test_repeated_rows_are_scored_one_by_one(spark):
    rows = [(i, t, None, None, None) for i, t in [(1, "a b"), (1, "a b"), (None, "a b"), (None, "a b"), (1, "a")]]
    found = lattice_lm.score_texts(spark.createDataFrame(rows, SCHEMA), tokenizer_file("piece_bpe_32k.model")).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in found) == [(0, 3), (0, 3), (1, 2), (1, 3), (1, 3)]
    assert len({round(r["score"], 9) for r in found if r["n_tokens"] == 3}) == 1


def test_head_without_end_tag():
    for page in ("<head><title>t</title><body><p>Text", "<html><head><meta charset=x><script>s</script><p>Text", "<head><title>t</title>Text"):
        assert [b.text for b in page_text.read_blocks(page)] == ["Text"]


def test_page_text(spark):
    rng = random.Random(4)
    page = "<head><title>t</title></head><nav><a href=x>{0}</a></nav><article><h1>{1}</h1><p>{2} &amp; <b>b</b><p>{3}.</article><footer>{4}</footer>"
    pages = [(i, page.format(*(words(rng, n) for n in (1, 4, 30, 20, 6)))) for i in range(40)]
    last = page.format("Menu", "Head", "One\n  two", "Three", "Foot")
    table = spark.createDataFrame([*pages, (98, None), (99, last)], "page_id int, html string")
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(table, page_text.fit_pages(table)).collect()}
    assert found[98] == "" and found[99] == "Head\nOne two & b\nThree."


def test_page_text_without_article_tag(spark):
    pages = jobs.table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "pages").orderBy("page_id").select("html").collect()
    trained, others = pages[:100], pages[100:]
    model = page_text.fit_pages(spark.createDataFrame([(i, r[0]) for i, r in enumerate(trained)], "page_id int, html string"))
    kept = right = main = 0
    for (html,) in others:
        labels = [page_text.own_label(b) for b in page_text.read_blocks(html)]
        found = model.main_text(page_text.read_blocks(html.replace("<article", "<div").replace("</article", "</div")))
        kept, main = kept + sum(found), main + sum(labels)
        right += sum(f and y for f, y in zip(found, labels))
    assert right >= 0.95 * main and right >= 0.95 * kept


def test_open_table_rows_and_list_items_end_where_the_next_begins():
    blocks = page_text.read_blocks("<article><table>" + "<tr><td>a<td>b" * 50_000 + "</table><ul><li><p>c<li>d</ul><p>e")
    assert len(blocks) == 100_003 and max(len(b.ancestors) for b in blocks) == 4
    assert blocks[-1].ancestors == {("article", ""), ("p", "")}
    assert len({id(b.ancestors) for b in page_text.read_blocks("<div>a" * 50_000)}) == 1
