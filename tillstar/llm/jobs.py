"""The corpus steps applied to a folder of tables, each over the whole table.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``documents``, ``pages``, ``labels``, ``embeddings`` and ``benchmark`` as
``<name>.parquet``, and returns one row for each document, page, piece or match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import byte_repeats, hard_negatives, lattice_lm, leak_search, lexical_search, near_duplicates, packing, page_text
from tillstar.llm import quality_rules, severity, source_mix, token_files, url_rules
from tillstar.llm.common import saved, tokenizer_file
from tillstar.session import new_run_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# Labelled documents that a classifier is fitted on, at most.
LABELLED_ROWS = 20_000
# Expected severity from which a document counts as toxic, chosen on labelled documents
# that the model was not fitted on.
TOXIC_FROM = 0.3


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without byte strings of 400 that occur elsewhere."""
    cut = byte_repeats.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"), length=400)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return cut.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document is in, on shingles of four words."""
    return near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=4, percent=80)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the learned quality rules keep, with the counts they judge by."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    sample = quality_rules.labelled_sample(docs, labels, "quality", LABELLED_ROWS)
    labelled = saved(quality_rules.text_statistics(sample).drop("text"), "labelled-statistics")
    rules = quality_rules.fit_rules(labelled.where(~quality_rules.base_failed()), "quality")
    kept = quality_rules.kept_by(rules)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed = quality_rules.base_failed()
    return quality_rules.text_statistics(docs.select("doc_id", "text")).select(
        "doc_id", *counts, failed.alias("base_failed"), (~failed & kept).alias("kept")
    )


def toxic_severity(documents: DataFrame, labelled_documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with their expected severity, learned from ``labelled_documents``."""
    sample = quality_rules.labelled_sample(labelled_documents, labels, "toxic", LABELLED_ROWS)
    return severity.score_severity(documents, severity.fit_severity(sample, "toxic"))


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxicity grade of every document, and whether it counts as toxic."""
    docs = table(spark, tables_dir, "documents")
    scored = toxic_severity(docs.select("doc_id", "text"), docs, table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "severity", (F.col("severity") >= TOXIC_FROM).alias("toxic"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return leak_search.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a subword model of the corpus."""
    return lattice_lm.score_texts(table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = table(spark, tables_dir, "pages")
    extracted = page_text.extract_text(pages, page_text.fit_pages(pages))
    return extracted.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


# Hosts and path prefixes that the crawl takes or leaves.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the crawl rules let through; a page that no rule names is allowed."""
    rules = spark.createDataFrame(CRAWL_RULES, url_rules.RULE_SCHEMA)
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files, then read the files back and give each
    document's place, length and checksum in them."""
    path = new_run_folder(spark, "token-files")
    token_files.write_token_files(table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.token_file_checksums(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), size=2048)


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each hundredth embedding and its nearest rows of the same label, the nearest
    rows of other labels that score clearly lower.

    Components are rounded down to 256ths, so that scores are whole numbers. Every
    seventh row moves on to the next of ten labels, which stands for wrong labels.
    """
    wrong = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rounded = lambda x: F.floor(256 * x).cast("double")
    vectors = hard_negatives.usable_vectors(table(spark, tables_dir, "embeddings"), "vec_id", "embedding", wrong, rounded)
    return hard_negatives.mine_hard_negatives(vectors, F.col("id") % 100 == 0, positives=5, negatives=10, low=30, high=90)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    in_turn = lambda names: [(5, 2, 1)[i % 3] for i in range(len(names))]
    return source_mix.mix_sources(table(spark, tables_dir, "documents"), in_turn).taken()


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return lexical_search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k=50)
