"""The text operators with production settings, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchflow.llm import (decontamination, language_id, mixing, piece_merges, quality_rules,
                           quality_votes, secret_scan, simhash, token_files, url_filter, warc_bundles)
from punchflow.llm.columns import words_of

#: Hosts and path starts that pages are blocked or allowed by.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id; models are judged on a fold they never saw."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_path() -> str:
    """The byte-level tokenizer's definition in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by 3-word shingles and at most 3 differing bits."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts of the base kinds, a digest of their spans, and all spans."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*wanted: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*wanted))

    return found.select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
                        F.sha2(joined(of(*kinds)), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from three of four folds."""
    documents = _table(spark, tables_dir, "documents")
    held_out = _fold(4) == 2
    filters = language_id.learn_languages(documents.where(~held_out))
    return language_id.identify_language(documents, filters).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels of two of three folds."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = _fold(3) == 1
    space = quality_votes.learn_quality(documents, labels.where(~held_out))
    return quality_votes.score_quality(documents, space).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and how much of it they have."""
    return decontamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's token ids stand in the token files, how many they are, and their checksum."""
    tokens = token_files.tokenized(_table(spark, tables_dir, "documents"), tokenizer_path())
    return tokens.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts, and whether the fixed and the adaptive quality rules keep it."""
    measures = quality_rules.measured(_table(spark, tables_dir, "documents")).checkpoint()
    verdicts = quality_rules.judged(measures, quality_rules.fences(measures))
    return verdicts.select("doc_id", *(f"counts.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                                      "n_repeat_words")), "base_failed", "kept")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page is blocked or allowed, by the URL rules or through its aliases."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_pages(_table(spark, tables_dir, "pages"), rules)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record, read back from the archives that hold them."""
    index, folder = warc_bundles.archive(_table(spark, tables_dir, "pages"))
    return warc_bundles.read_records(index, folder, payloads=False).drop("payload")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    sized, plan, sizes, targets = mixing.sources_mixed(_table(spark, tables_dir, "documents"), F.size(words_of(F.col("text"))))
    sources = spark.createDataFrame([([name], sizes[name], targets[name]) for name in sizes],
                                    "members array<string>, source_size long, target double")
    return mixing.with_copies(sized, plan).join(sources, "members").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many SentencePiece ids every document has, with digests of them and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = piece_merges.decode_ids(piece_merges.encode_texts(_table(spark, tables_dir, "documents"), model), model)
    return pieces.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
