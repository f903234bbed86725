"""The corpus operators over stored tables, one function ``job(spark, data_dir)`` each.

``data_dir`` holds ``<table>.parquet``.  The operators return texts, spans and
files; these jobs report one row per document with counts and digests, by
which runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (byte_bpe, decision_list, decontamination, grade_classifier, language_id, recurrent_lm,
                          repeated_spans, simhash, token_alignment, toxicity, warc)
from tillroll.llm.tables import read
from tillroll.session import stored, work_dir


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    found = decontamination.find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def vocabulary(folder: str | None = None) -> byte_bpe.Vocabulary:
    """The multilingual byte-level vocabulary in ``folder``, by default TOKENIZER_DIR."""
    return byte_bpe.Vocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text they decode to."""
    vocab = vocabulary()
    encoded = byte_bpe.decode(byte_bpe.encode(read(spark, data_dir, "documents"), vocab), vocab)
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without passages that occur earlier in the corpus."""
    cut = repeated_spans.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether the learned quality rules keep it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    rules = decision_list.learn_rules(docs, read(spark, data_dir, "labels"))
    return decision_list.rate(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def _fold(folds: int):
    """Documents dealt into folds by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of each document, and whether it is probably fit for use.

    Poor text is graded 0, good but toxic text 1 and good text 2.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    ratings = read(spark, data_dir, "labels").select("doc_id", F.expr("quality * (2 - toxic)").alias("grade"))
    graded = grade_classifier.grade(docs, grade_classifier.learn_grades(docs, ratings))
    usable = F.coalesce(F.get("above", F.lit(0)), F.lit(1.0))
    return graded.select("doc_id", "expected_grade", usable.alias("usable_probability"), (usable >= 0.5).alias("kept"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under the recurrent model and under word counts; one fold in seven is held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = recurrent_lm.score_documents(docs, docs.where(_fold(7) != 2))
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; one fold in four lends no labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    index = toxicity.fit(docs, read(spark, data_dir, "labels").where(_fold(4) != 2))
    return toxicity.rate(docs, index).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and report every record as read back."""
    folder = work_dir(spark, "archives")
    manifest = stored(warc.write_archives(read(spark, data_dir, "pages"), folder), "archive-files")
    return warc.read_archives(manifest, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens of each document align, and how usual the links between them are."""
    described = token_alignment.describe_alignment(read(spark, data_dir, "documents"), token_alignment.default_tokenizers())
    return described.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; one fold in five teaches nothing."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language_id.identify(docs, language_id.learn_languages(docs.where(_fold(5) != 0)))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), F.col("language").alias("lang_pred"), F.col("probability").alias("score"))
