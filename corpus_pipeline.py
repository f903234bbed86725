"""Prepare a document table for training a language model, stage by stage.

Each stage takes all documents that the one before kept and is written before
the next starts.  The last gives the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, decision_list, decontamination, jobs, repeated_spans, simhash
from tillroll.llm.tables import read
from tillroll.session import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules learned from the labels."""
    return decision_list.drop_poor(docs, decision_list.learn_rules(docs, read(spark, data_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that occur earlier in the corpus."""
    return repeated_spans.drop_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark items."""
    return decontamination.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Per document its packed token ids and their number, with the digest of what they decode to.

    The ids are stored before they are decoded, so a core never runs an
    encoding and a decoding Python process side by side.
    """
    vocabulary = jobs.vocabulary()
    decoded = byte_bpe.decode(stored(byte_bpe.encode(docs, vocabulary), "token-ids"), vocabulary)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("byte-level encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored and read again."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
