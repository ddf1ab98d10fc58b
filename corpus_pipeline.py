"""Preparation of a training corpus: drop toxic, copied and leaked documents, then encode the rest.

Each stage takes the documents that the stage before kept. All but the last return documents with all
their columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import decontamination, exact_dedup, jobs, ngram_join, piece_codec, toxicity
from churnlens.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain, trained on the labelled ones, doesn't reject."""
    return toxicity.clean_documents(docs, jobs.train_toxicity_chain(docs, jobs.read(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of rows with the same text, one with the largest id."""
    return exact_dedup.one_of_each_text(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the one with the smallest id."""
    return ngram_join.one_of_each_group(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return decontamination.clean_documents(docs, jobs.read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens``, and ``n_chars`` of the text decoded from the ids."""
    codec = piece_codec.load_codec(spark, jobs.tokenizer_file("piece_bpe_32k.model"))
    return piece_codec.encode_and_decode(docs, codec).select(
        "doc_id", "ids", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.length("decoded").alias("n_chars"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_leaked),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is written and read again."""
    folder = fresh_dir(spark, "corpus")
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
