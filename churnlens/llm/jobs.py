"""The corpus jobs: each applies one operator, with production settings, to a whole table.

``source_dir`` holds ``documents.parquet``, ``pages.parquet``, ``benchmark.parquet``,
``labels.parquet``, ``conversations.parquet`` and ``embeddings.parquet``. Jobs that need a tokenizer take its folder, which
defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (
    chat_format, decontamination, exact_dedup, fill_in_middle, ngram_join, periodic_runs, piece_codec, secret_scan,
    substring_dedup, token_counts, toxicity, url_filter, vector_search,
)

# Context length that documents are checked against.
TOKEN_LIMIT = 1024


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_counts_per_document(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE token count of every document, and whether it exceeds the context length."""
    return token_counts.count_tokens(read(spark, source_dir, "documents"),
                                     tokenizer_file("byte_bpe_50k.json", tokenizer_dir), TOKEN_LIMIT)


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the document that stays of those with the same text."""
    return exact_dedup.exact_duplicates(read(spark, source_dir, "documents"))


def piece_encoding_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, its token count and digests of its piece ids and of the text decoded from them."""
    codec = piece_codec.load_codec(spark, tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    coded = piece_codec.encode_and_decode(read(spark, source_dir, "documents"), codec)
    return coded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark text, word for word or with replaced words."""
    return decontamination.contaminated_documents(read(spark, source_dir, "documents"),
                                                  read(spark, source_dir, "benchmark"))


TOXICITY_CHAIN = ("low_quality", "toxic")


def train_toxicity_chain(documents: DataFrame, labels: DataFrame) -> toxicity.Chain:
    """The production chain: quality first, then toxicity."""
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return toxicity.train_chain(documents, labels, TOXICITY_CHAIN)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probabilities of low quality and of toxicity per document, by a chain trained on the labels."""
    texts = read(spark, source_dir, "documents")
    return toxicity.score(texts, train_toxicity_chain(texts, read(spark, source_dir, "labels")))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its class of near copies and the number of documents it is similar to."""
    return ngram_join.similar_documents(read(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages that repeat an earlier one, with their offsets, for removal."""
    return substring_dedup.repeated_passages(read(spark, source_dir, "documents"))


# What the crawl keeps and skips by domain and path; the longest fitting rule decides.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or else by the model."""
    pages = read(spark, source_dir, "pages")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.train(url_filter.labelled_urls(pages)))


def secrets_per_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of secrets in each document: counts by known shape, their digest, and all spans as text."""
    found = secret_scan.find_secrets(read(spark, source_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
                        F.sha2(secret_scan.span_text("base"), 256).alias("base_sha256"),
                        secret_scan.span_text("spans").alias("spans"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, figures and digests read back from its formatted transcript and loss mask."""
    parsed = chat_format.read_back(chat_format.format_conversations(chat_format.reply_chains(turns)))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("learned", "")
    return parsed.select(F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                         F.sha2(lines, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
                         F.sha2(loss, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document, its periodic runs: their number, the one with the most copies, and digests of all
    runs and of the text without repeats."""
    found = periodic_runs.collapse_runs(documents)
    # Copies are compared as exact fractions; of equals, the first stays.
    most = lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    best = F.aggregate("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), most)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


# Every so many vectors, one is searched for.
QUERY_STEP = 50
RESULTS = 5


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the largest inner product, in whole numbers."""
    vectors = vector_search.quantized(read(spark, source_dir, "embeddings"))
    found = vector_search.largest_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), RESULTS)
    return found.withColumn("score", F.col("score").cast("long"))


def fill_in_middle_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how it is cut for fill-in-middle training, with digests of the output and of the text
    rebuilt from it."""
    moved = fill_in_middle.fill_in_middle(read(spark, source_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restored("output", "form"), 256).alias("restored_sha256"))
