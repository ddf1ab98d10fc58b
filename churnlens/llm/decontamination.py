"""Benchmark decontamination with spaced seeds.

A spaced seed is a fixed mask over consecutive tokens: marked positions must agree, the others may
differ. Hashes of benchmark windows are joined with the hashes of every training window under the
same masks, so a passage is found although single words were replaced. Around each hit the whole
benchmark text is laid over the document and agreeing tokens are counted.

Benchmark hashes are joined in blocks of bounded size, each broadcast, so documents never shuffle and
a benchmark of any size works.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.joins import stored

# Offsets that must agree. Wherever one of 8, two of 10 or three of 15 words are replaced, one of the masks fits
# between them in some window.
SEEDS = ((0, 2, 3, 5, 7), (0, 2, 5, 6, 7), (0, 3, 4, 6, 7), (1, 2, 3, 4, 5))
SPAN = 8
# Benchmark texts shorter than the masks are found word for word, from this many words on.
SHORTEST = 4
# Share of a benchmark text's tokens that suffices, however short the text is.
MIN_AGREEMENT = 0.8
# Tokens of a benchmark text that suffice, however long the text is.
MIN_WORDS = 10
# A stretch consists of windows of so many tokens, of which so many agree.
STRETCH, STRETCH_AGREES = 10, 8
# Stretches belong together if their shifts differ by so many tokens at most.
NEAR_SHIFTS = 10
# Seed hashes of the benchmark in one broadcast block, about 20 bytes each.
BLOCK_HASHES = 500_000


def token_hashes(text: Column) -> Column:
    """A 32-bit hash per word (letters and digits, lower case) of a text."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.hash(w))


def seed_windows(texts: DataFrame, key: str, hashes: str) -> DataFrame:
    """``key``, window start ``at`` and ``seed`` for each window and mask of the arrays ``hashes``."""
    starts = F.when(F.size(hashes) >= SPAN, F.sequence(F.lit(0), F.size(hashes) - SPAN))
    marks = [F.xxhash64(F.lit(i), *(F.get(hashes, F.col("at") + k) for k in seed)) for i, seed in enumerate(SEEDS)]
    return texts.select(key, hashes, F.explode(starts).alias("at")).select(key, "at", F.explode(F.array(*marks)).alias("seed"))


def short_windows(texts: DataFrame, key: str, hashes: str, sizes: list[int]) -> DataFrame:
    """Like ``seed_windows``, but with one hash for all words of each window of these ``sizes``."""
    starts = F.sequence(F.lit(0), F.size(hashes) - 1)
    marks = [F.when(F.col("at") + n <= F.size(hashes), F.xxhash64(F.lit(-n), *(F.get(hashes, F.col("at") + k) for k in range(n)))) for n in sizes]
    return (texts.where(F.size(hashes) > 0).select(key, hashes, F.explode(starts).alias("at"))
            .select(key, "at", F.explode(F.array_compact(F.array(*marks))).alias("seed")))


def stretches(agrees: Column) -> Column:
    """Positions of the true items of ``agrees`` that lie in windows where most items are true."""
    def held(flags: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(flags) - 1)
        dense = F.filter(places, lambda s: F.size(F.filter(F.slice(flags, s + 1, F.lit(STRETCH)), lambda x: x)) >= STRETCH_AGREES)
        inside = F.flatten(F.transform(dense, lambda s: F.sequence(s, F.least(s + STRETCH, F.size(flags)) - 1)))
        return F.filter(F.array_distinct(inside), lambda k: F.get(flags, k))

    return F.get(F.transform(F.array(agrees), held), F.lit(0))  # computes ``agrees`` once


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, min_agreement: float = MIN_AGREEMENT,
                           min_words: int = MIN_WORDS, block_hashes: int = BLOCK_HASHES) -> DataFrame:
    """Documents that hold a benchmark text or a part of it: ``doc_id``, ``item_id`` and ``agreement``,
    the share of the text's words that the document holds (0 to 1).

    A text counts as held if at least ``min_agreement`` of its words, or ``min_words`` of them, stand in
    the document in the same order. Single words may be replaced, inserted or dropped.

    * Clean documents have no rows; a document with several benchmark texts has a row for each.
    * Case, punctuation and white space do not count. Null texts count as empty.
    * Benchmark texts of four to seven words must stand in the document word for word. Shorter ones cannot
      be told from chance and match nothing.
    * Rows that repeat a ``doc_id`` or an ``item_id`` give one row with the best agreement.
    """
    items = (benchmark.select("item_id", token_hashes(F.col("text")).alias("item_hashes"))
             .where(F.size("item_hashes") >= SHORTEST).distinct())
    seeds = seed_windows(items, "item_id", "item_hashes")
    texts = documents.select("doc_id", token_hashes(F.col("text")).alias("hashes"))
    windows = seed_windows(texts, "doc_id", "hashes")
    short = items.where(F.size("item_hashes") < SPAN)
    sizes = sorted(r[0] for r in short.select(F.size("item_hashes")).distinct().collect())
    if sizes:  # at most SPAN - SHORTEST sizes
        whole = F.xxhash64(F.lit(0), "item_hashes")
        for n in sizes:
            whole = F.when(F.size("item_hashes") == n, F.xxhash64(F.lit(-n), *(F.get("item_hashes", F.lit(k)) for k in range(n)))).otherwise(whole)
        seeds = seeds.unionByName(short.select("item_id", F.lit(0).alias("at"), whole.alias("seed")))
        windows = windows.unionByName(short_windows(texts, "doc_id", "hashes", sizes))
    seeds = seeds.withColumnRenamed("at", "item_at")
    blocks = 1 + seeds.count() // block_hashes
    hits = reduce(DataFrame.unionByName, (
        windows.join(F.broadcast(seeds.where(F.pmod(F.xxhash64("seed"), F.lit(blocks)) == block)), "seed")
        for block in range(blocks)))
    # Only documents with a hit are read again, to lay the whole benchmark text over them.
    hits = (hits.select(F.col("doc_id").alias("hit_id"), "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
            .distinct())
    agrees = F.transform(F.sequence(F.lit(0), F.size("item_hashes") - 1),
                         lambda k: F.coalesce(F.get("hashes", k + F.col("shift")) == F.get("item_hashes", k), F.lit(False)))
    placed = hits.join(items.withColumnRenamed("item_id", "id"), F.col("item_id").eqNullSafe(F.col("id")))
    laid = (texts.join(placed, F.col("doc_id").eqNullSafe(F.col("hit_id")))
            .select("doc_id", "item_id", "shift", F.size("item_hashes").alias("size"), agrees.alias("agrees"))
            .select("doc_id", "item_id", "shift", "size", F.size(F.filter("agrees", lambda x: x)).alias("agreeing"),
                    stretches(F.col("agrees")).alias("held")))
    ordered = Window.partitionBy("doc_id", "item_id").orderBy("shift")
    apart = F.when(F.col("shift") - F.lag("shift").over(ordered) <= NEAR_SHIFTS, 0).otherwise(1)
    words = F.greatest(F.max("agreeing_alone"), F.size(F.array_distinct(F.flatten(F.collect_list("held")))))
    return (laid.withColumn("agreeing_alone", F.when(F.col("agreeing") >= min_agreement * F.col("size"), F.col("agreeing")))
            .where("agreeing_alone IS NOT NULL OR size(held) > 0")
            .where((F.col("size") >= SPAN) | (F.col("agreeing") == F.col("size")))
            .withColumn("apart", apart).withColumn("place", F.sum("apart").over(ordered))
            .groupBy("doc_id", "item_id", "place", "size").agg(words.alias("words"))
            .where((F.col("words") >= min_words) | (F.col("words") >= min_agreement * F.col("size")))
            .groupBy("doc_id", "item_id").agg(F.max(F.col("words") / F.col("size")).alias("agreement")))


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark text, as they are."""
    # A row is known by its id and its text, so that rows that share an id are judged apart.
    key = F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("mark"))
    keyed = documents.select(F.struct("*").alias("row"), key.alias("doc_id"), "text")
    leaked = stored(contaminated_documents(keyed, benchmark).select(F.col("doc_id").alias("leaked")).distinct())
    return keyed.join(leaked, F.col("doc_id") == F.col("leaked"), "left_anti").select("row.*")
