"""Similarity join of documents on their word n-grams, by MinHash banding.

1. One pass turns each text into the hashed set of its n-grams, MinHash values over that set, and one
   hash per band of MinHash values. Documents with equal sets are copies; one of them stands for all.
2. Documents that share a band hash form a bucket. Buckets with the same members are one bucket.
3. The full n-gram sets of documents in buckets of two or more are dealt to their buckets, and all
   pairs in a bucket are verified there by counting common n-grams. Large buckets are cut into blocks,
   and each pair of blocks is a unit of work. Pairs never become rows: each unit returns, per
   document, how many links it found and one linked document that leads to the rest.
4. A pair that shares several buckets counts only in the first, so link counts are exact.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.components import component_labels
from churnlens.operators.joins import materialize, stored

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.9995
MAX_HASHES = 128
# Documents in one block of a bucket; two blocks are compared at a time.
BLOCK = 1024
# Common n-grams that are counted at once in a comparison.
COLUMNS = 4096
REMEMBERED = 300_000
WORDS = re.compile(r"\w+")


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """``(bands, rows)`` with the most rows whose chance to find a pair at ``similarity`` is ``recall``.

    More rows per band mean fewer false candidates; ``max_hashes`` bounds ``bands * rows``.
    """
    for rows in range(max_hashes, 0, -1):
        hit = similarity ** rows
        bands = math.ceil(math.log(1 - recall) / math.log1p(-hit)) if hit < 1 else 1
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("max_hashes is too small for this recall")


class WordHashes(dict):
    """64-bit hash of each word seen lately."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def ngram_set(text: str, hashes: WordHashes, n: int = NGRAM) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams; a shorter text is one n-gram, one without words none."""
    words = np.fromiter(map(hashes.__getitem__, WORDS.findall(text.lower())), dtype=np.uint64)
    if not len(words):
        return words
    size = min(n, len(words))
    grams = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        grams = (grams ^ words[k:k + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def _signatures(bands: int, rows: int):
    random = np.random.default_rng(7)
    factors = random.integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = random.integers(0, 2**63, bands * rows, dtype=np.uint64)

    def signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            digests, found = [], []
            for text in batch.text:
                grams = ngram_set(text, hashes)
                digests.append(blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None)
                if len(grams):
                    least = np.array([(grams * f ^ s).min() for f, s in zip(factors, shifts)])
                    mixed = np.zeros(bands, dtype=np.uint64)
                    for column in least.reshape(bands, rows).T:
                        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
                        mixed ^= mixed >> np.uint64(31)
                    found.append(mixed.view(np.int64))
                else:
                    found.append(None)
            yield pd.DataFrame({"doc_id": batch.doc_id, "mark": batch.mark, "same": digests, "bands": found})

    return signatures


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in batches:
        batch["grams"] = [ngram_set(t, hashes).tobytes() for t in batch.pop("text")]
        yield batch


def common_ngrams(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the numbers of n-grams that each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        has = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - start)), dtype=np.float32)
        has[owner[part], column[part] - start] = 1
        counts += has @ has.T
    return counts


def _compare(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links of one unit of work: per class with any, their number and a leading class."""
    sets = [np.frombuffer(g, dtype=np.uint64) for g in group.grams]
    size = np.array([len(s) for s in sets], dtype=np.float32)
    common = common_ngrams(sets)
    linked = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-3
    block = group.block.to_numpy()
    if group.left.iat[0] != group.right.iat[0]:
        linked &= block[:, None] != block[None, :]
    one, other = np.nonzero(np.triu(linked, 1))
    bands, at = np.stack(group.bands.to_numpy()), group.band.iat[0]
    first = np.concatenate([np.argmax(bands[one[i:i + 100_000]] == bands[other[i:i + 100_000]], axis=1)
                            for i in range(0, len(one), 100_000)] or [np.empty(0, dtype=int)])
    one, other = one[first == at], other[first == at]
    copies = group.copies.to_numpy()
    links = np.zeros(len(group), dtype=np.int64)
    np.add.at(links, one, copies[other])
    np.add.at(links, other, copies[one])
    own, lead = group["class"].to_numpy(), group["class"].to_numpy().copy()
    while True:
        before = lead.copy()
        np.minimum.at(lead, one, lead[other])
        np.minimum.at(lead, other, lead[one])
        if (lead == before).all():
            break
    has = links > 0
    return pd.DataFrame({"class": own[has], "links": links[has], "lead": lead[has]})


def _verify(similarity: float):
    keys = ["bucket", "left", "right"]

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_rows: list[pd.DataFrame] = []
        for batch in batches:
            values = batch[keys].to_numpy()
            cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1), len(batch)]
            done = []
            for start, end in zip(cuts, cuts[1:]):
                part = batch.iloc[start:end]
                if open_rows and tuple(open_rows[-1][keys].iloc[-1]) != tuple(values[start]):
                    done.append(_compare(pd.concat(open_rows), similarity))
                    open_rows = []
                open_rows.append(part)
            if done:
                yield pd.concat(done)
        if open_rows:
            yield _compare(pd.concat(open_rows), similarity)

    return verify


def _linked_texts(documents: DataFrame, similarity: float, recall: float, text: str) -> DataFrame:
    """Per document and text: ``doc_id``, ``mark`` (a hash of the text), ``links``, and ``first``, the ``doc_id``
    and ``mark`` that stand for all texts that links lead to."""
    bands, rows = choose_bands(similarity, recall)
    body = F.coalesce(F.col(text), F.lit(""))
    texts = documents.select("doc_id", F.xxhash64(body).alias("mark"), body.alias("text")).where("doc_id IS NOT NULL")
    signed = materialize(texts.mapInPandas(_signatures(bands, rows), "doc_id long, mark long, same binary, bands array<long>"))
    # Texts with equal n-gram sets are one class, named by a hash of the set.
    classes = (signed.where("same IS NOT NULL").groupBy("same")
               .agg(F.min(F.struct("doc_id", "mark")).alias("first"), F.count_distinct("doc_id").alias("copies"), F.first("bands").alias("bands")))
    classes = materialize(classes.withColumn("class", F.xxhash64("same")))

    in_bands = classes.select("class", F.posexplode("bands").alias("band", "hash"))
    member = F.xxhash64("class")
    buckets = (in_bands.groupBy("band", "hash")
               .agg(F.count("*").alias("n"), F.min("class").alias("least"), F.bit_xor(member).alias("mix"),
                    F.sum(F.shiftright(member, 20)).alias("total"))
               .where("n > 1").groupBy("n", "least", "mix", "total").agg(F.min(F.struct("band", "hash")).alias("at"))
               .select("n", F.col("at.band").alias("band"), F.col("at.hash").alias("hash")))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = (in_bands.join(buckets, ["band", "hash"])
              .select("class", "band", F.xxhash64("band", "hash").alias("bucket"), blocks.alias("blocks"),
                      F.pmod(F.xxhash64("class", F.lit(1)), blocks).cast("int").alias("block")))
    placed = materialize(placed)

    compared = (classes.join(placed.select("class").distinct(), "class", "left_semi")
                .select("class", "copies", "bands", F.col("first.doc_id").alias("doc_id"), F.col("first.mark").alias("mark")))
    sets = (texts.join(compared, ["doc_id", "mark"]).dropDuplicates(["doc_id", "mark"]).drop("doc_id", "mark")
            .mapInPandas(_sets, "class long, copies long, bands array<long>, grams binary"))
    work = (sets.join(placed, "class")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("class", "copies", "bands", "grams", "band", "bucket", "block",
                    F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")))
    links = materialize(work.repartition("bucket", "left", "right").sortWithinPartitions("bucket", "left", "right")
                        .mapInPandas(_verify(similarity), "class long, links long, lead long"))

    counts = links.groupBy("class").agg(F.sum("links").alias("links"))
    groups = component_labels(links.select(F.col("class").alias("a"), F.col("lead").alias("b"))).withColumnRenamed("node", "class")
    firsts = groups.join(classes.select("class", "first"), "class").groupBy("component").agg(F.min("first").alias("group_first"))
    found = (classes.select("same", "class", "first", "copies").join(counts, "class", "left")
             .join(groups.join(firsts, "component"), "class", "left")
             .select("same", F.coalesce("group_first", "first").alias("first"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return signed.select("doc_id", "mark", "same").join(found, "same", "left").select(
        "doc_id", "mark", F.coalesce("first", F.struct("doc_id", "mark")).alias("first"), F.coalesce("links", F.lit(0)).alias("links"))


def similar_documents(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                      text: str = "text") -> DataFrame:
    """Documents whose sets of word 5-grams have a Jaccard similarity of ``similarity`` or more.

    Returns one row per document: ``doc_id``, ``class_id`` (smallest ``doc_id`` of all documents that
    links lead to) and ``n_links`` (other documents it is similar to, copies included).

    * Case and punctuation do not count. A text of fewer than five words is one n-gram.
    * Texts without words, nulls among them, are similar to nothing.
    * Rows without ``doc_id`` are left out. Rows that repeat one are one document with several texts; it
      gets the smallest class and the highest number of links of its texts.
    """
    return _linked_texts(documents, similarity, recall, text).groupBy("doc_id").agg(
        F.min("first.doc_id").alias("class_id"), F.max("links").alias("n_links"))


def one_of_each_group(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, text: str = "text") -> DataFrame:
    """The rows of ``documents`` that stay: of each group of similar texts, the one with the smallest ``doc_id``.

    Rows without ``doc_id`` and texts without words stay, too. So do rows that repeat both id and text of a
    row that stays.
    """
    linked = _linked_texts(documents, similarity, recall, text)
    gone = stored(linked.where(F.col("first") != F.struct("doc_id", "mark")).select("doc_id", "mark").distinct())
    return documents.join(gone, (documents["doc_id"] == gone["doc_id"])
                          & (F.xxhash64(F.coalesce(documents[text], F.lit(""))) == gone["mark"]), "left_anti")
