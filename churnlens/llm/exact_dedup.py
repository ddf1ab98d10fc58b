"""Exact dedup of documents through sharded cuckoo-filter indexes.

Each document becomes a content key: the SHA-256 and the byte length of its text. The key stands for
the text, which is itself not compared. Keys are first
condensed within each Arrow batch, so a text that a third of all rows share leaves a batch as one
row. Condensed keys are then dealt by digest to index shards. A shard holds 16-bit fingerprints in a
cuckoo filter, and next to each fingerprint the content record it stands for. A missing fingerprint
proves a text new; a hit counts only if the record's full digest is equal. A filter that overflows is
rebuilt at twice the size from its records.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.joins import stored

SLOTS = 4
MAX_MOVES = 200
SHARD_SCHEMA = "sha binary, n_bytes long, keep_id long, group_size long"


class CuckooIndex:
    """Live content records, found through 16-bit fingerprints in two candidate buckets each.

    A record is a list whose first item is the content digest (at least 16 bytes).
    """

    def __init__(self, buckets: int = 256):
        self._reset(buckets)
        self.size = 0

    def _reset(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.fingerprints = array("H", bytes(2 * SLOTS * buckets))
        self.records: list = [None] * (SLOTS * buckets)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def _slot(self, digest: bytes) -> int:
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.fingerprints[slot] == mark and self.records[slot][0] == digest:
                    return slot
        return -1

    def find(self, digest: bytes) -> list | None:
        """The live record with exactly this digest, or None."""
        slot = self._slot(digest)
        return self.records[slot] if slot >= 0 else None

    def insert(self, record: list) -> None:
        """Add a record whose digest is not live yet."""
        self.size += 1
        left, buckets = self._place(record), self.mask + 1
        if left is None:
            return
        stored = [left, *(r for r in self.records if r is not None)]
        while left is not None:
            buckets *= 2
            self._reset(buckets)
            left = next(filter(None, map(self._place, stored)), None)

    def _place(self, record: list) -> list | None:
        """Place a record, moving others on; returns the record left over if it overflows."""
        mark, first, second = self._places(record[0])
        bucket = first
        for move in range(MAX_MOVES):
            for b in (first, second) if move == 0 else (bucket,):
                for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                    if not self.fingerprints[slot]:
                        self.fingerprints[slot], self.records[slot] = mark, record
                        return None
            slot = bucket * SLOTS + move % SLOTS
            mark, self.fingerprints[slot] = self.fingerprints[slot], mark
            record, self.records[slot] = self.records[slot], record
            bucket = self._other(bucket, mark)
        return record

    def delete(self, digest: bytes) -> bool:
        """Remove a live record; False if there is none."""
        slot = self._slot(digest)
        if slot < 0:
            return False
        self.fingerprints[slot], self.records[slot] = 0, None
        self.size -= 1
        return True


def _condense(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per content key and batch; withdrawals (group_size 0) stay apart."""
    for batch in batches:
        yield (batch.groupby(["sha", "n_bytes", "withdrawn"], as_index=False, dropna=False)
               .agg(keep_id=("keep_id", "max"), group_size=("group_size", "sum")))


def _index_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    index, gone = CuckooIndex(), []
    for batch in batches:
        for sha, n_bytes, withdrawn, keep_id, n in zip(
                batch.sha, batch.n_bytes, batch.withdrawn, batch.keep_id, batch.group_size):
            if withdrawn:
                gone.append(sha)
                continue
            keep_id = None if pd.isna(keep_id) else int(keep_id)
            record = index.find(sha)
            if record is None:
                index.insert([sha, n_bytes, keep_id, n])
            else:
                record[3] += n
                if keep_id is not None and (record[2] is None or keep_id > record[2]):
                    record[2] = keep_id
    for sha in gone:
        index.delete(sha)
    live = [r for r in index.records if r is not None]
    for at in range(0, len(live), 10_000):
        out = pd.DataFrame(live[at:at + 10_000], columns=["sha", "n_bytes", "keep_id", "group_size"])
        yield out.astype({"keep_id": "Int64"})


def content_keys(documents: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``sha`` and ``n_bytes`` of each document; rows repeating id and text are one document."""
    body = F.coalesce(F.col(text), F.lit(""))
    return (documents.select("doc_id", F.unhex(F.sha2(body, 256)).alias("sha"),
                             F.octet_length(body).cast("long").alias("n_bytes")).distinct())


def live_texts(keys: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """The index's records: per live text ``sha``, ``n_bytes``, ``keep_id`` and ``group_size``.

    ``withdrawn`` holds content keys of texts that must go whatever document carries them; they are
    deleted from the index after all insertions.
    """
    rows = keys.select("sha", "n_bytes", F.lit(False).alias("withdrawn"),
                       F.col("doc_id").cast("long").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    if withdrawn is not None:
        rows = rows.unionByName(withdrawn.select(
            "sha", "n_bytes", F.lit(True).alias("withdrawn"),
            F.lit(None).cast("long").alias("keep_id"), F.lit(0).cast("long").alias("group_size")))
    condensed = rows.mapInPandas(
        _condense, "sha binary, n_bytes long, withdrawn boolean, keep_id long, group_size long")
    return condensed.repartition("sha").mapInPandas(_index_shard, SHARD_SCHEMA)


def exact_duplicates(documents: DataFrame, withdrawn: DataFrame | None = None, text: str = "text") -> DataFrame:
    """Which documents stay when of equal texts only the one with the largest ``doc_id`` does.

    Returns one row per document: ``doc_id``, ``keep_id`` (the document that stays), ``group_size``
    (documents with this text), ``kept`` and ``text_sha256`` (lowercase hex).

    * Texts are equal when identical, byte for byte. A null text equals an empty one.
    * Rows that repeat both id and text are one document.
    * A null ``doc_id`` is smaller than any other.
    * Copies of a text in ``withdrawn`` (a table like ``documents``) all go: ``keep_id`` is null.
    * An empty table gives an empty result.
    """
    keys = content_keys(documents, text)
    gone = None if withdrawn is None else content_keys(withdrawn, text)
    live = live_texts(keys, gone).withColumnRenamed("sha", "live_sha").drop("n_bytes")
    return (keys.join(live, F.col("sha") == F.col("live_sha"), "left")
            .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(0)).cast("long").alias("group_size"),
                    (F.col("live_sha").isNotNull() & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    F.lower(F.hex("sha")).alias("text_sha256")))


def one_of_each_text(documents: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``documents`` that stay: of equal texts, one row with the largest ``doc_id``.

    The rules of ``exact_duplicates`` hold. Rows that repeat both id and text become one; other columns are
    then those of any of them.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    keyed = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64(body).alias("mark"))
    # Rows are known by id and a hash of the text. Only those that go are listed, so that most lists are
    # small enough to be broadcast, and texts aren't shuffled.
    gone = exact_duplicates(documents.select("doc_id", body.alias("text"))).where("NOT kept").select("doc_id", "text_sha256")
    shas = documents.select("doc_id", F.sha2(body, 256).alias("text_sha256"), F.xxhash64(body).alias("mark"))
    same = shas["doc_id"].eqNullSafe(gone["doc_id"]) & (shas["text_sha256"] == gone["text_sha256"])
    gone = stored(shas.join(gone, same, "left_semi").select(F.col("doc_id").alias("id"), "mark").distinct())
    repeated = stored(keyed.groupBy("id", "mark").count().where("count > 1").select("id", "mark"))
    at = lambda other: keyed["id"].eqNullSafe(other["id"]) & (keyed["mark"] == other["mark"])
    stays = keyed.join(gone, at(gone), "left_anti")
    return (stays.join(repeated, at(repeated), "left_anti")
            .unionByName(stays.join(repeated, at(repeated), "left_semi").dropDuplicates(["id", "mark"])).select("row.*"))
