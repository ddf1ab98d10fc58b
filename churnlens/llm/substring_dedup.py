"""Removal of passages that repeat across or within documents, by hashing lines and word windows.

Two kinds of units are hashed. Whole lines find repeated boilerplate of any length. Windows of eight
words find passages pasted anywhere in a line; of each 13 neighbouring windows the one with the
smallest hash is taken, so two texts that share 20 words in a row share a window, too. The first
occurrence of a digest, by document id and position, stays; later ones are repeats. Windows that
repeat the same place in a row, with the same words between them, form a passage, which is extended word by word at both ends as long as
it agrees with its first occurrence. Original offsets are kept throughout.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.ngram_join import WordHashes
from churnlens.operators.joins import stored

GAPS = re.compile(r"([\s.,;:!?。，；：！？]+)")
# Words in a window, and neighbouring windows of which one is taken.
WINDOW, NEIGHBOURS = 8, 13
FACTORS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 2**64) for k in range(NEIGHBOURS)], dtype=np.uint64)
# Words that a passage inside a line holds at least; shorter ones recur by chance. Whole lines have no minimum.
PASSAGE_WORDS = WINDOW + NEIGHBOURS - 1


UNIT_FIELDS = "doc_id long, at int, words int, start int, end int, link int, digest long"
# One document in so many is looked at to find units so common that their rows are dealt to several tasks,
# how often a unit stands there, the most such units, and the tasks for each.
SAMPLED, COMMON, MOST_COMMON, TASKS = 64, 100, 1000, 64


class FoldedHashes(WordHashes):
    """64-bit hash of each word seen lately, whatever its case."""

    def __missing__(self, word: str) -> int:
        value = super().__missing__(word.lower())
        self[word] = value
        return value


HASHES = FoldedHashes()


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Hash, start and end of each word, and the gaps before, between and after the words."""
    parts = GAPS.split(text)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))[::2]
    words, gaps = parts[::2], ["", *parts[1::2], ""]
    first, last = int(not words[0]), len(words) - int(not words[-1])
    words, ends, gaps = words[first:last], ends[first:last], gaps[first:last + 1]
    hashes = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    return hashes, ends - np.fromiter(map(len, words), np.int64, len(words)), ends, gaps


def _windows(hashes: np.ndarray) -> np.ndarray:
    """A hash for each window of words."""
    n = len(hashes) - WINDOW + 1
    mixed = sum(hashes[k:k + n] * FACTORS[k] for k in range(WINDOW))
    return (mixed ^ (mixed >> np.uint64(32))) * FACTORS[0]


def _links(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each window taken, a hash of the words from its start to the start of the next one."""
    place = np.arange(len(hashes))
    place[at[0]:] -= np.repeat(at, np.diff([*at, len(hashes)]))
    return (np.add.reduceat(hashes * FACTORS[place % NEIGHBOURS], at) >> np.uint64(33)).astype(np.int64)


def _units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = UNIT_FIELDS.replace(" long", "").replace(" int", "").split(", ")
    for batch in batches:
        found, size = [], 0
        for doc_id, text in zip(batch.doc_id, batch.text):
            hashes, starts, ends, gaps = _words(text)
            n = len(hashes)
            if not n:
                continue
            lines = [0, *(i for i in range(1, n) if "\n" in gaps[i]), n]
            rows = []
            for a, b in zip(lines, lines[1:]):
                before, after = gaps[a], gaps[b].partition("\n")[0]
                rows.append((a, b - a, starts[a] - len(before.rpartition("\n")[2]), ends[b - 1] + len(after), 0,
                             xxhash.xxh3_64_intdigest(hashes[a:b].tobytes()) - 2**63))
            found.append((doc_id, *map(np.array, zip(*rows))))
            if n >= WINDOW:
                marks = _windows(hashes)
                span = min(NEIGHBOURS, len(marks))
                least = np.lib.stride_tricks.sliding_window_view(marks, span).argmin(axis=1)
                at = np.unique(least + np.arange(len(least)))
                none = np.zeros(len(at), np.int64)
                found.append((doc_id, at, none - WINDOW, none, none, _links(hashes, at), marks[at].view(np.int64)))
            size += n
            if size > 1_000_000:
                yield _table(found, columns)
                found, size = [], 0
        yield _table(found, columns)


def _table(found: list[tuple], columns: list[str]) -> pd.DataFrame:
    """One row per item of the arrays; each tuple is a document id and its arrays."""
    if not found:
        return pd.DataFrame({c: np.array([], np.int64) for c in columns})
    ids = np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found])
    return pd.DataFrame(dict(zip(columns, [ids, *(np.concatenate(c) for c in list(zip(*found))[1:])])))


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The offsets of the asked places of each document, and the words next to them, the nearest first."""
    for batch in batches:
        rows = []
        for doc_id, text, places in zip(batch.doc_id, batch.text, batch.places):
            hashes, starts, ends, _ = _words(text)
            hashes = (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)  # half of each is enough to compare neighbours
            for place in places:
                a, b = place["at"], place["to"]
                left, right = slice(max(a - NEIGHBOURS, 0), a), slice(b, b + NEIGHBOURS)
                rows.append((doc_id, a, b, hashes[left][::-1], starts[max(a - NEIGHBOURS, 0):a + 1][::-1], hashes[right],
                             ends[b - 1:b + NEIGHBOURS]))
        yield pd.DataFrame(rows, columns=["near_id", "near_at", "near_to", "before", "starts", "after", "ends"])


def _agreeing(own: str, other: str) -> Column:
    """Number of leading items that two arrays share."""
    differs = F.array_position(F.zip_with(own, other, lambda a, b: ~F.coalesce(a == b, F.lit(False))), True)
    return F.when(differs == 0, F.size(own)).otherwise(differs - 1).cast("int")


def _extended(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """``passages`` with the words at both ends that agree with the first occurrence."""
    asked = stored(passages.select("doc_id", "at", "to")
             .union(passages.select("first_doc_id", F.col("at") + F.col("shift"), F.col("to") + F.col("shift"))).distinct()
             .groupBy(F.col("doc_id").alias("asked_id")).agg(F.collect_list(F.struct("at", "to")).alias("places")))
    near = stored(texts.join(asked, F.col("doc_id") == F.col("asked_id")).select("doc_id", "text", "places").mapInPandas(
        _surroundings, "near_id long, near_at int, near_to int, before array<int>, starts array<int>, after array<int>, ends array<int>"))
    first = near.select(*(F.col(c).alias(f"first_{c}") for c in ("near_id", "near_at", "near_to", "before", "after")))
    both = (passages.join(near, (F.col("doc_id") == F.col("near_id")) & (F.col("at") == F.col("near_at")) & (F.col("to") == F.col("near_to")))
            .join(first, (F.col("first_doc_id") == F.col("first_near_id")) & (F.col("at") + F.col("shift") == F.col("first_near_at"))
                  & (F.col("to") + F.col("shift") == F.col("first_near_to"))))
    # Within a document, a passage must not grow into its own first occurrence.
    room = F.when(F.col("doc_id") == F.col("first_doc_id"), F.greatest(F.col("at") - F.col("to") - F.col("shift"), F.lit(0))).otherwise(NEIGHBOURS)
    return (both.withColumn("left", F.least(_agreeing("before", "first_before"), room)).withColumn("right", _agreeing("after", "first_after"))
            .select("doc_id", (F.col("at") - F.col("left")).alias("at"), (F.col("to") + F.col("right")).alias("to"),
                    F.get("starts", "left").alias("start"), F.get("ends", "right").alias("end"), "first_doc_id"))


def _joined(spans: DataFrame) -> DataFrame:
    """Spans of a document that overlap or touch, as one."""
    ordered = Window.partitionBy("doc_id").orderBy("at", "to")
    apart = F.coalesce(F.col("at") > F.max("to").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return (spans.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(ordered))
            .groupBy("doc_id", "span")
            .agg(F.min("at").alias("at"), F.max("to").alias("to"), F.min("start").alias("start"), F.max("end").alias("end"),
                 F.min_by("first_doc_id", F.struct("at", "to")).alias("first_doc_id")).drop("span"))


def repeated_passages(documents: DataFrame, passage_words: int = PASSAGE_WORDS, text: str = "text") -> DataFrame:
    """Passages to remove: ``doc_id``, ``start`` and ``end`` (code points, end exclusive), ``words`` and
    ``first_doc_id``, the document in which the passage's first words stay.

    * Whole lines count whatever their length; parts of lines from ``passage_words`` words on (20 at least).
    * Case, white space and the punctuation between clauses do not count.
    * Words are compared with the first occurrence of the window next to them. If a passage is pieced together
      from several earlier documents, single words between the pieces can stay.
    * Of repeats in one document the first stays, too. Documents without repeats have no rows.
    * Null texts count as empty, and rows without ``doc_id`` are left out. Rows that repeat a
      ``doc_id`` are one document.
    """
    texts = documents.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    # Windows have a negative number of words, which tells them from lines, and no offsets yet.
    units = texts.mapInPandas(_units, UNIT_FIELDS)
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).mapInPandas(_units, UNIT_FIELDS)
    common = [r.digest for r in sample.groupBy("digest").count().where(F.col("count") >= COMMON)
              .orderBy(F.desc("count"), "digest").limit(MOST_COMMON).collect()]
    # Units are shuffled once. Common ones form a group per task, whose firsts are compared afterwards.
    place, is_common = F.struct("doc_id", "at"), F.col("digest").isin(common)
    group = Window.partitionBy("digest", "task").orderBy("doc_id", "at")
    marked = stored(
        units.withColumn("task", F.when(is_common, F.pmod(F.xxhash64("doc_id"), F.lit(TASKS))).otherwise(-1).cast("int"))
        .withColumn("first", F.first(F.struct("doc_id", "at", "link")).over(group))
        .where((place != F.struct("first.doc_id", "first.at")) | (F.col("task") >= 0))
        .withColumn("digest", F.when(F.col("task") >= 0, F.col("digest"))).drop("task"))
    firsts = marked.where("digest IS NOT NULL").groupBy("digest").agg(F.min("first").alias("very_first"))
    marked = marked.join(F.broadcast(firsts), "digest", "left").withColumn("first", F.coalesce("very_first", "first"))
    overlaps = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("at") < F.col("first.at") + F.abs("words"))
    repeats = (marked.where((place != F.struct("first.doc_id", "first.at")) & ~overlaps)
               .select("doc_id", "at", (F.col("at") + F.abs("words")).alias("to"), "start", "end", (F.col("words") > 0).alias("line"),
                       F.col("first.doc_id").alias("first_doc_id"), (F.col("first.at") - F.col("at")).alias("shift"),
                       (F.col("link") == F.col("first.link")).alias("goes_on")))

    ordered = Window.partitionBy("doc_id").orderBy("at")
    follows = ((F.lag("first_doc_id").over(ordered) == F.col("first_doc_id")) & (F.lag("shift").over(ordered) == F.col("shift"))
               & (F.lag("goes_on").over(ordered) | (F.lag("to").over(ordered) >= F.col("at")))
               & (F.col("at") - F.lag("at").over(ordered) <= NEIGHBOURS))
    passages = stored(
        repeats.where("NOT line").withColumn("starts", F.when(follows, 0).otherwise(1))
        .withColumn("passage", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage", "first_doc_id", "shift")
        .agg(F.min("at").alias("at"), F.max("to").alias("to")))
    inside = _joined(_extended(texts, passages)).where(F.col("to") - F.col("at") >= passage_words)
    lines = repeats.where("line").select("doc_id", "at", "to", "start", "end", "first_doc_id")
    return (_joined(inside.unionByName(lines))
            .select("doc_id", "start", "end", (F.col("to") - F.col("at")).cast("long").alias("words"), "first_doc_id"))


def remove_passages(documents: DataFrame, passages: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``passages`` cut out of their texts; other columns stay as they are."""
    cuts = (passages.groupBy(F.col("doc_id").alias("_doc")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts")))
    joined = documents.join(cuts, F.col("doc_id") == F.col("_doc"), "left")
    starts = F.concat(F.array(F.lit(0)), F.col("_cuts.end"))
    ends = F.concat(F.col("_cuts.start"), F.array(F.length(text)))
    kept = F.zip_with(starts, ends, lambda s, e: F.substring(F.col(text), s + 1, F.greatest(e - s, F.lit(0))))
    return joined.withColumn(text, F.when(F.col("_cuts").isNull(), F.col(text)).otherwise(F.array_join(kept, ""))).drop("_doc", "_cuts")
