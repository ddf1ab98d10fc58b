"""Detection of texts that repeat themselves word by word, as models caught in a loop and broken pages do.

A run is a stretch of words that consists of at least four copies of one block; the block's length is
the run's period. Runs are found with a dictionary of basic factors, which names every stretch of 1,
2, 4, ... words so that equal stretches have equal names:

1. For stretches of length L, the next occurrence of each stretch proposes a period between L/2 and L.
   It counts if one more occurrence follows at the same distance, so that all three lie within 2L.
2. Neighbouring places that propose the same period are one run. It can't be extended, because the
   words next to it would have made a proposal, too.
3. A stretch of length 2L can only recur where both its halves do, so few places outlast the first
   lengths in ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of the block that a run holds at least. With fewer, three occurrences needn't fit into it.
MIN_COPIES = 4
# Words that a run holds at least.
MIN_WORDS = 6
# Words that are searched together; a longer text is searched alone.
SEARCHED = 500_000


class _Names(dict):
    """A number for each word."""

    def __missing__(self, word: bytes) -> int:
        name = self[word] = len(self)
        return name


def find_runs(texts: list[list[bytes]], min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows of (first word, length, period) of all runs, by start, then period.

    Words are numbered through all ``texts``. No run reaches from one text into the next.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    words, names = int(sizes.sum()), _Names()
    name = np.fromiter((names[w] for text in texts for w in text), np.int64, words)
    name += np.repeat(np.arange(len(texts)), sizes) * len(names)
    places, span, found = np.arange(words), 1, []
    while len(places) and MIN_COPIES * (span // 2 + 1) <= sizes.max():
        # Equal names become neighbours, each in the order of the text.
        order = np.argsort(name, kind="stable")
        at, sorted_names = places[order], name[order]
        equal = sorted_names[1:] == sorted_names[:-1]
        ahead = np.zeros(words + span, np.int64)
        ahead[at[:-1][equal]] = (at[1:] - at[:-1])[equal]
        near = places[(ahead[places] > span // 2) & (ahead[places] <= span)]
        near = near[ahead[near + ahead[near]] == ahead[near]]
        if len(near):
            period = ahead[near]
            first = np.flatnonzero(np.r_[True, (np.diff(near) != 1) | (np.diff(period) != 0)])
            last = np.r_[first[1:], len(near)] - 1
            length = near[last] - near[first] + 2 * period[first] + span
            found.append(np.stack([near[first], length, period[first]], axis=1))
        # Stretches of twice the length, where both halves recur.
        recurs = np.r_[equal, False] | np.r_[False, equal]
        named = np.full(words + span, -1)
        named[at[recurs]] = np.cumsum(~np.r_[False, equal])[recurs]
        places = places[(named[places] >= 0) & (named[places + span] >= 0)]
        name = named[places] * (words + 1) + named[places + span]
        span *= 2
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    runs = runs[runs[:, 1] >= np.maximum(min_words, MIN_COPIES * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searched(texts: list[str], min_words: int) -> Iterator[tuple]:
    """Per text, the starts, lengths and periods of its runs, and the text without repeats."""
    split = [t.encode().split() for t in texts]
    runs = find_runs(split, min_words)
    offsets = np.cumsum([0, *map(len, split)])
    cuts = np.searchsorted(runs[:, 0], offsets)
    for words, offset, a, b in zip(split, offsets, cuts, cuts[1:]):
        own = runs[a:b] - [offset, 0, 0]
        if len(own):
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, own[:, 0] + own[:, 2], 1)
            np.add.at(depth, own[:, 0] + own[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
        yield (*own.T, b" ".join(words).decode())


def collapse_runs(documents: DataFrame, min_words: int = MIN_WORDS, text: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of each document.

    ``runs`` is an array of ``start`` (number of the first word, from 0), ``length`` and ``period``, all
    in words, by start, then period. ``collapsed`` is the text with only the first copy of each run's
    block, its words joined by single spaces.

    * Words are separated by blanks, tabs and line breaks (ASCII); case and punctuation count.
    * A run has the smallest period that fits, is as long as it can be, and holds ``min_words`` words
      and four copies of its block at least. Runs may overlap.
    * A null text counts as empty: no runs, and an empty text. One row comes out for each row that goes in.
    """
    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, waiting, size = [], [], 0
            for body in batch:
                waiting.append(body)
                size += len(body) // 4
                if size > SEARCHED:
                    rows.extend(_searched(waiting, min_words))
                    waiting, size = [], 0
            rows.extend(_searched(waiting, min_words) if waiting else [])
            yield pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])

    found = documents.select("doc_id", searched(F.coalesce(F.col(text), F.lit(""))).alias("found"))
    return found.select(
        "doc_id", F.arrays_zip(F.col("found.starts").alias("start"), F.col("found.lengths").alias("length"),
                               F.col("found.periods").alias("period")).alias("runs"), "found.collapsed")
