"""Fill-in-middle training texts: a document is cut at two places and its middle moved to the end.

Places are counted in units: a stretch of letters is one unit, every other character is one, too. To
find a place without scanning whole texts again and again, texts are cut into chunks where a rolling
hash of the last characters says so. Equal passages then fall into equal chunks, whatever surrounds
them. A chunk's summary (its number of units, and whether letters touch its ends) is remembered under
the chunk's full content, so copies and shared passages are counted once per worker. Summaries add up
to the unit that each chunk starts with, and only the chunk that holds a cut is scanned.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")
LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Percentage of documents that stay plain, and of the rest, of those whose suffix comes first.
PLAIN_SHARE = 10
SUFFIX_FIRST_SHARE = 20
# The rolling hash covers 2**WINDOW_BITS characters, and one in 2**CHUNK_BITS places ends a chunk.
WINDOW_BITS = 4
CHUNK_BITS = 8
# Chunks whose summaries a worker remembers, the longest one it remembers, and characters hashed together.
REMEMBERED = 100_000
REMEMBERED_CHARS = 4096
HASHED = 1_000_000


class ChunkSummaries(dict):
    """Number of units of each chunk seen lately."""

    def __missing__(self, chunk: str) -> int:
        units = len(UNIT.findall(chunk))
        if len(chunk) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = units
        return units


def chunk_ends(text: str) -> np.ndarray:
    """Places after which a chunk ends, chosen by the characters before them alone."""
    mixed = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    factor = 0x9E3779B97F4A7C15
    for k in range(WINDOW_BITS):
        step = 1 << k
        if len(mixed) <= step:
            return np.empty(0, np.int64)
        mixed = mixed[step:] + mixed[:-step] * np.uint64(pow(factor, step, 2**64))
    return np.flatnonzero(mixed >> np.uint64(64 - CHUNK_BITS) == 0) + (1 << WINDOW_BITS)


class UnitIndex:
    """The units of one text, counted chunk by chunk."""

    def __init__(self, text: str, ends: list[int], summaries: ChunkSummaries):
        self.text, self.starts = text, [0, *ends]
        chunks = [text[a:b] for a, b in zip(self.starts, [*ends, len(text)])]
        # A stretch of letters that goes on in the next chunk is one unit, counted where it starts.
        self.goes_on = [False, *(a[-1] in LETTERS and b[0] in LETTERS for a, b in zip(chunks, chunks[1:]))]
        self.before = [0, *accumulate(summaries[c] - on for c, on in zip(chunks, self.goes_on))]
        self.chunks, self.total = chunks, self.before[-1]

    def place(self, unit: int) -> int:
        """Where the unit with this number, from 0, starts; the text's length for the number after the last."""
        if unit >= self.total:
            return len(self.text)
        k = bisect_right(self.before, unit) - 1
        within = unit - self.before[k] + self.goes_on[k]
        return self.starts[k] + next(islice(UNIT.finditer(self.chunks[k]), within, None)).start()


def _cuts(texts: list[str], draws: list[tuple[int, int]], summaries: ChunkSummaries) -> Iterator[tuple[int, int, int]]:
    """Number of units and the two cuts of each text."""
    ends, offset = chunk_ends("".join(texts)), 0
    for text, draw in zip(texts, draws):
        # The hash at the first places of a text covers the text before it, too; those don't count.
        a, b = np.searchsorted(ends, [offset + (1 << WINDOW_BITS), offset + len(text)])
        units = UnitIndex(text, (ends[a:b] - offset).tolist(), summaries)
        yield (units.total, *(units.place(u) for u in sorted(d % (units.total + 1) for d in draw)))
        offset += len(text)


def fill_in_middle(documents: DataFrame, seed: int = 1, text: str = "text") -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of each document.

    ``form`` tells how ``output`` is built: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle)
    or ``plain`` (the text as it is). Each part follows its mark. Form and cuts depend on ``seed`` and
    ``doc_id`` alone, so they stay the same from run to run.

    * Empty texts and texts that contain a mark stay plain; their ``prefix_chars`` and ``middle_chars`` are null.
    * A null text counts as empty, and a null ``doc_id`` draws like an empty one. One row comes out for each
      row that goes in.
    """
    @F.pandas_udf("n long, first long, second long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        summaries = ChunkSummaries()
        for bodies, one, other in batches:
            rows, texts, draws, size = [], [], [], 0
            for body, *draw in zip(bodies, one.tolist(), other.tolist()):
                texts.append(body)
                draws.append(draw)
                size += len(body)
                if size > HASHED:
                    rows.extend(_cuts(texts, draws, summaries))
                    texts, draws, size = [], [], 0
            rows.extend(_cuts(texts, draws, summaries))
            yield pd.DataFrame(rows, columns=["n", "first", "second"])

    body = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains(body, F.lit(mark))
    form = (F.when((body == "") | marked | (draw[2] % 100 >= 100 - PLAIN_SHARE), "plain")
            .when(draw[3] % 100 < SUFFIX_FIRST_SHARE, "spm").otherwise("psm"))
    parts = documents.select("doc_id", body.alias("body"), form.alias("form"), cut(body, draw[0], draw[1]).alias("cut"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("body", F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring("body", first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring("body", second + 1, F.length("body")))
    moved = F.col("form") != "plain"
    return parts.select(
        "doc_id", F.col("cut.n").alias("n"), "form", F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("body")).alias("output"))


def restored(output: str, form: str) -> Column:
    """The original text, from the columns ``output`` and ``form`` alone."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output)))
