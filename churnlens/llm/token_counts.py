"""Token counts under a byte-level BPE vocabulary, with a shortcut for whole tokens.

Most pre-tokens of ordinary text are vocabulary entries that encode to themselves. Which entries do
is proven once per vocabulary, by merging each from its bytes. Counting then needs one set lookup
for such a pre-token; only the rest is merged.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that byte-level BPE vocabularies of this family are defined with.
PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Distinct pre-tokens whose counts a task remembers, and the longest one it remembers.
REMEMBERED = 400_000
REMEMBERED_CHARS = 64


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def merge_count(letters: str, ranks: dict[tuple[str, str], int]) -> int:
    """How many tokens ``letters`` has after all merges, lowest rank first, then leftmost."""
    parts: list[str | None] = list(letters)
    n = len(parts)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    queue = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
    heapq.heapify(queue)
    count = n
    while queue:
        _, i, left, right = heapq.heappop(queue)
        j = after[i]
        if parts[i] != left or j >= n or parts[j] != right:
            continue
        parts[i], parts[j] = left + right, None
        count -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (pair := (parts[i], parts[k])) in ranks:
                heapq.heappush(queue, (ranks[pair], i, *pair))
        if (h := before[i]) >= 0 and (pair := (parts[h], parts[i])) in ranks:
            heapq.heappush(queue, (ranks[pair], h, *pair))
    return count


def load_vocabulary(path: str) -> dict:
    """``ranks`` of the merges, ``whole`` tokens and ``special`` strings of a tokenizer file.

    ``whole`` holds, as plain text, each vocabulary string proven to encode alone as one token.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    merges = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"])
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    special = [t["content"] for t in spec["added_tokens"]]
    byte_of = {letter: b for b, letter in byte_letters().items()}
    whole = set()
    for token in spec["model"]["vocab"]:
        if token not in special and merge_count(token, ranks) == 1:
            try:
                whole.add(bytes(byte_of[c] for c in token).decode())
            except UnicodeDecodeError:  # part of a character: never a pre-token by itself
                continue
    return {"ranks": ranks, "whole": whole, "special": special}


class TokenCounter(dict):
    """Token count of each pre-token seen lately."""

    def __init__(self, vocabulary: dict):
        super().__init__()
        self.ranks, self.whole, self.special = vocabulary["ranks"], vocabulary["whole"], vocabulary["special"]
        self.letters = byte_letters()
        self.split = regex.compile(PRETOKENS)
        self.at_special = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")

    def __missing__(self, word: str) -> int:
        n = 1 if word in self.whole else merge_count("".join(map(self.letters.get, word.encode())), self.ranks)
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special string in it is one."""
        parts = self.at_special.split(text) if any(s in text for s in self.special) else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.split.findall(p))) for p in parts)


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts equal the tokenizer's own for the whole text, without added begin or end tokens; special
    strings inside a text count as one token each. A null text counts as empty, with no tokens. One
    row comes out for each row that goes in. The driver alone reads the file at ``tokenizer_path``;
    its tables, bounded by the vocabulary, are broadcast.
    """
    # Workers keep the counter, and the pre-tokens it remembers, from task to task.
    counter = documents.sparkSession.sparkContext.broadcast(TokenCounter(load_vocabulary(tokenizer_path)))

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(counter.value.count).astype("int64")

    body = F.coalesce(F.col(text), F.lit(""))
    return (documents.select("doc_id", F.octet_length(body).cast("long").alias("n_bytes"), tokens(body).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
