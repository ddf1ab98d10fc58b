"""Encoding to and decoding from the ids of a merge-type piece vocabulary.

The encoding of a text's prefix ends in exactly one token, whatever follows. So a table over all
prefixes can be filled from left to right: an automaton lists the vocabulary pieces that end at a
position, and the right one is the piece that stands next to the last token of the remaining prefix
when the two are encoded alone (a pair-compatibility test). Following the table backwards from the
end gives the ids, in time linear in the text.

Pieces never hold a space mark after another character, so texts fall into independent units, each
a word with its leading spaces. Units seen lately are looked up instead of encoded again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Units and token pairs that a task remembers, and the longest unit it remembers.
REMEMBERED = 200_000
REMEMBERED_CHARS = 64


def load_pieces(path: str) -> dict:
    """Pieces by id, their scores and the ids of control and byte pieces of a model file."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return {
        "pieces": [model.id_to_piece(i) for i in ids],
        "scores": [model.get_score(i) for i in ids],
        "bytes": [i for i in ids if model.is_byte(i)],
        "control": [i for i in ids if model.is_control(i) or model.is_unknown(i)],
        "begin": model.bos_id(), "end": model.eos_id(),
    }


class PieceCodec(dict):
    """Encoder and decoder; as a dict, packed ids (little-endian unsigned 32-bit) of each unit seen lately."""

    def __init__(self, table: dict):
        super().__init__()
        self.byte_ids = table["bytes"]
        reserved = {*self.byte_ids, *table["control"]}
        self.ids = {p: i for i, p in enumerate(table["pieces"]) if i not in reserved}
        self.rank = {p: -table["scores"][i] for p, i in self.ids.items()}
        self.begin, self.end = (array("I", [table[k]]).tobytes() for k in ("begin", "end"))
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.parts = [p.replace(SPACE, " ").encode() for p in table["pieces"]]
        for b, i in enumerate(self.byte_ids):
            self.parts[i] = bytes([b])
        for i in table["control"]:
            self.parts[i] = b""

    def merged(self, text: str) -> list[str]:
        """Plain merging, best score first, then leftmost; for the short texts of pair tests."""
        parts, rank, never = list(text), self.rank.get, float("inf")
        ranks = [rank(a + b, never) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], never)
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], never)
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether the two tokens stay as they are when they stand next to each other.

        With an empty ``left``: whether ``right`` encodes to itself.
        """
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        known = self.pairs[left, right] = self.merged(left + right) == [left, right][not left:]
        return known

    def tokens(self, unit: str) -> list[str]:
        """The tokens of one unit, read backwards from the table of last tokens."""
        last = ["", *unit]  # by prefix length; a character outside the vocabulary stays a token
        known, done = self.pairs.get, 0
        for at, piece in self.automaton.iter(unit):
            if at < done:
                continue
            left = last[at + 1 - len(piece)]
            fits = known((left, piece))
            if fits or fits is None and self.compatible(left, piece):
                last[at + 1], done = piece, at + 1
        out, at = [], len(unit)
        while at:
            out.append(last[at])
            at -= len(last[at])
        return out[::-1]

    def __missing__(self, unit: str) -> bytes:
        ids = array("I")
        for token in self.tokens(unit):
            if token in self.ids:
                ids.append(self.ids[token])
            else:
                ids.extend(self.byte_ids[b] for b in token.encode())
        packed = ids.tobytes()
        if len(unit) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[unit] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text, with begin and end."""
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        return self.begin + b"".join(map(self.__getitem__, UNITS.findall(marked))) + self.end

    def decode(self, packed: bytes) -> str:
        text = b"".join(map(self.parts.__getitem__, memoryview(packed).cast("I"))).decode(errors="replace")
        return text.removeprefix(" ")


def load_codec(spark: SparkSession, model_path: str) -> Broadcast:
    """The codec of a model file, which the driver alone reads; its size is bounded by the vocabulary.

    Workers keep it, with the units it remembers, from task to task as long as all their tasks use it.
    So encoding and decoding share one.
    """
    return spark.sparkContext.broadcast(PieceCodec(load_pieces(model_path)))


def encode(documents: DataFrame, codec: Broadcast, text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``: each whole text's ids with begin and end, packed as little-endian uint32.

    Ids equal the model library's own. A null text counts as empty: begin and end only. One row comes
    out for each row that goes in.
    """

    @F.pandas_udf("binary")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(codec.value.encode)

    return documents.select("doc_id", ids(F.coalesce(F.col(text), F.lit(""))).alias("ids"))


def decode(encoded: DataFrame, codec: Broadcast) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its column ``ids``; null ids give an empty text."""

    @F.pandas_udf("string")
    def decoded(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in packed:
            yield batch.map(codec.value.decode)

    return encoded.withColumn("decoded", decoded(F.coalesce("ids", F.lit(b""))))


def encode_and_decode(documents: DataFrame, codec: Broadcast, text: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, as ``encode`` and then ``decode`` give them.

    One Python worker per task does both, so each task holds one codec instead of two.
    """

    @F.pandas_udf("ids binary, decoded string")
    def coded(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            ids = batch.map(codec.value.encode)
            yield pd.DataFrame({"ids": ids, "decoded": ids.map(codec.value.decode)})

    return documents.select("doc_id", coded(F.coalesce(F.col(text), F.lit(""))).alias("_coded")).select("doc_id", "_coded.*")
