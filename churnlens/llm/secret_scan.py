"""Search for secrets in texts: known shapes, and strings too random to be words.

Known shapes are assignments of secret-like names, access key ids and long hexadecimal strings.
Any other long string passes a battery of randomness tests over its inferred encoding: evenness of
its symbols (chi-squared), runs above and below the middle of the alphabet, and correlation between
neighbours. A string counts as random if no test rejects it, and if ordinary text would hardly look like
it. For mixed-case strings, that is the chance that text is as even. Small alphabets are too even for
that; there, the string's likelihood as random symbols is set against its likelihood as words, by how
common its letters are and how often letters and digits alternate. Short words can look random by chance,
so the rate of false discoveries (Benjamini-Hochberg) is controlled over the whole corpus, within each
encoding and class of lengths.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.joins import materialize, with_scalars

# Kind, pattern, group whose length counts, and that length; in the order of their names in results.
SHAPES = (
    ("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
CANDIDATES = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
# Encodings by the symbols they allow, the narrowest first, with the symbols' order.
ENCODINGS = (
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[a-z]+$", "abcdefghijklmnopqrstuvwxyz"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
# Chance that two letters of ordinary text are equal.
TEXT_COINCIDENCE = 0.065
# Letters of ordinary text per thousand, a to z.
LETTERS_PER_THOUSAND = (82, 15, 28, 43, 127, 22, 20, 61, 70, 1.5, 7.7, 40, 24, 67, 75, 19, 1, 60, 63, 91, 28, 9.8, 24, 1.5, 20, 0.7)
# Chance that ordinary text changes between letters and digits from one symbol to the next.
TEXT_SWITCHES = 0.1
FALSE_DISCOVERIES = 0.01
# A test rejects randomness beyond this many standard deviations.
REJECT = 3.3


def spans_of(text: Column, pattern: str, group: int, least: int, kind: str, rank: int) -> Column:
    """Leftmost non-overlapping matches as an array of (start, rank, end, kind, value).

    Offsets are code points, end exclusive. Matches whose ``group`` is shorter than ``least`` are dropped
    after matching, so they still use up their text.
    """
    size = lambda part: F.length(part)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + size(part["gap"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + size(part["found"])).alias("end"),
                        F.lit(kind).alias("kind"), part["value"].alias("value"))
        return F.struct((start + F.coalesce(size(part["found"]), F.lit(0))).alias("at"),
                        F.when(size(part["value"]) >= least, F.array_append(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def _decoded(span: Column) -> Column:
    """A candidate's span with its symbols as numbers, ``codes``, and the size ``k`` of its alphabet."""
    value = F.translate(span["value"], "-_", "+/")
    alphabet = F.coalesce(*(F.when(value.rlike(allowed), F.lit(symbols)) for allowed, symbols in ENCODINGS))
    codes = F.transform(F.split(value, ""), lambda c: F.instr(alphabet, c).cast("double"))
    return F.struct(span["start"].alias("start"), span["rank"].alias("rank"), span["end"].alias("end"),
                    span["kind"].alias("kind"), F.filter(codes, lambda c: c > 0).alias("codes"),
                    F.length(alphabet).cast("double").alias("k"), _as_words(value, alphabet).alias("words"))


def _as_words(value: Column, alphabet: Column) -> Column:
    """Logarithm (base 10) of a string's likelihood as ordinary text over that as random symbols.

    If ordinary text holds the string, this is below -x with a chance of at most one in 10^x.
    """
    count = lambda text, symbols: F.length(F.regexp_replace(text, f"[^{symbols}]", "")).cast("double")
    letters, digits, size = count(alphabet, "A-Za-z"), count(alphabet, "0-9"), F.length(alphabet)
    common = F.array(*(F.lit(math.log10(f / 1000)) for f in LETTERS_PER_THOUSAND))
    only = F.split(F.regexp_replace(F.lower(value), "[^a-z]", ""), "")
    rarity = F.aggregate(only, F.lit(0.0), lambda a, c: a + F.when(c == "", 0.0).otherwise(F.get(common, F.ascii(c) - 97) + F.log10(letters)))
    switches = F.size(F.split(value, "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")) - 1
    chance = 2 * letters * digits / size / size
    alternation = (switches * F.log10(TEXT_SWITCHES / chance)
                   + (F.length(value) - 1 - switches) * F.log10((1 - TEXT_SWITCHES) / (1 - chance)))
    return rarity + F.when(digits > 0, alternation).otherwise(0.0)


def _scored(c: Column) -> Column:
    """The span with ``z``, the largest deviation from randomness, ``p``, a hundredfold logarithm of the
    chance that ordinary text is as even, and ``stratum``, its encoding and class of lengths."""
    codes, k = c["codes"], c["k"]
    n = F.size(codes).cast("double")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    pairs = F.arrays_zip(F.slice(codes, F.lit(1), F.size(codes) - 1).alias("a"), F.slice(codes, F.lit(2), F.size(codes) - 1).alias("b"))

    squares = total(F.transform(F.array_distinct(codes), lambda d: F.pow(F.size(F.filter(codes, lambda x: x == d)).cast("double"), 2.0)))
    chi = k / n * squares - n
    uneven = (chi - (k - 1)) / F.sqrt(2 * (k - 1))

    above = F.size(F.filter(codes, lambda x: x > k / 2)).cast("double")
    mixed = 2 * above * (n - above) / n
    runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] > k / 2) != (p["b"] > k / 2)))
    odd_runs = F.when(mixed > 1, (runs - mixed - 1) / F.sqrt(mixed * (mixed - 1) / (n - 1))).otherwise(99.0)

    middle = (k + 1) / 2
    spread = total(F.transform(codes, lambda x: F.pow(x - middle, 2.0)))
    serial = total(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle))) / spread * F.sqrt(n)

    excess = n * F.greatest(k * TEXT_COINCIDENCE - 1, F.lit(0.5))
    even = (chi - (k - 1) - excess) / F.sqrt(2 * (k - 1) + 4 * excess)
    p = 1 / (1 + F.exp(-(1.5976 * even + 0.07056 * F.pow(even, 3.0))))  # normal distribution function
    unlikely = F.when(k < 64, F.least(c["words"], F.lit(0.0))).otherwise(F.log10(p))
    return F.struct(c["start"].alias("start"), c["rank"].alias("rank"), c["end"].alias("end"), c["kind"].alias("kind"),
                    F.greatest(uneven, F.abs(odd_runs), F.abs(serial)).alias("z"), F.ceil(100 * F.greatest(unlikely, F.lit(-30.0))).alias("p"),
                    F.concat_ws("/", k.cast("int"), F.floor(F.log2(n))).alias("stratum"))


def _limits(scanned: DataFrame) -> DataFrame:
    """One row: per stratum, the largest p (in hundredths of its logarithm) that still counts as a discovery."""
    bins = (scanned.select(F.explode("tested").alias("t")).groupBy("t.stratum", "t.p").agg(F.count("*").alias("n"))
            .groupBy("stratum").agg(F.sum("n").alias("m"), F.collect_list(F.struct("p", "n")).alias("bins")))
    up_to = lambda p: F.aggregate(F.filter("bins", lambda b: b["p"] <= p), F.lit(0).cast("long"), lambda a, b: a + b["n"])
    good = F.filter("bins", lambda b: F.pow(F.lit(10.0), b["p"] / 100) <= FALSE_DISCOVERIES * up_to(b["p"]) / F.col("m"))
    limit = F.coalesce(F.array_max(F.transform(good, lambda b: b["p"])), F.lit(-10_000).cast("long"))
    return bins.select("stratum", limit.alias("p")).agg(F.map_from_entries(F.collect_list(F.struct("stratum", "p"))).alias("limits"))


def find_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``base`` (spans of known shapes) and ``spans`` (those and random strings) of each text.

    Spans are arrays of (start, rank, end, kind), by start and then kind; offsets are code points, end
    exclusive. Random strings that overlap a known shape are left out. A null text counts as empty, and a
    text without secrets has empty arrays. One row comes out for each row that goes in.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    shapes = [spans_of(body, pattern, group, least, kind, rank) for rank, (kind, pattern, group, least) in enumerate(SHAPES)]
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"]))
    found = documents.select("doc_id", bare(F.array_sort(F.concat(*shapes))).alias("base"),
                             spans_of(body, CANDIDATES, 0, 20, "random", len(SHAPES)).alias("others"))
    others = F.filter("others", lambda o: ~F.exists("base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])))
    tested = found.select("doc_id", "base", F.transform(others, _decoded).alias("codes"))
    scanned = materialize(tested.select("doc_id", "base", F.transform("codes", _scored).alias("tested")))
    random = F.filter("tested", lambda t: (t["z"] < REJECT) & (t["p"] <= F.col("limits")[t["stratum"]]))
    return (with_scalars(scanned, _limits(scanned))
            .select("doc_id", "base", F.array_sort(F.concat("base", bare(random))).alias("spans")))


def span_text(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
