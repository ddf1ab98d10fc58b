"""Normalisation of Spanish free text (professions, kinships, plans, notes).

The cleaning applies these token rules, in this order:
lower-case; delete every character that is not a Unicode letter, digit,
underscore or white space; delete newlines, which glues the words around them;
split on single spaces; strip ``_`` at token edges; drop tokens with a digit,
Spanish stop words and empty tokens; join with one space; and only then fold the
acute vowels. Because stop words are removed before folding, ``más`` goes but
``mas`` stays, and the cleaning is not idempotent. Repeated tokens are kept.
"""

from __future__ import annotations

import functools
from importlib import resources

from pyspark.sql import Column
from pyspark.sql import functions as F

# Acute vowels folded after stop-word removal, with their plain letters.
ACCENTED = "áéíóú"
PLAIN = "aeiou"


@functools.lru_cache(maxsize=1)
def spanish_stop_words() -> tuple[str, ...]:
    """The Snowball Spanish stop words, the list that Spark ML also uses (313 words)."""
    text = resources.files(__package__).joinpath("spanish_stop_words.txt").read_text(encoding="utf-8")
    return tuple(w.strip() for w in text.splitlines() if w.strip())


def clean_text(c: Column) -> Column:
    """Token-cleaned text; null stays null."""
    stop = list(spanish_stop_words())
    lowered = F.lower(c)
    symbols_gone = F.regexp_replace(lowered, r"(?U)[^\p{L}\p{N}_\s]", "")
    glued = F.regexp_replace(symbols_gone, "\n", "")
    tokens = F.split(glued, " ", -1)
    tokens = F.transform(tokens, lambda t: F.regexp_replace(t, r"^_+|_+$", ""))
    tokens = F.filter(
        tokens, lambda t: (F.length(t) > 0) & ~t.rlike(r"(?U)\d") & ~t.isin(*stop)
    )
    return F.translate(F.array_join(tokens, " "), ACCENTED, PLAIN)


def compact_label(c: Column, empty_label: str | None = None) -> Column:
    """Cleaned text without spaces, with ``identificada`` spelled ``noIdentificado``.

    When ``empty_label`` is given, an empty result becomes that label.
    """
    compact = F.replace(F.regexp_replace(clean_text(c), " ", ""), F.lit("identificada"),
                        F.lit("noIdentificado"))
    if empty_label is None:
        return compact
    return F.when(compact == "", F.lit(empty_label)).otherwise(compact)


def recode(c: Column, mapping: dict[str, str], null_to: str | None = None) -> Column:
    """Whole-value recoding; unmapped values pass through, null becomes ``null_to``."""
    out = F.when(c.isNull(), F.lit(null_to))
    for source, target in mapping.items():
        out = out.when(c == source, F.lit(target))
    return out.otherwise(c)
