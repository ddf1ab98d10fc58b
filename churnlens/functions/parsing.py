"""Parsers for the dirty scalar fields of the contract export.

All parsers are null-safe and never raise under ANSI mode: malformed text
becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# What reads as a number; casts alone also accept forms such as ``nan`` and ``12d``.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def null_sentinels(c: Column, pattern: str) -> Column:
    """The cell, or null when it is null, empty or contains ``pattern`` (case-sensitive)."""
    return F.when(c.isNull() | (c == "") | c.rlike(pattern), F.lit(None)).otherwise(c)


def to_number(c: Column) -> Column:
    """Numeric value of text, null when it does not read as a number."""
    return F.when(c.cast("string").rlike(NUMBER), c.try_cast("double"))


def iso_datetime(c: Column) -> Column:
    """Text starting ``yyyy-MM-dd`` read as a date-time; null for any other shape.

    The shape test comes first because a bare cast would read ``12345`` as a year.
    """
    return F.when(c.rlike(ISO_DATE_PREFIX), c.try_cast("timestamp_ntz"))


def is_null_or_iso_datetime(c: Column) -> Column:
    """True for a null cell or a valid ``yyyy-MM-dd...`` date-time; false for any other text."""
    return c.isNull() | iso_datetime(c).isNotNull()


def payment_day(c: Column) -> Column:
    """Day of month of a ``yyyy-MM-dd[ HH:mm:ss]`` date-time; null when missing or invalid."""
    shaped = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$")
    return F.dayofmonth(F.when(shaped, c.try_cast("timestamp_ntz")))


def status_prefix(c: Column) -> Column:
    """Text before the first ``-``, trimmed; the whole text when there is no ``-``."""
    return F.trim(F.substring_index(c, "-", 1))


def status_rest(c: Column) -> Column:
    """Text after the first ``-``, trimmed; null when there is no ``-``."""
    pos = F.instr(c, "-")
    return F.when(pos > 0, F.trim(F.substring(c, pos + 1, 1 << 30)))


def second_piece(c: Column, sep: str = "-") -> Column:
    """The piece between the first and second ``sep``, trimmed; null when there is no ``sep``."""
    return F.trim(F.get(F.split(c, sep, -1), 1))


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, floored (23:00 to 01:00 the next day is 0)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def instalment_parts(c: Column) -> tuple[Column, Column]:
    """Contract and instalment numbers of ``Contrato# n-Cuota# m``; nulls for another shape."""
    pattern = r"^Contrato# ([0-9]+)-Cuota# ([0-9]+)$"
    ok = c.rlike(pattern)
    contract = F.when(ok, F.regexp_extract(c, pattern, 1).try_cast("bigint"))
    instalment = F.when(ok, F.regexp_extract(c, pattern, 2).try_cast("int"))
    return contract, instalment


def period_dates(c: Column) -> tuple[Column, Column]:
    """Start and end dates of a ``d/M/yyyy - d/M/yyyy`` billing period, each null if invalid."""
    def side(i: int) -> Column:
        text = F.get(F.split(c, " - ", -1), i)
        return F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(text, "d/M/yyyy"))

    return side(0), side(1)


def leading_date(c: Column) -> Column:
    """First ten characters read as ``yyyy-MM-dd``; null when absent or invalid."""
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def usable_date_text(c: Column) -> Column:
    """Date text of at least ten characters, without a lower-case ``a``, that starts with a valid date."""
    return c.isNotNull() & (F.length(c) >= 10) & ~c.contains("a") & leading_date(c).isNotNull()
