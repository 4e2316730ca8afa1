"""Column expressions that read delivered text into typed values.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation and never fails a job on dirty input: unreadable text becomes
null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters ignored around a value.
WHITE_SPACE = " \t\n\r\f\v"

# A decimal number with optional sign, fraction and exponent, or the NaN and
# Infinity words; anything else (hex, type suffixes, other words) is unreadable.
NUMBER_PATTERN = r"^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$"


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_day(text: Column) -> Column:
    """Text to a date, or null when unreadable.

    Accepts a four-digit year optionally followed by ``-month`` and ``-day``
    of one or two digits (missing parts are 1), ignoring surrounding white
    space and anything after a full date that starts with a space or ``T``.
    ``2016-3-7`` is read; ``03/04/2019``, ``2016-02-30`` and empty text are not.
    Spark's own cast does the calendar work; the guard narrows the year to
    exactly four digits with no sign.
    """
    t = _trimmed(text)
    four_digit_year = F.substring(t, 1, 1).between("0", "9") & ~F.substring(t, 5, 1).between("0", "9")
    return F.when(four_digit_year, t.try_cast("date"))


def parse_measure(text: Column) -> Column:
    """Text to a 32-bit float (nearest float), or null when unreadable.

    Of texts with nothing but digits, points and signs, the cast reads just
    those that fit the pattern, so only others are matched against it.
    """
    t = _trimmed(text)
    plain = F.translate(t, "0123456789.+-", "") == ""
    return F.when(plain | t.rlike(NUMBER_PATTERN), t.try_cast("float"))


def parse_clock(text: Column) -> Column:
    """A clock time ``hhmm`` from 0000 to 2359 as minutes of the day, or null when unreadable."""
    t = _trimmed(text)
    minutes = F.substring(t, 1, 2).try_cast("int") * 60 + F.substring(t, 3, 2).try_cast("int")
    return F.when(t.rlike("^([01][0-9]|2[0-3])[0-5][0-9]$"), minutes)


def local_midnight_epoch(day: Column, time_zone: str) -> Column:
    """Epoch seconds of the midnight that starts ``day`` in ``time_zone``.

    Independent of the session time zone, and honours summer time.
    """
    utc_midnight = F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)
    return F.unix_seconds(F.to_utc_timestamp(utc_midnight, time_zone))


def local_day(epoch_seconds: Column, time_zone: str) -> Column:
    """The date in ``time_zone`` at that moment, whatever the session time zone."""
    shifted = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), time_zone))
    return F.date_from_unix_date(F.floor(shifted / 86400).cast("int"))
