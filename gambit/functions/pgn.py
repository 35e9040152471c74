"""Column builders that read PGN record text.

Every function here returns a Spark ``Column`` built only from built-in
expressions, so extraction runs inside whole-stage code generation and never
leaves the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from gambit import schema

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; surrounding white space is allowed.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_value(record: Column | str, name: str) -> Column:
    """Value of tag ``name`` by the archive's lookup rule.

    Find the first occurrence of ``name`` anywhere in the record (even inside
    another tag's value), skip to the next double quote and take the text up to
    the following one. Text holding a line feed gives ``?``; a missing name, or
    fewer than two quotes after it, gives NULL.
    """
    # The leftmost match starts at the first occurrence of the name whenever two
    # quotes follow it, and no later occurrence can match when they do not.
    match = F.regexp_substr(_col(record), F.lit(re.escape(name) + '[^"]*"[^"]*"'))
    value = F.substring_index(F.substring_index(match, '"', 2), '"', -1)
    return F.when(value.contains("\n"), F.lit(schema.UNKNOWN)).otherwise(value)


def header_tag(record: Column | str, name: str) -> Column:
    """Value of the first line that starts with ``[name "``.

    The value runs to the next double quote on that line; NULL when no line
    starts with the tag or its line has no closing quote. A tag name inside
    another tag's value never matches.
    """
    record = _col(record)
    prefix = "[" + name + ' "'
    line = F.regexp_substr(record, F.lit("(?md)^" + re.escape(prefix) + "[^\n]*"))
    rest = F.substr(line, F.lit(len(prefix) + 1))
    return F.when(rest.contains('"'), F.substring_index(rest, '"', 1))


def tempo(record: Column | str) -> Column:
    """Speed class from the text before the record's first ``]``.

    The first of UltraBullet, Bullet, Blitz, Classical found there wins, else
    ``?``; NULL when the record has no ``]``.
    """
    record = _col(record)
    head = F.substring_index(record, "]", 1)
    chain = None
    for word in schema.TEMPOS:
        chain = (F.when if chain is None else chain.when)(head.contains(word), F.lit(word))
    return F.when(F.instr(record, "]") > 0, chain.otherwise(F.lit(schema.UNKNOWN)))


def is_decimal(text: Column) -> Column:
    """True when ``text`` is a decimal number (see ``DECIMAL_PATTERN``)."""
    return text.rlike(DECIMAL_PATTERN)


def rating(text: Column | str) -> Column:
    """Numeric rating from a rating tag value: 0 when it holds ``?``.

    NULL when the value is missing or is not a decimal number.
    """
    text = _col(text)
    return (
        F.when(text.contains(schema.UNKNOWN), F.lit(0.0))
        .when(is_decimal(text), F.trim(text).try_cast("double"))
    )


def rating_known(text: Column | str) -> Column:
    """True exactly when the value is present and holds no ``?``."""
    text = _col(text)
    return F.coalesce(~text.contains(schema.UNKNOWN), F.lit(False))


def rating_usable(text: Column | str) -> Column:
    """True when the value either holds ``?`` or is a decimal number."""
    text = _col(text)
    return F.coalesce(text.contains(schema.UNKNOWN) | is_decimal(text), F.lit(False))


def rating_band(white_text: Column, black_text: Column, white: Column, black: Column) -> Column:
    """Band of the unrounded mean rating; ``?`` if either text holds ``?``."""
    mean = (white + black) / 2
    chain = None
    for bound, label in schema.RATING_BANDS:
        chain = (F.when if chain is None else chain.when)(mean < bound, F.lit(label))
    return F.when(
        white_text.contains(schema.UNKNOWN) | black_text.contains(schema.UNKNOWN),
        F.lit(schema.UNKNOWN),
    ).otherwise(chain.otherwise(F.lit(schema.TOP_BAND)))


def rating_gap(white_text: Column, black_text: Column, white: Column, black: Column) -> Column:
    """Stronger side and size of the rating gap; ``?`` if either text holds ``?``."""
    gap = F.abs(white - black)
    stronger = F.when(white > black, F.lit("White")).otherwise(F.lit("Black"))
    size = None
    for bound, label in schema.GAP_SIZES:
        size = (F.when if size is None else size.when)(gap < bound, F.lit(label))
    size = size.otherwise(F.lit(schema.LARGEST_GAP))
    return (
        F.when(
            white_text.contains(schema.UNKNOWN) | black_text.contains(schema.UNKNOWN),
            F.lit(schema.UNKNOWN),
        )
        .when(gap < 100, F.lit(schema.EVEN_GAP))
        .otherwise(F.concat(stronger, size))
    )


def text_score(record: Column | str) -> Column:
    """White's score by substring search of the whole record.

    1 if ``1-0`` occurs anywhere (player names included), else 0.5 if
    ``1/2-1/2`` occurs, else 0 (unfinished games included).
    """
    record = _col(record)
    return (
        F.when(record.contains("1-0"), F.lit(1.0))
        .when(record.contains("1/2-1/2"), F.lit(0.5))
        .otherwise(F.lit(0.0))
    )


def result_tag_score(result: Column | str) -> Column:
    """White's score from a Result tag value; NULL for any other value."""
    result = _col(result)
    return (
        F.when(result == "1-0", F.lit(1.0))
        .when(result == "0-1", F.lit(0.0))
        .when(result == "1/2-1/2", F.lit(0.5))
    )


def outcome_flags(score: Column) -> dict[str, Column]:
    """One-hot outcome counts that follow a score column."""
    return {
        "white_win_count": (score == 1.0).cast("long"),
        "draw_count": (score == 0.5).cast("long"),
        "black_win_count": ((score != 1.0) & (score != 0.5)).cast("long"),
    }


def _int_part(text: Column, pos: int, n: int) -> Column:
    return F.substr(text, F.lit(pos), F.lit(n)).cast("int")


def utc_start(date_text: Column, time_text: Column) -> Column:
    """UTC timestamp from ``YYYY.MM.DD`` and ``HH:MM:SS`` texts; NULL if invalid.

    Built with an explicit UTC zone, so the result does not depend on the
    session time zone.
    """
    ok = date_text.rlike(r"^\d{4}\.\d{2}\.\d{2}$") & time_text.rlike(r"^\d{2}:[0-5]\d:[0-5]\d\z")
    ts = F.try_make_timestamp(
        _int_part(date_text, 1, 4),
        _int_part(date_text, 6, 2),
        _int_part(date_text, 9, 2),
        _int_part(time_text, 1, 2),
        _int_part(time_text, 4, 2),
        _int_part(time_text, 7, 2).cast("decimal(8,6)"),
        F.lit("UTC"),
    )
    return F.when(ok, ts)


def utc_month(date_text: Column) -> Column:
    """``YYYY-MM`` of a valid ``YYYY.MM.DD`` date text."""
    return F.concat(F.substr(date_text, F.lit(1), F.lit(4)), F.lit("-"), F.substr(date_text, F.lit(6), F.lit(2)))


def hour_floor(ts: Column) -> Column:
    """Timestamp truncated to the hour in UTC, independent of the session zone."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def archive_month(archive: Column | str) -> Column:
    """The ``YYYY-MM`` in an archive file name, NULL if absent."""
    m = F.regexp_extract(_col(archive), r"(\d{4}-\d{2})", 1)
    return F.when(m != "", m)
