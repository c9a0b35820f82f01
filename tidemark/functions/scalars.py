"""Column expressions shared by the jobs.

All of these are built from Spark's own functions, so they run inside
whole-stage code generation; none calls back into Python per row.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds with exactly ten digits: the only event times the feeds
# treat as valid (milliseconds and over-long values are rejected).
MIN_EPOCH_SECONDS = 1_000_000_000
MAX_EPOCH_SECONDS = 9_999_999_999


def _decimal_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII equivalent.

    Text parsers in the feeds accept any Unicode decimal digit, so values
    are normalised to ASCII before casting.  The table is derived from the
    Unicode database rather than listed by hand.
    """
    digits, ascii_digits = [], []
    for code in range(sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            digits.append(ch)
            ascii_digits.append(str(unicodedata.decimal(ch)))
    return "".join(digits), "".join(ascii_digits)


UNICODE_DIGITS, UNICODE_DIGIT_VALUES = _decimal_digit_tables()

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_epoch_seconds(ts: Column | str) -> Column:
    """True when ``ts`` is a ten-digit epoch second (null when ts is null)."""
    t = col_of(ts)
    return t.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def valid_ts_or_null(ts: Column | str) -> Column:
    """``ts`` when it is a valid epoch second, else null."""
    t = col_of(ts)
    return F.when(valid_epoch_seconds(t), t)


def ascii_digits(text: Column | str) -> Column:
    """Replace every non-ASCII decimal digit by its ASCII digit."""
    return F.translate(col_of(text), UNICODE_DIGITS, UNICODE_DIGIT_VALUES)


def is_integer_text(text: Column | str) -> Column:
    """True for an optional sign and decimal digits only, whatever the size of the number."""
    return ascii_digits(text).rlike(_INTEGER_PATTERN)


def strict_integer(text: Column | str, type_name: str = "int") -> Column:
    """Parse text that is an optional sign and decimal digits only.

    Padding, decimals, words and empty text give null, as do values that
    do not fit ``type_name`` (``int`` or ``bigint``).
    """
    return F.when(is_integer_text(text), ascii_digits(text).try_cast(type_name))


# Java's String.hashCode: h = 31*h + c over UTF-16 code units, kept modulo
# 2^32 and read as a signed 32-bit value.  ``{s}`` is the string argument.
# The text is cut into its code units once, so the work is linear in its length.
JAVA_STRING_HASH_SQL = (
    "CAST(pmod(aggregate("
    "regexp_extract_all(hex(encode({s}, 'UTF-16BE')), '....', 0), 0L, "
    "(h, unit) -> pmod(h * 31 + CAST(conv(unit, 16, 10) AS BIGINT), 4294967296L)"
    ") + 2147483648L, 4294967296L) - 2147483648L AS INT)"
)


def java_string_hash(column: str) -> Column:
    """Signed 32-bit Java ``String.hashCode`` of a string column."""
    return F.expr(JAVA_STRING_HASH_SQL.format(s=f"`{column}`"))


def split_tokens(text: Column | str) -> Column:
    """Split on the single space the way Java's ``split(" ")`` does.

    Leading and inner empty tokens are kept and trailing ones dropped: an
    empty line gives one empty token, a line of spaces only gives none.
    """
    t = col_of(text)
    trimmed = F.rtrim(t)
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units (an emoji counts 2)."""
    return (F.octet_length(F.encode(col_of(text), "UTF-16BE")) / 2).cast("int")


def null_text(c: Column | str) -> Column:
    """Text form of a value, writing null as the word ``null``."""
    return F.coalesce(col_of(c).cast("string"), F.lit("null"))


def reading_line(id_col="id", ts_col="ts", vc_col="vc") -> Column:
    """A reading as the text line ``id,ts,vc`` (nulls written as ``null``)."""
    return F.concat_ws(",", null_text(id_col), null_text(ts_col), null_text(vc_col))


def floor_to(value: Column | str, size: int) -> Column:
    """Start of the ``size``-wide bucket holding ``value`` (floored)."""
    v = col_of(value).cast("long")
    return v - F.pmod(v, F.lit(size).cast("long"))


def epoch_micros_floor_to_ts(ts: Column | str, size_seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``size_seconds`` since the epoch."""
    micros = F.unix_micros(col_of(ts))
    step = F.lit(size_seconds * 1_000_000).cast("long")
    return F.timestamp_micros(micros - F.pmod(micros, step))
