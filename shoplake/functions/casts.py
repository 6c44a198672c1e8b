"""The warehouse conversion rules for integer and date text.

Both rules are plain Spark SQL expressions (regular expressions plus
``try_cast``), so they stay inside whole-stage code generation and never fail
a job on bad input: text that does not follow the rule becomes NULL and the
row is kept.

Integer rule: after trimming whitespace, an optional sign, digits and an
optional '.' with digits (at least one digit overall) give the value truncated
toward zero if it fits a signed 32-bit integer; anything else ('n/a', '1e2',
'0x10', '2147483648') is NULL.

Date rule: after trimming whitespace, 'YYYY-M-D' (one or two digit month and
day), optionally followed by a space or 'T' and any text, is that date if it
exists; 'YYYY-MM' and 'YYYY' mean the first day; anything else ('unknown',
'04.02.2026', '2026/02/04') is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace removed around ids, quantities and dates before conversion.
_EDGE_WHITESPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"

# A decimal number: optional sign, then digits with an optional fraction, or a bare fraction.
# It ends in \z, since $ also matches before a last line separator such as U+2028.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# An integer as the export normally writes it.
_PLAIN_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace (space, tab, line breaks)."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def to_int_rule(text: Column) -> Column:
    """Apply the integer rule to already-stripped text."""
    sign = F.regexp_extract(text, r"^([+-]?)", 1)
    whole = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    # A leading '0' makes '.5' and '-.5' valid integers (0) and keeps '0012' intact.
    truncated = F.concat(sign, F.lit("0"), whole).try_cast("int")
    return F.when(text.rlike(_DECIMAL_TEXT), truncated)


def cast_int(c: Column | str) -> Column:
    """Convert text to a 32-bit integer by the integer rule (NULL when it does not apply).

    Plain integer text (the common case) takes one pattern test and ``try_cast``,
    which alone would also drop control characters around the number.
    ``coalesce`` stops at the first non-NULL value, so only odd text pays for
    the full rule.
    """
    x = _col(c)
    return F.coalesce(F.when(x.rlike(_PLAIN_INTEGER), x.try_cast("int")), to_int_rule(strip_whitespace(x)))


def cast_date(c: Column | str) -> Column:
    """Convert text to a date by the date rule (NULL when it does not apply).

    ``try_cast`` implements the rule for text that starts with a four-digit
    year followed by '-' or the end; one anchored pattern guards it against
    the forms it would accept beyond the rule (signed or longer years).
    """
    x = _col(c)
    return F.when(x.rlike(r"^[ \t\n\r\f\x0B]*[0-9]{4}(-|[ \t\n\r\f\x0B]*$)"), x.try_cast("date"))
