"""Lenient text-to-value casts that never raise, whatever the ANSI setting.

Bad input becomes NULL, so cleaning can test the cast result. Every operator
that needs to know whether a measure is usable shares these expressions, so
they always agree on which rows are bad.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around measure text before it is cast.
_SPACE = " \t\n\r\f\u000b"

# Shape of text the double cast accepts: white space around a signed decimal
# number with an optional exponent (12, -3.5, .5, 4., 1e-3), or nan, inf,
# infinity (case-insensitive, inf signed).
DOUBLE_SHAPE = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|[+-]?inf|[+-]?infinity))\s*$"
# Shape of text the int cast accepts: white space around a signed integer with
# an optional fraction that is cut off (3, -2, 3.7, .5, 4.).
INT_SHAPE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
# The sign and the whole-number digits of an INT_SHAPE text.
INT_SIGN = r"^\s*([+-]?)"
INT_DIGITS = r"^\s*[+-]?(\d*)"

# Nothing may follow the day, not even a line break, which a plain cast would ignore.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
US_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Text with leading and trailing white space removed."""
    return F.btrim(_col(c), F.lit(_SPACE))


def lenient_double(c: Column | str) -> Column:
    """Double from text, or NULL unless the text is a number, NaN or Infinity (white space around ignored).

    One anchored pattern decides whether the text is acceptable, so forms
    Spark's own cast would also take (type suffixes such as 1d, hexadecimal
    floats) stay NULL; the cast itself ignores the surrounding white space.
    The expression is kept small on purpose: it is evaluated inside filters
    pushed into the scan, and whole-stage code must stay compact.
    """
    c = _col(c)
    return F.when(c.rlike(DOUBLE_SHAPE), c.try_cast("double"))


def lenient_int(c: Column | str) -> Column:
    """32-bit int from text, any fraction truncated toward zero, else NULL.

    Accepted: white space around a signed integer with an optional fraction
    (3, -2, 3.7, .5, 4.); exponents, hexadecimal, NaN and infinities are not
    integers, and values beyond 32 bits are NULL. Only text with a fraction
    needs its whole-number digits cut out.
    """
    c = _col(c)
    digits = F.regexp_extract(c, INT_DIGITS, 1)
    whole = F.concat(F.regexp_extract(c, INT_SIGN, 1), F.coalesce(F.nullif(digits, F.lit("")), F.lit("0")))
    return F.when(c.rlike(INT_SHAPE), F.coalesce(c.try_cast("int"), whole.try_cast("int")))


def iso_date(c: Column | str) -> Column:
    """Date from text written yyyy-MM-dd (a real calendar date), else NULL.

    Once the shape is known, a plain cast does, which is faster than parsing by a date format.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def us_date(c: Column | str) -> Column:
    """Date from text written M/d/yyyy (one or two digit month and day), else NULL.

    The parts are put in the order of a plain cast, which is faster than
    parsing by a date format.
    """
    c = _col(c)
    day = F.translate(F.substring_index(c, "/", 2), "/", "-")
    return F.when(c.rlike(US_DATE_PATTERN), F.concat(F.substring_index(c, "/", -1), F.lit("-"), day).try_cast("date"))


def parse_date(c: Column | str) -> Column:
    """Date from yyyy-MM-dd text, else from M/d/yyyy text, else NULL; text is not trimmed."""
    return F.coalesce(iso_date(c), us_date(c))
