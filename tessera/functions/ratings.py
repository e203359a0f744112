"""Column expressions for comma-separated rating lines (``user,movie,rating,epoch_seconds``).

Fields are taken by position and as exact text: no quoting, trimming or header handling.
Three parsing rules exist because the jobs disagree on what a rating is:

- ``clean_line_rating``: the clean rule, a half-star rating 0.5..5.0 and numeric ids and time;
- ``lenient_int_rating``: an optionally signed ASCII integer, anything else is 0 and flagged;
- ``strict_decimal_rating``: any decimal number, anything else fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import strip_one_cr

ASCII_DIGITS = r"^[0-9]+\z"
# A clean line: digits, digits, digits with an optional fraction, digits; one trailing CR.
CLEAN_LINE = r"^[0-9]+,[0-9]+,([0-9]+(?:\.[0-9]+)?),[0-9]+\r?\z"
HALF_STARS = [i / 2 for i in range(1, 11)]
HALF_STAR_TEXT = r"^[0-9]+(\.[0-9]+)?\z"
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*\z"
HEADER_FIRST_FIELDS = ("userid", "user")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields(line) -> Column:
    """ARRAY of the comma-separated parts of a line after dropping one trailing CR;
    empty parts are kept, so the array size is the number of fields."""
    return F.split(strip_one_cr(line), ",", -1)


def field(parts, n: int) -> Column:
    """The n-th field (1-based) as exact text, null when the line has fewer fields."""
    return F.get(_col(parts), n - 1)


def nonempty(c) -> Column:
    """The value, or null when it is the empty string."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def half_star_value(text) -> Column:
    """The rating as DOUBLE when the text is ASCII digits with an optional fraction and the
    value is a multiple of 0.5 within 0.5..5.0, else null."""
    c = _col(text)
    value = F.when(c.rlike(HALF_STAR_TEXT), c.try_cast("double"))
    ok = (value >= 0.5) & (value <= 5.0) & (F.floor(value * 2) == value * 2)
    return F.when(ok, value)


def clean_line_rating(line) -> Column:
    """The rating of a clean line as DOUBLE, else null. One regular expression checks
    the whole line (field count, numeric ids and time, the rating's shape) and captures
    the rating; the value must be one of the half stars 0.5..5.0."""
    value = F.regexp_extract(_col(line), CLEAN_LINE, 1).try_cast("double")
    return F.when(value.isin(*HALF_STARS), value)


def is_clean_line(line) -> Column:
    """True for a clean line (see :func:`clean_line_rating`), false otherwise."""
    value = F.regexp_extract(_col(line), CLEAN_LINE, 1).try_cast("double")
    return F.coalesce(value.isin(*HALF_STARS), F.lit(False))


def lenient_int_rating(text) -> Column:
    """The rating as INT when it is an optionally signed ASCII integer fitting 32 bits,
    else null (callers turn null into 0 and flag the line)."""
    c = _col(text)
    return F.when(c.rlike(SIGNED_INTEGER), c.try_cast("int"))


def strict_decimal_rating(text) -> Column:
    """The rating as DOUBLE when it is a decimal number (surrounding blanks, sign,
    fraction and exponent allowed), else null."""
    c = _col(text)
    return F.when(c.rlike(DECIMAL_NUMBER), F.trim(c, F.lit(" \t\n\u000b\f\r")).try_cast("double"))
