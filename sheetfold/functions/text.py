"""Text rules of the record merge, as JVM-side Column expressions.

All of them are built-in Spark functions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a workbook decoder reports as missing values.  A cell equal
# to one of them, exactly (case and padding count), is null.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# The 29 code points that count as whitespace when names are stripped and
# request lines are cut into tokens: U+0009-U+000D, U+001C-U+0020, U+0085,
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# Zero-width space and U+FEFF are not whitespace.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression character class.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

_BIG = 1 << 30


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c, tokens=NULL_TOKENS) -> Column:
    """The cell text, or null when it equals a null token exactly."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def null_tokens_in_array(c, tokens=NULL_TOKENS) -> Column:
    """Apply ``null_if_token`` to every element of an array of cell texts."""
    return F.transform(_col(c), lambda x: null_if_token(x, tokens))


def strip_whitespace(c) -> Column:
    """Remove leading and trailing whitespace (the 29 code points); inner runs stay."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def capitalize_name(c) -> Column:
    """First character in title case and every other character in lower case.

    Only the first character of the whole text is raised (``MARY ANN`` gives
    ``Mary ann``).  Full Unicode mappings apply: a leading ``ß`` gives ``Ss``
    and a final sigma lower-cases to ``ς``.  The rest is taken from the
    lower-cased whole text, after skipping as many characters as the
    lower-cased first character occupies, so context rules such as the final
    sigma see the full word.
    """
    c = _col(c)
    first = F.substring(c, 1, 1)
    lowered = F.lower(c)
    return F.concat(F.initcap(first), F.substring(lowered, F.length(F.lower(first)) + 1, F.lit(_BIG)))


def blank_to_null(c) -> Column:
    """Null when the text is null or empty, else the text."""
    return F.nullif(_col(c), F.lit(""))


def clean_name(c) -> Column:
    """Strip, capitalize, and turn an empty result into null."""
    return blank_to_null(capitalize_name(strip_whitespace(c)))


def full_name_key(first, last) -> Column:
    """First name, one space, last name; a null name counts as empty."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def snake_case(header: str) -> str:
    """Column name for a standard header: lower case, other runs one underscore."""
    return re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")


_DAY_MICROS = 86_400_000_000


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_DAY_MICROS)).cast("int"))


def utc_midnight(day) -> Column:
    """The instant a UTC calendar day starts."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("bigint") * F.lit(_DAY_MICROS))
