"""String column expressions used by cleaning and name matching.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 (control characters and the plain space),
# stripped from both ends of a field; U+00A0 and other white space are kept.
CONTROL_CHARS = "".join(chr(i) for i in range(0x21))


def trim_control(col: Column | str) -> Column:
    """Strip characters U+0000..U+0020 from both ends (``F.trim`` keeps tabs).

    Most values need no trimming, so the trim runs only when the first
    character or the last byte is in that range (in UTF-8 such a byte is
    always a whole character; the byte test avoids walking the string).
    """
    c = _c(col)
    space = F.lit(" ")
    last_byte = F.substring(c.cast("binary"), -1, 1)
    padded = (F.substring(c, 1, 1) <= space) | (last_byte <= F.lit(bytearray(b" ")))
    return F.when(padded, F.btrim(c, F.lit(CONTROL_CHARS))).otherwise(c)


def is_blank(col: Column | str) -> Column:
    """True for NULL, empty or all-control text (U+0000..U+0020 only).

    Only text that starts in that range is looked at as a whole.
    """
    c = _c(col)
    return F.when(F.substring(c, 1, 1) <= " ", F.btrim(c, F.lit(CONTROL_CHARS)) == "").otherwise(c.isNull())


def clean_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The fields trimmed, with blanks as NULL.

    Blanks are replaced in a step of their own, so that each trim runs once.
    """
    trimmed = df.withColumns({f: trim_control(f) for f in fields})
    return trimmed.withColumns({f: F.when(F.col(f) != "", F.col(f)) for f in fields})


def strip_parens(col: Column | str) -> Column:
    """Delete '(' and ')' and keep the text between them."""
    return F.translate(_c(col), "()", "")


def census_name_key(col: Column | str) -> Column:
    """Join key of a census area name: uppercased, parentheses deleted, untrimmed."""
    return strip_parens(F.upper(_c(col)))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
