"""Parsing of raw CSV text lines (the legacy feed) into complaint fields.

Each line is one record. A field is either bare (not starting with a double
quote, no comma) or quoted (from a double quote to the matching closing
quote, commas allowed, doubled quotes standing for one). One regular
expression takes the fields out of a line. If they don't add up to the whole
line again, its quoting is broken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicrate import presets

# Possessive quantifiers keep Java's matcher from recursing once per character
# on long fields; they accept exactly the same lines as the greedy forms.
_QUOTED = r'"(?:[^"]++|"")*+"'
_BARE = r'[^",][^,]*+'
_FIELD = f"(?:{_QUOTED}|{_BARE}|)"
# One field of a sound line: starts at the line start or after a comma, ends before a comma or the end.
FIELD_TOKEN = f"(?<=^|,){_FIELD}(?=,|\\z)"


def strip_line(col: Column | str) -> Column:
    """Drop a leading byte-order mark and one trailing carriage return."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.regexp_replace(c, "^\ufeff", ""), "\r\\z", "")


def tokenize(lines: DataFrame, header: str = ",".join(presets.RAW_FIELDS)) -> DataFrame:
    """The feed with ``tokens``, each line's fields as written, or NULL where the quoting is broken.

    Empty lines and header lines are left out.
    """
    text = strip_line("line")
    tokens = F.regexp_extract_all(text, F.lit(FIELD_TOKEN), 0)
    records = lines.where((text != "") & (text != header))
    cut = records.select(*lines.columns, text.alias("_text"), tokens.alias("tokens"))
    whole = F.array_join("tokens", ",") == F.col("_text")
    return cut.withColumn("tokens", F.when(whole, F.col("tokens"))).drop("_text")


def _unquoted(token: Column) -> Column:
    """A token with its enclosing quotes removed and doubled quotes undone; empty as NULL."""
    inner = F.regexp_replace(F.substring(token, F.lit(2), F.length(token) - 2), '""', '"')
    value = F.when(token.startswith('"'), inner).otherwise(token)
    return F.nullif(value, F.lit(""))


def parsed(tokenized: DataFrame, fields: Sequence[str] = presets.RAW_FIELDS,
           keep: Sequence[str] = ("source_file", "line_number")) -> DataFrame:
    """Lines with exactly the given fields as rows of them (untrimmed, empty as NULL) plus ``keep`` columns."""
    good = tokenized.where(F.size("tokens") == len(fields))
    values = good.select(*keep, F.transform("tokens", _unquoted).alias("_values"))
    return values.select(*keep, *[F.get(F.col("_values"), i).alias(f) for i, f in enumerate(fields)])


def malformed(tokenized: DataFrame, fields: Sequence[str] = presets.RAW_FIELDS,
              keep: Sequence[str] = ("source_file", "line_number")) -> DataFrame:
    """Lines that can't be parsed, with their field count (NULL if quoting is broken)."""
    count = F.when(F.col("tokens").isNotNull(), F.size("tokens"))
    return tokenized.where(F.coalesce(count != len(fields), F.lit(True))).select(
        *keep, count.cast("int").alias("field_count"), "line")
