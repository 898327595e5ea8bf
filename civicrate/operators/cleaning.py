"""Cleaning of raw complaint records.

Ingestion trims each field of control characters, drops the two unused
fields and rejects records whose blank fields are not all at the end; the
rejected records can be listed with the first offending field. Normalization
names, uppercases and date-splits the ingested records.

Everything here is a projection or a filter: no shuffle, so the stages
pipeline into the scan and scale with the number of input splits.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicrate import presets
from civicrate.functions.dates import parse_received, split_datetime
from civicrate.functions.text import clean_fields, is_blank

LINEAGE = ("source_file", "line_number")


def header_line(fields: Sequence[str] = presets.RAW_FIELDS) -> Column:
    """True for a header line: every field equals its column name."""
    return F.coalesce(
        reduce(lambda a, b: a & b, [F.col(f) == f for f in fields]),
        F.lit(False),
    )


def drop_header_lines(raw: DataFrame, fields: Sequence[str] = presets.RAW_FIELDS) -> DataFrame:
    return raw.filter(~header_line(fields))


def complete(fields: Sequence[str], allow_trailing: bool = True) -> Column:
    """Whether the raw fields hold no blank, or with ``allow_trailing`` none before a filled one.

    The fields are walked as an array, which keeps the generated code small
    enough for the JVM to compile.
    """
    values = F.array(*fields)
    if not allow_trailing:
        return ~F.exists(values, is_blank)
    blank_seen, filled_after_blank = F.lit(1), F.lit(2)

    def step(state: Column, value: Column) -> Column:
        return (F.when(is_blank(value), F.greatest(state, blank_seen))
                .when(state > 0, filled_after_blank).otherwise(state))

    return F.aggregate(values, F.lit(0), step) < filled_after_blank


def first_blank_field(fields: Sequence[str]) -> Column:
    """Name of the first blank raw field, NULL if none."""
    return F.coalesce(*[F.when(is_blank(f), F.lit(f)) for f in fields])


def _data_lines(raw: DataFrame) -> DataFrame:
    return drop_header_lines(raw)


def ingest_complaints(raw: DataFrame, allow_trailing: bool = True,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Raw 19-field export rows → trimmed 17-field records.

    Header lines are dropped, ``unused_8`` and ``unused_10`` are dropped, and
    a record with a blank field followed by a filled one is rejected (with
    ``allow_trailing=False`` any blank rejects it). The id is never checked.
    Repeated rows and ids are all kept. ``keep`` names extra columns (such as
    ``source_file`` and ``line_number``) to carry through unchanged.
    """
    kept = _data_lines(raw).filter(complete(presets.CHECKED_FIELDS, allow_trailing))
    return clean_fields(kept.select(*presets.INGESTED_FIELDS, *keep), presets.INGESTED_FIELDS)


def quarantine_incomplete(raw: DataFrame, allow_trailing: bool = True) -> DataFrame:
    """The non-header rows that ingestion rejects, with the first blank field."""
    rejected = _data_lines(raw).filter(~complete(presets.CHECKED_FIELDS, allow_trailing))
    named = rejected.select(
        "source_file", "line_number", "id", first_blank_field(presets.CHECKED_FIELDS).alias("first_blank_field"))
    return clean_fields(named, ["id"])


def uppercase_fields(df: DataFrame, fields: Sequence[str] = presets.UPPERCASED_FIELDS) -> DataFrame:
    """Uppercase with the full Unicode mapping (ß becomes SS)."""
    return df.withColumns({f: F.upper(f) for f in fields})


def normalize_complaints(ingested: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Ingested records → named, uppercased, date-split records.

    Rows with a NULL id are dropped (they could never be matched by id);
    every other row is kept, so an id on k rows stays k rows.
    """
    parts = split_datetime("date_received")
    return (
        ingested.filter(F.col("id").isNotNull())
        .select(
            *[F.upper(f).alias(f) if f in presets.UPPERCASED_FIELDS else F.col(f)
              for f in presets.INGESTED_FIELDS],
            *[parts[p].alias(p) for p in presets.DATE_PARTS],
            *keep,
        )
    )


def with_receipt_time(normalized: DataFrame) -> DataFrame:
    """id, NTA, complaint_type and date_received plus the parsed receipt time."""
    return normalized.select(
        "id", "NTA", "complaint_type", "date_received",
        parse_received("date_received").alias("received_at"),
    )


def dedup_exact(raw: DataFrame, columns: Sequence[str] = (*LINEAGE, *presets.RAW_FIELDS)) -> DataFrame:
    """One row per landed line, with ``columns``, which name its file and number.

    Copies of a line are identical, so distinct rows are distinct lines.
    """
    return raw.select(*columns).distinct()
