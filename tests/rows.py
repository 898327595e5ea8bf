"""Builders of small raw complaint rows for tests (all values made up for the tests)."""

from __future__ import annotations

from civicrate import presets
from civicrate.sources.tables import COMPLAINTS_SCHEMA

BASE = {
    "id": "1001", "street_number": "12", "street_name": "Elm St", "address": "12 Elm St",
    "zip": "10001", "borough": "Ashmoor", "complaint_type": "Mold", "complaint_descriptor": "Mold In Bathroom",
    "unused_8": "Open", "date_received": "07/04/2019 06:05:09 PM", "unused_10": "07/20/2019",
    "latitude": "40.7", "longitude": "-73.9", "community_board": "101", "council_district": "1",
    "census_tract": "10", "BIN": "1000001", "BBL": "1000010001", "NTA": "Elm Park North",
    "source_file": "export_000_20200101.csv", "line_number": 2,
}


def raw_row(**changes):
    rec = dict(BASE, **changes)
    return tuple(rec[f.name] for f in COMPLAINTS_SCHEMA.fields)


def header_row(source_file="export_000_20200101.csv"):
    rec = {f: f for f in presets.RAW_FIELDS}
    rec.update(source_file=source_file, line_number=1)
    return tuple(rec[f.name] for f in COMPLAINTS_SCHEMA.fields)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, COMPLAINTS_SCHEMA)
