"""Ingestion, quarantine and normalization of raw complaint rows."""

from __future__ import annotations

import datetime as dt

from civicrate.operators import cleaning
from civicrate.plans import complaint_jobs
from civicrate.sources.tables import read_complaints
from tests.rows import header_row, raw_frame, raw_row


def _ingest(spark, rows, **kw):
    return cleaning.ingest_complaints(raw_frame(spark, rows), **kw)


def test_header_lines_are_skipped(spark):
    out = _ingest(spark, [header_row(), raw_row()]).collect()
    assert len(out) == 1 and out[0]["id"] == "1001"
    assert all(r["NTA"] != "NTA" for r in out)


def test_trimming_removes_control_characters_only(spark):
    row = raw_row(street_name="\tElm St \x01", NTA=" Elm Park ", zip=" 10001\t")
    out = _ingest(spark, [row]).first()
    assert out["street_name"] == "Elm St"
    assert out["NTA"] == " Elm Park"
    assert out["zip"] == "10001"


def test_unused_fields_are_dropped_even_when_blank(spark):
    out = _ingest(spark, [raw_row(unused_8="", unused_10=" ")]).collect()
    assert len(out) == 1
    assert "unused_8" not in out[0].asDict() and "unused_10" not in out[0].asDict()


def test_completeness_rule(spark):
    rows = [
        raw_row(line_number=2, zip=""),                 # blank zip: dropped
        raw_row(line_number=3, zip="\t"),               # lone tab: dropped
        raw_row(line_number=4, NTA=""),                 # trailing blank: kept
        raw_row(line_number=5, BBL="", NTA=" "),        # trailing blanks: kept
        raw_row(line_number=6, BBL=""),                 # blank BBL before NTA: dropped
        raw_row(line_number=7, street_number=""),       # blank first checked field: dropped
        raw_row(line_number=8, id=""),                  # id is not checked: kept
        raw_row(line_number=9, address="12 Elm St, Apt 3"),
    ]
    kept = {r["id"] if r["id"] else "blank": r for r in _ingest(spark, rows).collect()}
    lines = sorted(r["line_number"] for r in cleaning.ingest_complaints(
        raw_frame(spark, rows), keep=["line_number"]).collect())
    assert lines == [4, 5, 8, 9]
    assert kept["blank"]["id"] is None
    strict = sorted(r["line_number"] for r in cleaning.ingest_complaints(
        raw_frame(spark, rows), allow_trailing=False, keep=["line_number"]).collect())
    assert strict == [8, 9]


def test_address_with_comma_stays_in_its_column(spark):
    out = _ingest(spark, [raw_row(address="12 Elm St, Apt 3")]).first()
    assert out["address"] == "12 Elm St, Apt 3" and out["zip"] == "10001"


def test_quarantine_names_first_blank_field(spark):
    rows = [raw_row(line_number=2, zip="", BBL=""), raw_row(line_number=3, street_name=" "),
            raw_row(line_number=4, NTA=""), header_row()]
    q = {r["line_number"]: r["first_blank_field"]
         for r in cleaning.quarantine_incomplete(raw_frame(spark, rows)).collect()}
    assert q == {2: "zip", 3: "street_name"}


def test_ingest_quarantine_and_headers_partition_the_input(spark, small_dir):
    raw = read_complaints(spark, small_dir)
    headers = raw.filter(cleaning.header_line()).count()
    kept = cleaning.ingest_complaints(raw).count()
    rejected = cleaning.quarantine_incomplete(raw).count()
    assert kept + rejected + headers == raw.count()


def test_normalize_uppercases_and_splits_dates(spark):
    rows = [
        raw_row(line_number=2, street_name="Straße", date_received="07/04/2019 06:05:09 PM"),
        raw_row(line_number=3, id="1002", date_received="unknown"),
        raw_row(line_number=4, id="", NTA="Gone"),
    ]
    out = {r["id"]: r for r in cleaning.normalize_complaints(_ingest(spark, rows)).collect()}
    assert set(out) == {"1001", "1002"}
    a = out["1001"]
    assert (a["month"], a["day"], a["year"], a["time"]) == ("07", "04", "2019", "06:05:09")
    assert a["street_name"] == "STRASSE" and a["NTA"] == "ELM PARK NORTH"
    assert a["date_received"] == "07/04/2019 06:05:09 PM"
    b = out["1002"]
    assert (b["month"], b["day"], b["year"], b["time"]) == ("unknown", None, None, None)


def test_repeated_ids_stay_repeated(spark):
    rows = [raw_row(line_number=2), raw_row(line_number=3)]
    assert cleaning.normalize_complaints(_ingest(spark, rows)).count() == 2


def test_header_lines_must_match_exactly(spark):
    padded = tuple(" zip" if v == "zip" else v for v in header_row("f.csv"))
    assert _ingest(spark, [header_row("f.csv"), padded]).count() == 1


def test_receipt_time_parsing(spark):
    cases = {
        "07/04/2019 06:05:09 PM": dt.datetime(2019, 7, 4, 18, 5, 9),
        "07/04/2019 06:05:09 pm": dt.datetime(2019, 7, 4, 18, 5, 9),
        "12/01/2019 12:00:00 AM": dt.datetime(2019, 12, 1, 0, 0, 0),
        "12/01/2019 12:30:00 PM": dt.datetime(2019, 12, 1, 12, 30, 0),
        "02/30/2019 06:05:09 PM": None,
        "2019-07-04T18:05:09": None,
        "unknown": None,
        "07/04/2019 13:05:09 PM": None,
        "07/04/2019 06:05:60 PM": None,
        "07/04/2019 06:60:05 PM": None,
    }
    rows = [raw_row(line_number=i, id=str(i), date_received=s) for i, s in enumerate(cases, 2)]
    timed = cleaning.with_receipt_time(cleaning.normalize_complaints(_ingest(spark, rows)))
    got = {r["date_received"]: r["received_at"] for r in timed.collect()}
    assert got == cases
    assert dict(timed.dtypes)["received_at"] == "timestamp_ntz"


def test_dedup_exact_keeps_one_row_per_line(spark):
    rows = [raw_row(line_number=2), raw_row(line_number=2), raw_row(line_number=3)]
    assert cleaning.dedup_exact(raw_frame(spark, rows)).count() == 2


def test_ingest_job_matches_its_sql(spark, small_dir):
    from civicrate.plans.complaint_sql import INGEST_COMPLAINTS_SQL
    from tests.conftest import as_bag, duck_views

    got = as_bag(complaint_jobs.ingest_complaints(spark, small_dir).collect())
    want = as_bag(duck_views(small_dir).execute(INGEST_COMPLAINTS_SQL).fetchall())
    assert got == want
