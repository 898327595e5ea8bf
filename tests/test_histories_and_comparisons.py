"""Jobs that compare areas, follow buildings and merge feeds, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import numpy as np
import pytest

from civicrate import presets
from civicrate.operators import cleaning
from civicrate.plans import complaint_jobs, file_jobs, study_jobs
from civicrate.sources.tables import read_complaints


@pytest.fixture(scope="module")
def export(spark, small_dir):
    """The latest version of each exported complaint, by number."""
    rows = cleaning.ingest_complaints(read_complaints(spark, small_dir), keep=cleaning.LINEAGE).collect()
    dated = {r.source_file: re.search(r"(\d{8})\.csv$", r.source_file)[1] for r in rows}
    latest = {}
    for r in sorted(rows, key=lambda r: (dated[r.source_file], r.source_file, r.line_number)):
        if r.id is not None:
            latest[r.id] = r
    return latest


@pytest.fixture(scope="module")
def rates(spark, small_dir):
    return study_jobs.area_rates(spark, small_dir).toPandas()


def received(text):
    try:
        return dt.datetime.strptime(text or "", "%m/%d/%Y %I:%M:%S %p").date()
    except ValueError:
        return None


def test_repeat_complaint_buildings(spark, small_dir, export):
    by_building = defaultdict(list)
    for r in export.values():
        if r.BIN is not None:
            by_building[r.BIN].append(r)
    want = {}
    for building, rows in by_building.items():
        if len(rows) > 1:
            dates = [d for r in rows if (d := received(r.date_received))]
            kinds = {r.complaint_type.upper() for r in rows if r.complaint_type is not None}
            want[building] = (len(rows), len(kinds), min(dates, default=None), max(dates, default=None))
    got = {r[0]: tuple(r[1:]) for r in complaint_jobs.repeat_complaint_buildings(spark, small_dir).collect()}
    assert got == want and got


def test_merged_history_prefers_the_export(spark, small_dir, export):
    legacy = {}
    for r in sorted(file_jobs.ingest_complaint_lines(spark, small_dir).collect(), key=lambda r: (r.source_file, r.line_number)):
        if r.id is not None:
            legacy[r.id] = r
    got = {r.id: r for r in file_jobs.merge_complaint_feeds(spark, small_dir).collect()}
    assert set(got) == set(export) | set(legacy)
    for number, r in got.items():
        source = export.get(number) or legacy[number]
        assert all(r[c] == source[c] for c in (*presets.INGESTED_FIELDS, *cleaning.LINEAGE))
        assert (r.in_export, r.in_legacy) == (number in export, number in legacy)


def test_lookup_finds_the_complaints_of_both_feeds(spark, small_dir):
    legacy = {r.id for r in file_jobs.ingest_complaint_lines(spark, small_dir).collect()} - {None}
    exported = complaint_jobs.ingest_complaints(spark, small_dir).collect()
    got = file_jobs.cluster_ingested_by_id_lookup(spark, small_dir).collect()
    assert sorted(map(str, got)) == sorted(str(r) for r in exported if r.id in legacy)


def test_areas_against_their_borough(spark, small_dir, rates):
    rows = study_jobs.areas_vs_borough(spark, small_dir).collect()
    assert len(rows) == len(rates)
    for r in rows:
        own = rates[rates.Borough == r.Borough].complaints_per_capita
        if r.complaints_per_capita is None:
            assert r.ratio is None and r.rank_in_borough is None
        else:
            assert r.rank_in_borough == 1 + (own > r.complaints_per_capita).sum()
            assert r.ratio == pytest.approx(r.complaints_per_capita / r.borough_complaints_per_capita)


def test_correlations(spark, small_dir, rates):
    rows = study_jobs.rate_correlations(spark, small_dir).collect()
    assert len(rows) == 65
    for r in rows:
        if r.factor in rates:
            both = rates[[r.rate, r.factor]].astype(float).dropna()
            assert r.areas == len(both)
            if r.correlation is not None:
                assert r.correlation == pytest.approx(np.corrcoef(both[r.rate], both[r.factor])[0, 1], abs=1e-9)


def test_regression_from_a_file_and_on_held_out_boroughs(spark, small_dir):
    from_file = {r.feature: r.coefficient for r in study_jobs.rate_regression_from_csv(spark, small_dir).collect()}
    direct = {r.feature: r.coefficient for r in study_jobs.rate_regression_converged(spark, small_dir).collect()}
    assert from_file == pytest.approx(direct, abs=1e-9)
    held_out = study_jobs.regression_held_out_boroughs(spark, small_dir).collect()
    assert len({r.fit_areas + r.test_areas for r in held_out}) == 1
    assert all(r.rmse >= 0 and r.baseline_rmse >= 0 for r in held_out)
