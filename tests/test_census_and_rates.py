"""Race and age profiles, the name join, rates and scaling on hand-computed cases."""

from __future__ import annotations

import pytest

from civicrate import presets
from civicrate.operators import rates
from civicrate.sources.tables import CENSUS_SCHEMA


def _census_row(name="Elm Park (North)", borough="Ashmoor", pop1=100, pop2=100, bins=None, groups=None, geo="G1"):
    bins = bins if bins is not None else [0] * 18
    groups = groups if groups is not None else [0] * 11
    return (geo, name, borough, pop1, *bins, pop2, *groups)


def _frame(spark, rows):
    return spark.createDataFrame(rows, CENSUS_SCHEMA)


def _groups(**kw):
    return [kw.get(g, 0) for g in presets.RACE_GROUPS]


AGE_CASES = {
    "even": (180, [10] * 18),
    "young": (100, [100] + [0] * 17),
    "old": (100, [0] * 17 + [100]),
    "split": (100, [50] + [0] * 16 + [50]),
    "short": (100, [10, 10, 10, 10] + [0] * 14),
}


def test_name_matching_rules(spark):
    profile = spark.createDataFrame([("Elm Park (North)", "Ashmoor", 10)], "Neighborhood string, Borough string, TotalPopulation long")
    counts = spark.createDataFrame([("ELM PARK NORTH", 5), ("ELM PARK", 7), (None, 3)], "NTA string, total_complaints long")
    joined = rates.join_on_name(profile, counts).collect()
    assert [(r["Neighborhood"], r["NTA"], r["total_complaints"]) for r in joined] == [
        ("ELM PARK NORTH", "ELM PARK NORTH", 5)]


def test_min_max_scaling(spark):
    df = spark.createDataFrame([(0.01,), (0.02,), (0.05,), (None,)], "x double")
    got = sorted((r["s"] for r in rates.min_max_scale(df, "x", "s").collect()), key=lambda v: (v is None, v))
    assert got[:3] == pytest.approx([0.0, 0.25, 1.0]) and got[3] is None
    flat = spark.createDataFrame([(0.3,), (0.3,)], "x double")
    assert [r["s"] for r in rates.min_max_scale(flat, "x", "s").collect()] == [None, None]
    empty = spark.createDataFrame([], "x double")
    assert rates.min_max_scale(empty, "x", "s").count() == 0


def test_area_rates_laws(spark, small_dir):
    from civicrate.plans.study_jobs import area_rates_frame

    out = area_rates_frame(spark, small_dir)
    scaled = [r[0] for r in out.select(presets.REGRESSION_LABEL).collect() if r[0] is not None]
    assert scaled and min(scaled) == 0.0 and max(scaled) == 1.0


def test_borough_mismatches(spark):
    normalized = spark.createDataFrame(
        [("ELM PARK NORTH", "ASHMOOR"), ("ELM PARK NORTH", "DUNMERE"), ("ELM PARK NORTH", "DUNMERE"),
         ("OAK", "DUNMERE"), (None, "ASHMOOR"), ("ELM PARK NORTH", None)],
        "NTA string, borough string")
    cen = spark.createDataFrame([("Elm Park (North)", "Ashmoor"), ("Oak", "Dunmere")], "GeogName string, Borough string")
    got = [tuple(r) for r in rates.borough_mismatches(normalized, cen).collect()]
    assert got == [("ELM PARK NORTH", "DUNMERE", "Ashmoor", 2)]
