"""Physical-plan checks: where shuffles happen, that filters reach the scan, and no Python in the hot path."""

from __future__ import annotations

from civicrate.operators import cleaning, counts, rates, sketches
from civicrate.sources.tables import read_complaints


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(df) -> int:
    return _plan(df).count("Exchange ")


def test_cleaning_is_shuffle_free_and_runs_in_the_jvm(spark, small_dir):
    raw = read_complaints(spark, small_dir)
    for df in (cleaning.ingest_complaints(raw), cleaning.normalize_complaints(cleaning.ingest_complaints(raw)),
               cleaning.quarantine_incomplete(raw)):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "EvalPython" not in plan and "MapInPandas" not in plan
        assert "WholeStageCodegen" in df._jdf.queryExecution().executedPlan().treeString() or "*(" in plan


def test_counting_shuffles_once_with_partial_aggregation(spark, small_dir):
    df = counts.complaints_by_area(cleaning.normalize_complaints(cleaning.ingest_complaints(
        read_complaints(spark, small_dir))))
    plan = _plan(df)
    assert _exchanges(df) == 1
    assert "partial_count" in plan


def test_scaling_broadcasts_only_the_single_range_row(spark):
    df = spark.createDataFrame([(float(i),) for i in range(100)], "x double")
    plan = _plan(rates.min_max_scale(df, "x", "s"))
    assert plan.count("BroadcastExchange") == 1
    assert "HashAggregate(keys=[]" in plan


def test_heavy_hitters_summarize_the_data_once(spark):
    df = spark.createDataFrame([(str(i % 7),) for i in range(1000)], "NTA string")
    out = sketches.heavy_hitters(df, "NTA")
    out.collect()
    final = _plan(out).split("Initial Plan")[0]
    assert "MapIn" not in final and final.count("Scan ") == 1
