"""Laws that tie the jobs together, checked on the smallest landed tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from civicrate.operators import cleaning, counts, rates
from civicrate.plans import complaint_jobs, study_jobs
from civicrate.sources.tables import read_complaints


@pytest.fixture(scope="module")
def normalized(spark, small_dir):
    return cleaning.normalize_complaints(cleaning.ingest_complaints(read_complaints(spark, small_dir))).cache()


def test_area_totals_sum_to_normalized_rows(normalized):
    by_area = counts.complaints_by_area(normalized).collect()
    assert sum(r["total_complaints"] for r in by_area) == normalized.count()
    for r in by_area:
        typed = [r[c] for c in ("indoor_air_quality_complaints", "asbestos_complaints", "mold_complaints",
                                "sewage_complaints")]
        assert all(0 <= t <= r["total_complaints"] for t in typed)


def test_year_and_borough_breakdowns_add_up_to_areas(normalized):
    by_area = {r["NTA"]: r["total_complaints"] for r in counts.complaints_by_area(normalized).collect()}
    for keys in (["NTA", "year"], ["NTA", "borough"]):
        summed = defaultdict(int)
        for r in counts.count_categories(normalized, keys).collect():
            summed[r["NTA"]] += r["total_complaints"]
        assert dict(summed) == by_area


def test_type_shares_add_to_100(normalized):
    for r in counts.type_shares(counts.complaints_by_area(normalized)).collect():
        total = sum(r[c] for c in ("indoor_air_quality_share", "asbestos_share", "mold_share", "sewage_share",
                                   "other_share"))
        assert total == pytest.approx(100.0)


def test_counts_do_not_depend_on_partitioning(spark, small_dir):
    raw = read_complaints(spark, small_dir)

    def run(df):
        out = counts.complaints_by_area(cleaning.normalize_complaints(cleaning.ingest_complaints(df)))
        return Counter(map(tuple, out.collect()))

    assert run(raw.repartition(1)) == run(raw.repartition(7)) == run(raw)


def test_weighted_counts_square_repeated_ids(normalized):
    weighted = {r["NTA"]: r["total_complaints"] for r in
                counts.complaints_by_area_weighted_by_id(normalized).collect()}
    per_id = Counter(r["id"] for r in normalized.select("id").collect())
    expect = defaultdict(int)
    for r in normalized.select("id", "NTA").collect():
        expect[r["NTA"]] += per_id[r["id"]]
    assert weighted == dict(expect)


def test_top_areas_are_the_largest_counts(spark, small_dir):
    top = complaint_jobs.top_areas_by_complaints(spark, small_dir).collect()
    all_counts = sorted(((-r["total_complaints"], r["NTA"]) for r in
                         complaint_jobs.complaints_by_area(spark, small_dir).collect() if r["NTA"] is not None))
    assert [(r["rank"], r["NTA"]) for r in top] == [(i + 1, n) for i, (_, n) in enumerate(all_counts[:20])]


def test_scaled_rates_lie_in_unit_interval(spark, small_dir):
    out = study_jobs.area_rates_frame(spark, small_dir)
    vals = [r[0] for r in out.select("complaints_per_capita_scaled").collect() if r[0] is not None]
    assert all(0.0 <= v <= 1.0 for v in vals)
    joined = rates.join_on_name(study_jobs.race_profile_frame(spark, small_dir),
                                counts.complaints_by_area(complaint_jobs.normalized(spark, small_dir)))
    assert out.count() == joined.count()
    assert out.filter(F.col("NTA").isNull()).count() == 0
