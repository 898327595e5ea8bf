"""Jobs on where and when complaints crowd together, against plain Python on made-up rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicrate import presets
from civicrate.operators import histories, places, resampling, similar_names
from civicrate.operators.modeling import complete_rows
from civicrate.plans import complaint_jobs, file_jobs, incremental, study_jobs, trend_jobs
from civicrate.sources.tables import read_complaints
from civicrate.streaming import alerts
from tests.conftest import as_bag
from tests.rows import header_row, raw_frame, raw_row
from tests.test_modeling import numpy_elastic_net

START = date(2019, 1, 1)


def metres(a, b):
    (lat, lon), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(half))


def plain_spots(rows, reach=200):
    near = {i: [j for j, q in rows if metres(p, q) <= reach] for i, p in rows}
    total = sum(map(len, near.values()))
    label = {i: i for i, n in near.items() if len(n) * len(rows) >= 2 * total}
    changed = True
    while changed:
        changed = False
        for i in label:
            low = min(label[j] for j in near[i] if j in label)
            changed, label[i] = changed or low < label[i], low
    spots = defaultdict(list)
    for i, p in rows:
        if i in label:
            spots[label[i]].append(p)
    return {spot: (len(own), *np.mean(own, axis=0)) for spot, own in spots.items()}


@pytest.mark.parametrize("block", [1_000, 3])
def test_hot_spots_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(places, "BLOCK_POINTS", block)
    rng = random.Random(3)
    centres = [(40.7, -73.9), (0.0, 180.0), (0.0, -180.0), (89.9995, 10.0), (-45.0, 60.0)]
    points = [(lat + rng.gauss(0, 0.001), lon + rng.gauss(0, 0.001)) for lat, lon in centres for _ in range(40)]
    points = [(min(lat, 90.0), max(-180.0, min(lon, 180.0))) for lat, lon in points]
    points += points[:5] * 4 + [(rng.uniform(-60, 60), rng.uniform(-170, 170)) for _ in range(250)]
    rows = [(f"c{i}", p) for i, p in enumerate(points)]
    table = spark.createDataFrame([(i, *p) for i, p in rows] + [("none", None, 1.0)], "id string, latitude double, longitude double")
    got = {r.spot: (r.complaints, r.latitude, r.longitude) for r in places.hot_spots(table).collect()}
    want = plain_spots(rows)
    assert got.keys() == want.keys() and len(want) > 1
    assert all(got[s] == pytest.approx(want[s]) for s in want)
    assert places.hot_spots(table.limit(0)).count() == 0


def test_most_neighbours_are_counted_without_comparing_them():
    rng = np.random.default_rng(4)
    points = np.radians([40.7 + rng.random(6_000) * 0.006, -73.9 + rng.random(6_000) * 0.008])
    strips = places.Strips(points, 200.0)
    counts, compared = np.zeros(300, int), 0
    for first, _, last, rim in strips.near(points[:, :300]):
        counts += last - first
        for place, _ in rim:
            np.add.at(counts, place, 1)
            compared += len(place)
    apart = places.distances(*points[:, :300, None], *points[:, None])
    assert counts.tolist() == (apart <= 200).sum(axis=1).tolist()
    assert compared < 0.1 * counts.sum()


def test_hot_spots_move_only_the_columns_they_use(spark, small_dir):
    fields = ["id", "latitude", "longitude", "source_file", "line_number"]
    placed = complaint_jobs.current_complaints(spark, small_dir, ("latitude", "longitude"))
    assert placed.columns == fields
    assert as_bag(placed.collect()) == as_bag(complaint_jobs.current_complaints(spark, small_dir).select(*fields).collect())


def test_only_plain_numbers_within_range_are_degrees(spark):
    texts = ["40.5", "-7", "+.5", "1e1", "NaN", "91", " 4", "4\n", "", None]
    table = spark.createDataFrame([(t,) for t in texts], "x string").select(places.degrees("x", 90.0))
    assert [r[0] for r in table.collect()] == [40.5, -7.0, 0.5, *[None] * 7]


def dated_rows(spark):
    rng = random.Random(5)
    rows = [(f"b{rng.randrange(6)}", START + timedelta(rng.randrange(900)), rng.choice(["Mold", "MOLD", "Odor", None]))
            for _ in range(160)] * 2
    return rows, spark.createDataFrame(rows, "BIN string, received date, complaint_type string")


def test_episodes_equal_a_loop(spark):
    rows, table = dated_rows(spark)
    want = []
    for building in {r[0] for r in rows}:
        own = sorted((day, kind) for b, day, kind in rows if b == building for kind in [kind and kind.upper() or ""])
        episode = []
        for row in [*own, (date.max, "")]:
            if episode and (row[0] - episode[-1][0]).days > 30:
                want.append((building, episode[0][0], episode[-1][0], len(episode), len({k for _, k in episode if k})))
                episode = []
            episode.append(row)
    assert sorted(map(tuple, histories.episodes(table).collect())) == sorted(want)


def test_surges_equal_a_calendar_with_empty_weeks(spark):
    rng = random.Random(6)
    rows = [(area, START + timedelta(7 * week + rng.randrange(7))) for week in range(130) for area in ("oak", "Elm")
            for _ in range(rng.choice([0, 0, 1, 1, 2, 9 if week % 31 == 0 else 1]))]
    weeks = sorted({d - timedelta(d.weekday()) for _, d in rows})
    calendar = [weeks[0] + timedelta(7 * i) for i in range((weeks[-1] - weeks[0]).days // 7 + 1)]
    want = {}
    for area in ("OAK", "ELM"):
        counts = [sum(a.upper() == area and 0 <= (d - week).days < 7 for a, d in rows) for week in calendar]
        for i in range(52, len(calendar)):
            past = counts[i - 52:i]
            if counts[i] >= 3 and counts[i] > np.mean(past) + 3 * np.std(past):
                want[area, calendar[i]] = (counts[i], np.mean(past), np.std(past))
    found = histories.surges(spark.createDataFrame(rows, "NTA string, received date")).collect()
    got = {(r.NTA, r.week): tuple(r)[2:] for r in found}
    assert got.keys() == want.keys() and want
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_the_latest_release_is_in_force(spark):
    asked = spark.createDataFrame([(2015, "a"), (2018, "a"), (2019, "b"), (2030, "a"), (2018, "b")], "year int, k string")
    dated = spark.createDataFrame([(2018, "a"), (2020, "a"), (2019, "b"), (2019, "b")], "since int, k string")
    rows = {(r.k, r.year): r.since for r in histories.in_force(asked, dated, "year", "since", ["k"]).collect()}
    assert rows == {("a", 2015): None, ("a", 2018): 2018, ("a", 2030): 2020, ("b", 2019): 2019, ("b", 2018): None}


def test_rates_by_valid_release(spark, small_dir):
    releases = defaultdict(list)
    for r in file_jobs.releases(spark, small_dir).where("Pop_1E > 0").collect():
        releases[r.release_year].append(r)
    releases[2021] = spark.read.parquet(f"{small_dir}/census_areas.parquet").where("Pop_1E > 0").collect()
    counts = defaultdict(int)
    for r in complaint_jobs.complaints_with_timestamp(spark, small_dir).where("received_at is not null").collect():
        counts[r.received_at.year, r.NTA and r.NTA.replace("(", "").replace(")", "")] += 1
    rows = trend_jobs.complaints_by_valid_release(spark, small_dir).collect()
    assert {(r.year, r.NTA): r.complaints for r in rows} == dict(counts) and len(rows) == len(counts)
    for r in rows:
        release = max((y for y in releases if y <= r.year), default=None)
        people = [a.Pop_2E for a in releases.get(release, ())
                  if a.GeogName.upper().replace("(", "").replace(")", "") == r.NTA and a.Pop_2E is not None]
        assert (r.release_year, r.population) == (release, sum(people) if people else None)
        assert r.complaints_per_capita == (r.complaints / r.population if r.population else None)


def typing_errors(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_equal_all_pairs(spark):
    rng = random.Random(9)
    known = ["".join(rng.choices("abé ", k=rng.randint(0, 9))) for _ in range(120)]
    names = ["".join(rng.choices("abé ", k=rng.randint(0, 9))) for _ in range(120)]
    tables = [spark.createDataFrame([(x,) for x in side], f"{n} string") for side, n in ((names, "name"), (known, "known_name"))]
    want = set()
    for name in set(names):
        errors = {k: typing_errors(name, k) for k in set(known)}
        want |= {(name, k, n) for k, n in errors.items() if n == min(errors.values()) <= 2}
    assert {tuple(r) for r in similar_names.nearest_names(*tables).collect()} == want


def test_suggested_names_are_census_names(spark, small_dir):
    lost = {r.name: r.total_complaints for r in study_jobs.unmatched_area_names(spark, small_dir).where("side = 'complaints'").collect()}
    for r in trend_jobs.suggested_area_names(spark, small_dir).collect():
        assert r.distance in (1, 2) and typing_errors(r.name, r.census_name) == r.distance
        assert lost[r.name] == r.total_complaints


def test_export_dates_are_read_once_per_file(spark, scratch):
    names = [f"export_{d}.csv" for d in (20200101, 20200102, 20200103)] + ["undated.csv"]
    rows = spark.createDataFrame([(name, i) for name in names for i in range(5)], "source_file string, line_number long")
    merged = []

    def merge(current, new_rows):
        assert "regexp" not in new_rows._jdf.queryExecution().optimizedPlan().toString()
        merged.append({(r.source_file, str(r.exported)) for r in new_rows.collect()})
        return new_rows if current is None else current.unionByName(new_rows)

    assert incremental.apply_in_parts(spark, rows, scratch, merge).count() == 20
    assert merged == [{(names[0], "2020-01-01"), (names[1], "2020-01-02")}, {(names[2], "2020-01-03"), (names[3], "None")}]


def test_version_history_sorts_rows_only_after_they_are_shuffled(spark, small_dir, scratch, monkeypatch):
    plans = []

    def capture(_, rows, state_dir, merge, parts):
        merged = merge(None, rows.withColumn("exported", F.lit("2020-01-01").cast("date")))
        plans.append(merged._jdf.queryExecution().sparkPlan().toString())
        return merged

    monkeypatch.setattr(incremental, "apply_in_parts", capture)
    incremental.version_history(spark, read_complaints(spark, small_dir), scratch)
    assert "Window" in plans[0] and "Aggregate" not in plans[0]


def test_version_history_is_the_same_in_any_order_of_files(spark, scratch):
    files = [f"export_{i}_2020010{i}.csv" for i in range(1, 8)]
    kinds = ["Mold", "Mold", "Odor", None, "Mold", "Mold", "Odor"]
    rows = [header_row(f) for f in files]
    for i, (f, kind) in enumerate(zip(files, kinds)):
        rows += [raw_row(id="1", source_file=f, line_number=9, complaint_type="overwritten"),
                 raw_row(id="1", source_file=f, line_number=10, complaint_type=kind or "Asbestos", NTA="Oak" if kind else None)]
        rows += [raw_row(id=f"2{i % 2}", source_file=f, line_number=11)] * 2
    raw = raw_frame(spark, rows)
    want = {("1", "Mold", 1, 3), ("1", "Odor", 3, 4), ("1", "Asbestos", 4, 5), ("1", "Mold", 5, 7), ("1", "Odor", 7, None),
            ("20", "Mold", 1, None), ("21", "Mold", 2, None)}

    def listed(history):
        return {(r.id, r.complaint_type, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.collect()}

    for i, order in enumerate(([6, 0, 3], [2, 1, 5])):
        for place in order:
            incremental.version_history(spark, raw.where(F.col("source_file") == files[place]), f"{scratch}/{i}", parts=1)
        assert listed(incremental.version_history(spark, raw, f"{scratch}/{i}")) == want
        assert listed(incremental.version_history(spark, raw, f"{scratch}/{i}")) == want


def test_alerts_come_once_also_after_a_restart(spark, scratch):
    rng = random.Random(4)
    rows = [(f"b{rng.randrange(4)}", str(rng.randrange(60)), START + timedelta(rng.randrange(500))) for _ in range(220)]
    rows += rows[:40]
    raised = defaultdict(set)
    for building in {r[0] for r in rows}:
        for day in {d for b, _, d in rows if b == building}:
            if len({i for b, i, d in rows if b == building and 0 <= (day - d).days < 30}) >= 3:
                raised[building].add(day)
    table = raw_frame(spark, [
        raw_row(BIN=b, id=i, date_received=f"{d:%m/%d/%Y} 01:00:00 AM", source_file=f"export_{n % 5}_20200101.csv", line_number=n)
        for n, (b, i, d) in enumerate(rows)] + [raw_row(BIN=None), raw_row(date_received="unknown")])
    for files in ("source_file < 'export_2'", "source_file >= 'export_2'", "false"):
        table.where(files).write.mode("append").partitionBy("source_file").parquet(f"{scratch}/landing")
        alerts.building_alerts_stream(spark, f"{scratch}/landing", f"{scratch}/alerts", f"{scratch}/progress").awaitTermination()
    found = [tuple(r) for r in spark.read.parquet(f"{scratch}/alerts").collect()]
    assert sorted(found) == sorted((b, d) for b, days in raised.items() for d in days) and found


def test_fits_from_products_equal_fits_from_rows(spark, small_dir):
    by_area = complete_rows(study_jobs.area_rates(spark, small_dir))
    inputs = [f"_x{i}" for i in range(len(presets.REGRESSION_FEATURES))]
    values = np.array([list(r) for r in by_area.select(*inputs, "_y").collect()], float)
    table = np.hstack([np.ones((len(values), 1)), values])
    products = (table.T @ table)[np.triu_indices(table.shape[1])]
    found = resampling.fit_from_products(products[None], presets.REG_PARAM, presets.ELASTIC_NET_PARAM)[0]
    assert found == pytest.approx(numpy_elastic_net(values[:, :-1], values[:, -1]), rel=1e-5, abs=1e-8)


def test_intervals_hold_their_share_of_refits_and_can_be_repeated(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 2)) * [1, 5]
    y = x @ [1.0, 0.0] + rng.normal(size=60)
    table = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "a double, b double, y double")
    bounds = [{r.feature: (r.lower, r.upper) for r in resampling.coefficient_bounds(t, ["a", "b"], "y", ["a", "b"]).collect()}
              for t in (table, table.repartition(7).orderBy("b"))]
    assert bounds[0] == {k: pytest.approx(v) for k, v in bounds[1].items()}
    refits = []
    for _ in range(1_500):
        drawn = rng.integers(0, 60, 60)
        refits.append(numpy_elastic_net(x[drawn], y[drawn], sweeps=60))
    for name, own in zip("ab", np.array(refits).T):
        lower, upper = bounds[0][name]
        assert 0.01 <= np.mean(own <= lower) and np.mean(own < lower) <= 0.04
        assert 0.01 <= np.mean(own >= upper) and np.mean(own > upper) <= 0.04
