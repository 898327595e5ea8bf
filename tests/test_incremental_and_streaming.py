"""File-by-file merges and continuous jobs: exactly once, whatever stops and restarts."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicrate.operators import cleaning, counts
from civicrate.plans import incremental
from civicrate.sources import lines
from civicrate.streaming import exports
from tests.rows import header_row, raw_frame, raw_row

FILES = ["export_000_20200101.csv", "export_001_20200201.csv", "export_002_20200301.csv"]


def _exports(spark):
    rows = []
    for k, f in enumerate(FILES):
        rows.append(header_row(f))
        rows.append(raw_row(source_file=f, line_number=2, id="1", complaint_type=["Mold", "Asbestos", "MOLD"][k]))
        rows.append(raw_row(source_file=f, line_number=3, id=f"x{k}", NTA=None if k == 1 else "Oak"))
        rows.append(raw_row(source_file=f, line_number=3, id=f"x{k}", NTA=None if k == 1 else "Oak"))  # loaded twice
        rows.append(raw_row(source_file=f, line_number=4, id="2", zip="" if k == 2 else "10001"))  # rejected last
    return raw_frame(spark, rows)


def _bag(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_file_by_file_equals_one_merge(spark, scratch):
    raw = _exports(spark)
    one = incremental.upsert_by_id(spark, raw, os.path.join(scratch, "a"), parts=1)
    step = incremental.upsert_by_id(spark, raw, os.path.join(scratch, "b"), parts=3)
    cols = ["id", "complaint_type", "source_file", "line_number"]
    assert _bag(one, cols) == _bag(step, cols)
    latest = {r["id"]: r for r in one.collect()}
    assert latest["1"]["complaint_type"] == "MOLD" and latest["1"]["source_file"] == FILES[2]
    assert latest["2"]["source_file"] == FILES[1]  # the last export rejects it; the earlier version stays
    assert incremental.current_version(spark, os.path.join(scratch, "b")) == 3


def test_reapplying_files_changes_nothing_and_resume_continues(spark, scratch):
    raw = _exports(spark)
    state = os.path.join(scratch, "state")
    first = incremental.merge_counts_by_file(spark, raw.filter(F.col("source_file") == FILES[0]), state)
    assert first is not None
    again = incremental.merge_counts_by_file(spark, raw.filter(F.col("source_file") == FILES[0]), state)
    assert _bag(again, ["NTA", "total_complaints"]) == _bag(first, ["NTA", "total_complaints"])
    final = incremental.merge_counts_by_file(spark, raw, state, parts=3)
    want = counts.complaints_by_area(cleaning.normalize_complaints(cleaning.ingest_complaints(raw)))
    cols = ["NTA", "total_complaints", "mold_complaints", "asbestos_complaints"]
    assert _bag(final, cols) == _bag(want, cols)
    assert incremental.current_version(spark, state) == 3


def test_a_damaged_ledger_is_not_taken_for_a_new_table(spark, scratch):
    state = os.path.join(scratch, "state")
    incremental.merge_counts_by_file(spark, _exports(spark), state)
    for name in os.listdir(os.path.join(state, "ledger")):
        if name.startswith("part-"):
            with open(os.path.join(state, "ledger", name), "wb") as part:
                part.write(b"damaged for the test")
    with pytest.raises(Exception):
        incremental.merge_counts_by_file(spark, _exports(spark), state)
    assert os.listdir(os.path.join(state, "table"))


def _land(df, landing, files):
    df.filter(F.col("source_file").isin(files)).write.mode("append").partitionBy("source_file").parquet(landing)


def _run_twice(df, landing, start):
    for files in (FILES[:2], FILES[2:]):
        _land(df, landing, files)
        q = start()
        q.awaitTermination()


def test_streaming_ingest_and_counts_survive_restart(spark, scratch):
    raw = _exports(spark)
    landing = os.path.join(scratch, "landing")
    _run_twice(raw, landing, lambda: exports.ingest_stream(
        spark, landing, os.path.join(scratch, "ingested"), os.path.join(scratch, "ck1")))
    got = spark.read.parquet(os.path.join(scratch, "ingested"))
    want = cleaning.ingest_complaints(raw, keep=cleaning.LINEAGE)
    cols = ["source_file", "line_number", "id", "NTA"]
    assert _bag(got, cols) == _bag(want, cols)

    landing2 = os.path.join(scratch, "landing2")
    _run_twice(raw, landing2, lambda: exports.counts_stream(
        spark, landing2, os.path.join(scratch, "published"), os.path.join(scratch, "ck2")))
    published = exports.read_published(spark, os.path.join(scratch, "published"))
    batch = counts.complaints_by_area(cleaning.normalize_complaints(cleaning.ingest_complaints(raw)))
    cols = ["NTA", "total_complaints", "mold_complaints", "asbestos_complaints"]
    assert _bag(published, cols) == _bag(batch, cols)


def test_streaming_parse_splits_good_and_bad_lines(spark, scratch):
    whole = ",".join(f"v{i}" for i in range(19))
    texts = {"legacy_000_0000.csv": ["a,b,c", whole, "1,2"], "legacy_000_0001.csv": [whole, '4,"5,6",7', '8,"9']}
    rows = [(f, i, t) for f, ts in texts.items() for i, t in enumerate(ts, 1)]
    df = spark.createDataFrame(rows, "source_file string, line_number long, line string")
    landing = os.path.join(scratch, "landing")
    for f in texts:
        df.filter(F.col("source_file") == f).write.mode("append").partitionBy("source_file").parquet(landing)
        q = exports.parse_lines_stream(spark, landing, os.path.join(scratch, "parsed"),
                                       os.path.join(scratch, "quarantine"), os.path.join(scratch, "ck"))
        q.awaitTermination()
    parsed = spark.read.parquet(os.path.join(scratch, "parsed"))
    assert _bag(parsed, ["source_file", "line_number", "id", "NTA"]) == {
        ("legacy_000_0000.csv", 2, "v0", "v18"): 1, ("legacy_000_0001.csv", 1, "v0", "v18"): 1}
    quarantine = spark.read.parquet(os.path.join(scratch, "quarantine"))
    want = lines.malformed(lines.tokenize(df))
    assert _bag(quarantine, ["source_file", "line_number", "field_count"]) == _bag(
        want, ["source_file", "line_number", "field_count"])


def _batches(checkpoint):
    return sum(name.isdigit() for name in os.listdir(os.path.join(checkpoint, "commits")))


def test_a_backlog_of_small_exports_takes_one_batch(spark, scratch):
    landing, done = os.path.join(scratch, "landing"), os.path.join(scratch, "ck")
    _land(_exports(spark), landing, FILES)
    exports.ingest_stream(spark, landing, os.path.join(scratch, "ingested"), done).awaitTermination()
    assert _batches(done) == 1
    exports.ingest_stream(spark, landing, os.path.join(scratch, "again"), f"{done}2", max_bytes=1).awaitTermination()
    assert _batches(f"{done}2") >= len(FILES)
    cols = ["source_file", "line_number", "id", "NTA"]
    assert _bag(spark.read.parquet(os.path.join(scratch, "ingested")), cols) == _bag(
        spark.read.parquet(os.path.join(scratch, "again")), cols)


def test_counts_of_a_backlog_are_published_once(spark, scratch):
    landing, published = os.path.join(scratch, "landing"), os.path.join(scratch, "published")
    _land(_exports(spark), landing, FILES)
    exports.counts_stream(spark, landing, published, os.path.join(scratch, "ck")).awaitTermination()
    assert sum(name.startswith("v=") for name in os.listdir(published)) == 1
    batch = counts.complaints_by_area(cleaning.normalize_complaints(cleaning.ingest_complaints(_exports(spark))))
    cols = ["NTA", "total_complaints", "mold_complaints"]
    assert _bag(exports.read_published(spark, published), cols) == _bag(batch, cols)


def test_monthly_counts_of_a_backlog_are_published_once(spark, scratch):
    landing, published, keys = os.path.join(scratch, "landing"), os.path.join(scratch, "published"), ("NTA", "year", "month")
    _land(_exports(spark), landing, FILES)
    exports.counts_stream(spark, landing, published, os.path.join(scratch, "ck"), keys=keys, typed=False).awaitTermination()
    assert sum(name.startswith("v=") for name in os.listdir(published)) == 1
    batch = cleaning.normalize_complaints(cleaning.ingest_complaints(_exports(spark))).groupBy(*keys).count()
    assert _bag(exports.read_published(spark, published), [*keys, "total_complaints"]) == _bag(batch, [*keys, "count"])


def _state_partitions(spark, scratch, **options):
    """How many partitions a count's state has in a session that shuffles into 50."""
    landing, published, done = (os.path.join(scratch, name) for name in ("landing", "published", "ck"))
    _land(_exports(spark), landing, FILES[:1])
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "50")
    try:
        exports.counts_stream(spark, landing, published, done, **options).awaitTermination()
        assert spark.conf.get(name) == "50"
    finally:
        spark.conf.set(name, before)
    return sum(part.isdigit() for part in os.listdir(os.path.join(done, "state", "0")))


def test_counts_by_area_keep_few_state_partitions(spark, scratch):
    assert _state_partitions(spark, scratch) == max(8, spark.sparkContext.defaultParallelism)


def test_monthly_counts_keep_few_state_partitions(spark, scratch):
    found = _state_partitions(spark, scratch, keys=("NTA", "year", "month"), typed=False)
    assert found == max(8, spark.sparkContext.defaultParallelism)


def _parse_backlog(spark, scratch):
    rows = [(f"legacy_{n}.csv", 1, ",".join(["v"] * (19 - n % 2))) for n in range(4)]
    spark.createDataFrame(rows, "source_file string, line_number long, line string") \
        .write.partitionBy("source_file").parquet(os.path.join(scratch, "landing"))
    folders = [os.path.join(scratch, name) for name in ("landing", "parsed", "quarantine", "ck")]
    exports.parse_lines_stream(spark, *folders).awaitTermination()
    return folders[1:3]


def test_a_backlog_of_feed_files_is_parsed_in_one_batch(spark, scratch):
    parsed, _ = _parse_backlog(spark, scratch)
    assert os.listdir(parsed) == ["batch=0"]
    assert _bag(spark.read.parquet(parsed), ["source_file"]) == {("legacy_0.csv",): 1, ("legacy_2.csv",): 1}


def test_malformed_lines_of_a_backlog_are_set_aside_in_one_batch(spark, scratch):
    _, quarantine = _parse_backlog(spark, scratch)
    assert os.listdir(quarantine) == ["batch=0"]
    assert _bag(spark.read.parquet(quarantine), ["source_file", "field_count"]) == {
        ("legacy_1.csv", 18): 1, ("legacy_3.csv", 18): 1}
