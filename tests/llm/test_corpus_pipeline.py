import random

import corpus_pipeline
from tests.llm.samples import frame, sentence


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    rng = random.Random(8)
    first, unique, other = (sentence(rng, 80) for _ in range(3))
    docs = frame(spark, [first, unique, other])
    copy = docs.where("doc_id = 0").selectExpr("1L as doc_id", *docs.columns[1:])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs.union(docs).union(copy), "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(0, first), (1, unique), (2, other)]


def test_only_documents_in_a_clear_language_stay(spark):
    docs = frame(spark, ["one two three four", "eins zwei drei vier", "12 34", None, "two one"], ["en", "de", "en", "de", None])
    kept = corpus_pipeline.keep_identified(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 4]


def test_repeated_lines_go_and_lengths_follow(spark):
    docs = frame(spark, ["All rights reserved.\nfirst text", "All rights reserved.\nother text", "All rights reserved.", None])
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    rows = {r.doc_id: (r.text, r.n_chars) for r in kept.collect()}
    assert rows[0] == ("All rights reserved.\nfirst text", 31) and rows[1] == ("other text", 10) and 2 not in rows


def test_documents_with_benchmark_passages_go(spark, scratch):
    item = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = frame(spark, [f"before {item.upper()} after", "clean words only", None])
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_mixing_keeps_every_document(spark):
    docs = frame(spark, ["t"] * 90, sources=["a"] * 80 + ["b"] * 9 + [None])
    rows = corpus_pipeline.mix(spark, docs, "").collect()
    assert sorted(r.doc_id for r in rows) == list(range(90)) and len({r.position for r in rows}) == 90
