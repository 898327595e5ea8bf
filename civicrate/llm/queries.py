"""Corpus jobs over a folder of tables, each taking (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrate.llm import (
    decontaminate, identifiers, language, lattice, minhash, mixing, neighbours, simhash, templates, tokencount,
)
from civicrate.sources.tables import read_table


def held_out(folds: int) -> Column:
    """Whether a document is kept out of training: one in ``folds`` by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == 2


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: its log10 probability under the subword lattice model and the word baseline."""
    return lattice.score_documents(read_table(spark, data_dir, "documents"), ~held_out(7))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without lines whose template an earlier document has, and how many were dropped."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return templates.drop_recurring_lines(documents)


def mixed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in an order that interleaves the sources at their target weights."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: the language identified from its text, and how sure that is."""
    documents = read_table(spark, data_dir, "documents")
    found = language.identify(documents, F.col("text"), documents.where(~held_out(4)))
    return documents.select("doc_id", held_out(4).alias("held_out"), found.alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: its words, those inside benchmark passages, and which items these come from."""
    found = decontaminate.find_benchmark_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    n_hit = decontaminate.hit_words(F.col("hits"))
    return found.select(
        "doc_id", "hits.n_words", n_hit.alias("n_hit"), F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hits.items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: its numbers of words and of vocabulary pieces."""
    counted = read_table(spark, data_dir, "documents").select(
        "doc_id", tokencount.count_pieces(spark, F.col("text")).alias("counts"))
    return counted.select("doc_id", "counts.n_words", "counts.n_pieces")


def personal_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: identifiers by kind, and the places of those found by form and of all."""
    found = identifiers.find_identifiers(read_table(spark, data_dir, "documents"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
              for kind in (*identifiers.KINDS, identifiers.OTHER)]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["after"])), ",")

    by_form = F.filter("found", lambda s: s["kind"] != identifiers.OTHER)
    return found.select("doc_id", *counts, F.sha2(listed(by_form), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: its SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    grouped = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", simhash.as_hex(F.col("print")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = neighbours.nearest(vectors, F.col("id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def documents_by_shared_shingles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: its number of shingles, its near-duplicate group, and whether it is the one to keep."""
    grouped = minhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))
