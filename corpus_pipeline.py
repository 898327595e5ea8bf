"""Turn raw documents into a training corpus, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder of
tables, and returns documents with the same columns. The last one adds their
place in the mixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrate.llm import decontaminate, language, mixing, simhash, templates
from civicrate.plans.workspace import publish_new
from civicrate.sources.tables import read_table

LEAST_CERTAINTY = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told from their text, as learned from those with a language."""
    found = language.identify(docs, F.col("text"), docs)
    sure = F.when(found["lang"] != language.UNDETERMINED, found["score"]).otherwise(0.0)
    return docs.where(sure >= LEAST_CERTAINTY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those left without any text go."""
    lines_lost = "lines_lost"
    while lines_lost in docs.columns:
        lines_lost += "_"
    rest = templates.drop_recurring_lines(docs, lines_lost)
    rest = rest.where((F.col(lines_lost) == 0) | (F.trim("text") != "")).drop(lines_lost)
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group.

    Ids may repeat, so each row is grouped under a key of its own. The keys are written
    before they are used, as a second run could deal them out differently.
    """
    keyed = docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("document"))
    keyed = publish_new(spark, keyed, "keyed_documents")
    groups = simhash.group_near_duplicates(
        keyed.select(F.col("key").alias("doc_id"), "document.text"), shingle_words=3, radius=2)
    ids = keyed.select("key", F.col("document.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")).alias("first")
    kept = groups.select(F.col("doc_id").alias("key"), "component_id").join(ids, "key") \
        .groupBy("component_id").agg(first).select("first.key")
    return keyed.join(kept.hint("shuffle_hash"), "key", "left_semi").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    hits = "hits"
    while hits in docs.columns:
        hits += "_"
    found = decontaminate.find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"), hits)
    return found.where(F.size(F.col(hits)["spans"]) == 0).drop(hits)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, written in an order that holds every source at its target weight."""
    return mixing.mix_sources(docs, output="position").repartitionByRange("position").sortWithinPartitions("position")


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish_new(spark, stage(spark, docs, sf_dir), name)
    return docs
