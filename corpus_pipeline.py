"""A training corpus from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes (spark, docs, tables) and works on all documents that the stages before
it kept. ``run`` writes what a stage returns as Parquet to the checkpoint folder, so that
the next reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.llm import language, queries, repetition, simhash, templates
from thermoscope.session import scratch_path


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that are too short or repeat themselves, null and empty texts among them.

    Rows are judged one by one, so repeated ones share their fate, and no rows give none.
    """
    return docs.where(queries.is_clean(repetition.repetition("text")))


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents whose language can't be told, such as null texts and texts without a letter.

    Documents without a known language are judged but not learned from; if none has one, all go.
    """
    return docs.where(language.language("text", language.learn_dictionaries(docs))["accepted"])


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near-copies, the one with the least doc_id.

    Ids may be null or repeated, so rows are told apart by a number that is written first.
    """
    path = scratch_path(spark, "rows")
    docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    place = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document.doc_id", "row").alias("place")
    groups = simhash.near_duplicates(rows.select(place, "document.text"), shingle_words=3, max_distance=3, key="place")
    copies = groups.where(F.col("place.row") != F.col("group.row")).select("place.row")
    return rows.join(copies, "row", "left_anti").select("document.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that contain items of the benchmark, by their text, as ids may be null or repeated."""
    rows = docs.select(F.struct("*").alias("document"), "text", F.md5("text").alias("digest"))
    leaks = templates.benchmark_leaks(rows, queries.table(spark, tables, "benchmark"), key="digest")
    return rows.join(leaks.select("digest").distinct(), "digest", "left_anti").select("document.*")


def sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs the tokens of the documents into training sequences; one row for each piece.

    A null or empty text is an end token alone, and repeated rows are packed each time.
    """
    return queries.packed(docs)


STAGES = [
    ("quality rules", quality),
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Takes the documents table through all stages and returns the packed sequences."""
    docs = queries.table(spark, tables, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
