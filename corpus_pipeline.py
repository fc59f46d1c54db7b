"""Turn raw documents into training tokens, in five stages that each work on what the one before kept.

Every stage takes (spark, docs, folder), where ``folder`` also holds the tables
``labels`` and ``benchmark``.  ``run`` writes the result of each stage as Parquet to
the shared checkpoint folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import byte_pairs, contamination, languages, near_copies, quality
from martflow.llm.tables import unused_name, written

LEAST_QUALITY = 0.3
LEAST_CERTAINTY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality network, trained on the labelled ones, scores below ``LEAST_QUALITY``."""
    network = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.quality_score(network, "text") >= LEAST_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those whose language is unclear among the ones that the corpus names.

    A corpus that names no language stays whole.
    """
    models, found = languages.train(docs), unused_name(docs, "found")
    if not models.languages:
        return docs
    return docs.withColumn(found, languages.language(models, spark, "text")) \
        .where((F.col(f"{found}.language") != languages.UNKNOWN) & (F.col(f"{found}.score") >= LEAST_CERTAINTY)) \
        .drop(found)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies."""
    return near_copies.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more comes from the benchmark."""
    return contamination.without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document (doc_id, lang, source, n_tokens, token_ids), and whether they decode to its text."""
    ids = byte_pairs.with_tokens(docs.select("doc_id", "lang", "source", "text"), byte_pairs.BytePairCodec.from_file())
    return ids.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", "decodes_to_text")


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("contamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
