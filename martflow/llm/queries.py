"""Runnable corpus jobs: each reads the tables of a folder, applies one operator to all of them and returns a digest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import (archives, byte_pairs, chat_tree, collocations, contamination, languages, near_copies, nearest,
                          ngram_scores, quality, set_join, term_search, url_filters)
from martflow.llm.tables import spread_join, written
from martflow.session import fresh_path

#: Hosts and paths with a fixed verdict; the longest rule that fits decides.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int, column: str = "doc_id"):
    """Which of so many folds a document falls in, by the CRC-32 of its id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a network that never saw the labels of one fifth of them."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    network = quality.train(documents, labels.where(_fold(5) != 0))
    return documents.select("doc_id", (_fold(5) == 0).alias("held_out"),
                            quality.quality_score(network, "text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page URL.  Documents that are toxic or of low quality teach which URLs are bad.

    The number in the last part of a page's path names the document that it was made from.
    """
    pages, labels = _table(spark, folder, "pages"), _table(spark, folder, "labels")
    number = F.regexp_extract(url_filters.url_parts("url")[1], r"/(\d+)(?:\.html)?/?$", 1)
    numbered = pages.select("url", number.try_cast("bigint").alias("doc_id"))
    labelled = numbered.join(labels, "doc_id").select(
        "url", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    return url_filters.with_verdict(pages, url_filters.mine_rules(labelled), URL_RULES)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stupid-backoff score of every document, by the runs of three tokens in all other documents."""
    codec = byte_pairs.BytePairCodec.from_file()
    tokens = _table(spark, folder, "documents").select(
        "doc_id", byte_pairs.token_ids(spark, codec, "text").alias("tokens"))
    return ngram_scores.backoff_scores(tokens, "doc_id", "tokens")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document comes from the benchmark, and from which items."""
    found = contamination.with_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.col("overlap.n_words").alias("n_words"),
                        contamination.hit_words().alias("n_hit"),
                        F.size("overlap.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "overlap.items"), 256).alias("items_sha256"),
                        contamination.contaminated().alias("contaminated"))


def archived_captures(spark: SparkSession, captures: DataFrame) -> DataFrame:
    """Write captures as WARC archives, read them back and put each capture together again.

    The page id travels in the metadata record of the capture (field ``page-id``).
    """
    path = fresh_path(spark, "archives")
    archives.write_archives(captures, path)
    found = archives.assemble(archives.read_records(spark, path))
    page = F.regexp_extract(F.col("metadata")[0]["text"], r"(?m)^page-id: (-?\d+)", 1).cast("long")
    stored = F.col("type") == "response"
    length = F.regexp_extract("http", r"(?i)content-length: (\d+)", 1).cast("long")
    rows = found.select(page.alias("page_id"), F.when(stored, F.octet_length("payload").cast("long")).otherwise(length)
                        .alias("payload_bytes"),
                        F.when(stored, F.sha2("payload", 256)).otherwise(F.substring_index("digest", ":", -1))
                        .alias("payload_digest"), F.col("type").alias("record_type"), "record_id",
                        F.col("refers_to").alias("first_record"))
    rows = written(rows, "captures")
    stored = rows.where("record_type = 'response'").select(F.col("record_id").alias("first_record"),
                                                           F.col("page_id").alias("refers_to"))
    return spread_join(rows, stored, "first_record", "page_id") \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    groups = near_copies.near_copy_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def formatted_conversations(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Format conversations as one prefix tree, read each back from it, and digest its turns and learned text."""
    nodes, members = chat_tree.prefix_tree(conversations)
    back = chat_tree.read_conversations(nodes, members)
    turns = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    digests = back.select("node", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256)
                          .alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
                          F.sha2("learned", 256).alias("loss_sha256"),
                          F.length("formatted").cast("long").alias("formatted_chars"))
    return spread_join(members, digests, "node", "conv_id").drop("node")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one, by inner product with all others."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text that they decode to."""
    codec = byte_pairs.BytePairCodec.from_file()
    tokens = _table(spark, folder, "documents").select("doc_id", byte_pairs.token_ids(
        spark, codec, F.coalesce("text", F.lit(""))).alias("ids"))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                         F.sha2(byte_pairs.token_text(spark, codec, "ids"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by models that never saw the languages of one third of them."""
    documents = _table(spark, folder, "documents")
    models = languages.train(documents.where(_fold(3) != 1))
    return documents.select("doc_id", (_fold(3) == 1).alias("held_out"),
                            languages.language(models, spark, "text").alias("found")) \
        .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of distinct three-word shingles, and its group of nearly equal documents."""
    groups = set_join.similar_sets(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return term_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def phrases_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best collocations of every language."""
    return collocations.collocations(_table(spark, folder, "documents"))
