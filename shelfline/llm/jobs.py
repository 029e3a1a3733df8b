"""The text and vector operators applied to a folder of Parquet tables.

Every job has the form ``job(spark, tables_dir) -> DataFrame``. It reads whole tables:
``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import byte_bpe, decontamination, html_text, line_dedup, nearest, packing, pseudo_likelihood
from shelfline.llm import simhash_dedup, site_quality, toxicity, vector_dedup
from shelfline.sources.tables import read_table

SHINGLE_WORDS = 4
RADIUS = 4
CAPACITY = 4096


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, quality and kept: each document judged by its text and its source and language."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return site_quality.with_quality(docs.select("doc_id", "text", "source", "lang"), labels,
                                     F.col("source"), F.col("lang")) \
        .select("doc_id", F.col("_quality").alias("quality"), (F.col("_quality") >= 0.5).alias("kept"))


def document_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, fingerprint and component_id: near-copies by the SimHash of four-word shingles."""
    return simhash_dedup.simhash_groups(read_table(spark, tables_dir, "documents"), shingle_words=SHINGLE_WORDS,
                                        radius=RADIUS)


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines that repeat an earlier one, exactly or nearly."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, severity (expected grade, 0 to 3) and toxic."""
    return toxicity.toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    return nearest.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def byte_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_tokens and digests of each document's byte-level tokens and of the text they decode to."""
    tokens = byte_bpe.encode_texts(read_table(spark, tables_dir, "documents"))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                         F.sha2(byte_bpe.decoded(F.col("ids")), 256).alias("decoded_sha256"))


def vector_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """vec_id, n_links, component_id and kept: vectors of one label with a cosine of 0.98 or more."""
    return vector_dedup.vector_groups(read_table(spark, tables_dir, "embeddings"))


def pseudo_likelihood_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_words, log_likelihood and per_word under a network trained on the documents."""
    return pseudo_likelihood.pseudo_likelihoods(read_table(spark, tables_dir, "documents"))


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of 4,096."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), capacity=CAPACITY)


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_id, url, text and n_chars: the article of every page."""
    return html_text.page_texts(read_table(spark, tables_dir, "pages"))


def benchmark_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, its words inside ten-word passages of benchmark items, and a digest of those items."""
    found = decontamination.benchmark_spans(read_table(spark, tables_dir, "documents"),
                                            read_table(spark, tables_dir, "benchmark"))
    items = F.sort_array(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", decontamination.span_words(F.col("spans")).alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
