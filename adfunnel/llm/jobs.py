"""The text operators applied to a folder of tables.

Each function takes the session and the folder, works on the whole ``documents``
or ``pages`` table and returns one result for every row of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm import (decontaminate, embedding_dedup, fill_middle, fingerprints, html_text, near_dedup, packing, pii,
                          quality, secrets, substring_dedup, url_filter, whitening)
from adfunnel.llm.common import read

# Share of the labelled documents that no model learns from: one in this many.
FOLDS = 5
# From this score on, a document counts as good.
GOOD_SCORE = 0.3

# Which sites the crawl wants, and which parts of them it does not.
URL_RULES = [
    url_filter.Rule("allow", "org"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails, addresses, cards, phones and accounts in every document."""
    return pii.find_personal_data(read(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and how it follows an edit of the text."""
    return fingerprints.fingerprint_documents(read(spark, tables_dir, "documents"))


def held_out(id_col: str = "doc_id"):
    """Documents whose labels are kept for measuring the classifier."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % FOLDS == 0, F.lit(False))


def quality_model(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    """Classifier learnt from the labelled documents that are not held out."""
    return quality.train_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels").where(~held_out()))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    scored = quality.score_quality(read(spark, tables_dir, "documents"), quality_model(spark, tables_dir), ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the benchmark in every document."""
    return decontaminate.find_benchmark_text(
        read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), ["doc_id"])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, told from widely copied examples."""
    return secrets.find_secrets(read(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies of every document."""
    return near_dedup.find_near_copies(read(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return packing.pack_documents(read(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus."""
    return substring_dedup.remove_repeats(read(spark, tables_dir, "documents"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.main_text(read(spark, tables_dir, "pages"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by its url."""
    return url_filter.judge_urls(read(spark, tables_dir, "pages"), URL_RULES)


def middle_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, as digests."""
    cut = fill_middle.fill_in_middle(read(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(fill_middle.restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight main components of every embedding, each with variance one."""
    white = whitening.whiten(read(spark, tables_dir, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").cast("long"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of near copies among all embeddings."""
    return embedding_dedup.find_near_vectors(read(spark, tables_dir, "embeddings"))
