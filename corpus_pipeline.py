"""From raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns what it keeps, in the columns of ``documents``;
the last one returns the packed pieces. Every result is written as Parquet to
the shared folder and read again, so that a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm import decontaminate, jobs, near_dedup, packing, quality, secrets
from adfunnel.llm.common import read
from adfunnel.sources.fact_store import new_run_dir


def _where_last(judged: DataFrame, docs: DataFrame, keep) -> DataFrame:
    """The columns of ``docs`` from ``judged``, which has them first, where
    ``keep`` holds for its last column. Names may clash, so places count."""
    numbered = judged.toDF(*[f"c{i}" for i in range(len(judged.columns))])
    own = numbered.where(keep(F.col(numbered.columns[-1])))
    return own.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)])


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = quality.score_quality(docs, jobs.quality_model(spark, tables_dir))
    return _where_last(scored, docs, lambda score: score >= jobs.GOOD_SCORE)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every class of near copies."""
    return near_dedup.drop_near_copies(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    judged = decontaminate.find_benchmark_text(docs, read(spark, tables_dir, "benchmark"))
    return _where_last(judged, docs, lambda contaminated: ~contaminated)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with live-looking credentials replaced by a mark."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near_copies", keep_one_copy),
    ("benchmark", drop_benchmark_text),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs, folder = read(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
