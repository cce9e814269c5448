"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept, and its result is
written as Parquet and read again, so a lost executor never costs more than the
stage at work. All stages but the last return the columns of ``documents`` and
``row_key``, which the first one adds. Stages decide on rows by this key, so rows that
share a ``doc_id``, or have none, are documents of their own like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hosiery.llm.decontamination import benchmark_passages
from hosiery.llm.near_duplicates import near_duplicates
from hosiery.llm.packing import pack_documents
from hosiery.llm.quality import ACCEPTED, rank_quality
from hosiery.llm.repeated_passages import remove_repeated_passages
from hosiery.llm.store import saved, table

KEY = "row_key"
SIMILAR_PERCENT = 80


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that no two rows share. It rises with ``doc_id``, nulls
    last, and is written, so every reading of a row finds the same one."""
    if KEY in docs.columns:
        return docs
    ordered = docs.withColumn(KEY, F.monotonically_increasing_id()).orderBy(F.col("doc_id").asc_nulls_last(), KEY)
    return saved(ordered.withColumn(KEY, F.monotonically_increasing_id()))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts; it learns from ``labels``."""
    docs = keyed(docs)
    labels = docs.select(KEY, "doc_id").join(table(spark, data_dir, "labels"), "doc_id").select(KEY, "quality")
    scores = rank_quality(docs, labels, id_column=KEY)
    return docs.join(scores.where(F.col("score") >= ACCEPTED).select(KEY), KEY, "left_semi").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates, linked from a similarity
    of 0.8 on."""
    docs = keyed(docs)
    return docs.join(near_duplicates(docs, percent=SIMILAR_PERCENT, id_column=KEY).where("kept").select(KEY), KEY, "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that earlier ones have. Untouched texts stay as
    they are; a document of which nothing is left goes."""
    docs = keyed(docs)
    judged = remove_repeated_passages(docs, id_column=KEY, keep_rows=True).where("n_removed = 0 or kept_text != ''")
    cut = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return judged.select([F.when(F.col("n_removed") > 0, cut[c]).otherwise(F.col("document")[c]).alias(c) if c in cut
                          else F.col("document")[c].alias(c) for c in docs.columns])


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of ``benchmark``."""
    docs = keyed(docs)
    found = benchmark_passages(docs, table(spark, data_dir, "benchmark"), id_column=KEY)
    return docs.join(found.where(F.size("spans") == 0).select(KEY), KEY, "left_semi").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, cut into pieces that fill sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
    return docs
