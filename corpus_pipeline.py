"""Pipeline from raw documents to packed training sequences: language ID, near-deduplication, secret scan, packing.

Each stage is a function of ``(spark, docs, data_dir)``. Its output is materialised to shared storage and read
back by the next stage, so losing an executor recomputes at most part of one stage. The first three stages only
filter rows; see each operator for how it handles null, empty and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.language import filter_by_language, train_language_model
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.queries import pack_with_checksums, read_table
from tillbook.llm.secret_scan import drop_documents_with_secrets
from tillbook.runtime.staging import staging_folder, staging_scope


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose dominant language is not one of the corpus's labelled languages."""
    return filter_by_language(docs, train_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a credential."""
    return drop_documents_with_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and return their chunks with IDs and positions in the packed sequences."""
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for stage_name, stage_fn in STAGES:
        staging_path = staging_folder(spark, stage_name)
        with staging_scope():
            stage_fn(spark, docs, data_dir).write.parquet(staging_path)
        docs = spark.read.parquet(staging_path)
    return docs
