"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. All but the last preserve the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.near_duplicates import drop_near_duplicates
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.quality import QualityModel, filter_by_quality
from ledgerloom.llm.queries import (
    read_table,
    read_training_labels,
    load_word_vocabulary,
)
from ledgerloom.llm.secret_scan import redact_secrets
from ledgerloom.llm.starter_findings import train_starter_model
from ledgerloom.operators.staging import StagedFrame


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.7."""
    return filter_by_quality(
        docs, QualityModel.fit(docs, read_training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars` for non-null text."""
    redacted = redact_secrets(docs, train_starter_model(docs), path=F.col("source"))
    return redacted.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 4,096 token IDs, one row per sequence."""
    return pack_documents(docs, load_word_vocabulary())


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, staging each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    staged = None
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        staged = staged.advance(result) if staged else StagedFrame(result)
        docs = staged.rows
    return docs
