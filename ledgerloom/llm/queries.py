"""Queries that run the corpus operators on a folder of tables with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import packing, quality, token_files, warc
from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.extraction import extract_main_text
from ledgerloom.llm.near_duplicates import group_near_duplicates
from ledgerloom.llm.secret_scan import find_secrets
from ledgerloom.llm.sharding import assign_shards
from ledgerloom.llm.starter_findings import train_starter_model
from ledgerloom.llm.tokens import Vocabulary
from ledgerloom.operators.staging import create_scratch_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE tokenizer from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizers' folder, or set TOKENIZER_DIR")
    return Vocabulary.load(Path(folder, "word_bpe_49k.json"), end_id=2)


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% of ids held out from training for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text, with boilerplate removed, and its length in code points."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in 4,096-token sequences and its token checksum."""
    documents = read_table(spark, folder, "documents")
    chunks = packing.chunk_documents(documents, load_word_vocabulary(tokenizer_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.assign_chunks_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and matching passage."""
    documents = read_table(spark, folder, "documents")
    return find_contamination(documents, read_table(spark, folder, "benchmark"))


def balanced_shards(
    spark: SparkSession, folder: str, shard_count: int = 8
) -> DataFrame:
    """Assign documents to shards balanced by byte size, keeping duplicates in the same shard."""
    text = F.coalesce("text", F.lit(""))
    document_metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    assigned = assign_shards(
        document_metadata,
        shard_count,
        group=F.col("text_hash"),
        size=F.col("size"),
        key=F.col("doc_id"),
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all documents for credentials with a starter model, using `source` as the path."""
    documents = read_table(spark, folder, "documents")
    return find_secrets(documents, train_starter_model(documents), path=F.col("source"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read the records back."""
    archive_dir = create_scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archive_dir)
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_table(spark, folder, "documents")
    model = quality.QualityModel.fit(documents, read_training_labels(spark, folder))
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    scores = quality.score_quality(documents, model)
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    groups = group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def stored_token_ids(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents' token ids to Arrow files, then read back one row per document."""
    token_dir = create_scratch_folder(spark, "tokens")
    documents = read_table(spark, folder, "documents")
    token_files.write_token_files(
        documents, token_dir, load_word_vocabulary(tokenizer_dir)
    )
    stored = token_files.read_token_files(spark, token_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
