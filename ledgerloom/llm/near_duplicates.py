"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerloom.llm.corpus import as_struct, row_key, without
from ledgerloom.llm.hamming_tiles import find_hamming_edges
from ledgerloom.llm.workers import map_batches
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.skew import broadcast_if_small, join_lookup
from ledgerloom.operators.staging import StagedFrame

_SEED = 42
_HASHES_PER_STEP = 2**16 - 1


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute an unsigned SimHash from the bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Text shorter than a shingle
    is treated as a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` (as a signed long) and `component_id`.

    Documents are connected if their fingerprints differ by at most `radius` bits. The component ID
    is the smallest `doc_id` in the connected component, or null if all its IDs are null. Documents
    with no words are matched like any others.
    """
    members = _assign_groups(documents, shingle_words, radius)
    return members.selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group from `group_near_duplicates`.

    If that row has exact duplicates, one copy is kept.
    """
    key_counts = StagedFrame(
        _assign_groups(documents, shingle_words, radius).groupBy("key", "first").count()
    ).rows
    unique_rows = without(documents, key_counts.filter("key != first OR count > 1"))
    duplicate_keys = StagedFrame(
        key_counts.filter("key = first AND count > 1").select("key")
    )
    if not duplicate_keys.count:
        return unique_rows
    keyed = documents.select(
        row_key(documents).alias("key"), as_struct(documents).alias("row")
    )
    duplicates = keyed.join(
        broadcast_if_small(duplicate_keys.rows, duplicate_keys.count), "key"
    )
    return unique_rows.union(duplicates.dropDuplicates(["key"]).select("row.*"))


def _assign_groups(documents: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's `key` and `fingerprint`, and the minimum key in its group as `first`.

    Fingerprints are deduplicated up front, so exact duplicates add no comparisons.
    """
    fingerprints = StagedFrame(_compute_fingerprints(documents, shingle_words)).rows
    distinct = StagedFrame(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("own_first"))
    )
    edges = find_hamming_edges(distinct.rows, distinct.count, radius)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    connected = StagedFrame(distinct.rows.join(components, "fingerprint")).rows
    component_min_keys = connected.groupBy("label").agg(
        F.min("own_first").alias("linked_first")
    )
    canonical_keys = join_lookup(connected, component_min_keys, "label").select(
        "fingerprint", "linked_first"
    )
    groups = distinct.rows.join(canonical_keys, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(linked_first, own_first) AS first"
    )
    return join_lookup(fingerprints, groups, "fingerprint")


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        fingerprints = [
            simhash(text or b"", shingle_words) for text in batch["text"].to_pylist()
        ]
        return [batch["key"], np.array(fingerprints, np.uint64).view(np.int64)]

    texts = documents.select(
        row_key(documents).alias("key"), F.col("text").cast("binary")
    )
    key_type = texts.schema["key"].dataType.simpleString()
    return map_batches(texts, fingerprint_batch, f"key {key_type}, fingerprint long")
