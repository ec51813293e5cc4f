"""Pack documents into training sequences with little padding and no unnecessary splits.

`pack_documents` runs `chunk_documents`, `assign_chunks_to_sequences` and `assemble_sequences`.
Only a length histogram is collected to the driver, and only the packing patterns are sent back.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import as_struct, cast_id_to_long, sanitize_text
from ledgerloom.llm.cutting_stock import Pattern, solve_cutting_stock
from ledgerloom.llm.numbering import with_group_index
from ledgerloom.llm.tokens import Vocabulary, from_binary, to_binary
from ledgerloom.llm.workers import map_batches, create_local_dataframe
from ledgerloom.operators.staging import StagedFrame

CAPACITY = 4096


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    pad_id: int = 0,
) -> DataFrame:
    """Pack documents into padded sequences. See `assemble_sequences` for the output schema."""
    chunks = chunk_documents(documents, vocabulary, capacity)
    return assemble_sequences(
        assign_chunks_to_sequences(chunks, capacity), capacity, pad_id
    )


def chunk_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents and split those longer than a sequence every `capacity` tokens.

    Each chunk has `doc_id`, its `start` offset, its `length`, the document's `doc_tokens` count and
    binary token `ids`. Null or empty text produces one chunk containing only the end token.
    """

    def chunk_batch(batch: pa.RecordBatch) -> list:
        token_ids, doc_offsets = vocabulary.encode(batch["text"])
        doc_tokens = np.diff(doc_offsets)
        chunk_counts = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        starts = capacity * (
            np.arange(len(doc_indices))
            - (chunk_counts.cumsum() - chunk_counts)[doc_indices]
        )
        chunk_offsets = np.append(doc_offsets[doc_indices] + starts, len(token_ids))
        doc_ids = batch["doc_id"].take(doc_indices)
        return [
            doc_ids,
            starts,
            np.diff(chunk_offsets),
            doc_tokens[doc_indices],
            to_binary(token_ids, chunk_offsets),
        ]

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(
        documents.select(cast_id_to_long(), sanitize_text()), chunk_batch, schema
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = CAPACITY, classes: int = 512
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within it, both zero-based with no gaps.

    Each `length` is rounded up to one of at most `classes` size classes, and `solve_cutting_stock`
    finds packing patterns for their histogram. Chunks in each class are ranked by row hash and
    assigned to that class's pattern slots in order. Each duplicate row gets its own slot.

    Raises:
        ValueError: A length is null or not between 1 and `capacity`.
    """
    tokens_per_unit = -(-capacity // classes)
    capacity_units = capacity // tokens_per_unit
    length = F.col("length")
    size_class = F.when(
        length.between(1, capacity),
        F.least(F.ceil(length / tokens_per_unit), F.lit(capacity_units)),
    )
    chunk = as_struct(chunks, "sequence_id", "offset")
    sized_chunks = StagedFrame(
        chunks.select(
            chunk.alias("piece"),
            size_class.alias("size"),
            F.xxhash64(chunk).alias("turn"),
        )
    ).rows
    histogram = dict(sized_chunks.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    # Small enough to broadcast: under three patterns per class, each with <= sqrt(2 * classes) sizes.
    slots = create_local_dataframe(
        chunks.sparkSession,
        _iter_pattern_slots(solve_cutting_stock(histogram, capacity_units)),
        "size long, first_rank long, last_rank long, per_sequence long, first_sequence long",
    )
    assigned_chunks = (
        with_group_index(sized_chunks, "size", "turn", "rank")
        .join(F.broadcast(slots), "size")
        .filter("rank BETWEEN first_rank AND last_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    offset = F.sum("piece.length").over(sequence_window) - F.col("piece.length")
    return assigned_chunks.select("piece.*", "sequence_id", offset.alias("offset"))


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Build `input_ids` per `sequence_id`, with its chunks' `doc_ids`, `starts` and `lengths`.

    `n_tokens` is the token count before padding. A sequence is padded to `capacity` unless its
    length is a power of two, in which case it can be batched with others of the same length.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            "pieces.doc_id",
            "pieces.start",
            "pieces.length",
            "pieces.ids",
        )
    )

    def pad_batch(batch: pa.RecordBatch) -> list:
        token_ids, chunk_offsets = from_binary(batch["ids"].flatten())
        sequence_offsets = batch["ids"].offsets.to_numpy()
        n_tokens = np.diff(chunk_offsets[sequence_offsets - sequence_offsets[0]])
        padded_lengths = np.where(n_tokens & (n_tokens - 1), capacity, n_tokens)
        padded = np.insert(
            token_ids, np.repeat(n_tokens.cumsum(), padded_lengths - n_tokens), pad_id
        )
        input_ids = pa.ListArray.from_arrays(
            np.append(0, padded_lengths.cumsum()), padded.view("<i4")
        )
        return [*batch.drop_columns("ids").columns, n_tokens, input_ids]

    schema = (
        "sequence_id long, doc_ids array<long>, starts array<long>, lengths array<long>,"
        " n_tokens long, input_ids array<int>"
    )
    return map_batches(sequences, pad_batch, schema)


def _iter_pattern_slots(
    patterns: list[Pattern],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the range of chunk ranks assigned to each size class in each pattern."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for size_counts, repeats in patterns:
        for size, count in size_counts.items():
            yield size, next_rank[size], next_rank[
                size
            ] + count * repeats - 1, count, first_sequence
            next_rank[size] += count * repeats
        first_sequence += repeats
