"""Tests for the cutting-stock solver and sequence packing."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product
from struct import pack

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.cutting_stock import solve_cutting_stock, solve_lp_relaxation
from ledgerloom.llm.packing import pack_documents, assign_chunks_to_sequences
from ledgerloom.llm.queries import packed_pieces
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support.failures import inject_task_failures


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30) | st.integers(1, 10**11)))
def test_patterns_fit_capacity_and_meet_demand_exactly(demand):
    packed_counts = Counter()
    for counts, repeats in solve_cutting_stock(demand, 40):
        assert 0 < sum(size * count for size, count in counts.items()) <= 40
        packed_counts.update({size: count * repeats for size, count in counts.items()})
    assert packed_counts == demand


@settings(deadline=None, max_examples=30)
@given(st.dictionaries(st.integers(3, 12), st.integers(1, 500), min_size=1, max_size=3))
def test_column_generation_matches_brute_force_optimum(demand):
    sizes, quantities = np.array(sorted(demand.items())).T
    patterns = [
        counts
        for counts in product(range(5), repeat=len(sizes))
        if sizes @ counts <= 12
    ]
    bases = (np.array(subset).T for subset in combinations(patterns, len(sizes)))
    solutions = [
        np.linalg.solve(b, quantities) for b in bases if abs(np.linalg.det(b)) > 0.5
    ]
    optimum = min(amounts.sum() for amounts in solutions if amounts.min() > -1e-9)
    assert solve_lp_relaxation(sizes, quantities, 12, 1e-7)[1].sum() == pytest.approx(
        optimum, abs=1e-3
    )


def test_cutting_stock_beats_first_fit_decreasing_worst_case():
    # First-fit decreasing needs 11,000 bins for this input.
    patterns = solve_cutting_stock({51: 6000, 27: 6000, 26: 6000, 23: 12000}, 100)
    assert sum(pattern.repeats for pattern in patterns) == 9000


def test_packing_preserves_all_documents(spark, vocabulary, plain_ids, as_if_large):
    rows = EDGE_CASE_ROWS + [
        (number, generate_prose(number % 40, number % 40)) for number in range(120)
    ]
    documents = inject_task_failures(with_conflicting_columns(table(spark, rows)))
    sequences = pack_documents(documents, vocabulary, capacity=100, pad_id=7).collect()

    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    actual_chunks = Counter()
    for row in sequences:
        padded_length = row.n_tokens if row.n_tokens.bit_count() == 1 else 100
        assert row.input_ids[row.n_tokens :] == [7] * (padded_length - sum(row.lengths))
        ends = accumulate(row.lengths)
        for doc_id, start, length, end in zip(
            row.doc_ids, row.starts, row.lengths, ends
        ):
            actual_chunks[doc_id, start, *row.input_ids[end - length : end]] += 1
    encoded = [(doc_id, plain_ids(text)) for doc_id, text in rows]
    assert actual_chunks == Counter(
        (doc_id, start, *ids[start : start + 100])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 100)
    )


def test_chunk_assignment_preserves_input_columns(spark):
    chunks_df = with_conflicting_columns(
        table(spark, [(99, 1), (60, 1), (30, 1)], "length int, offset int")
    )
    assigned_df = assign_chunks_to_sequences(chunks_df, capacity=99, classes=10)
    assert assigned_df.columns == [
        "length",
        *CONFLICTING_COLUMNS,
        "sequence_id",
        "offset",
    ]
    assert sorted(
        (row.length, row.offset, row.size) for row in assigned_df.collect()
    ) == [
        (30, 60, "size"),
        (60, 0, "size"),
        (99, 0, "size"),
    ]


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        assign_chunks_to_sequences(
            table(spark, [(None,), (0,), (5,), (11,)], "length int"), capacity=10
        )


def test_empty_input_produces_no_sequences(spark, vocabulary):
    assert pack_documents(table(spark, []), vocabulary).isEmpty()


def test_packs_sample_contiguously_with_low_padding(spark, medium_dir, plain_ids):
    documents = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    ids = {row["doc_id"]: plain_ids(row["text"]) for row in documents}
    sequence_lengths = defaultdict(int)
    for chunk in packed_pieces(spark, medium_dir).orderBy("offset").collect():
        chunk_ids = ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(pack(f"<{chunk.length}I", *chunk_ids))
        assert chunk.doc_tokens == len(ids[chunk.doc_id])
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= 4096
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, ids.values()))
        > 0.985 * 4096 * len(sequence_lengths)
    )
