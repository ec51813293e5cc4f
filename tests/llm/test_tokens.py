"""Tests for tokenizing text and storing token IDs in Arrow stream files."""

import os
import zlib
from itertools import accumulate
from pathlib import Path
from struct import pack
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from ledgerloom.llm import tokens
from ledgerloom.llm.queries import stored_token_ids
from ledgerloom.llm.token_files import TokenFile, read_token_files, write_token_files
from ledgerloom.llm.tokens import Vocabulary
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.failures import inject_task_failures

TEXTS = st.lists(
    st.text() | st.text("aJ's 1.\t\n\x0b\x1c\x85̌ Σ"), min_size=1, max_size=5
)


def encode_texts(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(["sliced off", *texts])[1:])
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def stored_rows(rows, plain_ids):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    encoded = [plain_ids(text) for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], start, len(ids), pack(f"<{len(ids)}I", *ids))
        for row, ids, start in zip(rows, encoded, starts)
    ]


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_cached_encoding_matches_tokenizer(vocabulary, plain_ids, texts):
    assert encode_texts(vocabulary, texts) == [plain_ids(text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 3000)
    for text in [generate_prose(seed % 3, 50) for seed in range(9)]:
        assert encode_texts(vocabulary, [text]) == [plain_ids(text)]


def test_uncached_words_are_batched_and_tokenized_once(
    vocabulary, plain_ids, monkeypatch
):
    tokens._get_encoder.cache_clear()
    encoder = tokens._get_encoder(vocabulary.definition)
    tokenizer = Mock(wraps=encoder._tokenizer)
    monkeypatch.setattr(encoder, "_tokenizer", tokenizer)
    texts = [generate_prose(seed, 300) for seed in range(80)]
    for text in texts * 2:
        assert encode_texts(vocabulary, [text]) == [plain_ids(text)]
    input_count = sum(
        len(call.args[0]) for call in tokenizer.encode_batch_fast.call_args_list
    )
    assert len(texts) <= input_count <= 2 * len(texts)


@pytest.mark.parametrize(
    "word",
    ["\x01", "a\x01b\x01", "\x85", "\u0301e\u0301", "<|endoftext|>", "中文" * 40_000],
    ids=["separator", "holds separators", "no ids", "combining", "special", "long"],
)
def test_edge_case_word_does_not_misalign_adjacent_token_ids(
    vocabulary, plain_ids, word
):
    # The malformed words are synthetic test data.
    tokens._get_encoder.cache_clear()
    words = [
        *generate_prose("before", 300).split(),
        word,
        *generate_prose("after", 300).split(),
    ]
    assert encode_texts(vocabulary, words) == [plain_ids(text) for text in words]


def test_whitespace_sensitive_tokenizer_encodes_full_texts():
    vocabulary = Vocabulary.load(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 50256
    )
    text = "Two  spaces,\n\ttabs and words."
    expected = Tokenizer.from_str(vocabulary.definition).encode(text).ids
    assert encode_texts(vocabulary, [text, ""]) == [[*expected, 50256], [50256]]


@pytest.mark.parametrize("sequence_length", [1, 64])
def test_edge_case_rows_round_trip_with_task_failures(
    spark, vocabulary, plain_ids, tmp_path, as_if_large, configure, sequence_length
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = EDGE_CASE_ROWS + [
        (number * 37 % 101, generate_prose(number, number)) for number in range(60)
    ]
    documents = inject_task_failures(with_conflicting_columns(table(spark, rows)))
    output_dir = str(tmp_path / "a b%20")
    write_token_files(documents, output_dir, vocabulary, sequence_length)
    assert_same_rows(read_token_files(spark, output_dir), stored_rows(rows, plain_ids))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents, output_dir, vocabulary)


def test_sequences_and_masks_are_zero_copy_views(
    spark, vocabulary, plain_ids, tmp_path
):
    rows = [(number, generate_prose(number, 40)) for number in range(5)]
    write_token_files(table(spark, rows), str(tmp_path), vocabulary, 50, pad_id=70_000)
    (path,) = tmp_path.glob("*.arrows")

    allocated_before = pa.total_allocated_bytes()
    file = TokenFile(str(path))
    sequences = [file[row] for row in range(len(file))]
    assert pa.total_allocated_bytes() <= allocated_before
    ids = [token for _, text in rows for token in plain_ids(text)]
    padding = -len(ids) % 50
    assert padding and {len(tokens) for tokens, _ in sequences} == {50}
    assert [token for tokens, _ in sequences for token in tokens] == ids + [
        70_000
    ] * padding
    masks = [bit for _, mask in sequences for bit in mask.to_pylist()]
    assert masks == [True] * len(ids) + [False] * padding


def test_rejects_file_missing_last_batch(spark, vocabulary, tmp_path):
    write_token_files(
        table(spark, [(1, generate_prose(1, 40))]), str(tmp_path), vocabulary, 50
    )
    (path,) = tmp_path.glob("*.arrows")
    first_batch = pa.ipc.open_stream(path.read_bytes()).read_next_batch()
    with pa.ipc.new_stream(str(path), first_batch.schema) as stream:
        stream.write_batch(first_batch)
    with pytest.raises(PythonException, match="that its manifest lists"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_token_files(spark, vocabulary, tmp_path):
    write_token_files(table(spark, []), str(tmp_path), vocabulary)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_stored_token_ids_includes_all_sample_documents(spark, small_dir, plain_ids):
    documents = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    rows = stored_rows([(row["doc_id"], row["text"]) for row in documents], plain_ids)
    expected = [(*row[:3], zlib.crc32(row[3])) for row in rows]
    assert_same_rows(stored_token_ids(spark, small_dir), expected)
