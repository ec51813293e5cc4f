"""Tests for the corpus pipeline on sample data with injected cases. The credential is fake."""

import shutil
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    table,
    with_conflicting_columns,
)

TOKEN = "9f2c41d07be3a85c6e10f4b2d9a7c3e85b60f1d4"
INPUT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_output_sequences_reflect_all_stages(spark, medium_dir, tmp_path, plain_ids):
    sample = pq.read_table(f"{medium_dir}/documents.parquet")
    items = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist()
    # Reversing the word order gives sample-like prose that resembles no document or benchmark item.
    unique_texts = [
        " ".join(" ".join(items[i::4]).split()[::-1]).capitalize() + "."
        for i in range(4)
    ]
    injected_docs = {
        5001: unique_texts[0],
        5002: unique_texts[0].replace(" ", "  ", 1),
        5003: unique_texts[1].upper().replace(" ", "!! "),
        5004: f"{unique_texts[2]} {items[0]}",
        5005: f'{unique_texts[3]} token = "{TOKEN}" and so on.',
    }
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in injected_docs.items()]
    documents = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
    pq.write_table(documents, tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{medium_dir}/{name}.parquet", tmp_path)

    chunks_by_doc = defaultdict(dict)
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        ends = accumulate(row.lengths)
        for doc_id, start, length, end in zip(
            row.doc_ids, row.starts, row.lengths, ends
        ):
            chunks_by_doc[doc_id][start] = row.input_ids[end - length : end]
    tokens_by_doc = {
        doc_id: [
            token for _, ids in sorted(chunks_by_doc[doc_id].items()) for token in ids
        ]
        for doc_id in chunks_by_doc.keys() & injected_docs.keys()
    }
    redacted = injected_docs[5005].replace(TOKEN, "[REDACTED]")
    assert tokens_by_doc == {
        5001: plain_ids(injected_docs[5001]),
        5005: plain_ids(redacted),
    }
    assert len(chunks_by_doc) > 0.7 * len(sample)


def test_stages_handle_edge_case_rows_and_empty_input(spark, small_dir, tmp_path):
    for rows in (EDGE_CASE_ROWS, []):
        docs = with_conflicting_columns(table(spark, rows, INPUT_SCHEMA))
        for name, stage in corpus_pipeline.STAGES:
            assert docs.columns == [
                "doc_id",
                "text",
                "lang",
                "source",
                "n_chars",
                *CONFLICTING_COLUMNS,
            ]
            output_dir = str(tmp_path / f"{name}-{len(rows)}")
            stage(spark, docs, small_dir).write.parquet(output_dir)
            # These rows are unlabelled, so the first stage drops them all. Reuse its input instead.
            docs = (
                docs if name == "quality_classifier" else spark.read.parquet(output_dir)
            )
        assert docs.isEmpty() == (not rows)
