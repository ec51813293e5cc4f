"""Token id storage in Arrow stream files that training data loaders can memory-map.

Documents in a file are concatenated without padding and split into fixed-length rows:

| Column | Type | Meaning |
|---|---|---|
| `input_ids` | fixed-size list of uint16, or of uint32 for larger ids | The token sequence |
| `attention_mask` | fixed-size list of bool | False for the padding at the end of a file |
| `doc_ids`, `doc_ends` | lists of int64 and int32 | Documents ending in the row, with end offsets |
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import cast_id_to_long, sanitize_text
from ledgerloom.llm.tokens import ID_TYPE, Vocabulary, to_binary
from ledgerloom.llm.workers import map_partitions, atomic_write, open_file
from ledgerloom.operators.running import add_running_totals
from ledgerloom.sources import filesystem

MANIFEST = "manifest"


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    pad_id: int = 0,
) -> None:
    """Write all documents' token ids in ascending `doc_id` order, one file per range partition.

    A null or empty text produces only the end-of-document token. Null `doc_id` values sort last,
    and ties are broken by text hash. The `manifest` Parquet table lists the files once all are
    complete. The write fails if the folder already has a manifest.
    """
    spark = documents.sparkSession
    filesystem.make_folder(spark, folder)
    folder = filesystem.qualify_path(spark, folder)
    id_type = pa.uint16() if max(vocabulary.largest_id, pad_id) < 2**16 else pa.uint32()
    schema = pa.schema(
        {
            "input_ids": pa.list_(id_type, sequence_length),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        }
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():08d}.arrows"
        with atomic_write(f"{folder}/{file_name}") as sink, pa.ipc.new_stream(
            sink, schema
        ) as stream:
            writer = _RowWriter(stream, schema)
            for batch in chain([first_batch], batches):
                writer.add(batch["doc_id"], *vocabulary.encode(batch["text"]))
            writer.finish(pad_id)
        yield [[file_name], [writer.token_count]]

    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    texts = documents.select(cast_id_to_long(), sanitize_text())
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    manifest = map_partitions(
        sorted_texts, write_partition, "file string, n_tokens long"
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, global token offset `start`, `n_tokens` and binary `ids`.

    Each file is read by a single task, one batch at a time.
    """
    folder = filesystem.qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}").withColumn("corpus", F.lit(0))
    files = add_running_totals(manifest, "corpus", ["file"], {"end": F.col("n_tokens")})

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_document_batches(
                f"{folder}/{entry['file']}", entry["n_tokens"], entry["end"]
            )

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(
        files.repartition(max(1, manifest.count())), read_partition, schema
    )


class TokenFile:
    """Random-access reader for one file's sequences. Files on a mounted disk are read lazily."""

    def __init__(self, path: str) -> None:
        with open_file(path) as source:
            self._rows = pa.ipc.open_stream(source).read_all()

    def __len__(self) -> int:
        return len(self._rows)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the file."""
        ids, mask = (
            self._rows[name][index].values for name in ("input_ids", "attention_mask")
        )
        return ids.to_numpy(zero_copy_only=True), mask


class _RowWriter:
    """Writes complete rows and buffers the token ids and document ends of the last partial row."""

    def __init__(self, stream: pa.RecordBatchStreamWriter, schema: pa.Schema) -> None:
        self.token_count = 0
        self._stream, self._schema = stream, schema
        self._width = schema.field("input_ids").type.list_size
        self._ids = np.empty(0, ID_TYPE)
        self._doc_ids = pa.array([], pa.int64())
        self._ends = np.empty(0, np.int64)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        self.token_count += len(ids)
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ends = np.append(self._ends, len(self._ids) + offsets[1:])
        self._ids = np.append(self._ids, ids)
        self._write(self._ids[: len(self._ids) - len(self._ids) % self._width])

    def finish(self, pad_id: int) -> None:
        self._write(
            np.pad(
                self._ids, (0, -len(self._ids) % self._width), constant_values=pad_id
            )
        )

    def _write(self, ids: np.ndarray) -> None:
        if not len(ids):
            return
        list_offsets = np.searchsorted(
            self._ends, np.arange(0, len(ids) + 1, self._width), side="right"
        )
        completed_count = list_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, self._width),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(ids)) < len(self._ids), self._width
            ),
            pa.ListArray.from_arrays(list_offsets, self._doc_ids[:completed_count]),
            pa.ListArray.from_arrays(
                list_offsets, (self._ends[:completed_count] - 1) % self._width + 1
            ),
        ]
        self._stream.write_batch(
            pa.RecordBatch.from_arrays(columns, schema=self._schema)
        )
        self._ids = self._ids[len(ids) :]
        self._doc_ids, self._ends = self._doc_ids[completed_count:], self._ends[
            completed_count:
        ] - len(ids)


def _read_document_batches(path: str, n_tokens: int, end: int) -> Iterator[list]:
    start = end - n_tokens
    pending_ids = np.empty(0, ID_TYPE)
    with open_file(path) as source:
        for batch in pa.ipc.open_stream(source):
            row_starts = batch["input_ids"].type.list_size * np.arange(len(batch))
            doc_ends = batch["doc_ends"]
            ends_in_batch = (
                row_starts[doc_ends.value_parent_indices().to_numpy()]
                + doc_ends.flatten().to_numpy()
            )
            offsets = np.append(0, len(pending_ids) + ends_in_batch)
            mask = batch["attention_mask"].flatten().to_numpy(zero_copy_only=False)
            ids = np.append(pending_ids, batch["input_ids"].flatten().to_numpy()[mask])
            doc_ids = batch["doc_ids"].flatten()
            yield [
                doc_ids,
                start + offsets[:-1],
                np.diff(offsets),
                to_binary(ids, offsets),
            ]
            start, pending_ids = start + offsets[-1], ids[offsets[-1] :]
    if start != end or len(pending_ids):
        raise ValueError(
            f"{path} does not hold the {n_tokens} ids that its manifest lists"
        )
