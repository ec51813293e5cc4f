"""Helpers for running Python on executors with bounded memory and accessing shared storage."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.operators.staging import create_scratch_folder
from ledgerloom.sources import filesystem

Task = Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]]

SLICE_BYTES = 4 * 1024**2

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def map_partitions(rows: DataFrame, partition_func: Task, schema: str) -> DataFrame:
    """Apply `partition_func` to each partition's Arrow batches, split by `iter_slices`.

    The function must yield each output batch as a sequence of columns.
    """
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in chain.from_iterable(map(iter_slices, batches)):
            yield batch_slice
            # Arrow's allocator retains freed memory, so release it for the executor's other tasks.
            pa.default_memory_pool().release_unused()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in partition_func(slice_batches(batches)):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame, batch_func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply `batch_func` to each Arrow batch independently, using `map_partitions`."""
    return map_partitions(rows, lambda batches: map(batch_func, batches), schema)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation, which unlike a list-backed DataFrame needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def iter_slices[Rows: (pa.RecordBatch, pa.Array)](rows: Rows) -> Iterator[Rows]:
    """Yield non-empty slices in order, each at most `SLICE_BYTES` unless it is a single row."""
    if len(rows) > 1 and rows.nbytes > SLICE_BYTES:
        yield from iter_slices(rows[: len(rows) // 2])
        yield from iter_slices(rows[len(rows) // 2 :])
    elif len(rows):
        yield rows


def ship_library(spark: SparkSession) -> None:
    """Distribute this package once per SparkContext, so executors do not need it installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    zip_path = f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    filesystem.write_file(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.qualify_path(spark, zip_path))
    _shipped_contexts.add(spark.sparkContext)


@contextmanager
def atomic_write(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `path` on success.

    A failed task leaves no partial file at `path`, and another attempt overwrites the output.
    """
    arrow_fs, resolved_path = _resolve_filesystem(path)
    parent_dir, filename = resolved_path.rsplit("/", 1)
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as sink:
        yield sink
    arrow_fs.move(temp_path, resolved_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapping it if it is on the local filesystem."""
    arrow_fs, resolved_path = _resolve_filesystem(path)
    if isinstance(arrow_fs, fs.LocalFileSystem):
        return pa.memory_map(resolved_path)
    return arrow_fs.open_input_file(resolved_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if ":/" not in path:
        return fs.LocalFileSystem(), str(Path(path).resolve())
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))
