"""Tests that results are unchanged when tasks fail midway and retry, as after executor loss."""

from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.operators.staging import StagedFrame
from ledgerloom.plans.loads import load_delivery
from ledgerloom.plans.marts import fill_turnover
from ledgerloom.sources.deliveries import ExtractDelivery
from ledgerloom.sources.folder import TableFolder
from tests.support.compare import assert_same_rows, get_reference_rows
from tests.support.failures import inject_task_failures


def test_staged_frame_stores_and_counts_each_row_once(spark):
    with StagedFrame(
        inject_task_failures(spark.range(100_000)), total=F.sum("id")
    ) as staged:
        assert (staged.count, staged.metrics["total"]) == (100_000, sum(range(100_000)))
        assert staged.rows.count() == 100_000


def test_load_stores_and_counts_each_line_once(spark, warehouse, awkward_dir):
    extract_df = inject_task_failures(
        TableFolder(spark, awkward_dir).read(tables.POSTING_EXTRACT)
    )
    counts = load_delivery(warehouse, ExtractDelivery(tables.POSTINGS, extract_df))
    valid_lines = get_reference_rows(awkward_dir, "good_posting_lines")
    expected = [posting for _, in_valid_file, *posting in valid_lines if in_valid_file]
    assert counts.lines_loaded == len(expected)
    assert_same_rows(warehouse.read(tables.POSTINGS), expected)
