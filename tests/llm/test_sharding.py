"""Tests for longest-processing-time-first (LPT) sharding against a sequential reference."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.queries import balanced_shards
from ledgerloom.llm.sharding import assign_shards, write_shards
from tests.llm.support import CONFLICTING_COLUMNS, table, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.failures import inject_task_failures

SCHEMA = "id long, site string, bytes long"


def assign(df, shard_count):
    return assign_shards(
        df, shard_count, group=F.col("site"), size=F.col("bytes"), key=F.col("id")
    )


def assert_slots_are_contiguous(rows):
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


@pytest.mark.parametrize("shard_count", [1, 7])
def test_shard_loads_match_sequential_lpt(spark, as_if_large, shard_count):
    rng = Random(0)
    rows = [
        (n, f"site {rng.randrange(900)}", rng.choice([5, 40, n])) for n in range(1000)
    ]
    rows += (
        [(n, "hot", 3) for n in range(500)] + [(None, None, 9)] * 2 + [(1, "", None)]
    )
    assigned_df = assign(
        inject_task_failures(with_conflicting_columns(table(spark, rows, SCHEMA))),
        shard_count,
    )
    assert assigned_df.columns == [
        "id",
        "site",
        "bytes",
        *CONFLICTING_COLUMNS,
        "shard",
        "slot",
    ]

    result = assigned_df.collect()
    group_sizes = Counter()
    expected = [0] * shard_count
    for _, site, size in rows:
        group_sizes[site] += size or 0
    for size in sorted(group_sizes.values(), reverse=True):
        expected[expected.index(min(expected))] += size
    loads = [
        sum(r.bytes or 0 for r in result if r.shard == shard)
        for shard in range(shard_count)
    ]
    assert loads == expected
    assert len({(row.site, row.shard) for row in result}) == len(group_sizes)
    assert_same_rows([row[:3] for row in result], rows)
    assert_slots_are_contiguous(result)


def test_writes_shards_in_slot_order(spark, tmp_path):
    rows = [(number, str(number), 10**12 + number) for number in range(40)]
    write_shards(assign(table(spark, rows, SCHEMA), 2), str(tmp_path / "shards"))
    for shard in (0, 1):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(20))


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign(table(spark, [], SCHEMA), 3).isEmpty()
    with pytest.raises(ValueError, match="at least one shard"):
        assign(table(spark, [], SCHEMA), 0)


def test_balances_sample_and_colocates_duplicates(spark, medium_dir):
    documents = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"].encode() for row in documents}
    result = balanced_shards(spark, medium_dir).collect()
    loads = [0] * 8
    shards_by_text = defaultdict(set)
    for row in result:
        loads[row.shard] += row.size
        shards_by_text[texts[row.doc_id]].add(row.shard)
    expected = [
        (key, len(text) + 1, zlib.crc32(text), "bytes") for key, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in result], expected)
    assert max(loads) < 1.001 * min(loads)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert_slots_are_contiguous(result)
