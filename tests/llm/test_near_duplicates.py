"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from ledgerloom.llm.hamming_tiles import find_hamming_edges
from ledgerloom.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    simhash,
)
from ledgerloom.llm.queries import simhash_groups
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.failures import inject_task_failures


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def find_close_pairs(fingerprints, radius):
    pairs = combinations(fingerprints.items(), 2)
    return [
        (a, b) for (a, x), (b, y) in pairs if ((x ^ y) % 2**64).bit_count() <= radius
    ]


def test_simhash_matches_reference():
    for text in [
        *(text for _, text in EDGE_CASE_ROWS),
        "a B",
        "a b c d",
        "x y " * 40_000,
    ]:
        assert simhash((text or "").encode()) == reference_simhash(text)


@pytest.mark.parametrize(
    ("radius", "tile_size", "cell_size"), [(2, 4, 30), (5, 512, 4096)]
)
def test_tiled_components_match_brute_force(
    spark, as_if_large, radius, tile_size, cell_size
):
    rng = Random(radius)
    values = {0, 2**64 - 1, 2**63}
    for steps in [200, *[6] * 80]:
        value = rng.getrandbits(64)
        for _ in range(steps):
            flips = rng.randint(1, radius + 1)
            value ^= sum(1 << bit for bit in rng.sample(range(64), flips))
            values.add(value)
    signed = [value - 2**64 * (value >= 2**63) for value in values]
    fingerprints = table(spark, zip(signed), "fingerprint long")
    edges = find_hamming_edges(
        fingerprints, len(signed), radius, tile_size, cell_size
    ).collect()
    expected = find_close_pairs({value: value for value in signed}, radius)
    assert reference_components(signed, edges) == reference_components(signed, expected)


def test_handles_edge_case_rows_and_large_duplicate_group(spark, as_if_large):
    duplicates = [(number, generate_prose("hot", 40)) for number in range(100, 300)]
    null_id_rows = [
        (None, generate_prose("hot", 40)),
        (None, generate_prose("also without id", 30)),
    ]
    documents = inject_task_failures(
        with_conflicting_columns(
            table(spark, EDGE_CASE_ROWS + duplicates + null_id_rows)
        )
    )

    blank_group = [(doc_id, -(2**63)) for doc_id, _ in EDGE_CASE_ROWS[:3]]
    singletons = [
        (doc_id, doc_id) for doc_id, _ in [*EDGE_CASE_ROWS[3:], null_id_rows[1]]
    ]
    hot_group = [(doc_id, 100) for doc_id, _ in [*duplicates, null_id_rows[0]]]
    assert_same_rows(
        group_near_duplicates(documents).drop("fingerprint"),
        blank_group + singletons + hot_group,
    )
    deduplicated = {
        EDGE_CASE_ROWS[0],
        *EDGE_CASE_ROWS[3:],
        duplicates[0],
        null_id_rows[1],
    }
    assert_same_rows(
        drop_near_duplicates(documents),
        [(*row, *CONFLICTING_COLUMNS) for row in deduplicated],
    )


def test_empty_table_has_no_groups(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()


def test_query_groups_exact_and_near_duplicates(spark, medium_dir, tmp_path):
    documents = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    documents += [
        {"doc_id": -n, "text": f"{documents[n]['text']} more"} for n in range(1, 50)
    ]
    pq.write_table(pa.Table.from_pylist(documents), tmp_path / "documents.parquet")
    fingerprints = {row["doc_id"]: simhash(row["text"].encode()) for row in documents}
    groups = reference_components(fingerprints, find_close_pairs(fingerprints, 2))
    assert len(groups) < len(set(fingerprints.values()))
    expected = [
        (i, f"{fingerprints[i]:016x}", min(group)) for group in groups for i in group
    ]
    assert_same_rows(simhash_groups(spark, str(tmp_path)), expected)
