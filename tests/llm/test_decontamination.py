"""Test each stage of benchmark decontamination against a brute-force reference."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerloom.llm import decontamination
from ledgerloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    join_within_hamming_radius,
)
from ledgerloom.llm.queries import benchmark_leaks
from ledgerloom.llm.window_simhash import compute_window_fingerprints
from ledgerloom.operators.staging import StagedFrame
from ledgerloom.operators.union import union_all
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import assert_scalable

BENCHMARK_SCHEMA = "item_id long, text string"


def to_signed_int64(value):
    return value - 2**64 * (value >= 2**63)


def reference_simhash(words):
    hashes = [xxh64_intdigest(word.encode(), 42) for word in words]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(words)
    )
    return to_signed_int64(sum(1 << bit for bit in bits))


def shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def brute_force_matches(rows, items, threshold=0.8):
    item_shingles = [(item_id, Counter(shingles(text))) for item_id, text in items]
    matches = []
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        for item_id, counts in item_shingles:
            if not counts.keys().isdisjoint(doc_shingles):
                size = counts.total()
                passages = (
                    Counter(doc_shingles[start : start + size])
                    for start in range(len(doc_shingles))
                )
                scores = [(passage & counts).total() / size for passage in passages]
                if max(scores) >= threshold:
                    matches.append(
                        (doc_id, item_id, scores.index(max(scores)), max(scores))
                    )
    return matches


@pytest.mark.parametrize(("sizes", "stride"), [([6, 18, 126], 6), ([1, 5], 1)])
def test_window_fingerprints_match_reference(spark, sizes, stride):
    texts = [
        generate_prose(1, 600).split(),
        ["same"] * 300,
        generate_prose(2, 20).split(),
        [],
    ]
    df = table(spark, enumerate(texts), "key int, words array<string>")
    expected = [
        (key, start, size, reference_simhash(words[start : start + size]))
        for key, words in enumerate(texts)
        for size in sizes
        for start in range(0, len(words) - size + 1, stride)
    ]
    assert_same_rows(
        compute_window_fingerprints(df, F.lit(sizes), max(sizes), stride), expected
    )


@pytest.mark.parametrize("radius", [0, 7, 9])
def test_hamming_join_returns_exactly_the_pairs_within_radius(
    spark, monkeypatch, radius
):
    monkeypatch.setattr(decontamination, "_INDEX_ROWS_PER_SCAN", 2500)
    rng = Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(10)]
    probes = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), flips))
        for value in indexed * 20
        for flips in (radius, radius + 1)
    ]
    windows = table(
        spark,
        [(8, to_signed_int64(value)) for value in probes],
        "size int, fingerprint long",
    )
    rows = [(size, to_signed_int64(value)) for value in indexed for size in (8, 12)]
    index = StagedFrame(table(spark, rows, "size int, indexed_fingerprint long"))
    matches = union_all(join_within_hamming_radius(windows, index, radius))
    assert {
        (row.fingerprint, row.indexed_fingerprint) for row in matches.collect()
    } == {
        (to_signed_int64(a), to_signed_int64(b))
        for a in probes
        for b in indexed
        if (a ^ b).bit_count() <= radius
    }


def test_finds_copies_at_any_offset_and_size(spark):
    items = [
        (size, generate_prose(f"item {size}", size))
        for size in (3, 10, 11, 16, 17, 33, 131, 400)
    ]
    rows = [
        (
            1000 * size + offset,
            f"{generate_prose(offset, offset)} {text.upper()} {generate_prose(size, offset % 3)}",
        )
        for size, text in items
        for offset in (*range(6), 130, 249)
    ]
    matches = find_contamination(
        table(spark, rows), table(spark, items, BENCHMARK_SCHEMA)
    )
    assert_same_rows(
        matches, [(doc_id, *divmod(doc_id, 1000), 1.0, 0) for doc_id, _ in rows]
    )


def test_finds_truncated_copies_at_document_boundaries(spark):
    items = [
        (size, generate_prose(f"item {size}", size))
        for size in (9, 11, 15, 17, 23, 35, 41, 47, 59)
    ]
    texts = []
    for size, text in items:
        words, max_trim = text.split(), (size - 4) // 5
        for truncated in (words[:-max_trim], words[max_trim:], words[: -max_trim - 1]):
            texts += [
                f"{generate_prose(offset, offset)} {' '.join(truncated)}"
                for offset in range(7)
            ]
            texts.append(f"{' '.join(truncated)} {generate_prose(size, 20)}")
    rows = list(enumerate(texts))
    expected = brute_force_matches(rows, items)
    contaminated_ids = {match[0] for match in expected}
    assert 3 * len(contaminated_ids) == 2 * len(rows)

    documents = table(spark, rows)
    benchmark = table(spark, items, BENCHMARK_SCHEMA)
    assert_same_rows(
        find_contamination(documents, benchmark).drop("distance"), expected
    )
    clean = [row for row in rows if row[0] not in contaminated_ids]
    assert_same_rows(drop_contaminated(documents, benchmark), clean)


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_finds_edited_copies_regardless_of_hamming_distance(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(decontamination, "_INDEX_ROWS_PER_SCAN", 400)
    rng = Random(0)
    # The items and their corrupted copies are synthetic. Some contain repeated shingles.
    items = [(size, generate_prose(f"item {size}", size)) for size in range(29, 60, 2)]
    items += [
        (size, f"{generate_prose(size, size)} " * (40 // size)) for size in (2, 4, 7)
    ]
    texts = []
    for _, text in items * 30:
        words = text.split()
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = generate_prose(
                pos, rng.randint(0, 2)
            ).split()
        edited = f"{' '.join(words)} " * rng.randint(1, 2)
        texts.append(
            f"{generate_prose('lead', rng.randrange(12))} {edited}{generate_prose('rest', 12)}"
        )
    rows = list(enumerate(texts))

    def hamming_distance(doc_id, item_id, start):
        item = regex.findall(r"\w+", dict(items)[item_id].lower())
        passage = regex.findall(r"\w+", texts[doc_id].lower())[
            start : start + len(item)
        ]
        return (
            (reference_simhash(item) ^ reference_simhash(passage)) % 2**64
        ).bit_count()

    expected = [
        (*row, hamming_distance(*row[:3]))
        for row in brute_force_matches(rows, items, threshold)
    ]
    assert max(row[-1] for row in expected) > 11
    documents = table(spark, rows)
    benchmark = table(spark, items, BENCHMARK_SCHEMA)
    assert_same_rows(
        find_contamination(documents, benchmark, threshold=threshold), expected
    )


def test_handles_edited_copies_and_edge_case_rows(spark, as_if_large):
    item = generate_prose("item", 54).split()
    phrase = "la di da di do "
    edited = " ".join([*item[:20], "changed", *item[21:]])
    contaminated = [
        (1, edited),
        (1, edited),
        (None, f"{' '.join(item)}\n" * 50),
        (2, phrase * 6),
    ]
    clean = [
        *EDGE_CASE_ROWS,
        (3, " ".join(item[:40])),
        (4, " ".join(item[::-1])),
        (5, phrase * 4),
    ]
    items = [*[(1, " ".join(item))] * 2, (None, phrase * 6), (3, None), (4, "?!")]
    documents = with_conflicting_columns(table(spark, contaminated + clean))
    benchmark = with_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA))

    matches = find_contamination(documents, benchmark).drop("distance")
    assert_same_rows(
        matches, [(1, 1, 0, 45 / 50), (None, 1, 0, 1.0), (2, None, 0, 1.0)]
    )
    assert_same_rows(
        drop_contaminated(documents, benchmark),
        [(*row, *CONFLICTING_COLUMNS) for row in clean],
    )


def test_empty_tables_have_no_matches(spark):
    rows = [(1, generate_prose(1, 20))]
    assert find_contamination(
        table(spark, []), table(spark, rows, BENCHMARK_SCHEMA)
    ).isEmpty()
    assert_same_rows(
        drop_contaminated(table(spark, rows), table(spark, [], BENCHMARK_SCHEMA)), rows
    )


def test_benchmark_leaks_matches_brute_force(spark, medium_dir):
    items = pq.read_table(f"{medium_dir}/benchmark.parquet").to_pylist()
    item_shingles = {item["item_id"]: Counter(shingles(item["text"])) for item in items}
    expected = []
    for document in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        doc_shingles = shingles(document["text"])
        for item_id, counts in item_shingles.items():
            if not counts.keys().isdisjoint(doc_shingles):
                size = counts.total()
                windows = (
                    Counter(doc_shingles[start : start + size])
                    for start in range(len(doc_shingles))
                )
                max_score = max((window & counts).total() for window in windows) / size
                expected += [(document["doc_id"], item_id, max_score)] * (
                    max_score >= 0.8
                )
    result = benchmark_leaks(spark, medium_dir).select(
        "doc_id", "item_id", "similarity"
    )
    assert expected
    assert_same_rows(result, expected)
    assert_scalable(result)
