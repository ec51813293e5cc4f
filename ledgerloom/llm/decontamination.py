"""Benchmark contamination detection using only built-in Spark functions.

1. Look up the shingle at each word position of each document in an index of benchmark shingles.
2. Generate candidate (document, item) pairs that share a rare shingle (prefix filtering). Enough of
   each item's shingles are marked as rare that the rest cannot reach the threshold on their own.
3. Compute the exact similarity of every passage in one pass over each pair's shared shingles.

No step drops a passage that meets the threshold, regardless of its position or how it was edited.
A Hamming radius cannot guarantee that, so SimHash is only used to report distances for the matches.
"""

import math
from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import row_key, sanitize_text, without, split_words
from ledgerloom.llm.window_simhash import MAX_WINDOW_WORDS, compute_window_fingerprints
from ledgerloom.operators.skew import broadcast_or_merge
from ledgerloom.operators.staging import StagedFrame
from ledgerloom.operators.union import union_all

_BLOCKS = 4
_BLOCK_BITS = 64 // _BLOCKS
# Index rows to broadcast at a time, on the order of a few hundred megabytes.
_INDEX_ROWS_PER_SCAN = 8_000_000


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) found in it.

    The output has `doc_id`, `item_id`, the best passage's `start_word` and `similarity`, and its
    SimHash `distance` from the item in bits. Matching ignores case, whitespace and punctuation. A
    passage has the same length as the item unless the document ends first. Shingles are weighted
    by frequency, and similarity is the fraction of the item's weight that the passage shares. Ties
    resolve to the earliest passage.

    Items shorter than a shingle must match in full, and items with no words never match.
    Duplicate documents and items are reported once.
    """
    items = _prepare_benchmark_items(benchmark)
    matches = StagedFrame(
        _find_matches(documents, items.rows, shingle_words, threshold)
    )
    return _with_distances(documents, items, matches).selectExpr(
        "document.doc_id", "inline(ids)", "start_word", "similarity", "distance"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop the documents that `find_contamination` flags."""
    return without(
        documents,
        _find_matches(
            documents,
            _prepare_benchmark_items(benchmark).rows,
            shingle_words,
            threshold,
        ),
    )


def join_within_hamming_radius(
    windows: DataFrame, indexed_windows: StagedFrame, radius: int
) -> Iterator[DataFrame]:
    """Join same-`size` windows whose `fingerprint` and `indexed_fingerprint` are within `radius`.

    Uses multi-index hashing: each block has a bit tolerance, chosen so that exceeding all of them
    would exceed the radius. The index holds every value within a block's tolerance, so one lookup
    per block finds all pairs. Each pair is emitted with its `distance` once per matching block.

    There are too many windows to shuffle, so a large index is split into partitions small enough
    to broadcast. Yields one DataFrame per partition.
    """
    variants = [
        f"struct({block} AS block, {sum(1 << bit for bit in bits)} AS flipped)"
        for block in range(_BLOCKS)
        for num_flips in range((radius - block) // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), num_flips)
    ]
    index = (
        indexed_windows.rows.selectExpr("*", f"inline(array({', '.join(variants)}))")
        .withColumn(
            "probe",
            _build_probe_key("indexed_fingerprint").bitwiseXOR(F.col("flipped")),
        )
        .drop("size", "block", "flipped")
    )
    blocks = windows.withColumn("block", F.explode(F.lit(list(range(_BLOCKS)))))
    num_partitions = max(
        1, math.ceil(indexed_windows.count * len(variants) / _INDEX_ROWS_PER_SCAN)
    )
    for partition in range(num_partitions):
        in_partition = (
            F.pmod(F.xxhash64(*index.columns), F.lit(num_partitions)) == partition
        )
        yield (
            blocks.withColumn("probe", _build_probe_key("fingerprint"))
            .join(F.broadcast(index.filter(in_partition)), "probe")
            .withColumn(
                "distance", F.expr("bit_count(fingerprint ^ indexed_fingerprint)")
            )
            .filter(F.col("distance") <= radius)
        )


def _build_probe_key(fingerprint_col: str) -> Column:
    """Pack the window size, block index and block bits into a single bigint join key."""
    block_bits = (
        f"(shiftright({fingerprint_col}, block * {_BLOCK_BITS}) & {2**_BLOCK_BITS - 1})"
    )
    return F.expr(
        f"shiftleft(bigint(size * {_BLOCKS} + block), {_BLOCK_BITS}) | {block_bits}"
    )


def _prepare_benchmark_items(benchmark: DataFrame) -> StagedFrame:
    """Tokenize and deduplicate items, returning each `item` hash with its `words` and `ids`."""
    tokenized = benchmark.select("item_id", split_words(sanitize_text()).alias("words"))
    tokenized = tokenized.filter("size(words) > 0").withColumn(
        "item", F.xxhash64("words")
    )
    return StagedFrame(
        tokenized.groupBy("item", "words").agg(
            F.collect_set(F.struct("item_id")).alias("ids")
        ),
        words=F.sum(F.size("words") + F.size("ids")),
    )


def _find_matches(
    documents: DataFrame, items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the best passage per document `key` and `item`, if it meets the threshold."""
    index = StagedFrame(
        _build_shingle_index(items, shingle_words, threshold),
        sizes=F.collect_set("size"),
    )
    hits = _find_shingle_hits(documents, index)
    rare_shingles = broadcast_or_merge(index.rows.filter("is_rare"), index.count)
    candidate_pairs = (
        hits.join(rare_shingles, "shingle").select("key", "item").distinct()
    )
    candidate_shingles = candidate_pairs.join(
        broadcast_or_merge(index.rows, index.count), "item"
    )
    shared_shingles = candidate_shingles.join(hits.hint("merge"), ["key", "shingle"])
    return _select_best_passages(shared_shingles).filter(
        F.col("similarity") >= threshold
    )


def _build_shingle_index(
    items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Build one row per item and `shingle`, with its `weight`, the item's `total` and `is_rare`.

    Rarity is measured across the benchmark items, so that a prefix common to all of them does not
    pair every item with every document that contains it.
    """
    weighted = (
        items.withColumn("item_words", F.size("words"))
        .withColumn("size", F.least("item_words", F.lit(shingle_words)))
        .withColumn("total", F.expr("item_words - size + 1"))
        .withColumn("position", F.expr("explode(sequence(0, total - 1))"))
        .withColumn("shingle", F.array_join(_shingle_words(), " "))
        .groupBy("item", "item_words", "size", "total", "shingle")
        .agg(F.count("*").cast("int").alias("weight"))
    )
    frequency_window = Window.partitionBy("item").orderBy(F.desc("count"), "shingle")
    cumulative_fraction = F.sum("weight").over(frequency_window) / F.col("total")
    return (
        weighted.join(weighted.groupBy("shingle").count().hint("merge"), "shingle")
        .withColumn("is_rare", cumulative_fraction >= threshold)
        .drop("count")
    )


def _find_shingle_hits(documents: DataFrame, index: StagedFrame) -> DataFrame:
    """Return the sorted `positions` per document `key` and `shingle` whose hash is in the index.

    There are too many document shingles to shuffle, so a large index is split into partitions
    small enough to broadcast. Each partition requires one scan of the documents.
    """
    shingle_sizes = F.lit(sorted(index.metrics["sizes"])).cast("array<int>")
    shingles = (
        documents.select(
            row_key(documents).alias("key"), split_words(sanitize_text()).alias("words")
        )
        .withColumn("position", F.expr("explode(sequence(0, size(words)))"))
        .withColumn("size", F.explode(shingle_sizes))
        .filter("position + size <= size(words)")
        .withColumn("hash", F.xxhash64(_shingle_words()))
    )
    hashes = index.rows.select(
        F.xxhash64(F.split("shingle", " ")).alias("hash")
    ).distinct()
    num_partitions = max(1, math.ceil(index.count / _INDEX_ROWS_PER_SCAN))
    return union_all(
        StagedFrame(
            shingles.join(
                F.broadcast(hashes.filter(F.pmod("hash", num_partitions) == partition)),
                "hash",
                "semi",
            )
            .groupBy("key", F.array_join(_shingle_words(), " ").alias("shingle"))
            .agg(F.sort_array(F.collect_set("position")).alias("positions"))
        ).rows
        for partition in range(num_partitions)
    )


def _shingle_words() -> Column:
    return F.expr("slice(words, position + 1, size)")


def _select_best_passages(shared_shingles: DataFrame) -> DataFrame:
    """Select the earliest `start_word` with the highest `similarity` per `key` and `item`.

    A shingle occurrence counts toward passages that contain it and fewer than `weight` earlier
    occurrences. Their start positions form an interval, so a running sum over the interval
    endpoints (a sweep line) scores every passage.
    """
    interval_start = "greatest(at - total + 1, get(positions, n - weight) + 1, 0)"
    endpoints = f"struct({interval_start} AS start_word, 1 AS step), struct(at + 1 AS start_word, -1 AS step)"
    sweep_events = (
        f"inline(flatten(transform(positions, (at, n) -> array({endpoints}))))"
    )
    pair_cols = ["key", "item", "item_words", "total"]
    running_sum = F.sum("step").over(
        Window.partitionBy(*pair_cols).orderBy("start_word")
    )
    return (
        shared_shingles.selectExpr(*pair_cols, sweep_events)
        .withColumn("similarity", running_sum / F.col("total"))
        .groupBy(*pair_cols)
        .agg(
            F.expr("max_by(start_word, struct(similarity, -start_word)) AS start_word"),
            F.max("similarity").alias("similarity"),
        )
    )


def _with_distances(
    documents: DataFrame, items: StagedFrame, matches: StagedFrame
) -> DataFrame:
    """Add the `document` key, item `ids` and passage-to-item SimHash `distance` to each match.

    The item is truncated to the passage length. If that exceeds the maximum window size, the
    distance is the minimum over pairs of windows at the same offset.
    """
    item_lookup = broadcast_or_merge(items.rows, items.metrics["words"] or 0)
    matches_by_document = matches.rows.groupBy("key").agg(
        F.expr(
            "collect_list(struct(item, item_words, start_word, similarity)) AS places"
        )
    )
    window_size = f"least(size(passage), {MAX_WINDOW_WORDS})"
    comparison_texts = (
        documents.select(row_key(documents).alias("key"), sanitize_text())
        .join(broadcast_or_merge(matches_by_document, matches.count), "key")
        .select("key", "places", split_words(F.col("text")).alias("words"))
        .selectExpr("key", "words", "inline(places)")
        .withColumn("passage", F.expr("slice(words, start_word + 1, item_words)"))
        .drop("words")
        .join(item_lookup, "item")
        .selectExpr(
            f"struct(key AS document, item, start_word, similarity, {window_size} AS size) AS key",
            "explode(array(passage, slice(words, 1, size(passage)))) AS words",
        )
    )
    return (
        compute_window_fingerprints(
            comparison_texts, F.array("key.size"), MAX_WINDOW_WORDS, stride=1
        )
        .groupBy("key", "position")
        .agg(F.expr("bit_count(min(fingerprint) ^ max(fingerprint)) AS distance"))
        .groupBy("key")
        .agg(F.min("distance").alias("distance"))
        .select("key.*", "distance")
        .join(item_lookup, "item")
    )
