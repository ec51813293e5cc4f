"""Exact Hamming-radius matching of 64-bit fingerprints using tiled comparisons.

A tile holds fingerprints with the same popcount (number of set bits). Two tiles are compared
all-pairs with XOR and popcount, unless their popcounts differ by more than the radius.

That filter alone would still compare a third of all pairs. Fingerprints within radius r must agree
on at least one of r + 1 bit bands, so tiles are built within cells (hash buckets of a band's value).
The cell count grows with the input, keeping the work linear without missing any edges.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.workers import map_batches
from ledgerloom.operators.skew import join_lookup
from ledgerloom.operators.staging import StagedFrame


def find_hamming_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    radius: int,
    tile_size: int = 512,
    cell_size: int = 4096,
) -> DataFrame:
    """Return `src`, `dst` edges with the same connected components as all pairs within `radius`.

    Each task emits a spanning forest of the edges it finds rather than every matching pair.

    Args:
        fingerprints: A DataFrame with `num_fingerprints` distinct `fingerprint` values.
        tile_size: Mean tile size in a large cell, whose tiles are distributed across tasks.
        cell_size: Mean cell size. Neither size affects the result.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must lie between 0 and 63")
    tiles = StagedFrame(
        _build_tiles(
            fingerprints, radius, tile_size, cells=1 + num_fingerprints // cell_size
        )
    ).rows
    tile_counts = tiles.selectExpr(
        "cell", "bits AS other_bits", "parts AS other_parts"
    ).distinct()
    right_tiles = tiles.selectExpr(
        "cell", "bits AS other_bits", "part AS other_part", "tile AS other"
    )
    tile_pairs = (
        tiles.withColumn(
            "other_bits", F.explode(F.sequence("bits", F.col("bits") + radius))
        )
        .join(tile_counts, ["cell", "other_bits"])
        .withColumn("other_part", F.expr("explode(sequence(0, other_parts - 1))"))
        .filter("bits < other_bits OR part <= other_part")
        .join(right_tiles.hint("merge"), ["cell", "other_bits", "other_part"])
        .select("tile", "other")
    )
    return map_batches(
        tile_pairs,
        lambda batch: _compare_tile_pairs(batch, radius),
        "src long, dst long",
    )


def _build_tiles(
    fingerprints: DataFrame, radius: int, tile_size: int, cells: int
) -> DataFrame:
    """Group fingerprints by `cell` and popcount (`bits`), and split each group into `parts` tiles."""
    num_bands = radius + 1
    band_masks = [
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    cell_by_band = [
        F.expr(f"pmod(xxhash64(fingerprint & {mask}L), {cells}) * {num_bands} + {band}")
        for band, mask in enumerate(
            np.array(band_masks, np.uint64).view(np.int64).tolist()
        )
    ]
    bucketed = fingerprints.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("bits"),
        F.explode(F.array(*cell_by_band)).alias("cell"),
    ).withColumn("shelf", F.expr("cell * 65 + bits"))
    tile_counts = bucketed.groupBy("shelf").agg(
        F.ceil(F.count("*") / tile_size).alias("parts")
    )
    return (
        join_lookup(bucketed, tile_counts, "shelf", table_rows=65 * num_bands * cells)
        .groupBy(
            "cell", "bits", "parts", F.expr("pmod(hash(fingerprint), parts) AS part")
        )
        .agg(F.collect_list("fingerprint").alias("tile"))
    )


def _compare_tile_pairs(
    tile_pairs: pa.RecordBatch, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    edges = []
    for left_tile, right_tile in zip(tile_pairs["tile"], tile_pairs["other"]):
        left = left_tile.values.to_numpy()
        right = right_tile.values.to_numpy()
        distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
        left_indices, right_indices = np.nonzero(
            (distances <= radius) & (distances > 0)
        )
        edges.append(np.stack([left[left_indices], right[right_indices]]))
    return _to_star_edges(np.concatenate(edges, axis=1))


def _to_star_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
