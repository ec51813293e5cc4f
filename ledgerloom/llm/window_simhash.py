"""SimHash fingerprints of sliding word windows, using only Spark built-ins.

A fingerprint bit is set if it is set in more than half of the window's XXH64 word hashes. The 64
one-byte counters are packed into eight longs, so one addition updates eight counters. Prefix sums
over those longs give the counts for a window of any size in eight subtractions.
"""

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WINDOW_WORDS = 126

# Limit the segment length so that the one-byte counters in the prefix sums cannot overflow.
_SEGMENT_WORDS = 252
_LANES = range(8)
_ONE_PER_BYTE = 0x0101010101010101
_EVEN_BITS = 0x5555555555555555
# Start sums at Long.MIN_VALUE so the most significant counter has the same range as the others.
_ORIGIN = f"{-(2**63)}L"


def compute_window_fingerprints(
    texts_df: DataFrame, window_sizes: Column, max_window_size: int, stride: int
) -> DataFrame:
    """Return the `key`, `position`, `size` and `fingerprint` of every stride-aligned window.

    Args:
        texts_df: Rows with a `key` and a `words` array.
        window_sizes: An array of window sizes, each a multiple of `stride`. May depend on `key`.
        max_window_size: The largest window size, at most `MAX_WINDOW_WORDS`.
        stride: The number of words between window starts. Must divide 252.
    """
    # Segments overlap so that any window starting in the first `segment_step` words fits entirely.
    segment_step = _SEGMENT_WORDS - max_window_size + stride
    segments_df = (
        texts_df.selectExpr("key", "transform(words, word -> xxhash64(word)) AS hashes")
        .withColumn(
            "first", F.expr(f"explode(sequence(0, size(hashes), {segment_step}))")
        )
        .selectExpr(
            "key", "first", f"slice(hashes, first + 1, {_SEGMENT_WORDS}) AS segment"
        )
    )
    start_indices = F.expr(
        f"sequence(0, least(size(sums), {segment_step // stride}) - 1)"
    )
    return (
        segments_df.selectExpr(
            "key", "first", f"{_build_running_sums_sql(stride)} AS sums"
        )
        .withColumn("low", F.explode(start_indices))
        .withColumn("before", F.expr("get(sums, low)"))
        .withColumn("size", F.explode(window_sizes))
        .filter(f"low * {stride} + size < size(sums) * {stride}")
        .withColumn("after", F.expr(f"get(sums, low + int(size DIV {stride}))"))
        .withColumn("bias", F.expr(f"(63 - shiftright(size, 1)) * {_ONE_PER_BYTE}"))
        .selectExpr(
            "key", f"first + low * {stride} AS position", "size", _build_majority_sql()
        )
    )


def _build_running_sums_sql(stride: int) -> str:
    """Build SQL for the prefix sums of bit counts at each stride boundary of `segment`, from 0.

    Each group of three words is first summed into two longs of two-bit counters, one for even bits
    and one for odd bits, and then unpacked into the eight lanes.
    """
    triples = list(batched(range(stride), 3))

    def build_packed_counts(triple: tuple[int, ...], parity: int) -> str:
        first, *rest = (
            f"(shiftright(segment[at + {i}], {parity}) & {_EVEN_BITS})" for i in triple
        )
        sum_sql = " + ".join([f"({first} ^ {_ORIGIN})", *rest])
        return f"({sum_sql}) ^ {_ORIGIN} AS counts{triple[0]}_{parity}"

    def build_lane_update(lane: int) -> str:
        fields = (f"next.counts{triple[0]}_{lane % 2}" for triple in triples)
        terms = (
            f"(shiftright({name}, {lane // 2 * 2}) & {3 * _ONE_PER_BYTE})"
            for name in fields
        )
        return f"so_far[next.n].lane{lane} + {' + '.join(terms)} AS lane{lane}"

    offsets_sql = f"slice(sequence(0, size(segment), {stride}), 1, int(size(segment) DIV {stride}))"
    counts_sql = ", ".join(
        build_packed_counts(triple, parity) for triple in triples for parity in (0, 1)
    )
    initial_lanes_sql = ", ".join(f"{_ORIGIN} AS lane{lane}" for lane in _LANES)
    return (
        f"aggregate(transform({offsets_sql}, (at, n) -> struct(n, {counts_sql})), array(struct({initial_lanes_sql})),"
        f" (so_far, next) -> concat(so_far, array(struct({', '.join(map(build_lane_update, _LANES))}))))"
    )


def _build_majority_sql() -> str:
    """Build SQL for the per-bit majority vote that produces the fingerprint.

    Adding `bias` makes a counter reach 64, setting bit 6, once it exceeds half the window size.
    """
    lane_bits = (
        f"shiftleft(shiftright(after.lane{lane} - before.lane{lane} + bias, 6)"
        f" & {_ONE_PER_BYTE}, {lane})"
        for lane in _LANES
    )
    # The value is never null, but coalesce marks it non-nullable. Otherwise a join would evaluate
    # it a second time for the inferred null check.
    return f"coalesce({' | '.join(lane_bits)}, 0) AS fingerprint"
