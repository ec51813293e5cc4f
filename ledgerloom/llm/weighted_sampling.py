"""Weighted MinHash signatures via consistent weighted sampling, using only Spark built-ins.

Based on Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching" (2010). Each
document is a bag of words weighted by term frequency. The probability that two documents produce
the same sample equals their generalised Jaccard similarity: the sum of per-term minimum weights
divided by the sum of per-term maximum weights.
"""

import json
import math
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import sanitize_text

SAMPLES = 64

# Limit the samples drawn per row to keep the generated code small enough to be inlined.
_DRAWS = range(8)
# Gamma variates come from quantile lookup tables, saving three logarithms per draw. The table for c
# has equiprobable entries. In long documents the selected samples come from the far tail of r, so
# its table has `_STEPS` entries for each halving of the tail probability.
_C_QUANTILES = 2**12
_HALVINGS = 24
_STEPS = 2**7


def compute_weighted_minhash(
    documents_df: DataFrame,
    samples: int = SAMPLES,
    seed: int = 0,
    id_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `id_cols` and a `signature` of `samples` 32-bit hashes for each distinct row.

    ID columns may have any type. Text is lowercased and tokenized on whitespace. Documents without
    words are treated as a single empty token, so they match only each other. Duplicate rows produce
    one result. Term frequencies are computed within each row, so only samples are shuffled, and no
    shuffle is needed if the input is already partitioned by an ID column.
    """
    batch_offsets = list(range(0, samples, len(_DRAWS)))
    r_table, log_c_table = (
        _as_scalar_subquery(documents_df.sparkSession, table)
        for table in _build_quantile_tables()
    )
    terms_df = (
        _compute_term_weights(documents_df, id_cols, seed)
        .withColumn("batch", F.explode(F.lit(batch_offsets)))
        .withColumns({"r_table": r_table, "log_c_table": log_c_table})
    )
    min_samples = F.array(*map(_select_min_sample, _DRAWS))
    ordered_samples = F.flatten(
        F.sort_array(F.collect_list(F.struct("batch", "winners")))["winners"]
    )
    return (
        terms_df.groupBy(*id_cols, "text_hash", "batch")
        .agg(min_samples.alias("winners"))
        .groupBy(*id_cols, "text_hash")
        .agg(F.slice(ordered_samples, 1, samples).alias("signature"))
        .drop("text_hash")
    )


def estimate_jaccard_similarity(signature: Column, other_signature: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples."""
    matches = F.array_remove(
        F.zip_with(signature, other_signature, lambda a, b: a == b), False
    )
    return F.size(matches) / F.size(signature)


def as_hex(signature: Column) -> Column:
    def sample_to_hex(sample: Column) -> Column:
        return F.lpad(F.hex(sample.bitwiseAND(F.lit(2**32 - 1))), 8, "0")

    return F.lower(F.array_join(F.transform(signature, sample_to_hex), ""))


def _compute_term_weights(
    documents_df: DataFrame, id_cols: Sequence[str], seed: int
) -> DataFrame:
    """Return the `term` hash and log term frequency of each distinct word in each document."""
    words = F.sort_array(F.array_remove(F.split(F.lower(sanitize_text()), r"\s+"), ""))
    # Sorting groups identical words into runs; `ends` holds the exclusive end index of each run.
    run_ends_sql = (
        "filter(sequence(1, greatest(size(words), 1)),"
        " n -> n >= size(words) OR words[n] != words[n - 1])"
    )
    return (
        documents_df.select(
            *id_cols, F.xxhash64("text").alias("text_hash"), words.alias("words")
        )
        .withColumn("ends", F.expr(run_ends_sql))
        .select("*", F.posexplode_outer("ends").alias("run", "run_end"))
        .selectExpr(
            *id_cols,
            "text_hash",
            f"xxhash64({seed}, get(words, run_end - 1)) AS term",
            "coalesce(ln(run_end - coalesce(get(ends, run - 1), 0)), 0) AS log_weight",
        )
    )


def _select_min_sample(draw: int) -> Column:
    """Build the aggregate expression that selects a document's sample for one draw in a batch.

    r and c are Gamma(2, 1) and beta is uniform. All three are derived from different bits of one
    hash of the term and sample index, which makes the sampling consistent. The sample is a hash of
    the term that minimises ln a and its quantised log weight t.
    """
    random_bits = f"xxhash64(term ^ (batch | {draw}))"
    tail_bits = f"({random_bits} & {2**_HALVINGS - 1} | {2**_HALVINGS})"
    trailing_zeros = f"bit_count(~{tail_bits} & ({tail_bits} - 1))"
    r = f"r_table[{trailing_zeros} * {_STEPS} | int(shiftright({random_bits}, {_HALVINGS}) & {_STEPS - 1})]"
    log_c = f"log_c_table[int(shiftright({random_bits}, 31) & {_C_QUANTILES - 1})]"
    beta = f"(shiftrightunsigned({random_bits}, 43) * {2.0**-21}D)"
    t = f"floor(log_weight / {r} + {beta})"
    log_a = f"({log_c} - {r} * ({t} - {beta} + 1))"
    return F.expr(f"min_by(hash({random_bits}, {t}), {log_a})")


@cache
def _build_quantile_tables() -> tuple[list[float], list[float]]:
    r_tails = (
        (1 + (step + 0.5) / _STEPS) / 2 ** (halvings + 1)
        for halvings in range(_HALVINGS + 1)
        for step in range(_STEPS)
    )
    c_tails = ((step + 0.5) / _C_QUANTILES for step in range(_C_QUANTILES))
    return [*map(_gamma_quantile, r_tails)], [
        math.log(_gamma_quantile(tail)) for tail in c_tails
    ]


def _gamma_quantile(tail: float) -> float:
    """Invert the Gamma(2, 1) survival function, (1 + x) / e^x, at `tail` using Newton's method."""
    x = 30.0
    for _ in range(20):
        x -= (x - math.log1p(x) + math.log(tail)) * (1 + x) / x
    return x


def _as_scalar_subquery(spark: SparkSession, values: list[float]) -> Column:
    """Wrap `values` in a scalar subquery to avoid copying a literal into every expression."""
    array = F.from_json(
        F.lit(json.dumps([round(value, 7) for value in values])), "array<double>"
    )
    return spark.range(1, numPartitions=1).select(array).scalar()
