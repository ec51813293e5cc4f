"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.workers import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row size words score first count rank piece path parts fingerprint payload _bucket _salt"
).split()


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return create_local_dataframe(spark, rows, schema).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def generate_prose(seed: object, words: int) -> str:
    """Generate sentences of random synthetic words, with distinct text for each seed."""
    rng = Random(str(seed))
    tokens = [
        "".join(rng.choices("aeioulmnrstké", k=rng.randint(2, 8))) for _ in range(words)
    ]
    sentences = (" ".join(tokens[start : start + 9]) for start in range(0, words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


EDGE_CASE_ROWS = [
    (-(2**63), None),
    (-7, ""),
    (-6, " \t\r\n"),
    (-5, "One"),
    (-4, "İß ǅ Σς x y \x00 😀 中文 <|endoftext|> it's"),
    (-3, generate_prose("repeated", 30)),
    (-3, generate_prose("repeated", 30)),
    (None, generate_prose("without id", 30)),
    (2**63 - 1, generate_prose("very long", 30_000)),
]
