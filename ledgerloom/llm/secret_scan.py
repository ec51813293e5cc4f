"""Credential detection and redaction using only Spark built-in functions.

A high-recall regex extracts candidates: key blocks, long tokens, passwords in URLs and any value
assigned to a name like `password`. Most are hashes, ids, code and placeholders. A random forest
filters out those false positives based on a candidate's length, character transitions, dictionary
coverage, path and surrounding words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import as_struct, row_key, sanitize_text
from ledgerloom.llm.forest import Forest
from ledgerloom.operators.staging import StagedFrame

THRESHOLD = 0.5

# Keywords that indicate a credential, a harmless value or a placeholder.
_CREDENTIAL_WORDS = "pass|pwd|secret|token|key|auth|credential|bearer"
_HARMLESS_WORDS = "commit|revision|sha|md5|hash|checksum|digest|etag|fingerprint|integrity|uuid|id|order|public"
_PLACEHOLDERS = (
    r"example|sample|dummy|changeme|placeholder|redacted|your|xxxx|\*\*\*|^[$<{%\[]"
)
# Prefixes of well-known service keys, JWTs and PEM key blocks.
_KEY_PREFIXES = (
    "A[KS]IA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abps]-|[sr]k[_-]|eyJ|-----BEGIN"
)
# Path patterns for sample or generated files, and for configuration files.
_SAMPLE_PATHS = "test|spec|fixture|mock|example|sample|doc|readme|lock|vendor"
_CONFIG_PATHS = r"\.env|conf|settings|secret|credential|deploy|\.ya?ml|\.pem|\.ini"

_OPERATOR = "(?::=|=>|[:=])"
_ASSIGNMENT_TOKEN = rf"(?:{_OPERATOR}|(?<=\s)is(?=\s))"
_ASSIGNMENT_PREFIX = rf"""{_ASSIGNMENT_TOKEN}\s*+["']?"""
_CREDENTIAL_NAME = rf"(?i:{_CREDENTIAL_WORDS})\w{{0,12}}"
# A value may appear on a later line, unless that line is itself an assignment.
_SPACING = r"""[ \t]*+(?:\s++(?!["']?[\w.$-]++["']?[ \t]*+[:=]))?["']?"""
# Consume the text between a name and its value, because a lookbehind must have a bounded length.
_CANDIDATE_PREFIX = (
    rf"""(?<=\w)(?!\w)(?=["']?\s*+{_ASSIGNMENT_TOKEN})(?<={_CREDENTIAL_NAME})["']?\s*+{_ASSIGNMENT_TOKEN}{_SPACING}"""
    # If the name is itself a candidate, its match may have consumed all or part of the operator.
    rf"|(?<=[:=>])(?<={_CREDENTIAL_NAME}{_OPERATOR})(?:(?<==)>)?{_SPACING}"
)
_KEY_MARKER = "[A-Z ]*PRIVATE KEY-----"
# Match a body of any length up to the next marker. An unterminated key extends to a nearby END.
_KEY_BODY = rf"(?:[^-]++|-(?!----(?:BEGIN|END) {_KEY_MARKER}))*+|(?s:.{{0,16384}}?)"
_KEY_BLOCK = rf"-----BEGIN {_KEY_MARKER}(?:{_KEY_BODY})-----END {_KEY_MARKER}"
_CANDIDATE = (
    rf"""({_CANDIDATE_PREFIX})(?:{_KEY_BLOCK}|[^\s"',;]{{6,}}+)"""
    rf"|(?<![\w+/-])(?:{_KEY_BLOCK}"
    r"|(?<=:)(?<=://[^\s:/]{1,40}:)[^\s@/]{4,}+(?=@)"
    r"|(?=[\w+/-]{16})(?![A-Za-z][a-z]*+(?![\w+/-]))[\w+/-]++(?:\.[\w-]{8,}+){0,2}+={0,2}+"
    r")"
)
_CONTEXT_CHARS = 48
_NAME_VALUE_GAP = r"\w*[^\w.]+(is\W+)?$"


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and a regex that matches its dictionary words."""

    forest: Forest
    dictionary: str

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Iterable[str],
        max_findings: int = 100_000,
        num_trees: int = 25,
        max_depth: int = 9,
    ) -> SecretModel:
        """Train a model on labelled findings.

        Args:
            findings: One row per finding, with its `value`, `before` and `after` context, file
                `path` and `is_secret` label. Null strings are treated as empty, and rows with a
                null label are dropped.
            dictionary: Common words. A value made up of these is rarely a secret.
            max_findings: Maximum number of training rows, sampled by row hash.

        Raises:
            ValueError: If there are no labelled findings.
        """
        longest_first = sorted(
            {word.lower() for word in dictionary}, key=lambda w: (-len(w), w)
        )
        pattern = "|".join(map(re.escape, longest_first))
        finding = F.struct(*map(sanitize_text, ("value", "before", "after", "path")))
        sample = (
            findings.select(finding.alias("finding"), F.col("is_secret").alias("label"))
            .filter("label IS NOT NULL")
            .orderBy(F.xxhash64("finding", "label"))
            .limit(max_findings)
        )
        with StagedFrame(
            sample.selectExpr(f"{_build_features_sql(pattern)} AS features", "label")
        ) as examples:
            if not examples.count:
                raise ValueError("there are no labelled findings to learn from")
            return cls(Forest.fit(examples.rows, num_trees, max_depth), pattern)


def get_frequent_words(documents: DataFrame, count: int = 2000) -> list[str]:
    """Return the `count` most frequent words of 4 to 20 letters, breaking ties alphabetically."""
    matches = F.regexp_extract_all(F.lower(sanitize_text()), F.lit(r"\p{L}{4,}"), 0)
    words = documents.select(F.explode(matches).alias("word")).filter(
        "length(word) <= 20"
    )
    word_counts = words.groupBy("word").count()
    return [
        row.word for row in word_counts.orderBy(F.desc("count"), "word").take(count)
    ]


def find_secrets(
    documents: DataFrame, model: SecretModel, path: Column, threshold: float = THRESHOLD
) -> DataFrame:
    """Return one row per candidate whose fraction of tree votes is at least `threshold`.

    The columns are `doc_id`, the zero-based `start` and `length` in code points, a masked
    `preview` and the `score`. `path` is the document's source path, with null treated as empty.
    Null and empty texts have no findings, and findings from duplicate rows are deduplicated.
    """
    offset_window = Window.partitionBy("key", "path").orderBy("number")
    length = F.length("value")
    return (
        _scan_documents(documents, row_key(documents).alias("key"), model, path)
        .select("key", "path", F.posexplode_outer("parts").alias("number", "part"))
        .select("key", "path", "number", "part.*")
        .filter("value IS NOT NULL")
        .select(
            "key",
            "path",
            "number",
            (F.length("gap") + length).alias("advance"),
            length.alias("length"),
            F.concat(F.left("value", F.least(F.lit(4), length / 8)), F.lit("…")).alias(
                "preview"
            ),
            "score",
        )
        .distinct()
        .withColumn("start", F.sum("advance").over(offset_window) - F.col("length"))
        .filter(F.col("score") >= threshold)
        .select("key.doc_id", "start", "length", "preview", "score")
    )


def redact_secrets(
    documents: DataFrame,
    model: SecretModel,
    path: Column,
    threshold: float = THRESHOLD,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret that `find_secrets` detects with `replacement`, without a shuffle.

    All rows are returned. Texts with no findings, including nulls, are unchanged.
    """
    scanned = _scan_documents(documents, as_struct(documents).alias("row"), model, path)

    def redact_part(part: Column) -> Column:
        value = F.when(part["score"] >= threshold, replacement).otherwise(part["value"])
        return F.concat_ws("", part["gap"], value)

    text = F.coalesce(F.array_join(F.transform("parts", redact_part), ""), "row.text")
    return scanned.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _scan_documents(
    documents: DataFrame, passthrough_col: Column, model: SecretModel, path: Column
) -> DataFrame:
    """Split each text into `parts`, each a candidate's preceding `gap`, `value` and `score`.

    The last part holds the trailing text, with a null `value` and `score`. `parts` is null for a
    text with no candidates, so that text is scanned only once.
    """
    with_matches = documents.select(
        passthrough_col,
        sanitize_text(),
        F.coalesce(path.cast("string"), F.lit("")).alias("path"),
    ).withColumn("matches", F.regexp_extract_all("text", F.lit(_CANDIDATE), 0))
    # The keyword before a secret may itself be a candidate, as in `Authorization: Bearer`.
    # Collapse whitespace so that alignment padding does not push it out of the context window.
    preceding = r"concat_ws('', get(found, n - 1), gaps[n], regexp_replace(leads[n], '\\s+', ' '))"
    before = f"right({preceding}, {_CONTEXT_CHARS}) AS before"
    finding = (
        f"struct(value, {before}, left(gaps[n + 1], {_CONTEXT_CHARS}) AS after, path)"
    )
    findings = f"transform(found, (value, n) -> {finding})"
    features = (
        f"transform({findings}, finding -> {_build_features_sql(model.dictionary)})"
    )
    scores = F.expr(
        f"transform({features}, features -> {model.forest.votes('features')})"
    )
    gaps_with_prefixes = F.expr(
        "zip_with(gaps, leads, (gap, lead) -> concat_ws('', gap, lead))"
    )
    parts = F.arrays_zip(
        gaps_with_prefixes.alias("gap"),
        F.col("found").alias("value"),
        scores.alias("score"),
    )
    has_matches = F.size("matches") > 0
    gaps = F.when(has_matches, F.split("text", _CANDIDATE))
    prefixes = F.when(has_matches, F.regexp_extract_all("text", F.lit(_CANDIDATE), 1))
    candidate_values = F.expr(
        "zip_with(matches, leads, (whole, lead) -> substr(whole, length(lead) + 1))"
    )
    return (
        with_matches.withColumns({"gaps": gaps, "leads": prefixes})
        .withColumn("found", candidate_values)
        .withColumn("parts", parts)
    )


def _build_features_sql(dictionary_pattern: str) -> str:
    """Build the feature array SQL for a `finding` struct, shared by training and inference."""

    def sql_literal(pattern: str) -> str:
        return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def match_rate(pattern: str) -> str:
        return f"regexp_count(finding.value, {sql_literal(pattern)}) / {length}"

    def has_match(field: str, pattern: str) -> str:
        return f"double(finding.{field} RLIKE {sql_literal(pattern)})"

    length = "greatest(length(finding.value), 1)"
    non_dictionary_text = (
        f"regexp_replace(lower(finding.value), {sql_literal(dictionary_pattern)}, '')"
    )
    shape_features = [
        f"double({length})",
        match_rate(r"\d"),
        match_rate("[A-Z]"),
        match_rate("[^A-Za-z0-9]"),
        has_match("value", "^[0-9a-fA-F]+$"),
        has_match("value", f"^({_KEY_PREFIXES})"),
    ]
    transition_features = [
        match_rate(r"[a-z]+|[A-Z]+|\d+|[^A-Za-z0-9]+"),
        match_rate(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        match_rate(r"(.)(?=\1)"),
    ]
    coverage_features = [
        f"1 - length({non_dictionary_text}) / {length}",
        has_match("value", f"(?i){_PLACEHOLDERS}"),
    ]
    path_features = [
        has_match("path", f"(?i){_SAMPLE_PATHS}"),
        has_match("path", f"(?i){_CONFIG_PATHS}"),
    ]
    context_features = [
        has_match("before", rf"(?i)({_CREDENTIAL_WORDS}){_NAME_VALUE_GAP}"),
        has_match(
            "before", rf"(?i)(?<![a-z])({_HARMLESS_WORDS})(?![a-z]){_NAME_VALUE_GAP}"
        ),
        has_match("before", rf"{_ASSIGNMENT_PREFIX}$"),
        has_match("before", r"://[^\s:/]+:$"),
        has_match("after", """^["']"""),
        has_match("after", r"^(\(|\.\w|\s+\S+\.\w{2,4}\b)"),
    ]
    return f"array({', '.join([*shape_features, *transition_features, *coverage_features, *path_features, *context_features])})"
