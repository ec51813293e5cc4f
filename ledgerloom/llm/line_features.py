"""Language-agnostic features for lines of text: shape, symbols and repetition."""

import operator
import unicodedata
from collections import Counter
from functools import cache
from typing import NamedTuple

import numpy as np

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _EMPHASIS, _QUOTING, _SYMBOL = _CLASSES = range(
    8
)
FEATURE_COUNT = len(_CLASSES) + 9


class LineFeatures(NamedTuple):
    """The line count of each text, and the length and feature vector of each line."""

    counts: np.ndarray
    sizes: np.ndarray
    features: np.ndarray


def extract_line_features(texts: list[str]) -> LineFeatures:
    """Split on line feeds and featurize each stripped line. Every text has at least one line."""
    lines_by_text = [[line.strip() for line in text.split("\n")] for text in texts]
    lines = [line for text_lines in lines_by_text for line in text_lines]
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    offsets = (lengths + 1).cumsum() - (lengths + 1)
    code_points = np.frombuffer(("\n".join(lines) + "\n").encode("utf-32-le"), "<u4")
    char_classes = _build_char_class_table().take(code_points, mode="clip")
    class_counts = [
        np.add.reduceat(char_classes == class_id, offsets, dtype=np.int32)
        for class_id in _CLASSES
    ]
    word_counts, distinct_counts, repeat_counts = np.array(
        [_count_words(line) for line in lines]
    ).T
    word_denominators = np.maximum(word_counts, 1)
    features = [
        *(np.sqrt(count / (lengths + 1)) for count in class_counts),
        np.log1p(lengths),
        np.log1p(lengths / word_denominators),
        distinct_counts / word_denominators,
        repeat_counts / word_denominators,
        np.minimum(class_counts[_SYMBOL] / word_denominators, 1),
        np.minimum(class_counts[_EMPHASIS] / word_denominators, 1),
        char_classes[offsets] == _UPPER,
        np.isin(char_classes[offsets + np.maximum(lengths, 1) - 1], (_STOP, _EMPHASIS)),
        [
            seen[line] > 1
            for text_lines, seen in zip(lines_by_text, map(Counter, lines_by_text))
            for line in text_lines
        ],
    ]
    line_counts = np.array([len(text_lines) for text_lines in lines_by_text])
    return LineFeatures(line_counts, lengths, np.array(features, np.float32).T)


def _count_words(line: str) -> tuple[int, int, int]:
    """Count the total words, distinct words and consecutive repeats in a line."""
    words = line.split()
    return len(words), len(set(words)), sum(map(operator.eq, words, words[1:]))


@cache
def _build_char_class_table() -> np.ndarray:
    """Build the BMP character class lookup. Higher code points use its last entry, a symbol."""
    return np.array(
        [_classify_character(chr(code)) for code in range(0x10000)], np.uint8
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if category[0] == "N":
        return _DIGIT
    if character.isspace():
        return _SPACE
    if character in ".,;:。、，；：":
        return _STOP
    if character in "!?！？":
        return _EMPHASIS
    return (
        _QUOTING
        if character in "'\"" or category in ("Pd", "Ps", "Pe", "Pi", "Pf")
        else _SYMBOL
    )
