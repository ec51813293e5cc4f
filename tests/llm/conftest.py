"""Fixtures for the corpus operators."""

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from ledgerloom.llm.queries import load_word_vocabulary
from ledgerloom.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_word_vocabulary()


@pytest.fixture(scope="session")
def plain_ids(vocabulary: Vocabulary) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets a document's token IDs directly from the tokenizer."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
