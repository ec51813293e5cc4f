"""Text tokenization using a tokenizer file from the `tokenizers` library.

In a DataFrame, a sequence of token ids is stored as one binary value of little-endian unsigned
32-bit integers, so Spark can copy, join and checksum it without decoding individual ids.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 64 * 1024**2
_REMEMBERED_CHUNKS = 64
_TEXTS_PER_CALL = 2048
_JOINED_WORDS = 256
_JOINED_CHARS = 64 * 1024
_SEPARATOR = " \x01 "
_SPACING_PROBE = " One two,  it 's\n\n'three'\t4 5\r\n!\x0b?\x0cé \u0301 ends. "


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer that is shipped to executors, and its end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(cls, path: str | Path, end_id: int) -> Vocabulary:
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    @property
    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with `end_id` after each text, and `len(texts) + 1` offsets."""
        ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the token ids between each pair of consecutive offsets into one binary value."""
    byte_offsets = offsets.astype(np.int64) * ID_TYPE.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype(ID_TYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into token ids and offsets, reversing `to_binary`."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    ids = np.frombuffer(data_buffer[byte_offsets[0] : byte_offsets[-1]], ID_TYPE)
    return ids, (byte_offsets - byte_offsets[0]) // ID_TYPE.itemsize


class _Encoder:
    """Caches token ids per word if the tokenizer encodes words independently of whitespace.

    Words repeat often enough that this is several times faster than encoding whole texts, and it
    produces the same ids. The cache is cleared once it exceeds `_REMEMBERED_BYTES`.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core, so extra threads would only use memory and compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        text_ids, *word_ids = self._tokenize(
            [_SPACING_PROBE, *_SPACING_PROBE.split()]
        ).to_pylist()
        self._by_word = text_ids == b"".join(word_ids)
        self._separator_ids, _ = from_binary(self._tokenize([_SEPARATOR]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            return from_binary(self._tokenize(texts.to_pylist()))
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids, word_offsets = from_binary(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return ids, word_offsets[words.offsets.to_numpy()]

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._remembered.nbytes > _REMEMBERED_BYTES:
            self._forget()
        # Build the hash table on the batch, which has far fewer words than the cache.
        batch_indices = pc.index_in(self._remembered["word"], words)
        hit_indices = batch_indices.drop_null().to_numpy()
        ids = self._remembered["ids"].filter(batch_indices.is_valid()).chunks
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        if len(miss_indices):
            ids.append(self._learn(words.take(miss_indices)))
        take_indices = np.empty(len(words), np.int64)
        take_indices[np.append(hit_indices, miss_indices)] = np.arange(len(words))
        return (
            pa.chunked_array(ids, pa.large_binary()).combine_chunks().take(take_indices)
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        """Tokenize new words and cache them as a separate chunk to avoid copying the cache."""
        batches = batched(words.to_numpy(zero_copy_only=False), _JOINED_WORDS)
        ids = pa.concat_arrays([self._tokenize_joined(batch) for batch in batches])
        chunk = pa.table({"word": words, "ids": ids})
        self._remembered = pa.concat_tables([self._remembered, chunk])
        if self._remembered["word"].num_chunks > _REMEMBERED_CHUNKS:
            self._remembered = self._remembered.combine_chunks()
        return ids

    def _tokenize_joined(self, words: Sequence[str]) -> pa.Array:
        """Tokenize the words as one joined string and split the ids on the separator token.

        The tokenizer's per-text overhead is as large as the cost of encoding a word. Words are
        tokenized individually only if they are too long or the separator id cannot delimit them.
        """
        text = _SEPARATOR.join(words)
        if len(self._separator_ids) == 1 and len(text) <= _JOINED_CHARS:
            ids, _ = from_binary(self._tokenize([text]))
            separator_indices = np.flatnonzero(ids == self._separator_ids[0])
            if len(separator_indices) == len(words) - 1:
                end_offsets = np.append(separator_indices, len(ids)) - np.arange(
                    len(words)
                )
                return to_binary(
                    np.delete(ids, separator_indices), np.append(0, end_offsets)
                )
        return self._tokenize(words)

    def _tokenize(self, texts: Sequence[str]) -> pa.Array:
        packed = [
            pack(f"<{len(encoding)}I", *encoding.ids)
            for batch in batched(texts, _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return pa.array(packed, pa.large_binary())

    def _forget(self) -> None:
        self._remembered = pa.schema(
            {"word": pa.string(), "ids": pa.large_binary()}
        ).empty_table()


_get_encoder = lru_cache(maxsize=1)(_Encoder)
