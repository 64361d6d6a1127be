"""Vectorized word tokenization that avoids creating a Python object per word."""

import re
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from loadgate.llm.arrays import lengths_to_offsets, concat_ranges

_SPACE, _TAB, _CARRIAGE_RETURN = b" \t\r"


def fold(texts: pa.Array, keep_digits: bool = True) -> pa.Array:
    """Lower-case texts and replace all but letters, marks and (optionally) digits with spaces.

    Nulls become empty strings. Character positions are preserved, so spans in the normalized text
    also apply to the original.
    """
    non_word_pattern = r"[^\pL\pM\pN ]" if keep_digits else r"[^\pL\pM ]"
    return pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), non_word_pattern, " "
    )


def word_spans(normalized_text: str) -> list[tuple[int, int]]:
    """Return the character span of each word in a text normalized by ``fold``."""
    return [match.span() for match in re.finditer("[^ ]+", normalized_text)]


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != _SPACE) & ((data < _TAB) | (data > _CARRIAGE_RETURN))


def concat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across the batch.

    ``data`` holds all words as UTF-8, each followed by one space. Text ``t`` covers the word
    indices from ``firsts[t]`` up to, but excluding, ``firsts[t + 1]``.
    """

    data: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize non-null texts on ASCII whitespace."""
        data, offsets = concat_bytes(texts)
        data = np.insert(data, offsets[1:], _SPACE)
        in_word = is_word_byte(data)
        ends = np.flatnonzero(in_word[:-1] > in_word[1:]) + 1
        data[ends], in_word[ends] = _SPACE, True
        return cls(
            data[in_word],
            np.searchsorted(ends, lengths_to_offsets(np.diff(offsets) + 1)),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each word in ``data``, followed by the total length."""
        return np.concatenate([[0], np.flatnonzero(self.data == _SPACE) + 1])

    @cached_property
    def array(self) -> pa.Array:
        """The words as an Arrow binary array, each including its trailing space."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.array.dictionary_encode()

    def codes(self) -> np.ndarray:
        """Return each word's dictionary index, which is only comparable within this batch."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across tasks."""
        vocabulary = self._encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[self.codes()]

    def passages(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the given word ranges and their boundary offsets."""
        data, offsets = concat_bytes(self.array.take(concat_ranges(starts, lengths)))
        return data, offsets[lengths_to_offsets(lengths)]

    def between(self, start: int, stop: int) -> list[bytes]:
        return self.data[self.offsets[start] : self.offsets[stop]].tobytes().split()
