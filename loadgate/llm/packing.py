"""Lossless compression of text and integers for small shuffle payloads.

As the bucket count grows, each task writes less data per bucket and general-purpose compression
becomes less effective. Neither encoding here relies on redundancy within a row.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, regexp_extract_all

_DICTIONARY_BYTES = 512 << 10
_EXAMPLE_CHARACTERS = 512
_LEAST_EXAMPLES, _MOST_EXAMPLES = 64, 8192


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


@dataclass(frozen=True)
class TextCompressor:
    """Zstandard compressor for any text, most effective on text similar to its training data."""

    dictionary: bytes = b""

    @classmethod
    def fitted_to(cls, texts: DataFrame) -> Self:
        """Train a dictionary on a few megabytes of ``text``, or use none if there is too little."""
        chunks = regexp_extract_all("text", lit(f"(?s).{{{_EXAMPLE_CHARACTERS}}}"), 0)
        rows = texts.select(explode(chunks)).take(_MOST_EXAMPLES)
        if len(rows) < _LEAST_EXAMPLES:
            return cls()
        examples = [example.encode() for (example,) in rows]
        return cls(
            zstandard.train_dictionary(
                _DICTIONARY_BYTES, examples, k=64, d=6
            ).as_bytes()
        )

    def pack(self, texts: Iterable[np.ndarray]) -> list[bytes]:
        compressor = zstandard.ZstdCompressor(
            dict_data=_load_dictionary(self.dictionary), write_dict_id=False
        )
        return list(map(compressor.compress, texts))

    def unpack(self, packed: Iterable[bytes]) -> np.ndarray:
        """Decompress the texts and return their concatenated bytes."""
        decompressor = zstandard.ZstdDecompressor(_load_dictionary(self.dictionary))
        return np.frombuffer(b"".join(map(decompressor.decompress, packed)), np.uint8)


def pack_integers(
    table: np.ndarray, row_ranges: Iterable[tuple[int, int]]
) -> list[bytes]:
    """Encode each range of int64 rows as a mask of used byte positions, followed by those bytes."""
    rows = table.astype("<i8").view(np.uint8)
    is_used = rows.any(axis=0)
    is_used[0] = True
    mask = np.packbits(is_used).tobytes()
    used_bytes = rows[:, is_used]
    return [mask + used_bytes[start:stop].T.tobytes() for start, stop in row_ranges]


def unpack_integers(packed: Iterable[bytes], columns: int) -> np.ndarray:
    """Decode the output of ``pack_integers`` and concatenate the rows of all ranges."""

    def unpack_range(data: np.ndarray) -> np.ndarray:
        used_positions = np.flatnonzero(np.unpackbits(data[:columns]))
        used_bytes = data[columns:].reshape(len(used_positions), -1).T
        rows = np.zeros((len(used_bytes), 8 * columns), np.uint8)
        rows[:, used_positions] = used_bytes
        return rows

    return np.concatenate(
        [unpack_range(np.frombuffer(data, np.uint8)) for data in packed]
    ).view("<i8")
