"""Extract hashed character n-gram features from full texts for the text classifiers."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from loadgate.llm.arrays import runs
from loadgate.llm.linear import SparseRows
from loadgate.llm.words import TokenizedTexts, fold

# A prime close to 2**32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(2654435761)


def ngram_counts(
    texts: pa.Array, sizes: Sequence[int], hash_bits: int, keep_digits: bool = True
) -> SparseRows:
    """Count each text's n-grams of the given sizes, hashed into ``2**hash_bits`` columns.

    Case and punctuation are ignored. Words are joined by single spaces, with one leading and one
    trailing space.
    """
    words = TokenizedTexts.of(fold(texts, keep_digits))
    data = words.data.tobytes()
    bounds = words.offsets[words.firsts].tolist()
    padded_texts = [" " + data[start:stop].decode() for start, stop in pairwise(bounds)]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)

    row_keys = (
        np.arange(len(texts) + 1, dtype=np.min_scalar_type(len(texts) << hash_bits))
        << hash_bits
    )
    rows = np.repeat(row_keys[:-1], [len(text) for text in padded_texts])
    keys = []
    hashes = np.ones(len(code_points), np.uint32)
    for size in range(1, max(sizes) + 1):
        last_chars = code_points[size - 1 :]
        hashes = hashes[: len(last_chars)]
        start_rows = rows[: len(last_chars)]
        hashes = ((hashes ^ (hashes >> 15)) + last_chars) * _MULTIPLIER
        if size in sizes:
            keys.append(
                (start_rows | (hashes >> (32 - hash_bits)))[
                    start_rows == rows[size - 1 :]
                ]
            )

    sorted_keys = np.sort(np.concatenate(keys))
    starts, counts = runs(sorted_keys)
    unique_keys = sorted_keys[starts]
    columns = (unique_keys & ((1 << hash_bits) - 1)).astype(np.intp)
    return SparseRows(
        np.searchsorted(unique_keys, row_keys), columns, counts.astype(np.float32)
    )
