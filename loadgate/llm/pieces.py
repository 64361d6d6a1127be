"""Split text into pre-tokens, the units within which byte-level BPE applies merges.

Pre-tokens follow the standard pattern: a contraction such as ``'ll``; a run of letters, numbers or
other symbols, each with an optional leading space; or a run of whitespace, whose last character is
left for the next match. Splitting is vectorized over a whole batch of text.
"""

import re
import sys
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

# Surrogates never occur in valid text, so they can represent end-of-text and special tokens.
SENTINEL_CODE_POINTS = range(0xD800, 0xE000)

_OTHER, _LETTER, _NUMBER, _BLANK, _MARK, _UNKNOWN = range(6)
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")


@cache
def _known_char_classes() -> np.ndarray:
    classes = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
    classes[SENTINEL_CODE_POINTS.start : SENTINEL_CODE_POINTS.stop] = _MARK
    return classes


def _classify_chars(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point.

    Classes depend on the Unicode version, so they come from ``tokenizers``, the library that
    defines the tokenizer format. Each code point is classified once per process and cached.
    """
    class_cache = _known_char_classes()
    uncached = np.unique(code_points[class_cache[code_points] == _UNKNOWN])
    if len(uncached):
        class_cache[uncached], text = _OTHER, "".join(map(chr, uncached))
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_NUMBER, r"\p{N}+"),
            (_BLANK, r"\s+"),
        ):
            matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
            for _, (start, stop) in matcher.pre_tokenize_str(text):
                class_cache[uncached[start:stop]] = char_class
    return class_cache[code_points]


def pretokenize(text: str) -> pa.Array:
    """Split sentinel-terminated text into UTF-8 pre-tokens; each sentinel is its own pre-token."""
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = _classify_chars(code_points)
    is_start = np.append(True, (classes[1:] != classes[:-1]) | (classes[1:] == _MARK))
    last_whitespace = np.flatnonzero((classes[:-1] == _BLANK) & (classes[1:] < _BLANK))
    is_start[last_whitespace] = True
    is_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")
    for apostrophe in np.flatnonzero(is_start & (code_points == ord("'"))).tolist():
        if contraction := _CONTRACTION.match(text, apostrophe):
            is_start[apostrophe + 1], is_start[contraction.end()] = False, True

    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    offsets = np.append(char_offsets[is_start], len(data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
