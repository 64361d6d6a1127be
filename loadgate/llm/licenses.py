"""Detect license notices by aligning texts with templates using patience diff.

Bag-of-words overlap is an upper bound on the number of aligned words. Applying that bound to whole
texts and then to sliding windows leaves few candidate passages to align. It also helps alignment,
since words that repeat in the full text can be unique within a passage.
"""

from collections import Counter, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadgate.llm.alignment import align
from loadgate.llm.columns import text_or_empty
from loadgate.llm.license_templates import TEMPLATES, Template
from loadgate.llm.tasks import sliced_udf
from loadgate.llm.words import TokenizedTexts, fold, word_spans

_FINDINGS_SCHEMA = (
    "array<struct<license: string, coverage: double, span_start: long, span_end: long>>"
)


@dataclass(frozen=True)
class _Match:
    """A match on words ``[start, stop)``; ``fit`` is aligned minus missing and inserted words."""

    license: str
    coverage: float
    fit: int
    start: int
    stop: int


@dataclass(frozen=True)
class _Pattern:
    """A template encoded as token ids; ``needed`` of them must align within ``width`` words."""

    license: str
    words: list[int]
    counts: Counter
    required: list[int]
    needed: int
    width: int

    def may_match(self, counts: np.ndarray) -> np.ndarray:
        """Return a mask of the texts with enough word overlap and all required words."""
        overlap = np.minimum(
            counts[:, list(self.counts)], list(self.counts.values())
        ).sum(axis=1)
        return (overlap >= self.needed) & counts[:, self.required].all(axis=1)

    def _passages(self, token_ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (missing word count, length, start) for each minimal window with enough overlap."""
        window = deque()
        window_counts = Counter()
        overlap = 0
        positions = np.flatnonzero(np.isin(token_ids, self.words, kind="table"))
        for position, token in zip(positions.tolist(), token_ids[positions].tolist()):
            window.append((position, token))
            window_counts[token] += 1
            overlap += window_counts[token] <= self.counts[token]
            while True:
                start, first_token = window[0]
                is_surplus = window_counts[first_token] > self.counts[first_token]
                if not is_surplus and position - start < self.width:
                    break
                window.popleft()
                window_counts[first_token] -= 1
                overlap -= not is_surplus
            if overlap >= self.needed:
                yield len(self.words) - overlap, position + 1 - start, start

    def matches(self, token_ids: np.ndarray) -> Iterator[_Match]:
        """Yield non-overlapping matches, aligning the best candidate passages first."""
        is_used = np.zeros(len(token_ids), bool)
        for _, length, offset in sorted(self._passages(token_ids)):
            if is_used[offset : offset + length].any():
                continue
            pairs = align(token_ids[offset : offset + length].tolist(), self.words)
            aligned = {self.words[position] for _, position in pairs}
            if len(pairs) >= self.needed and aligned.issuperset(self.required):
                start = offset + pairs[0][0]
                stop = offset + pairs[-1][0] + 1
                is_used[start:stop] = True
                missing = len(self.words) - len(pairs)
                inserted = stop - start - len(pairs)
                coverage = len(pairs) / len(self.words)
                yield _Match(
                    self.license, coverage, len(pairs) - missing - inserted, start, stop
                )


class _Scanner:
    def __init__(
        self,
        templates: Sequence[Template],
        min_coverage: float,
        max_length_ratio: float,
    ) -> None:
        texts = [
            part
            for template in templates
            for part in (template.text, template.required)
        ]
        words = TokenizedTexts.of(fold(pa.array(texts, pa.string())))
        self._vocabulary = words.array.unique()
        token_ids = self._numbers(words).tolist()
        encoded = [token_ids[start:stop] for start, stop in pairwise(words.firsts)]
        self._patterns = []
        for template, tokens, required in zip(templates, encoded[::2], encoded[1::2]):
            if not tokens or not set(required) <= set(tokens):
                raise ValueError(
                    f"a template of {template.license} lacks words that it needs"
                )
            min_aligned = max(ceil(round(min_coverage * len(tokens), 9)), 1)
            max_width = ceil(max_length_ratio * len(tokens))
            pattern = _Pattern(
                template.license,
                tokens,
                Counter(tokens),
                required,
                min_aligned,
                max_width,
            )
            self._patterns.append(pattern)

    def _numbers(self, words: TokenizedTexts) -> np.ndarray:
        """Encode words as token ids; out-of-vocabulary words all map to the vocabulary size."""
        token_ids = pc.index_in(words.array, self._vocabulary)
        return token_ids.fill_null(len(self._vocabulary)).to_numpy()

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        normalized = fold(texts)
        words = TokenizedTexts.of(normalized)
        vocab_size = len(self._vocabulary) + 1
        token_ids = self._numbers(words)
        flat_indices = (
            np.repeat(np.arange(len(texts)) * vocab_size, words.counts) + token_ids
        )
        counts = np.bincount(flat_indices, minlength=len(texts) * vocab_size).reshape(
            -1, vocab_size
        )

        matches_by_text: list[list[_Match]] = [[] for _ in texts]
        for pattern in self._patterns:
            for text_idx in np.flatnonzero(pattern.may_match(counts)):
                start, stop = words.firsts[text_idx : text_idx + 2]
                matches_by_text[text_idx] += pattern.matches(token_ids[start:stop])
        return [
            _resolve_overlaps(matches, text) if matches else []
            for matches, text in zip(matches_by_text, normalized)
        ]


def _resolve_overlaps(
    matches: list[_Match], normalized_text: pa.StringScalar
) -> list[tuple]:
    """Keep the best-scoring of any overlapping matches and convert them to character spans."""
    spans = word_spans(normalized_text.as_py())
    is_used, selected = np.zeros(len(spans), bool), []
    for match in sorted(matches, key=lambda match: -match.fit):
        if not is_used[match.start : match.stop].any():
            is_used[match.start : match.stop] = True
            selected.append(match)
    selected.sort(key=lambda match: match.start)
    return [
        (m.license, m.coverage, spans[m.start][0], spans[m.stop - 1][1])
        for m in selected
    ]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_coverage: float = 0.8,
    max_length_ratio: float = 1.6,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``licenses`` column listing the notices in each full text in order, without a shuffle.

    Each entry has the ``license``, its ``coverage`` (the fraction of template words that align),
    and its character range (``span_start``, ``span_end``). A notice must reach ``min_coverage`` and
    contain all required words within ``max_length_ratio`` times the template's length. Case,
    punctuation and whitespace are ignored.

    Overlapping matches are resolved by alignment score, then by template order. Repeated notices
    are listed once per occurrence. Null and empty texts get an empty list.
    """
    scanner = _Scanner(templates, min_coverage, max_length_ratio)
    scan_udf = sliced_udf(documents.sparkSession, scanner.scan, _FINDINGS_SCHEMA)
    return documents.withColumn("licenses", scan_udf(text_or_empty(text_column)))
