"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

type Pair = tuple[int, int]


def _unique_word_positions(
    words: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    """Map each word that occurs exactly once in the range to its position, in position order."""
    positions: dict[Hashable, int | None] = {}
    for pos in range(start, stop):
        positions[words[pos]] = None if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos is not None}


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the (text, template) position pairs of matching words, in increasing order.

    The common prefix and suffix are matched first. Among the remaining words that occur exactly
    once on each side, the longest common subsequence provides the anchors. Each gap between
    anchors is then aligned the same way, since words that repeat elsewhere may be unique there.
    """
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_lo, text_hi, tmpl_lo, tmpl_hi = gaps.pop()
        while (
            text_lo < text_hi
            and tmpl_lo < tmpl_hi
            and text[text_lo] == template[tmpl_lo]
        ):
            pairs.append((text_lo, tmpl_lo))
            text_lo, tmpl_lo = text_lo + 1, tmpl_lo + 1
        while (
            text_lo < text_hi
            and tmpl_lo < tmpl_hi
            and text[text_hi - 1] == template[tmpl_hi - 1]
        ):
            text_hi, tmpl_hi = text_hi - 1, tmpl_hi - 1
            pairs.append((text_hi, tmpl_hi))
        text_pos, tmpl_pos = _unique_word_positions(
            text, text_lo, text_hi
        ), _unique_word_positions(template, tmpl_lo, tmpl_hi)
        if anchors := longest_increasing_subsequence(
            [(text_pos[w], tmpl_pos[w]) for w in text_pos if w in tmpl_pos]
        ):
            pairs += anchors
            gap_bounds = pairwise(
                [(text_lo - 1, tmpl_lo - 1), *anchors, (text_hi, tmpl_hi)]
            )
            gaps += [
                (a + 1, b, c + 1, d)
                for (a, c), (b, d) in gap_bounds
                if b > a + 1 and d > c + 1
            ]
    return sorted(pairs)
