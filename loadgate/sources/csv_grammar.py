"""The grammar used for all CSV files, applied by each task to one block of a file.

Cells are comma-delimited. Records end with LF, CRLF or a lone CR, in any mix; empty lines are
skipped. A cell that starts with a quote extends to the next quote that is not doubled, or to the
end of the file, and includes any text between the closing quote and the next delimiter. Other
quotes are literal. Every input therefore has exactly one parse, matching Python's ``csv`` module.
"""

import csv
import io
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

# Replaces a CR that must not end a line. Decoded text never contains surrogates, so this is safe.
_LITERAL_CR_PLACEHOLDER = "\udc0d"


@dataclass(frozen=True)
class Grammar:
    """CSV parsing rules.

    With ``line_feeds_only``, CRLF becomes LF, even inside cells, and a lone CR does not end a line.
    """

    line_feeds_only: bool = False

    def lines(self, text: str) -> list[str]:
        """Split text into lines, preserving the original line endings."""
        return io.StringIO(text, "\n" if self.line_feeds_only else "").readlines()

    def _reader(self, lines: Iterable[str]) -> Iterator[list[str]]:
        csv.field_size_limit(sys.maxsize)
        if self.line_feeds_only:
            lines = (
                line.replace("\r\n", "\n").replace("\r", _LITERAL_CR_PLACEHOLDER)
                for line in lines
            )
        return csv.reader(lines)

    def records(self, chunks: Iterable[str]) -> Iterator[tuple[list[str], str]]:
        """Yield the cells and raw text of each record in consecutive chunks of complete lines."""
        line_buffer: list[str] = []

        def iter_lines() -> Iterator[str]:
            for chunk in chunks:
                for line in self.lines(chunk):
                    line_buffer.append(line)
                    yield line

        for cells in self._reader(iter_lines()):
            raw_text = "".join(line_buffer)
            line_buffer.clear()
            if self.line_feeds_only and "\r" in raw_text:
                cells = [cell.replace(_LITERAL_CR_PLACEHOLDER, "\r") for cell in cells]
            if cells:
                yield cells, raw_text

    def record_ends(self, lines: list[str], in_quotes: bool) -> tuple[list[int], bool]:
        """Return each record's last line number (1-based) and whether the input ends in quotes."""
        reader = self._reader(['"' * in_quotes + lines[0], *lines[1:], "\n"])
        ends = [reader.line_num for cells in reader if cells]
        consumed_sentinel = bool(ends) and ends[-1] > len(lines)
        return ends[: len(ends) - consumed_sentinel], consumed_sentinel


class _RecordFragment:
    """Buffer for a partial record. Its text is None once it exceeds ``limit`` characters."""

    def __init__(self, limit: int) -> None:
        self._lines: list[str] = []
        self._room = limit

    def extend(self, lines: list[str]) -> None:
        self._room -= sum(map(len, lines))
        if self._room >= 0:
            self._lines += lines

    def text(self) -> str | None:
        return "".join(self._lines) if self._room >= 0 else None


class _BlockParseState:
    """Parser state for one block, given whether the block starts inside a quoted cell."""

    def __init__(self, in_quotes: bool, limit: int) -> None:
        self.in_quotes = in_quotes
        self._limit, self._records = limit, 0
        self._head: str | None = ""
        self._tail = _RecordFragment(limit)

    def advance(
        self, lines: list[str], record_ends: list[int], in_quotes: bool
    ) -> None:
        if record_ends and not self._records:
            self._tail.extend(lines[: record_ends[0]])
            self._head = self._tail.text()
        if record_ends:
            self._tail = _RecordFragment(self._limit)
        if in_quotes:
            self._tail.extend(lines[record_ends[-1] if record_ends else 0 :])
        self._records += len(record_ends)
        self.in_quotes = in_quotes

    def summary(self) -> dict:
        return {
            "records": self._records,
            "head": self._head,
            "tail": self._tail.text(),
            "ends_in_quotes": self.in_quotes,
        }


def summarise_both_quote_states(
    chunks: Iterable[str], grammar: Grammar, limit: int
) -> list[dict]:
    """Summarise a block for both initial states: outside quotes, then inside quotes.

    Each summary holds the number of ``records`` that end in the block, the ``head`` text through
    the end of the first record, the ``tail`` text after the last, and an ``ends_in_quotes`` flag.
    A head or tail longer than ``limit`` characters is None. The two states usually converge
    quickly, after which each chunk is parsed only once.
    """
    parse_states = [_BlockParseState(in_quotes, limit) for in_quotes in (False, True)]
    for lines in map(grammar.lines, chunks):
        quote_states = {state.in_quotes for state in parse_states}
        results = {
            quote_state: grammar.record_ends(lines, quote_state)
            for quote_state in quote_states
        }
        for state in parse_states:
            state.advance(lines, *results[state.in_quotes])
    return [state.summary() for state in parse_states]
