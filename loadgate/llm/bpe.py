"""Linear-time byte-level BPE encoding, plus decoding, for tokenizers in JSON format.

A token sequence matches the standard BPE output if and only if every adjacent pair is compatible,
meaning that BPE applied to the pair's bytes alone yields the same two tokens. The encoder
therefore never performs merges. It takes the longest token at each position, found with an
Aho-Corasick automaton, and tries shorter ones while the pair is incompatible. If none fits, it
backtracks and records the position as a dead end so that it is never revisited.
"""

import json
import re
from array import array
from collections.abc import Callable, Hashable
from functools import cached_property, lru_cache
from itertools import count, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from loadgate.functions.text import column
from loadgate.llm.arrays import lengths_to_offsets
from loadgate.llm.columns import text_or_empty, with_struct_fields
from loadgate.llm.pieces import SENTINEL_CODE_POINTS, pretokenize
from loadgate.llm.tasks import sliced_udf
from loadgate.llm.words import concat_bytes
from loadgate.sources.location import Location

_END_OF_TEXT = chr(SENTINEL_CODE_POINTS[0])
_PIECE_CACHE_SIZE = 300_000
_PAIR_CACHE_SIZE = 300_000
_BYTE = -1


class _BoundedCache(dict):
    """A cache that computes missing entries on access and evicts all entries when full."""

    def __init__(self, loader: Callable, capacity: int) -> None:
        self._work_out, self._capacity = loader, capacity

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self._capacity:
            self.clear()
        value = self[key] = self._work_out(key)
        return value


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points to the bytes they represent; printable bytes map to themselves."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    placeholders = count(0x100)
    return {
        byte if byte in printable else next(placeholders): byte for byte in range(0x100)
    }


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = definition["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or len(added_tokens) >= len(SENTINEL_CODE_POINTS)
        or any(chr(code_point) not in model["vocab"] for code_point in _byte_alphabet())
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class _BacktrackingEncoder:
    """Encodes one pre-tokenized piece at a time. Tokens and pieces use one character per byte."""

    def __init__(self, vocab: list[str], merges: list[tuple[int, int, int]]) -> None:
        self._size = len(vocab)
        self._lengths = list(map(len, vocab))
        self._ranks: dict[tuple[int, int], int] = {}
        self._made_by = {
            token: (_BYTE, 0, 0) for token, n in enumerate(self._lengths) if n == 1
        }
        seen_tokens = set(self._made_by)
        for rank, (left, right, token) in enumerate(merges):
            if token in seen_tokens or not seen_tokens.issuperset((left, right)):
                raise ValueError("each merge must make a new token from earlier ones")
            seen_tokens.add(token)
            if (
                left in self._made_by
                and right in self._made_by
                and self._stay_apart(left, right)
            ):
                self._ranks[left, right], self._made_by[token] = rank, (
                    rank,
                    left,
                    right,
                )

        self._compatible = _BoundedCache(
            lambda pair_key: self._stay_apart(*divmod(pair_key, self._size)),
            _PAIR_CACHE_SIZE,
        )
        self._backwards = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token in self._made_by:
            self._backwards.add_word(vocab[token][::-1], token)
        self._backwards.make_automaton()

        reachable = {vocab[token]: token for token in self._made_by}
        self._next_shorter: list[int | None] = [None] * self._size
        for token_text, token in reachable.items():
            prefixes = (
                token_text[:length] for length in range(len(token_text) - 1, 0, -1)
            )
            self._next_shorter[token] = next(
                (reachable[p] for p in prefixes if p in reachable), None
            )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undo both tokens' merges in reverse order, checking that no merge across their boundary
        would have been applied first.
        """
        rank_limit = self._size
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_tail = self._made_by[left]
            right_rank, right_head, _ = self._made_by[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank == _BYTE:
                return True
            else:
                # Equal-rank merges apply left to right, so the cross-boundary merge goes first.
                rank_limit, right = right_rank + 1, right_head
        return False

    def encode(self, piece: str) -> list[int]:
        """Encode a piece as token ids.

        Positions are counted from the end because the automaton scans the piece in reverse.
        """
        longest_match: list[int | None] = [None] * len(piece)
        for position, token in self._backwards.iter(piece[::-1]):
            if longest_match[position] is None:
                longest_match[position] = token

        lengths = self._lengths
        compatible = self._compatible
        vocab_size = self._size
        tokens = []
        dead_ends = set()
        position = len(piece) - 1
        token = longest_match[position]
        while position >= 0:
            next_position = position - lengths[token]
            if next_position not in dead_ends and (
                not tokens or compatible[tokens[-1] * vocab_size + token]
            ):
                tokens.append(token)
                position = next_position
                token = longest_match[next_position]
            elif (token := self._next_shorter[token]) is None:
                dead_ends.add(position)
                token = tokens.pop()
                position += lengths[token]
        return tokens


class BytePairCodec:
    """Encodes and decodes Arrow arrays using a tokenizer definition."""

    def __init__(self, definition: dict) -> None:
        _check_supported(definition)
        self._model = definition["model"]
        alphabet = _byte_alphabet()
        special_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._spellings = [""] * (
            max((self._model["vocab"] | special_tokens).values()) + 1
        )
        for token_text, token in self._model["vocab"].items():
            self._spellings[token] = token_text.translate(alphabet)

        special_bytes = {
            token: content.encode() for content, token in special_tokens.items()
        }
        self._offset_table = pa.array(
            special_bytes.get(token) or token_text.encode("latin-1")
            for token, token_text in enumerate([*self._spellings, ""])
        )
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._mark_of = dict(zip(special_tokens, map(chr, SENTINEL_CODE_POINTS[1:])))
        sentinel_tokens = {_END_OF_TEXT: []} | {
            self._mark_of[content]: [special_tokens[content]]
            for content in special_tokens
        }
        self._marked = {
            _encode_sentinel(sentinel): tokens
            for sentinel, tokens in sentinel_tokens.items()
        }
        self._encodings = _BoundedCache(self._encode_piece, _PIECE_CACHE_SIZE)

    @cached_property
    def _backtracker(self) -> _BacktrackingEncoder:
        ids = self._model["vocab"]
        merges = self._model["merges"]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
        return _BacktrackingEncoder(
            self._spellings, [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        )

    def _encode_piece(self, piece: bytes) -> bytes:
        tokens = self._marked.get(piece)
        if tokens is None:
            tokens = self._backtracker.encode(piece.decode("latin-1"))
        return array("i", tokens).tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return token ids for one or more non-null strings, encoding each distinct piece once."""
        with_sentinels = (
            self._special.sub(lambda m: self._mark_of[m[0]], t)
            for t in texts.to_pylist()
        )
        pieces = pretokenize(
            _END_OF_TEXT.join([*with_sentinels, ""])
        ).dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        encodings = pa.array(
            [self._encodings[piece] for piece in unique_pieces], pa.large_binary()
        )
        data, offsets = concat_bytes(encodings.take(pieces.indices))
        end_offsets = offsets[:-1][
            pieces.indices.to_numpy()
            == unique_pieces.index(_encode_sentinel(_END_OF_TEXT))
        ]
        ids = data.view(np.int32)
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets // ids.itemsize).astype(np.int32), ids
        )

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode token ids to strings by copying their bytes from one offset-indexed buffer."""
        empty_id = len(self._offset_table) - 1
        ids = token_ids.flatten().fill_null(empty_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < empty_id), ids, empty_id)
        data, offsets = concat_bytes(self._offset_table.take(ids))
        bounds = offsets[
            lengths_to_offsets(pc.list_value_length(token_ids).fill_null(0).to_numpy())
        ]
        return [
            data[a:b].tobytes().decode(errors="replace")
            for a, b in pairwise(bounds.tolist())
        ]

    def round_trip(self, texts: pa.Array) -> list[tuple[int, bytes, str]]:
        token_ids = self.encode(texts)
        return [
            (len(ids), ids.values.to_numpy().astype("<u4").tobytes(), text)
            for ids, text in zip(token_ids, self.decode(token_ids))
        ]


def _encode_sentinel(sentinel: str) -> bytes:
    return sentinel.encode("utf-8", "surrogatepass")


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> BytePairCodec:
    return BytePairCodec(json.loads(definition))


def _codec_udf(
    spark: SparkSession, tokenizer_path: str, method: Callable, return_type: str
) -> Callable[[Column], Column]:
    """Wrap a codec method in a UDF.

    The tokenizer file is read once and broadcast, and each Python worker builds its lookup
    tables once.
    """
    definition = Location(spark, tokenizer_path).read_text()
    _check_supported(json.loads(definition))
    definition_bc = spark.sparkContext.broadcast(definition)
    return sliced_udf(
        spark,
        lambda values: method(_load_codec(definition_bc.value), values),
        return_type,
    )


def encode_texts(
    df: DataFrame, tokenizer_path: str, *, text_column: str = "text"
) -> DataFrame:
    """Tokenize each text into a ``token_ids`` column, without a shuffle.

    No special tokens are inserted and nothing is truncated or padded; special tokens that appear
    in the text map to their ids. Null and empty strings produce no tokens. Raises ``ValueError``
    for an unsupported tokenizer.
    """
    encode = _codec_udf(
        df.sparkSession, tokenizer_path, BytePairCodec.encode, "array<int>"
    )
    return df.withColumn("token_ids", encode(text_or_empty(text_column)))


def decode_tokens(
    df: DataFrame, tokenizer_path: str, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded_text`` column, keeping special tokens, without a shuffle.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    decode = _codec_udf(df.sparkSession, tokenizer_path, BytePairCodec.decode, "string")
    return df.withColumn("decoded_text", decode(column(ids_column)))


def encode_and_decode(
    df: DataFrame, tokenizer_path: str, *, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, adding ``n_tokens``, ``packed_ids`` and ``decoded_text``.

    ``packed_ids`` stores the ids as little-endian unsigned 32-bit integers, the format that
    training jobs read.
    """
    return_type = "n_tokens long, packed_ids binary, decoded_text string"
    round_trip = _codec_udf(
        df.sparkSession, tokenizer_path, BytePairCodec.round_trip, return_type
    )
    return with_struct_fields(df, round_trip(text_or_empty(text_column)))
