import hashlib
import json
import random
import struct
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from loadgate.llm import queries
from loadgate.llm.bpe import BytePairCodec, decode_tokens, encode_texts
from loadgate.llm.pieces import SENTINEL_CODE_POINTS
from loadgate.sources.tables import read_table
from tests.llm.corpus import prose, collect_sorted_rows, table

FRAGMENTS = [*" \n\t\r\x1c\x85\u00a0\0'!-.017²aeé中😀", "'s", "'ll", "re", "the"]
FRAGMENTS += ["<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def definition():
    return Path.from_uri(queries.tokenizer_path()).read_text("utf-8")


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def codec(definition):
    return BytePairCodec(json.loads(definition))


def assert_token_ids_match(codec, reference_tokenizer, texts):
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encoding_matches_reference_tokenizer(codec, library, texts):
    assert_token_ids_match(codec, library, texts)


def test_encodes_multiple_unicode_planes_and_long_runs(codec, library):
    characters = (
        chr(n)
        for n in range(0, sys.maxunicode // 4, 7)
        if n not in SENTINEL_CODE_POINTS
    )
    runs = [unit * 30_001 for unit in ("a", "-", " ", "0", "ab", "\n")]
    unspaced_text = prose(1, 9000).replace(" ", "")
    assert_token_ids_match(
        codec, library, ["'s".join(characters), unspaced_text, *runs]
    )


@pytest.mark.parametrize("seed", range(8))
def test_random_merges_with_unreachable_tokens_match_reference(definition, seed):
    rng = random.Random(seed)
    config = json.loads(definition)
    vocabulary = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    tokens, merges = ["a", "b"], []
    while len(merges) < 40:
        left, right = rng.choices(tokens, k=2)
        if left + right not in vocabulary and len(left + right) < 8:
            vocabulary[left + right] = len(vocabulary)
            tokens.append(left + right)
            merges.append([left, right])
    config["model"] |= {"vocab": vocabulary, "merges": merges}
    config["added_tokens"] = []
    texts = tokens + ["".join(rng.choices("ab", k=40)) for _ in range(200)]
    assert_token_ids_match(
        BytePairCodec(config), Tokenizer.from_str(json.dumps(config)), texts
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decodes_arbitrary_token_ids(codec, library, token_ids):
    expected = library.decode(token_ids, skip_special_tokens=False)
    token_id_lists = pa.array([token_ids, None, [None, -1]], pa.list_(pa.int32()))
    assert codec.decode(token_id_lists) == [expected, "", ""]


def test_round_trip_in_spark(spark):
    rows = [
        (None, "x"),
        (1, None),
        (2, ""),
        (3, "a<|endoftext|> é"),
        (3, "a<|endoftext|> é"),
    ]
    documents_df = table(spark, rows).withColumn("token_ids", lit("replaced"))
    decoded_df = decode_tokens(
        encode_texts(documents_df, queries.tokenizer_path()), queries.tokenizer_path()
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded_text") == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(encode_texts(table(spark, []), queries.tokenizer_path()))
        == []
    )


def test_rejects_unsupported_tokenizer_config(definition):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(json.loads(definition) | {"normalizer": {"type": "NFC"}})


def test_token_digests_query_matches_reference(spark, small_data, library):
    def compute_digests(text):
        token_ids = library.encode(text, add_special_tokens=False).ids
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        return len(token_ids), *(
            hashlib.sha256(payload).hexdigest() for payload in payloads
        )

    rows = collect_sorted_rows(
        read_table(spark, small_data, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(queries.token_digests(spark, small_data)) == [
        (doc_id, *compute_digests(text)) for doc_id, text in rows
    ]
