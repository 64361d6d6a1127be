import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from loadgate.llm import queries, substring_dedup
from loadgate.llm.packing import TextCompressor
from loadgate.llm.substring_dedup import remove_repeated_passages
from loadgate.llm.words import TokenizedTexts
from loadgate.plain_sql import get_query_sql
from tests.comparison import assert_tables_equal, run_sql
from tests.llm.corpus import sort_rows, prose, collect_sorted_rows, table


def deduplicate_brute_force(documents, window_size):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in documents]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window_size + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window_size]), doc_id)
    for doc_id, words in tokenized:
        starts = range(len(words) - window_size + 1) if doc_id is not None else ()
        removed = {
            s + i
            for s in starts
            if first_doc_ids[tuple(words[s : s + window_size])] < doc_id
            for i in range(window_size)
        }
        yield doc_id, len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def assert_matches_brute_force(spark, documents, **options):
    deduplicated_df = remove_repeated_passages(table(spark, documents), **options)
    rows = collect_sorted_rows(
        deduplicated_df, "doc_id", "n_words", "n_removed", "kept_text"
    )
    actual = sort_rows((*row[:3], row[3].encode().split()) for row in rows)
    assert actual == sort_rows(
        deduplicate_brute_force(documents, options.get("window_words", 13))
    )


def test_query_matches_sql(spark, small_data):
    expected = run_sql(get_query_sql(queries.repeated_passages), small_data)
    assert_tables_equal(
        queries.repeated_passages(spark, small_data).toArrow(), expected
    )


@pytest.mark.parametrize("window, minimiser", [(13, 4), (9, 9)])
def test_two_word_vocabulary_matches_brute_force(
    spark, many_partitions, window, minimiser
):
    rng = random.Random(window)
    texts = (" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(150))
    documents = list(enumerate(texts, -70))
    assert_matches_brute_force(
        spark, documents, window_words=window, minimiser_words=minimiser
    )


def test_edge_case_documents(spark):
    shared_text = prose(1, 20)
    long_text = prose(2, 60_000)
    documents = [
        (-(1 << 63), shared_text + " " + shared_text),
        ((1 << 63) - 1, shared_text.replace(" ", "\t\x0b\r\n")),
        (None, shared_text),
        (1, None),
        (2, " \n"),
        (3, shared_text.replace(" ", "\u00a0")),
        (4, shared_text.upper()),
        (5, long_text),
        (5, long_text),
        (6, f"é {long_text[200_000:]} 😀"),
        (7, shared_text),
        (7, prose(3, 20)),
    ]
    assert_matches_brute_force(spark, documents)


def test_salting_hot_minimisers_reduces_skew_without_changing_results(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_SAMPLED_SHARE", 1.0)
    documents = [
        (n, f"{prose(n % 250, 9)} {prose(-1, 6)} {prose(n + 999, 9)}")
        for n in range(300)
    ]
    texts_df = table(spark, documents).toDF("owner", "text")
    batch = texts_df.toArrow().combine_chunks().to_batches()[0]

    def create_partitioner(hot_minimisers):
        return substring_dedup._Partitioner(13, 4, 32, hot_minimisers, TextCompressor())

    def get_max_bucket_fraction(hot_minimisers):
        sizes = [
            len(words)
            for words in list(create_partitioner(hot_minimisers).parcels(batch))[1][
                "words"
            ]
        ]
        return max(sizes) / sum(sizes)

    no_minimisers = np.empty(0, np.uint64)
    hot_minimisers = substring_dedup._find_hot_minimisers(
        texts_df, create_partitioner(no_minimisers)
    )
    assert (
        get_max_bucket_fraction(hot_minimisers)
        < 0.05
        < get_max_bucket_fraction(no_minimisers)
    )
    assert_matches_brute_force(spark, documents)


def test_later_duplicates_of_frequent_windows_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_SAMPLED_SHARE", 0.5)
    documents = [(n, prose(-1, 30)) for n in range(300)]
    sample_df = table(spark, documents[10:]).toDF("owner", "text")
    unsalted = substring_dedup._Partitioner(
        13, 4, 64, np.empty(0, np.uint64), TextCompressor()
    )
    salted = replace(
        unsalted,
        hot_minimisers=substring_dedup._find_hot_minimisers(sample_df, unsalted),
    )
    prefiltered = replace(
        salted, witnesses=substring_dedup._find_frequent_windows(sample_df, salted)
    )

    def is_shuffled(partitioner, doc_id, text):
        _, shuffle_batch = partitioner.parcels(
            pa.record_batch({"owner": [doc_id], "text": [text]})
        )
        return len(shuffle_batch["bucket"]) > 0

    assert all(is_shuffled(salted, *row) for row in documents)
    assert [row[0] for row in documents if is_shuffled(prefiltered, *row)] == list(
        range(11)
    )
    assert not is_shuffled(prefiltered, 300, "too short")
    assert_matches_brute_force(
        spark,
        [(n, f"{prose(n % 280, 14)} {text}") for n, text in documents] + [(-1, "")],
    )


def test_frequent_window_lookup_requires_matching_digest():
    windows = substring_dedup._Windows.of(
        TokenizedTexts.of(pa.array(["a b", "c d"])), 2
    )
    order = np.argsort(windows.hashes().view(np.int64))
    first_digest_twice = windows.digests()[[0, 0]]
    frequent_windows = substring_dedup._FrequentWindows(
        windows.hashes().view(np.int64)[order],
        first_digest_twice,
        np.zeros(2, np.int64),
    )
    assert frequent_windows.precede(windows, np.array([1, 2])).tolist() == [True, False]


@pytest.mark.parametrize(
    "example", ["a" * 40_000, prose(1, 7000)], ids=["flat", "prose"]
)
def test_compression_round_trips_with_any_dictionary(spark, example):
    compressor = TextCompressor.fitted_to(table(spark, [(1, example)]))
    texts = [example[900:1000].encode(), "é😀".encode(), b""]
    compressed = compressor.pack(texts)
    assert (
        compressor.unpack(compressed).tobytes() == b"".join(texts)
        and len(compressed[0]) < 50
    )


def test_hash_collisions_do_not_affect_duplicate_detection(monkeypatch):
    monkeypatch.setattr(substring_dedup, "window_hashes", lambda values, _: values * 0)
    windows = substring_dedup._Windows.of(
        TokenizedTexts.of(pa.array(["a b c", "b c d", "c d a b"])), 2
    )
    assert windows.seen_earlier(np.array([1, 2, 3])).tolist() == [0, 0, 1, 0, 1, 0, 1]


def test_preserves_whitespace_and_extra_columns(spark):
    documents_df = table(spark, [(1, "a b c"), (2, " x\n\na  b\tc y\n")])
    conflicting_df = documents_df.withColumns(
        {name: lit("mine") for name in ("owner", "spans", "n_words")}
    )
    deduplicated_df = remove_repeated_passages(
        conflicting_df, window_words=3, minimiser_words=2
    )
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "kept_text", "n_words", "owner", "spans"
    ) == [
        (1, "a b c", 3, "mine", "mine"),
        (2, " x\n\ny\n", 5, "mine", "mine"),
    ]


def test_no_documents(spark):
    assert_matches_brute_force(spark, [])
