import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from loadgate.llm import queries
from loadgate.llm.decontamination import (
    HammingIndex,
    LeakSearchConfig,
    drop_leaks,
    find_leaks,
    shingle_similarity,
)
from loadgate.sources.tables import read_table
from tests.llm.corpus import prose, collect_sorted_rows, table, words

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_index_finds_exactly_the_fingerprints_within_the_radius(radius):
    rng = np.random.default_rng(radius)
    indexed_fingerprints = rng.integers(0, 1 << 64, 50, np.uint64)
    noise = np.packbits(rng.random((5000, 64)) < (radius + 0.5) / 64).view(np.uint64)
    query_fingerprints = indexed_fingerprints[rng.integers(0, 50, 5000)] ^ noise
    expected = np.nonzero(
        np.bitwise_count(query_fingerprints[:, None] ^ indexed_fingerprints) <= radius
    )
    assert set(
        zip(*HammingIndex(indexed_fingerprints, radius).near(query_fingerprints))
    ) == set(zip(*expected))


def test_shingle_similarity_weights_by_length_and_frequency():
    assert (
        shingle_similarity(b"a b a b long".split(), b"a b long c".split(), 2) == 7 / 16
    )


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(batch_items=3)], ids=["one", "many"]
)
def test_finds_and_drops_contaminated_documents(spark, search):
    exam = prose(1, 90)
    essay = prose(2, 700)
    short_text = "Quux, frob!"
    items = [
        (1, exam),
        (1, exam),
        (2, essay),
        (3, short_text),
        (None, "zyzzyva"),
        (5, None),
        (6, "?"),
    ]
    edited_words = words(1, 90)
    edited_words[40] = "changed"
    uppercase_exam = exam.upper().replace(" ", "!!\n")
    leak_cases = [
        (1, exam, [(1, exam)]),
        (1, exam, [(1, exam)]),
        (2, f"İé😀 {uppercase_exam} {exam}", [(1, uppercase_exam)]),
        (3, f"{prose(3, 100_000)} {essay} quux frob", [(2, essay), (3, "quux frob")]),
        (4, f"x {' '.join(edited_words)} y", [(1, " ".join(edited_words))]),
        (None, "a Zyzzyva", [(None, "Zyzzyva")]),
    ]
    clean_rows = [
        (5, None),
        (6, ""),
        (7, exam[:300]),
        (8, exam[300:]),
        (9, "quux x frob"),
    ]
    clean_rows += [(10, " ".join(reversed(edited_words))), (1, prose(4, 200))]
    documents_df = table(
        spark, [row[:2] for row in leak_cases] + clean_rows
    ).withColumn("item_id", lit("mine"))
    benchmark_df = table(spark, items, BENCHMARK_SCHEMA)

    text_by_id = {doc_id: text for doc_id, text, _ in leak_cases}
    actual = collect_sorted_rows(find_leaks(documents_df, benchmark_df, search))
    assert [
        (doc_id, item_id, text_by_id[doc_id][start:end])
        for doc_id, item_id, _, start, end in actual
    ] == [
        (doc_id, *leak)
        for doc_id, _, leaks in [leak_cases[-1], *leak_cases[:-1]]
        for leak in leaks
    ]
    assert all(0.8 < row[2] < 1 if row[0] == 4 else row[2] == 1 for row in actual)
    assert collect_sorted_rows(
        drop_leaks(documents_df, benchmark_df, search)
    ) == sorted((*row, "mine") for row in clean_rows)


def test_detects_item_truncated_at_document_boundary(spark):
    item_words = words(1, 60)
    head, tail, middle = (
        " ".join(part) for part in (item_words[:-6], item_words[6:], item_words[3:-3])
    )
    texts = [head, tail, middle, f"{prose(2, 300)} {head}", f"{tail} {prose(3, 300)}"]
    halves = [" ".join(item_words[:30]), " ".join(item_words[30:])]
    documents_df = (
        table(spark, list(enumerate(texts + halves)))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    actual = collect_sorted_rows(
        find_leaks(
            documents_df, table(spark, [(1, " ".join(item_words))], BENCHMARK_SCHEMA)
        )
    )
    assert [
        (doc_id, texts[doc_id][start:end]) for doc_id, _, _, start, end in actual
    ] == list(enumerate([head, tail, middle, head, tail]))


def test_recall_on_edited_items_is_close_to_brute_force(spark):
    items, documents, expected = [], [], set()
    for i in range(300):
        item_words = words(i, 30 + i % 50)
        edit_index, (num_deleted, inserted_words) = (
            i % len(item_words),
            [(1, ["new"]), (1, []), (0, ["new"])][i % 3],
        )
        edited_words = (
            item_words[:edit_index]
            + inserted_words
            + item_words[edit_index + num_deleted :]
        )
        doc_words = (
            words(1000 + i, i % 2 * 9) + edited_words + words(2000 + i, i // 2 % 2 * 9)
        )
        items.append((i, " ".join(item_words)))
        documents.append((i, " ".join(doc_words)))
        doc_tokens, item_tokens = (
            [word.encode() for word in word_list]
            for word_list in (doc_words, item_words)
        )
        window_ends = range(1, len(doc_tokens) + len(item_tokens))
        windows = (
            doc_tokens[max(end - len(item_tokens), 0) : end] for end in window_ends
        )
        if any(shingle_similarity(window, item_tokens, 5) >= 0.8 for window in windows):
            expected.add((i, i))
    leaks_df = find_leaks(
        table(spark, documents), table(spark, items, BENCHMARK_SCHEMA)
    )
    actual = set(collect_sorted_rows(leaks_df, "doc_id", "item_id"))
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 150


def test_empty_tables(spark):
    documents_df = table(spark, [(1, "a b")])
    benchmark_df = table(spark, [(1, "a b")], BENCHMARK_SCHEMA)
    assert collect_sorted_rows(find_leaks(documents_df.limit(0), benchmark_df)) == []
    assert collect_sorted_rows(drop_leaks(documents_df, benchmark_df.limit(0))) == [
        (1, "a b")
    ]


def test_query_exact_leaks_match_substring_search(spark, small_data):
    def read_normalized_texts(table_name, id_column):
        rows = collect_sorted_rows(
            read_table(spark, small_data, table_name), id_column, "text"
        )
        return [
            (row_id, f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} ")
            for row_id, text in rows
        ]

    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_normalized_texts("documents", "doc_id")
        for item_id, item_text in items
        if item_text in text
    ]
    actual = collect_sorted_rows(queries.benchmark_leaks(spark, small_data))
    assert expected and [row[:2] for row in actual if row[2] == 1] == expected
