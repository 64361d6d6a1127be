from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from loadgate.llm.__main__ import main
from loadgate.llm.alignment import align
from loadgate.llm.license_templates import TEMPLATES, Template
from loadgate.llm.licenses import scan_licenses
from loadgate.sources.tables import read_table
from tests.llm.corpus import prose, collect_sorted_rows, table


def collect_license_matches(spark, texts, *templates):
    documents_df = table(spark, list(enumerate(texts))).withColumn(
        "licenses", lit("replaced")
    )
    return [
        [
            (name, round(coverage, 2), texts[doc_id][start:end])
            for name, coverage, start, end in matches
        ]
        for doc_id, matches in collect_sorted_rows(
            scan_licenses(documents_df, *templates), "doc_id", "licenses"
        )
    ]


@given(st.permutations(range(8)))
def test_unique_words_align_as_their_longest_common_subsequence(text):
    increasing_subsequence_lengths = (
        n
        for n in range(9)
        for subsequence in combinations(text, n)
        if list(subsequence) == sorted(subsequence)
    )
    assert len(align(text, range(8))) == max(increasing_subsequence_lengths)


@given(st.text("abcde"), st.text("abcde"))
def test_every_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in pairwise(pairs)
    )


def test_repeated_words_align_within_the_gaps_between_anchors():
    text = "x the y A z the w B q".split()
    template = "the A the B".split()
    assert align(text, template) == [(1, 0), (3, 1), (5, 2), (7, 3)]


def test_each_template_matches_only_its_own_license(spark):
    actual = collect_license_matches(
        spark, [f"{prose(1, 30)}\n{t.text}\n{prose(2, 30)}" for t in TEMPLATES]
    )
    assert [[match[:2] for match in matches] for matches in actual] == [
        [(t.license, 1.0)] for t in TEMPLATES
    ]


def test_edited_repeated_and_absent_notices(spark):
    mit = "Released under the MIT License"
    gpl = "under the GNU General Public License (version 3"
    cases = {
        f"É😀 {mit}. {mit}.": [("MIT", 1.0, mit)] * 2,
        f"Available {gpl})": [("GPL-3.0", 0.89, gpl)],
        f"{prose(3, 150_000)} # ALL\n# RIGHTS RESERVED": [
            ("LicenseRef-All-Rights-Reserved", 1.0, "ALL\n# RIGHTS RESERVED")
        ],
        "Released under the Frobnitz License": [],
        "License MIT the under released": [],
        f"All {prose(4, 9)} rights reserved": [],
        "": [],
        None: [],
    }
    assert collect_license_matches(spark, list(cases) * 2) == list(cases.values()) * 2
    assert collect_license_matches(spark, []) == []


def test_custom_templates_break_ties_by_order(spark):
    equivalent_templates = [Template("first", "a b c"), Template("second", "A, B, C")]
    assert collect_license_matches(spark, ["a b x c"], equivalent_templates) == [
        [("first", 1.0, "a b x c")]
    ]
    with pytest.raises(ValueError, match="lacks words"):
        scan_licenses(table(spark, []), [Template("odd", "a b", required="c")])


def test_query_identifies_license_notices_in_corpus(spark, medium_data, tmp_path):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    documents = collect_sorted_rows(
        read_table(spark, medium_data, "documents"), "doc_id", "text"
    )
    expected = {
        (doc_id, name)
        for doc_id, text in documents
        for name in [
            license_by_phrase[phrase] for phrase in license_by_phrase if phrase in text
        ]
        or [None]
    }
    main(["document_licenses", medium_data, str(tmp_path / "out")])
    assert (
        set(
            collect_sorted_rows(
                spark.read.parquet(str(tmp_path / "out")), "doc_id", "license"
            )
        )
        == expected
    )
