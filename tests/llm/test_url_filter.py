import itertools
import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from loadgate.llm.queries import URL_RULES
from loadgate.llm.segmentation import viterbi, word_counts
from loadgate.llm.url_filter import classify_urls
from tests.llm.corpus import collect_sorted_rows, table

PAGES = "page_id long, url string"
COUNTS = "word string, count long"
# Synthetic vocabularies for spam and benign sites.
SPAM_WORDS = "lucky spin bonus win cash prize".split()
BENIGN_WORDS = "garden river school library bread museum".split()


def generate_segmentations(text):
    if not text:
        yield []
    for split_pos in range(1, len(text) + 1):
        yield from (
            [text[:split_pos], *rest]
            for rest in generate_segmentations(text[split_pos:])
        )


@given(
    st.text("abc", min_size=1, max_size=8),
    st.dictionaries(st.text("abc", min_size=1, max_size=3), st.integers(1, 500)),
)
def test_viterbi_finds_most_likely_segmentation(text, counts):
    total = sum(counts.values()) + 2

    def log_likelihood(words):
        return sum(
            math.log(counts.get(word, 0.1 ** len(word)) / total) for word in words
        )

    words = viterbi(text, counts, total)
    assert "".join(words) == text
    assert log_likelihood(words) == pytest.approx(
        max(map(log_likelihood, generate_segmentations(text)))
    )


def test_word_counts_skip_markup(spark):
    texts_df = table(spark, [(1, "<p class='x'>Été, été 42</p>a<b"), (2, None)])
    assert collect_sorted_rows(word_counts(texts_df)) == [
        ("a", 1),
        ("b", 1),
        ("été", 2),
    ]


def test_rule_matching_and_edge_case_urls(spark, nothing_fits_broadcast):
    long_path = "/" + "garden" * 3000
    cases = [
        (
            "http://WWW.Example.com/en/1?x#y",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
        ),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://luckycasino.com/", "luckycasino.com", "/", "com/"),
        ("x://net/fr/a://b", "net", "/fr/a://b", "net/fr/"),
        ("http://example.com?a/b", "example.com", "", None),
        ("http://É.net:80/es/\n", "É.net:80", "/es/\n", None),
        ("http://luckycasinobonus.org/", "luckycasinobonus.org", "/", None),
        ("http://a.org" + long_path, "a.org", long_path, None),
        ("example.com/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
    ]
    pages_df = table(
        spark, [(n, case[0]) for n, case in enumerate(cases)], PAGES
    ).withColumns({name: lit("mine") for name in ("host", "address", "key", "salt")})
    classified_df = classify_urls(
        pages_df,
        table(spark, [(w, 9) for w in SPAM_WORDS + BENIGN_WORDS], COUNTS),
        URL_RULES,
    )
    assert collect_sorted_rows(
        classified_df, "page_id", "host", "path", "rule", "verdict", "address", "salt"
    ) == [
        (n, *case[1:], "block" if n in (1, 5, 8) else "allow", "mine", "mine")
        for n, case in enumerate(cases)
    ]


def test_classifies_unseen_hosts_by_url_words(spark):
    sites = [
        (f"http://{''.join(words)}.test/{words[0]}", vocabulary is SPAM_WORDS, words)
        for vocabulary in (SPAM_WORDS, BENIGN_WORDS)
        for words in itertools.permutations(vocabulary, 3)
    ]
    training_rows = [site[:2] for site in sites[::2]] + [
        (None, False),
        ("http://x.test", None),
    ]
    held_out = list(enumerate(sites[1::2]))
    classified_df = classify_urls(
        table(spark, [(n, site[0]) for n, site in held_out], PAGES),
        table(spark, [(word, 9) for word in SPAM_WORDS + BENIGN_WORDS], COUNTS),
        examples=table(spark, training_rows, "url string, blocked boolean"),
    )
    assert collect_sorted_rows(classified_df, "page_id", "verdict", "url_words") == [
        (n, "block" if blocked else "allow", " ".join([*words, "test", words[0]]))
        for n, (_, blocked, words) in held_out
    ]


def test_no_pages(spark):
    assert (
        collect_sorted_rows(
            classify_urls(table(spark, [], PAGES), table(spark, [], COUNTS), URL_RULES)
        )
        == []
    )
