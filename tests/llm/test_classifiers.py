import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from loadgate.llm import queries
from loadgate.llm.language import identify_languages, train_language_model
from loadgate.llm.ngrams import ngram_counts
from loadgate.llm.sampling import sample_features
from loadgate.llm.toxicity import log_count_ratios, score_toxicity, train_toxicity_model
from loadgate.sources.tables import read_table
from tests.llm.corpus import prose, collect_sorted_rows, table

LANGUAGE_LABEL_SCHEMA = "doc_id long, text string, lang string"
TOXICITY_LABEL_SCHEMA = "doc_id long, text string, toxic int"
# Synthetic languages: alphabets within a family differ by a single letter.
ALPHABET_BY_LANGUAGE = {"da": "abcdeæ", "nb": "abcdeø", "sv": "abcdeö"}
ALPHABET_BY_LANGUAGE |= {"es": "lmnopñ", "pt": "lmnopã", "xx": "шщъ"}


def test_ngram_counts_match_naive_count():
    normalized_by_text = {
        "Ab, ab!\n😀É": " ab ab é ",
        "": " ",
        "a": " a ",
        "aaaaa  b": " aaaaa b ",
    }
    actual = ngram_counts(pa.array(list(normalized_by_text)), (2, 4), 21)
    for row_index, text in enumerate(normalized_by_text.values()):
        expected = Counter(
            text[i : i + n] for n in (2, 4) for i in range(len(text) - n + 1)
        )
        assert sorted(actual.take(np.array([row_index])).values) == sorted(
            expected.values()
        )


def test_sample_is_bounded_keeps_rare_labels_and_ignores_partitioning(spark):
    rows = [(prose(seed, 20), "common") for seed in range(900)] + [
        (prose(0, 9), "rare")
    ] * 50
    examples_df = table(spark, rows, "text string, label string")

    def sample(df, max_bytes):
        return sample_features(
            df, lambda texts: ngram_counts(texts, (2,), 16), 100, max_bytes
        )

    features, labels = sample(examples_df, 1 << 20)
    assert 30 < len(labels) <= 100 and list(labels).count("rare") == 1
    capped_features, _ = sample(examples_df.repartition(5), 1000)
    assert len(capped_features) < 10 and np.array_equal(
        capped_features.columns, features.columns[: len(capped_features.columns)]
    )


def test_distinguishes_related_languages_and_marks_non_alphabetic_text_undetermined(
    spark,
):
    examples = [
        (prose(seed, 30, ALPHABET_BY_LANGUAGE[lang]), lang)
        for seed in range(40)
        for lang in ALPHABET_BY_LANGUAGE
    ]
    invalid_examples = [(None, "da"), ("123", "sv"), ("words without a label", None)]
    model = train_language_model(
        table(
            spark,
            [(0, *example) for example in examples[:180] + invalid_examples],
            LANGUAGE_LABEL_SCHEMA,
        )
    )
    assert {family.languages: len(family.duels) for family in model.families} == {
        ("da", "nb", "sv"): 3,
        ("es", "pt"): 1,
        ("xx",): 0,
    }

    digit_prefixed_text = "7 " * 400_000 + prose(1, 30, ALPHABET_BY_LANGUAGE["pt"])
    cases = [
        *examples[180:],
        (digit_prefixed_text, "pt"),
        (None, "und"),
        ("", "und"),
        ("1 2 !", "und"),
    ]
    documents_df = table(
        spark, [(None, *case) for case in cases * 2], LANGUAGE_LABEL_SCHEMA
    )
    predictions_df = identify_languages(
        documents_df.withColumn("score", lit("replaced")), model
    )
    actual = collect_sorted_rows(predictions_df, "lang", "lang_pred", "score")
    assert len(actual) == 2 * len(cases)
    for lang, predicted, score in actual:
        assert predicted == lang and (score == 0 if lang == "und" else 0.5 < score <= 1)


@pytest.mark.parametrize("known, expected", [([], ("und", 0.0)), (["fr"], ("fr", 1.0))])
def test_model_trained_on_zero_or_one_language(spark, known, expected):
    model = train_language_model(
        table(spark, [(1, "mot", lang) for lang in known], LANGUAGE_LABEL_SCHEMA)
    )
    predictions_df = identify_languages(table(spark, [(1, "word")]), model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [expected]
    assert collect_sorted_rows(identify_languages(table(spark, []), model)) == []


def test_language_accuracy_on_held_out_data(spark, medium_data):
    lang_by_id = dict(
        collect_sorted_rows(
            read_table(spark, medium_data, "documents"), "doc_id", "lang"
        )
    )
    actual = collect_sorted_rows(queries.document_languages(spark, medium_data))
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in lang_by_id
    ]
    assert (
        np.mean(
            [
                lang_by_id[doc_id] == lang
                for doc_id, held_out, lang, _ in actual
                if held_out
            ]
        )
        > 0.97
    )


def test_log_count_ratios_keep_only_discriminative_ngrams():
    counts = np.array([[900, 0, 1, 0, 99], [80, 20, 0, 0, 0]])
    ngrams, ratios = log_count_ratios(counts, 10)
    assert list(ngrams) == [1, 4] and ratios[0] > 4 and ratios[1] < -4


def test_detects_single_insult_at_end_of_long_text(spark):
    # "grobnik" is a made-up insult.
    rows = [
        (i, prose(i, 40) + " grobnik" * (i % 5 == 0), int(i % 5 == 0))
        for i in range(200)
    ]
    model = train_toxicity_model(
        table(spark, [*rows, (1, None, 0), (2, "grobnik", None)], TOXICITY_LABEL_SCHEMA)
    )
    clean_text = prose(999, 120_000)
    documents = [(None, None), (1, ""), (2, clean_text)]
    documents += [(3, clean_text + " GROBNIK!"), (3, clean_text + " grobnik")]
    scored_df = score_toxicity(
        table(spark, documents).withColumn("score", lit("replaced")), model
    )
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert scores[0] == scores[1] and max(scores[:3]) < 0.5 < scores[3] == scores[4]


@pytest.mark.parametrize("labels, expected", [([], 0.0), ([1], 1.0)])
def test_toxicity_score_is_constant_without_both_classes(spark, labels, expected):
    model = train_toxicity_model(
        table(
            spark, [(1, "some text", label) for label in labels], TOXICITY_LABEL_SCHEMA
        )
    )
    assert collect_sorted_rows(
        score_toxicity(table(spark, [(1, "text")]), model), "score"
    ) == [(expected,)]
    assert collect_sorted_rows(score_toxicity(table(spark, []), model)) == []


def test_toxicity_accuracy_and_auc_on_held_out_data(spark, medium_data):
    scored_df = queries.toxicity_scores(spark, medium_data).where("held_out")
    labelled_df = scored_df.join(read_table(spark, medium_data, "labels"), "doc_id")
    labels, predictions, scores = np.array(
        collect_sorted_rows(labelled_df, "toxic", "predicted", "score")
    ).T
    assert np.mean(labels == predictions) > 0.9
    assert np.mean(scores[labels == 1, None] > scores[labels == 0]) > 0.85
