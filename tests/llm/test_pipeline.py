import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from loadgate.sources.scratch import snapshot
from tests.llm.corpus import prose, collect_sorted_rows, table

DOCUMENT_METADATA_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long"
)
PASSAGE, EXAM = prose(100, 60), prose(101, 30)


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = table(spark, [(1, EXAM)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    text_by_id = {
        1: f"{prose(1, 900)}\n{PASSAGE}",
        2: None,
        3: "12 34 !",
        4: f"{prose(1, 900)}\n{PASSAGE} again",
        5: f"{PASSAGE} {prose(5, 400)}",
        6: f"{prose(6, 200)} {EXAM}",
        7: prose(7, 100_000),
        8: PASSAGE,
        9: "",
        None: prose(10, 50),
    }
    rows = [
        (doc_id, text, None if doc_id == 7 else "en", None, len(text or ""))
        for doc_id, text in text_by_id.items()
    ]
    conflicting_columns = (
        "score",
        "lang_pred",
        "key",
        "doc",
        "n_words",
        "kept_text",
        "n_tokens",
    )
    documents_df = table(spark, rows + rows[:1], DOCUMENT_METADATA_SCHEMA).withColumns(
        {name: lit("mine") for name in conflicting_columns}
    )
    input_dtypes = documents_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = snapshot(stage(spark, documents_df, data_dir)).rows
        assert documents_df.dtypes == input_dtypes
        doc_ids_by_stage.append(
            [doc_id for doc_id, in collect_sorted_rows(documents_df, "doc_id")]
        )

    assert doc_ids_by_stage == [
        [None, 1, 1, 4, 5, 6, 7, 8],
        [None, 1, 5, 6, 7, 8],
        [None, 1, 5, 6, 7],
        [None, 1, 5, 7],
    ]
    text_by_id[5] = prose(5, 400)
    assert collect_sorted_rows(
        documents_df, "doc_id", "text", "n_chars", *conflicting_columns
    ) == [
        (
            doc_id,
            text_by_id[doc_id],
            len(text_by_id[doc_id]),
            *["mine"] * len(conflicting_columns),
        )
        for doc_id in doc_ids_by_stage[-1]
    ]
    encoded_rows = collect_sorted_rows(
        corpus_pipeline.encode_tokens(spark, documents_df, data_dir)
    )
    assert [
        (doc_id, len(packed_ids) / num_tokens, round_trip_ok)
        for doc_id, num_tokens, packed_ids, round_trip_ok in encoded_rows
    ] == [(doc_id, 4, True) for doc_id in doc_ids_by_stage[-1]]


@pytest.mark.parametrize(
    "languages", [[None] * 4, ["de", "en", "es", "fr"]], ids=["none", "few"]
)
def test_language_filter_keeps_valid_documents_with_few_or_no_labels(
    spark, data_dir, languages
):
    rows = [
        (doc_id, prose(doc_id, 200), lang, "a", 0)
        for doc_id, lang in enumerate(languages)
    ]
    documents_df = table(
        spark, [*rows, (9, "1 2 3", None, "a", 5)], DOCUMENT_METADATA_SCHEMA
    )
    assert (
        collect_sorted_rows(
            corpus_pipeline.keep_known_languages(spark, documents_df, data_dir)
        )
        == rows
    )


def test_no_documents(spark, data_dir):
    table(spark, [], DOCUMENT_METADATA_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, data_dir)) == []
