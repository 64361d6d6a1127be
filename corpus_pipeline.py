"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and encode.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory.
Each stage consumes the output of the previous one, and all but the last preserve the input
columns. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from loadgate.llm.bpe import encode_and_decode
from loadgate.llm.columns import text_or_empty
from loadgate.llm.decontamination import drop_leaks
from loadgate.llm.language import identify_languages, train_language_model
from loadgate.llm.near_dedup import drop_near_duplicates
from loadgate.llm.queries import tokenizer_path
from loadgate.llm.substring_dedup import remove_repeated_passages
from loadgate.sources.scratch import snapshot
from loadgate.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no identifiable language, such as null text or text without letters.

    The model is trained on documents with a ``lang`` label, but a wrong or missing label does not
    exclude a document. If there are no labels to train on, all texts containing a letter are kept.
    """
    model = train_language_model(docs)
    if not model.families:
        return docs.where(text_or_empty("text").rlike(r"\p{L}"))
    scored = identify_languages(docs.select(struct("*").alias("doc"), "text"), model)
    return scored.where(col("score") >= MIN_LANGUAGE_SCORE).select("doc.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per group of exact or near duplicates, including identical rows."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents emptied as a result.

    ``n_chars`` is recomputed for shortened texts. All other documents are unchanged.
    """
    deduplicated = remove_repeated_passages(
        docs.select(
            struct("*").withField("text", lit("")).alias("doc"), "doc_id", "text"
        )
    )
    original = col("doc").withField("text", col("text"))
    shortened = col("doc").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        shortened = shortened.withField("n_chars", length)
    is_unchanged = col("n_removed") == 0
    filtered = deduplicated.where(is_unchanged | (col("n_removed") < col("n_words")))
    return filtered.select(
        when(is_unchanged, original).otherwise(shortened).alias("doc")
    ).select("doc.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document, returning ``n_tokens``, ``packed_ids`` and a round-trip check."""
    encoded = encode_and_decode(docs.select("doc_id", "text"), tokenizer_path())
    is_lossless = col("decoded_text") == text_or_empty("text")
    return encoded.select(
        "doc_id", "n_tokens", "packed_ids", is_lossless.alias("is_lossless")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = snapshot(stage(spark, docs, sf_dir)).rows
    return docs
