"""Queries that run the corpus operators with production settings, given ``(spark, data_dir)``."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    format_string,
    inline_outer,
    regexp_replace,
    sha2,
    trim,
)

from loadgate.llm.bpe import encode_and_decode
from loadgate.llm.capture_index import capture_history
from loadgate.llm.decontamination import find_leaks
from loadgate.llm.language import identify_languages, train_language_model
from loadgate.llm.licenses import scan_licenses
from loadgate.llm.near_dedup import near_duplicate_groups
from loadgate.llm.segmentation import word_counts
from loadgate.llm.substring_dedup import remove_repeated_passages
from loadgate.llm.toxicity import score_toxicity, train_toxicity_model
from loadgate.llm.url_filter import UrlRule, classify_urls
from loadgate.llm.vector_search import build_index, quantize, top_k
from loadgate.llm.warc import read_warc, write_warc
from loadgate.operators.joins import lookup
from loadgate.sources.scratch import measure_size, scratch_path
from loadgate.sources.tables import read_table

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def tokenizer_path(folder: str | None = None) -> str:
    """Return the URI of the byte-level BPE vocabulary in ``folder`` (default: $TOKENIZER_DIR)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    return f"{folder if '://' in folder else f'file://{Path(folder).absolute()}'}/byte_bpe_50k.json"


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 inner-product neighbours of every 50th embedding, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k(build_index(vectors), vectors.where(col("vec_id") % 50 == 0), 5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify page URLs as allowed or blocked, segmenting names by word counts from all pages."""
    pages = read_table(spark, data_dir, "pages")
    counts = word_counts(pages, text_column="html")
    return classify_urls(pages.select("page_id", "url"), counts, URL_RULES).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = train_language_model(documents.where(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and a digest of the remaining text."""
    deduped = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    text = trim(regexp_replace("kept_text", r"[\x09-\x0D]\s*+| \s++", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(text, 256).alias("kept_sha256")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through new WARC archives and return their merged capture index entries."""
    archive_dir = scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return capture_history(read_warc(spark, archive_dir).drop("payload")).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that appear in each document, with their positions."""
    documents = read_table(spark, data_dir, "documents")
    return find_leaks(documents, read_table(spark, data_dir, "benchmark"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices, or one row of null license fields if it has none."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", inline_outer("licenses"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer_path()
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .where(~_in_fold(0, 5))
    )
    model = train_toxicity_model(lookup(documents, measure_size(labels), ["doc_id"]))
    return score_toxicity(documents, model).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )
