"""Score toxicity with a linear classifier over naive Bayes-weighted character n-grams.

Each n-gram present in a text is weighted by its log-count ratio between toxic and clean texts
(Wang and Manning, "Baselines and Bigrams", 2012). Regularization then penalizes discriminative
n-grams less than the rest, so the model needs few labelled examples.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadgate.functions.text import column
from loadgate.llm.arrays import lengths_to_offsets
from loadgate.llm.columns import text_or_empty
from loadgate.llm.linear import (
    LinearClassifier,
    SparseRows,
    fit_linear,
    logistic,
    sigmoid,
)
from loadgate.llm.ngrams import ngram_counts
from loadgate.llm.sampling import sample_features
from loadgate.llm.tasks import sliced_udf, iter_slices
from loadgate.sources.workers import ship_library

_NGRAM_SIZES = (4, 5, 6)
_FEATURE_BITS = 21
_NUM_FEATURES = 1 << _FEATURE_BITS
_NUM_BLOCKS = 128
_COUNT_BLOCK_SCHEMA = "block long, counts binary"
_PSEUDO_COUNT = 2.0
# Chi-squared critical value for p = 0.001 with one degree of freedom.
_CHI_SQUARED_THRESHOLD = 10.83
# Very long texts contain nearly every n-gram, so score them in passages split at word boundaries.
_PASSAGE = re.compile(r".{1,16000}\S{0,100}", re.DOTALL)


def _binary_ngram_features(texts: pa.Array) -> SparseRows:
    counts = ngram_counts(texts, _NGRAM_SIZES, _FEATURE_BITS)
    return replace(counts, values=np.ones_like(counts.values))


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size linear classifier whose weights already include the log-count ratios."""

    classifier: LinearClassifier

    def score(self, texts: pa.Array) -> np.ndarray:
        passages = [_PASSAGE.findall(text) or [""] for text in texts.to_pylist()]
        margins = self.classifier.margins(
            _binary_ngram_features(pa.array(passages).flatten())
        )
        return sigmoid(
            np.maximum.reduceat(
                margins, lengths_to_offsets(list(map(len, passages)))[:-1]
            )
        )


def _compress_counts(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for block_id, block in enumerate(counts.reshape(_NUM_BLOCKS, -1)):
        if block.any():
            yield pa.record_batch(
                {"block": [block_id], "counts": [zlib.compress(block, 1)]}
            )


def _sum_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros((_NUM_BLOCKS, 2 * _NUM_FEATURES // _NUM_BLOCKS), np.int64)
    for batch in batches:
        for block_id, block in zip(batch["block"].to_pylist(), batch["counts"]):
            counts[block_id] += np.frombuffer(zlib.decompress(block.as_py()), np.int64)
    return counts.reshape(2, _NUM_FEATURES)


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * _NUM_FEATURES, np.int64)
    for batch in batches:
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)
        for chunk in iter_slices(batch["text"]):
            features = _binary_ngram_features(batch["text"][chunk])
            np.add.at(
                counts,
                features.per_entry(is_toxic[chunk] * _NUM_FEATURES) + features.columns,
                1,
            )
    return _compress_counts(counts)


def _document_frequencies(examples: DataFrame) -> np.ndarray:
    """Return each n-gram's document frequency in the clean and in the toxic examples.

    Each task builds a fixed-size count array. The arrays are summed by block, in parallel.
    """
    ship_library(examples.sparkSession)
    blocks = examples.mapInArrow(
        _count_partition_ngrams, _COUNT_BLOCK_SCHEMA
    ).repartition("block")
    sums = blocks.mapInArrow(
        lambda batches: _compress_counts(_sum_counts(batches)), _COUNT_BLOCK_SCHEMA
    )
    return _sum_counts(sums.toArrow().to_batches())


def log_count_ratios(
    counts: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the most significant n-grams by G-test; return their indices and log-count ratios.

    Smoothing is proportional to class size, so rare n-grams are not biased towards either class.
    """
    observed = np.flatnonzero(counts.any(axis=0))
    counts = counts[:, observed]
    priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    g_scores = 2 * (
        counts * np.log(np.maximum(counts, 1) / (counts.sum(axis=0) * priors))
    ).sum(0)
    selected = np.argsort(-g_scores, kind="stable")[:max_features]
    selected = selected[g_scores[selected] >= _CHI_SQUARED_THRESHOLD]
    log_clean, log_toxic = np.log(counts[:, selected] / priors + _PSEUDO_COUNT)
    return observed[selected], log_toxic - log_clean


def train_toxicity_model(
    documents: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "toxic",
    cost: float = 0.3,
    max_features: int = 1 << 16,
    max_rows: int = 8000,
    max_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Train a model on texts labelled toxic (true or 1) or clean, ignoring null labels.

    The naive Bayes counts cover all labelled texts. Logistic regression then fits the weights of
    the top ``max_features`` n-grams on a sample capped at ``max_rows`` and ``max_bytes``, with
    ``cost`` as the inverse regularization strength. Class weights are balanced.
    If all examples are toxic, the model scores every text 1; if none are, it scores every text 0.
    """
    examples = documents.select(
        text_or_empty(text_column).alias("text"),
        column(label_column).cast("boolean").alias("label"),
    ).where(col("label").isNotNull())
    ngrams, ratios = log_count_ratios(_document_frequencies(examples), max_features)

    def extract_features(texts: pa.Array) -> SparseRows:
        feature_index = np.full(_NUM_FEATURES, -1, np.int32)
        feature_index[ngrams] = np.arange(len(ngrams))
        binary_features = _binary_ngram_features(texts)
        columns = feature_index[binary_features.columns]
        mask = columns >= 0
        return SparseRows(
            lengths_to_offsets(mask)[binary_features.offsets],
            columns[mask],
            ratios[columns[mask]],
        )

    features, is_toxic = sample_features(
        examples, extract_features, max_rows, max_bytes
    )
    weights = np.zeros(_NUM_FEATURES, np.float32)
    if len(set(is_toxic)) < 2:
        return ToxicityModel(
            LinearClassifier(weights, np.inf if is_toxic.any() else -np.inf)
        )
    classifier = fit_linear(features, is_toxic, len(ngrams), logistic, cost)
    weights[ngrams] = ratios * classifier.weights
    return ToxicityModel(LinearClassifier(weights, classifier.bias))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column ranging from 0 (clean) to 1 (toxic), without a shuffle.

    The score depends only on the row's full text, so identical texts get identical scores. A very
    long text gets the maximum score of its passages. A null or empty text scores the same as any
    text that contains none of the selected n-grams.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score_udf = sliced_udf(
        spark, lambda texts: broadcast_model.value.score(texts), "double"
    )
    return documents.withColumn("score", score_udf(text_or_empty(text_column)))
