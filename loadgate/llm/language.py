"""Hierarchical language identification: predict the family, then the language within it.

Families differ in most of their character n-grams, so a one-vs-rest linear SVM per family
separates them. Closely related languages differ in only a few, which a single model over all
languages would miss, so they are separated by one-vs-one linear SVMs with majority voting.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadgate.functions.text import column
from loadgate.llm.columns import text_or_empty, with_struct_fields
from loadgate.llm.linear import (
    LinearClassifier,
    SparseRows,
    fit_linear,
    sigmoid,
    squared_hinge,
)
from loadgate.llm.ngrams import ngram_counts
from loadgate.llm.sampling import sample_features
from loadgate.llm.tasks import sliced_udf

UNDETERMINED = "und"

# The ISO 639-1 codes of closely related languages.
_LANGUAGE_FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "as bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayic": "id jv ms su",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}
FAMILY_BY_LANGUAGE = {
    code: family
    for family, codes in _LANGUAGE_FAMILIES.items()
    for code in codes.split()
}

_NGRAM_SIZES = (1, 2, 3)
_FEATURE_BITS = 16
_MAX_CLASSIFIERS = 1024
# Scales margins to log-odds: a text exactly on the SVM margin gets about 98% confidence.
_LOG_ODDS_PER_MARGIN = 4.0


def _extract_features(texts: pa.Array) -> SparseRows:
    """Return the square roots of each text's relative letter n-gram frequencies (unit L2 norm)."""
    counts = ngram_counts(texts, _NGRAM_SIZES, _FEATURE_BITS, keep_digits=False)
    totals = counts.per_entry(counts.row_sums(counts.values))
    return replace(counts, values=np.sqrt(counts.values / totals))


@dataclass(frozen=True)
class LanguageFamily:
    """Related languages, with a one-vs-rest family classifier and one classifier per pair."""

    languages: tuple[str, ...]
    against_others: LinearClassifier
    duels: Mapping[tuple[int, int], LinearClassifier]

    def choose(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's language by one-vs-one voting, and its lowest pairwise confidence."""
        num_languages = len(self.languages)
        probs = np.ones((len(features), num_languages, num_languages))
        for (i, j), classifier in self.duels.items():
            probs[:, i, j] = sigmoid(
                _LOG_ODDS_PER_MARGIN * classifier.margins(features)
            )
            probs[:, j, i] = 1 - probs[:, i, j]
        min_probs = probs.min(axis=2)
        best_idx = np.argmax((probs > 0.5).sum(axis=2) + min_probs / 2, axis=1)
        return (
            np.array(self.languages, object)[best_idx],
            min_probs[np.arange(len(best_idx)), best_idx],
        )


@dataclass(frozen=True)
class LanguageModel:
    families: tuple[LanguageFamily, ...]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = _extract_features(texts)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            margins = np.array(
                [family.against_others.margins(features) for family in self.families]
            )
            odds = np.exp(_LOG_ODDS_PER_MARGIN / 2 * (margins - margins.max(axis=0)))
            for family_idx, family in enumerate(self.families):
                rows = np.flatnonzero(
                    has_letter & (margins.argmax(axis=0) == family_idx)
                )
                languages[rows], scores[rows] = family.choose(features.take(rows))
            scores /= odds.sum(axis=0)
        return pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])


def train_language_model(
    documents: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    family_by_language: Mapping[str, str] = FAMILY_BY_LANGUAGE,
    cost: float = 4000.0,
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
) -> LanguageModel:
    """Train a language identifier on labelled texts, sampled up to ``max_rows`` and ``max_bytes``.

    Rows with no label or no letters are ignored, and duplicate rows count once. A language missing
    from ``family_by_language`` forms its own family. With no training examples the model is empty.
    ``cost`` weights each classifier's mean loss, so margins are comparable across training set
    sizes.
    """
    training_df = documents.select(
        text_or_empty(text_column).alias("text"),
        column(language_column).cast("string").alias("label"),
    ).where(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    features, labels = sample_features(
        training_df, _extract_features, max_rows, max_bytes
    )

    by_family: dict[str, list[str]] = {}
    for language in sorted(set(labels)):
        by_family.setdefault(family_by_language.get(language, language), []).append(
            language
        )
    if (
        sum(1 + len(codes) * (len(codes) - 1) // 2 for codes in by_family.values())
        > _MAX_CLASSIFIERS
    ):
        raise ValueError(
            f"{language_column} has too many values for a model that tasks can hold"
        )

    def fit_svm(rows: SparseRows, is_positive: np.ndarray) -> LinearClassifier:
        return fit_linear(
            rows, is_positive, 1 << _FEATURE_BITS, squared_hinge, cost / len(rows)
        )

    def fit_pair(positive_label: str, negative_label: str) -> LinearClassifier:
        rows = np.flatnonzero((labels == positive_label) | (labels == negative_label))
        return fit_svm(features.take(rows), labels[rows] == positive_label)

    def fit_family(languages: list[str]) -> LanguageFamily:
        pairs = combinations(range(len(languages)), 2)
        one_vs_one = {(i, j): fit_pair(languages[i], languages[j]) for i, j in pairs}
        return LanguageFamily(
            tuple(languages), fit_svm(features, np.isin(labels, languages)), one_vs_one
        )

    return LanguageModel(tuple(map(fit_family, by_family.values())))


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` (0 to 1) without a shuffle.

    Each row is classified independently from its full text. Null texts and texts without letters
    get ``und`` and score 0, as does every text if the model is empty. Ties are broken
    alphabetically.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    predict_udf = sliced_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    return with_struct_fields(documents, predict_udf(text_or_empty(text_column)))
