"""A multinomial naive Bayes classifier whose model is stored as two DataFrames.

Neither the vocabulary nor the set of labels has to fit on one machine: training is two
aggregations, and prediction is a join on the token.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    explode_outer,
    least,
    lit,
    log,
    log1p,
    min_by,
    size,
    struct,
    transform,
    when,
)

from loadgate.operators.joins import lookup
from loadgate.sources.scratch import SizedDataFrame, snapshot


@dataclass(frozen=True)
class NaiveBayes:
    """A naive Bayes model stored as sparse log-probabilities.

    ``labels`` holds each label's ``prior`` and its smoothed score for an ``unseen`` token.
    ``tokens`` holds the ``lift`` over that score for each token-label pair seen in training.
    """

    tokens: SizedDataFrame
    labels: SizedDataFrame

    @classmethod
    def fit(cls, training_df: DataFrame, smoothing: float = 0.5) -> Self:
        """Fit the model on rows with a ``label`` and a ``tokens`` array."""
        example_sentinel = array(lit(None).cast("string"))
        exploded_tokens = explode(concat("tokens", example_sentinel)).alias("token")
        counts = snapshot(
            training_df.select("label", exploded_tokens)
            .groupBy("label", "token")
            .count()
        )

        is_token = col("token").isNotNull()
        count = col("count")
        vocab_size = counts.rows.agg(count_distinct("token") + 1).scalar()
        label_stats = counts.rows.groupBy("label").agg(
            log(F.sum(when(~is_token, count))).alias("prior"),
            F.sum(when(is_token, count).otherwise(0)).alias("length"),
        )
        unseen_log_prob = log(smoothing / (col("length") + smoothing * vocab_size))
        lift = log1p(count / smoothing).alias("lift")
        return cls(
            counts.bounding(counts.rows.where(is_token).select("token", "label", lift)),
            snapshot(
                label_stats.select("label", "prior", unseen_log_prob.alias("unseen"))
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the ``tokens`` of distinct rows with their most probable ``label``.

        A join finds the labels that share a token with a row. Other labels are scored on the row's
        token count alone, so among those with equal priors only the one with the fewest training
        tokens is a candidate. A row with no known tokens falls back to the most frequent label,
        which is null only if the training set was empty.
        """
        id_columns = [name for name in df.columns if name != "tokens"]
        tokens_df = df.select(
            *id_columns,
            size("tokens").alias("length"),
            explode_outer("tokens").alias("token")
        )
        lifts = (
            lookup(tokens_df, self.tokens, ["token"], "left")
            .groupBy(*id_columns, "length", "label")
            .agg(F.sum(col("lift").cast("decimal(18,9)")).alias("lift"))
        )
        score = col("prior") + col("length") * col("unseen") + col("lift")
        most_frequent_label = self.labels.rows.agg(
            min_by("label", struct(-col("prior"), "label"))
        )
        best_seen = F.min(when(score.isNotNull(), _score_sort_key(score, col("label"))))
        best_unseen = array_min(
            transform(
                "rivals",
                lambda x: _score_sort_key(x.prior + col("length") * x.unseen, x.label),
            )
        )
        best_label = when(col("seen").isNotNull(), least("seen", best_unseen)["label"])
        return (
            lookup(lifts, self.labels, ["label"], "left")
            .groupBy(*id_columns, "length")
            .agg(best_seen.alias("seen"))
            .withColumn("rivals", self._rivals())
            .select(
                *id_columns,
                coalesce(best_label, most_frequent_label.scalar()).alias("label")
            )
        )

    def _rivals(self) -> Column:
        """Collect one candidate label per distinct prior: at most sqrt(2n) for n examples."""
        best_candidate = min_by(
            struct("label", "prior", "unseen"), struct(-col("unseen"), "label")
        )
        candidates = self.labels.rows.groupBy("prior").agg(
            best_candidate.alias("rival")
        )
        return candidates.agg(collect_list("rival")).scalar()


def _score_sort_key(score: Column, label: Column) -> Column:
    """Build a sort key that orders by score descending, then by label ascending."""
    return struct((-score).alias("cost"), label.alias("label"))
