"""Segment concatenated names such as ``bestonlinecasino`` into words with a unigram model.

The model is a word count table of any size. The substrings of each distinct name are joined to
their counts, so no task has to load the full vocabulary.
"""

from collections.abc import Mapping
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    length,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    substring,
    when,
)

from loadgate.llm.columns import text_or_empty
from loadgate.llm.tasks import sliced_udf
from loadgate.operators.joins import lookup
from loadgate.sources.scratch import snapshot

# Maximum length of a DNS label.
_MAX_NAME_LENGTH = 63
_COST_PER_UNKNOWN_LETTER = log(10)


def extract_names(text: Column) -> Column:
    """Extract lowercased runs of letters, splitting any that exceed the DNS label length limit."""
    return regexp_extract_all(lower(text), lit(rf"\p{{L}}{{1,{_MAX_NAME_LENGTH}}}"), 0)


def word_counts(texts: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Return the ``count`` of each ``word`` across all texts, ignoring markup tags."""
    plain_text = regexp_replace(text_or_empty(text_column), "<[^<>]*+>", " ")
    return (
        texts.select(explode(extract_names(plain_text)).alias("word"))
        .groupBy("word")
        .count()
    )


def viterbi(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Return the most likely segmentation of ``name``, breaking ties by the longest final word.

    An unknown word has the probability of a word seen once, divided by ``10 ** len(word)``.
    """

    def word_cost(word: str) -> float:
        count = counts.get(word)
        return log(total) + (
            -log(count) if count else _COST_PER_UNKNOWN_LETTER * len(word)
        )

    best = [(0.0, 0)]
    for stop in range(1, len(name) + 1):
        best.append(
            min(
                (best[start][0] + word_cost(name[start:stop]), start)
                for start in range(stop)
            )
        )
    words, stop = [], len(name)
    while stop:
        _, start = best[stop]
        words.append(name[start:stop])
        stop = start
    return words[::-1]


def segment_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Segment each distinct non-empty ``name`` into ``words``, using the ``count`` per ``word``.

    Counts for duplicate words are summed. If ``counts`` is empty, names are left unsplit.
    """
    counts = snapshot(counts.select("word", "count").where(col("count") > 0)).rows
    total = (counts.agg(F.sum("count")).first()[0] or 0) + 2
    name_length = length("name")
    substrings = (
        names.where(name_length > 0)
        .select("name")
        .distinct()
        .withColumn("start", explode(sequence(lit(1), name_length)))
        .withColumn("length", explode(sequence(lit(1), name_length - col("start") + 1)))
        .select("name", substring("name", col("start"), col("length")).alias("word"))
    )
    matched_counts = counts.join(
        substrings.select("word").distinct(), "word", "left_semi"
    )
    substring_counts = snapshot(
        matched_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    entry = when(col("count").isNotNull(), struct("word", "count"))
    lattices = (
        lookup(substrings, substring_counts, ["word"], "left")
        .groupBy("name")
        .agg(map_from_entries(collect_set(entry)).alias("counts"))
    )

    def segment_batch(names: pa.Array, counts: pa.Array) -> list[list[str]]:
        pairs = zip(names.to_pylist(), counts.to_pylist())
        return [viterbi(name, dict(entries), total) for name, entries in pairs]

    segment_udf = sliced_udf(names.sparkSession, segment_batch, "array<string>")
    return lattices.select("name", segment_udf("name", "counts").alias("words"))
