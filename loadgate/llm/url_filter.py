"""Allow or block pages by URL, using explicit rules with a word-based classifier as the fallback.

Spam hostnames concatenate words, so names are segmented first. Multinomial naive Bayes then scores
the words in the host and path. The vocabulary and model are DataFrames applied through joins, and
each distinct address (host and path) is scored once, however many pages share it.
"""

import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from math import log
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    exp,
    explode,
    lit,
    posexplode,
    regexp_extract,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from loadgate.functions.text import unique_column_name
from loadgate.llm.columns import text_or_empty, with_struct_fields
from loadgate.llm.segmentation import extract_names, segment_names
from loadgate.operators.joins import lookup
from loadgate.sources.scratch import SizedDataFrame, snapshot

# Words found in the hostnames of gambling, pharma, adult, advertising, loan and piracy sites.
SEED_WORDS = tuple("""
    bets betting casino gambling jackpot poker roulette slots
    cialis pills steroids viagra
    adult escort porn xxx
    ads adserver popunder spam
    payday
    keygen warez
    """.split())

_PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a path prefix on a host and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return concat(lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the lower-cased host and the path, excluding any query or fragment.

    Parsing starts after the first ``://``. Both are empty if the URL has none.
    """
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _address_key(url: Column) -> Column:
    """Hash the host and path into a join key, so a long URL is not repeated on every word row."""
    return unhex(sha2(concat(*host_and_path(url)), 256))


def _words(urls: DataFrame, unigram_counts: DataFrame) -> DataFrame:
    """Explode each distinct ``address`` into rows of ``place``, ``in_host`` and ``word``."""
    host, path = host_and_path(col("url"))
    names = (
        urls.select(_address_key(col("url")), host, path)
        .toDF("address", "host", "path")
        .distinct()
        .select("address", posexplode(array("host", "path")).alias("part", "text"))
        .select(
            "address",
            "part",
            posexplode(extract_names(col("text"))).alias("run", "name"),
        )
    )
    words = lookup(
        names, snapshot(segment_names(names, unigram_counts)), ["name"]
    ).select("address", "part", "run", posexplode("words").alias("piece", "word"))
    position = struct("part", "run", "piece")
    in_host = col("part") == 0
    return snapshot(
        words.select(
            "address", position.alias("place"), in_host.alias("in_host"), "word"
        )
    ).rows


def _train(words: DataFrame, labels: DataFrame) -> tuple[SizedDataFrame, float]:
    """Fit naive Bayes and return the per-word ``log_odds`` of blocking and the prior log-odds.

    Words are deduplicated per address so that one very long URL cannot dominate. Smoothing is
    proportional to class size, so only words seen in blocked addresses get positive log-odds.
    """
    is_blocked = col("blocked")
    class_counts = count_if(is_blocked).alias("bad"), count_if(~is_blocked).alias(
        "good"
    )
    labels = snapshot(labels).rows
    labelled_words = words.drop("place").join(labels, "address").distinct()
    counts = snapshot(labelled_words.groupBy("in_host", "word").agg(*class_counts))
    num_blocked, num_allowed = labels.agg(*class_counts).first()
    totals = [
        (total or 0) + 1
        for total in counts.rows.agg(F.sum("bad"), F.sum("good")).first()
    ]

    log_p_block, log_p_allow = (
        F.log(col(label) / total + _PSEUDO_COUNT / sum(totals))
        for label, total in zip(("bad", "good"), totals)
    )
    weights = counts.bounding(
        counts.rows.select(
            "in_host", "word", (log_p_block - log_p_allow).alias("log_odds")
        )
    )
    if num_blocked and num_allowed:
        return weights, log(num_blocked / num_allowed)
    return weights, float("inf" if num_blocked else "-inf")


def classify_urls(
    pages: DataFrame,
    unigram_counts: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    examples: DataFrame | None = None,
    seed_words: Collection[str] = SEED_WORDS,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``block_score`` and ``url_words``.

    ``unigram_counts`` is the output of ``word_counts``. The classifier is trained on all
    ``examples``, which have a ``url`` and a boolean ``blocked``. If omitted, it is trained on the
    pages themselves, labelling as blocked those with one of the ``seed_words`` in their host.

    The longest matching rule sets the verdict, with ties going to the first. If no rule matches,
    ``rule`` is null and the verdict is ``block`` if ``block_score`` exceeds 0.5, else ``allow``.
    A URL that is null or has no ``://`` gets an empty host and path. Like any URL with no known
    words, it scores the prior: the fraction of blocked examples, or 0 if there are none. Unlabelled
    examples are ignored. Duplicate rows each get a verdict but count only once in training.
    """
    spark = pages.sparkSession
    url = text_or_empty(url_column)
    urls = pages.select(url.alias("url"))
    if examples is not None:
        examples = examples.select(
            text_or_empty("url").alias("url"), "blocked"
        ).dropna()
        urls = urls.union(examples.select("url"))
    seeds = array(*map(lit, seed_words)).cast("array<string>")
    seed_counts = spark.range(1).select(explode(seeds), lit(1))
    words = _words(urls, unigram_counts.select("word", "count").union(seed_counts))

    if examples is None:
        has_seed = bool_or(col("in_host") & array_contains(seeds, col("word")))
        labels = words.groupBy("address").agg(has_seed.alias("blocked"))
    else:
        labels = examples.select(
            _address_key(col("url")).alias("address"), "blocked"
        ).distinct()
    weights, prior = _train(words, labels)

    join_key = unique_column_name("address", pages)
    score_column = unique_column_name("scored", pages)
    ordered_words = array_sort(collect_list(struct("place", "word")))["word"]
    distinct_word_weights = collect_set(struct("in_host", "word", "log_odds"))[
        "log_odds"
    ]
    weight_sum = aggregate(
        array_compact(distinct_word_weights), lit(0.0), lambda acc, x: acc + x
    )
    scores = (
        lookup(words, weights, ["in_host", "word"], "left")
        .groupBy(col("address").alias(join_key))
        .agg(
            struct(weight_sum.alias("log_odds"), ordered_words.alias("words")).alias(
                score_column
            )
        )
    )
    joined = lookup(
        pages.withColumn(join_key, _address_key(url)),
        snapshot(scores),
        [join_key],
        "left",
    )

    host, path = host_and_path(url)
    rule = _longest_matching_rule(rules, host, path)
    log_odds = coalesce(col(score_column)["log_odds"], lit(0.0)) + prior
    prediction = when(log_odds > 0, "block").otherwise("allow")
    output_fields = struct(
        host.alias("host"),
        path.alias("path"),
        rule[0].alias("rule"),
        coalesce(rule[1], prediction).alias("verdict"),
        (1 / (1 + exp(-log_odds))).alias("block_score"),
        concat_ws(" ", col(score_column)["words"]).alias("url_words"),
    )
    return with_struct_fields(joined, output_fields).drop(join_key, score_column)


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    """Return ``[name, verdict]`` for the longest matching rule, or null if none matches."""
    longest_first = sorted(rules, key=lambda rule: -len(str(rule)))
    matches = (
        when(r.fits(host, path), lit([str(r), r.verdict])) for r in longest_first
    )
    return coalesce(*matches, lit(None).cast("array<string>"))
