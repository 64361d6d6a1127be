"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from loadgate.catalog import queries as catalog
from loadgate.plans.movies import build_movie_load
from loadgate.quality import queries as quality
from loadgate.rejects import queries as rejects
from loadgate.steps import queries as steps
from tests.builders import build_movie_csv, write

MAX_JIT_METHOD_BYTES = 8_000


@pytest.fixture
def explain(spark, small_data, capsys):
    non_aqe_session = spark.newSession()
    non_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")

    def get_plan(query, mode="formatted"):
        query(non_aqe_session, small_data).explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "query", [quality.validate_strict, steps.clean_lenient, steps.reject_records]
)
def test_validation_uses_no_shuffles_or_python_udfs(explain, query):
    assert not re.search("Exchange|Python|Arrow", explain(query))


def test_validation_prunes_unchecked_columns(explain):
    (read_schema,) = re.findall("ReadSchema: (.*)", explain(quality.validate_strict))
    assert "metascore" in read_schema and not re.search(
        "description|actors|feed", read_schema
    )


def test_filtering_on_validation_result_does_not_reparse_values(explain):
    unfiltered_plan = explain(quality.validate_strict)
    filtered_plan = explain(steps.clean_strict)
    assert filtered_plan.count("RLIKE") == unfiltered_plan.count("RLIKE") > 0


@pytest.mark.parametrize(
    "query", [steps.clean_strict, quality.feed_scorecard, rejects.top_bad_values]
)
def test_codegen_methods_stay_under_jit_limit(explain, query):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(query, "codegen"))
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_field_lookup_by_name_keeps_codegen_methods_under_jit_limit(explain, tmp_path):
    path = write(tmp_path / "movies.csv", build_movie_csv({}))
    plan = explain(
        lambda spark, _: build_movie_load(spark, path).judged.clean(), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan)))
        < MAX_JIT_METHOD_BYTES
    )


@pytest.mark.parametrize(
    "query", [catalog.top_films_per_year, rejects.reject_review_sample]
)
def test_top_n_limit_is_applied_before_shuffle(explain, query):
    assert re.search(r"WindowGroupLimit .* Partial", explain(query, "simple"))


@pytest.mark.parametrize(
    "query, shuffles", [(catalog.feed_trust_scores, 1), (quality.votes_regressions, 4)]
)
def test_final_plan_has_no_extra_shuffles(explain, query, shuffles):
    assert len(re.findall(r"\bExchange ", explain(query, "simple"))) == shuffles


def test_feed_overlap_joins_only_aggregated_sketches(explain):
    plan = explain(quality.approx_feed_overlap, "simple")
    assert plan.count("Join") == 1 and plan.index("Join") < plan.index(
        "theta_union_agg"
    )
