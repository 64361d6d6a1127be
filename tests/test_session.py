"""Tests for scoped Spark config overrides, including scopes that overlap across threads."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pytest
from pyspark.sql.functions import col

from loadgate.session import configured
from loadgate.sources.routing import write_routed
from loadgate.sources.store import Route
from tests.builders import values

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize("own_value", [None, "7"])
def test_config_is_restored_after_last_overlapping_scope_exits(spark, own_value):
    session = spark.newSession()
    if own_value:
        session.conf.set(MAX_CONCURRENT_WRITERS_KEY, own_value)
    with ExitStack() as first_scope:
        first_scope.enter_context(
            configured(session, {MAX_CONCURRENT_WRITERS_KEY: "3"})
        )
        with configured(session, {MAX_CONCURRENT_WRITERS_KEY: "4"}):
            first_scope.close()
            assert session.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "4"
    assert session.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) == own_value


def test_exception_in_inner_scope_restores_outer_config(spark):
    session = spark.newSession()
    with configured(session, {MAX_CONCURRENT_WRITERS_KEY: "3"}):
        with pytest.raises(KeyError), configured(
            session, {MAX_CONCURRENT_WRITERS_KEY: "4"}
        ):
            raise KeyError
        assert session.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "3"
    assert session.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None


def test_config_overrides_are_isolated_per_session(spark):
    first_session = spark.newSession()
    second_session = spark.newSession()
    with configured(first_session, {MAX_CONCURRENT_WRITERS_KEY: "3"}):
        with configured(second_session, {MAX_CONCURRENT_WRITERS_KEY: "4"}):
            assert first_session.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "3"
        assert second_session.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None


@pytest.mark.parametrize("partition_by", ["", "part"], ids=["by-route", "by-column"])
def test_write_completes_after_another_thread_exits_config_scope(
    spark, tmp_path, partition_by
):
    session = spark.newSession()
    started_marker = tmp_path / "planned"
    release_marker = tmp_path / "released"

    def block_until_released(batches):
        started_marker.touch()
        while not release_marker.exists():
            time.sleep(0.01)
        yield from batches

    ids_df = (
        session.range(20, numPartitions=2)
        .mapInArrow(block_until_released, "id long")
        .repartition(1)
    )
    df = ids_df.withColumn("part", col("id") % 5)
    routes = (
        {} if partition_by else {"even": Route(col("id") % 2 == 0, {"id": col("id")})}
    )
    routes["rest"] = Route.everything(df, None)
    with ThreadPoolExecutor(1) as pool:
        with configured(session, {MAX_CONCURRENT_WRITERS_KEY: "3"}):
            future = pool.submit(
                write_routed, df, routes, str(tmp_path / "out"), partition_by
            )
            while not (started_marker.exists() or future.done()):
                time.sleep(0.01)
        release_marker.touch()
    tables = [
        output.layout.read(session, [output.path])
        for output in future.result().values()
    ]
    assert sorted(value for table in tables for value in values(table, "id")) == list(
        range(20)
    )
