"""Shared Spark session and dataset fixtures."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, nullcontext

import pytest
from pyspark.sql import DataFrameWriter

from fanpulse.operators import skew
from fanpulse.queries import sql_for
from fanpulse.session import build_session
from tests.odd_data import write_edge_case_dataset
from tests.support import (
    assert_matches_sql,
    assert_scalable_plan,
    sample_dir,
    measure_shuffle_bytes,
    write_dataset,
)

# Simulate large-cluster plans by disabling automatic broadcast joins and shuffle partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}
MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Retry failed tasks, as on a cluster.
        "spark.master": "local[*, 2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests are short, so favor fast JIT compilation over peak performance.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.log.level": "ERROR",
        # Use a large, fractional UTC offset to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    return build_session("fanpulse-tests", settings)


@contextmanager
def changed_settings(spark, settings: dict[str, str]):
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        yield


@contextmanager
def plans_of_large_data(spark):
    with changed_settings(
        spark, LARGE_DATA_SETTINGS
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_HEAVY_ROWS", 2)
        patch.setattr(skew, "MIN_SKEWED_BYTES", 0)
        patch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
        yield


@contextmanager
def checking_saved_steps():
    """Apply the same plan scalability check to every Parquet write as to query results."""
    original_write = DataFrameWriter.parquet

    def checked_write(writer, *args, **options):
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", checked_write)
        yield


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def as_if_large(spark):
    """Force large-data code paths on small inputs: shuffle joins, multiple partitions and salted keys."""
    with plans_of_large_data(spark):
        yield


@pytest.fixture
def shuffles_of():
    """Provide a function that runs a job and returns the shuffle bytes of each write, keyed by output path."""
    original_write = DataFrameWriter.parquet

    def run(job, *job_args, **job_options) -> dict[str, int]:
        shuffle_bytes_by_path = {}

        def measured_write(writer, path, **options):
            shuffle_bytes_by_path[path] = measure_shuffle_bytes(writer._df)
            original_write(writer, path, **options)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", measured_write)
            job(*job_args, **job_options)
        return shuffle_bytes_by_path

    return run


@pytest.fixture(
    scope="module",
    params=["sample data", "odd rows with the plans of large data", "empty tables"],
)
def comparisons(request, spark, odd_dir, empty_dir):
    """Compare the `query` of each selected test in a module with its reference SQL, and return a future per query.

    A query on small data leaves most cores idle, so several run concurrently.
    """
    is_edge_case = request.param.startswith("odd")
    data_dir = (
        odd_dir
        if is_edge_case
        else empty_dir if request.param.startswith("empty") else sample_dir("sf0.01")
    )
    callspecs = [
        getattr(item, "callspec", None)
        for item in request.session.items
        if item.module is request.module
    ]
    queries = [
        spec.params["query"]
        for spec in callspecs
        if spec and spec.params.get("comparisons") == request.param
    ]

    def compare(query) -> None:
        result = query(spark, data_dir)
        assert_scalable_plan(result)
        assert_matches_sql(result, data_dir, sql_for(query))

    plan_context = plans_of_large_data(spark) if is_edge_case else nullcontext()
    with plan_context, checking_saved_steps(), ThreadPoolExecutor(
        MAX_CONCURRENT_QUERIES
    ) as pool:
        return {query: pool.submit(compare, query) for query in queries}


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))
