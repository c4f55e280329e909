"""Helpers for building small test inputs and comparing results with DuckDB."""

import io
import json
import math
import os
import re
import threading
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fanpulse.schemas import DATASET_TABLES
from fanpulse.sources.datasets import table_path

KICK_OFF = datetime(2025, 6, 2, 12)
STDOUT_LOCK = threading.Lock()


def sample_dir(name: str) -> str:
    """Return the path of a sample dataset, such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(seconds: float) -> datetime:
    """Return the naive UTC timestamp `seconds` after `KICK_OFF`."""
    return KICK_OFF + timedelta(seconds=seconds)


def make_stored_rows(*rows: dict) -> list[dict]:
    """Fill partial `stored_tweets` rows with defaults, including sequential store IDs and unique tweet IDs."""
    filled_rows = []
    for row_id, row in enumerate(rows, start=1):
        ts = row.get("created_ts", KICK_OFF)
        defaults = {
            "store_id": row_id,
            "tweet_id": f"t{row_id}",
            "user_handle": "ana",
            "text": "",
            "lang": "en",
        }
        filled_rows.append(
            {
                **defaults,
                "created_ts": ts,
                "date_only": ts and ts.date().isoformat(),
                **row,
            }
        )
    return filled_rows


def _arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(DATASET_TABLES[table_name]))


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of a dataset table. Omitted columns are null."""
    return spark.createDataFrame(
        _arrow_table(table_name, rows), DATASET_TABLES[table_name]
    )


def stored(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a `stored_tweets` DataFrame from partial rows."""
    return make_dataframe(spark, "stored_tweets", make_stored_rows(*rows))


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a dataset as Parquet and return its path. Omitted tables are written empty."""
    for name in DATASET_TABLES:
        pq.write_table(
            _arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def _normalize_value(value):
    match value:
        case datetime() if value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        case dict():
            return {key: _normalize_value(item) for key, item in value.items()}
        case list():
            return [_normalize_value(item) for item in value]
    return value


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, preserving order and normalizing timestamps to naive UTC."""
    return _normalize_value(
        (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return in_order(
        tuple(row[name] for name in columns or row) for row in collect_records(df)
    )


def in_order(rows) -> list[tuple]:
    """Sort rows that may contain nulls and nested values."""
    return sorted(rows, key=_sort_key)


def _sort_key(value):
    match value:
        case None:
            return (0,)
        case float():
            return 1, float(f"{value:.6e}")
        case dict():
            return _sort_key(list(value.values()))
        case list() | tuple():
            return 1, [_sort_key(item) for item in value]
    return 1, value


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by `explain`."""
    with STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian product, nested loop join or scalar Python UDF."""
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(df)
    )


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the query and return the total uncompressed size of its shuffles in bytes."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return sum_shuffle_bytes(plan)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for name in DATASET_TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def sql_records(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query and return its rows as dictionaries."""
    return collect_records(run_sql(data_dir, sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query, ignoring row order."""
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    actual_rows, expected_rows = (
        sorted(collect_records(result), key=_sort_key) for result in (df, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_equal(row[name], expected_row[name]) for name in row
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return type(a) is type(b) and a == b


class Crash(Exception):
    """A failure injected by a test."""


def crash(*_args, **_kwargs):
    """Raise `Crash`. Patch this over a job step to simulate a failure."""
    raise Crash


def tweet_line(tweet_id: str | None, day: int = 2, **fields) -> str:
    """Build a raw feed JSON line for a synthetic tweet created on the given day of June 2025."""
    created_at = f"Mon Jun {day:02d} 12:00:00 +0000 2025"
    return json.dumps(
        {
            "id_str": tweet_id,
            "created_at": created_at,
            "text": "goal",
            "lang": "en",
            **fields,
        }
    )


def write_feed(folder: Path, files: dict[str, list[str]]) -> str:
    """Write files to a new or existing feed directory and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


def make_feed_lines(spark: SparkSession, *lines: str) -> DataFrame:
    """Create a `tweet_lines` DataFrame representing a single input file."""
    rows = [
        {"line_id": line_id, "file_name": "p1.json", "raw_line": line}
        for line_id, line in enumerate(lines)
    ]
    return make_dataframe(spark, "tweet_lines", rows)
