"""Check that bucketed windows and salted joins match their standard equivalents and distribute skewed data."""

import random
import statistics
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, lit, nullif, spark_partition_id, when

from fanpulse.operators import ranking, skew
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows():
    rng = random.Random(3)
    keys = [*["hot"] * 8, *"abcdefgh"]
    values = [*[0] * 900, *range(-40, 900)]
    return [
        {"id": i, "key": rng.choice(keys), "value": rng.choice(values)}
        for i in range(400)
    ]


@pytest.fixture
def table(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows[::-1]))


def test_row_numbers_are_consecutive_across_buckets(table, rows):
    numbered = ranking.with_row_number(table, [desc("value"), "id"])
    sorted_rows = sorted(rows, key=lambda row: (-row["value"], row["id"]))
    assert collect_sorted_tuples(numbered, "place", "id") == [
        (row_number, row["id"]) for row_number, row in enumerate(sorted_rows, start=1)
    ]


def test_tied_scores_have_same_rank(table, rows):
    expected = [
        (row["id"], 1 + sum(other["value"] > row["value"] for other in rows))
        for row in rows
    ]
    assert (
        collect_sorted_tuples(ranking.with_rank(table, "value"), "id", "place")
        == expected
    )


def test_running_max_over_quantile_buckets(table, rows):
    bucketed = ranking.bucket_by_quantiles(table, "id", slices=10)
    running_max = ranking.with_running_agg(
        bucketed, ["id"], combine="max", highest=col("value")
    )
    assert collect_sorted_tuples(running_max, "id", "highest") == list(
        enumerate(accumulate((row["value"] for row in rows), max))
    )
    assert (
        max(
            size
            for (size,) in collect_sorted_tuples(
                bucketed.groupBy(ranking.BUCKET_COLUMN).count(), "count"
            )
        )
        < len(rows) / 5
    )


def test_running_sum_is_correct_when_skewed_group_spans_buckets(table, rows):
    bucketed = ranking.bucket_by_range(table, ["key", "id"])
    running_sum = ranking.with_running_agg(
        bucketed, ["id"], ["key"], so_far=col("value")
    )
    expected = [
        sum(r["value"] for r in rows[: row["id"] + 1] if r["key"] == row["key"])
        for row in rows
    ]
    assert collect_sorted_tuples(running_sum, "id", "so_far") == list(
        enumerate(expected)
    )
    assert (
        bucketed.filter("key = 'hot'").select(ranking.BUCKET_COLUMN).distinct().count()
        > 1
    )


@pytest.mark.parametrize("slice_bits", [0, 3, 12])
def test_exact_median(table, rows, slice_bits):
    keys = sorted({row["key"] for row in rows})
    expected = [
        (key, statistics.median(row["value"] for row in rows if row["key"] == key))
        for key in keys
    ]
    assert (
        collect_sorted_tuples(ranking.exact_median(table, "key", "value", slice_bits))
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("known", [["hot", "hot", "a", None], ["b"]])
def test_salted_join_matches_unsalted_join(spark, table, how, known):
    left = table.withColumn("key", nullif("key", lit("c")))
    right = spark.createDataFrame(
        pa.table({"key": known, "note": list(range(len(known)))})
    )
    assert skew.SkewedKeys(left, ["key"]).pieces
    assert collect_sorted_tuples(
        skew.skew_join(left, right, ["key"], how)
    ) == collect_sorted_tuples(left.join(right, "key", how))


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["different rows", "exact copies"]
)
def test_salting_distributes_skewed_key_across_partitions(spark, configure, columns):
    configure({"spark.sql.shuffle.partitions": "16"})
    key = when(col("id") < 20_000, 0).otherwise(col("id"))
    skewed_df = (
        spark.range(60_000, numPartitions=300).withColumn("key", key).select(*columns)
    )
    joined = skew.skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    partition_sizes = [
        size
        for (size,) in collect_sorted_tuples(
            joined.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 8


def test_sampling_detects_skewed_keys_and_scales_salt_count_per_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HEAVY_ROWS", 1_000)
    key = when(col("id") < 62_000, -1).when(col("id") < 75_000, -2).otherwise(col("id"))
    skewed_keys = skew.SkewedKeys(spark.range(100_000).withColumn("key", key), ["key"])
    assert sorted(skewed_keys.pieces.values()) == [2, 8]


def test_many_to_many_join_handles_right_side_skew_and_keeps_unmatched_rows(
    spark, table
):
    left = spark.createDataFrame(
        pa.table({"key": ["hot", "hot", "a", "unknown", None], "note": list(range(5))})
    )
    right = table.withColumn("key", when(col("key").isin("hot", "a"), col("key")))
    joined = skew.many_to_many_join(left, right, ["key"])
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        left.join(right, "key", "left")
    )
    assert (
        len(
            {
                partition_id
                for key, partition_id in collect_sorted_tuples(
                    joined.select("key", spark_partition_id())
                )
                if key == "hot"
            }
        )
        > 1
    )


def test_skew_join_rejects_join_types_that_would_duplicate_replicated_rows(table):
    with pytest.raises(ValueError, match="full"):
        skew.skew_join(table, table, ["key"], "full")
