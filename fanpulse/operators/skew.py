"""Joins that handle data skew.

A viral tweet or a news wire can account for a third of all rows. Aggregations handle such hot keys with map-side
partial aggregation, but a shuffle join sends each key to a single task, and adaptive query execution cannot split
that task when the other side is an aggregate on the same key.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Salting is not worthwhile below these thresholds.
MIN_HEAVY_ROWS = 5_000
MIN_SKEWED_BYTES = 1 << 18
# Skew detection uses a sample containing about this many rows of the smallest hot key.
SAMPLED_HEAVY_ROWS = 50
# Hot keys are divided into splits, sized so that this many fill an average shuffle partition.
PIECES_PER_PARTITION = 4
MAX_BROADCAST_ROWS = 1_000_000
# The Bloom filter has at most this many 64-bit slots. Each key sets a few bits in a single slot.
SIEVE_SLOTS = 1_000_000
SIEVE_BITS_PER_KEY = 4
SALT = "_salt"
SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(rows: DataFrame) -> int:
    # PySpark prints this estimate in `explain("cost")`, but has no accessor for it.
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and _estimate_size_bytes(rows) <= threshold


def fits_in_task_memory(row_count: int) -> bool:
    """Return whether `row_count` narrow rows fit in a single task's memory."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(narrow_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a DataFrame of bounded row width if it is small. Otherwise the join shuffles as usual."""
    return broadcast(narrow_df) if fits_in_task_memory(row_count) else narrow_df


class SkewedKeys:
    """The hot keys of a DataFrame that would overload a task. Detected lazily when a join needs them, then cached."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows, self._keys = rows, keys

    @cached_property
    def pieces(self) -> dict[int, int]:
        """The number of splits for each hot key, by key hash. Requires one scan of the key columns."""
        if _estimate_size_bytes(self._rows) < MIN_SKEWED_BYTES:
            return {}
        fraction = min(SAMPLED_HEAVY_ROWS / MIN_HEAVY_ROWS, 1.0)
        sample = self._rows.select(xxhash64(*self._keys).alias("hash")).sample(
            fraction, seed=0
        )
        # The rollup adds a grand total row with a null hash, which gives the sample size.
        frequent_keys = (
            sample.rollup("hash")
            .count()
            .filter(col("count") >= MIN_HEAVY_ROWS * fraction)
        )
        # A hot key is larger than one split, so the total number of splits bounds the number of hot keys.
        total_splits = get_shuffle_partitions(self._rows) * PIECES_PER_PARTITION
        counts = dict(frequent_keys.orderBy(desc("count")).take(total_splits + 1))
        split_size = counts.pop(None, 0) / total_splits
        return {
            key_hash: math.ceil(count / split_size)
            for key_hash, count in counts.items()
            if count > split_size
        }

    def salt_count(self, keys: Sequence[str]) -> Column:
        """Return the salt count for a row's key: its split count rounded up to a power of two, or 1 if it is not hot."""
        # Spark scans a literal map linearly, whereas a few IN sets scale to any number of keys.
        hashes_by_salt_count = defaultdict(list)
        for key_hash, num_splits in self.pieces.items():
            hashes_by_salt_count[1 << (num_splits - 1).bit_length()].append(
                f"{key_hash}L"
            )
        hash_expr = f"xxhash64({', '.join(f'`{name}`' for name in keys)})"
        cases = (
            f"WHEN {hash_expr} IN ({', '.join(hashes)}) THEN {num_salts}"
            for num_salts, hashes in hashes_by_salt_count.items()
        )
        return expr(f"CASE {' '.join(cases)} ELSE 1 END")


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    heavy: SkewedKeys,
) -> DataFrame:
    """Run a shuffle equi-join, salting the hot keys of `skewed_df` and replicating matching lookup rows once per salt.

    The salt is derived from a row's content and partition id rather than randomness or row order, so exact
    duplicates are distributed too, and a retried task sends every row to the same partition.
    """
    if how not in SALTABLE_JOINS:
        raise ValueError(f"a {how} join would repeat the copied rows")
    if not heavy.pieces:
        return skewed_df.join(lookup_df, list(on), how)
    num_salts = heavy.salt_count(on)
    row_hash = F.hash(spark_partition_id(), *skewed_df.columns)
    salted = skewed_df.withColumn(
        SALT, when(num_salts > 1, pmod(row_hash, num_salts)).otherwise(0)
    )
    replicated = lookup_df.withColumn(SALT, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, SALT], how).drop(SALT)


def skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    heavy: SkewedKeys | None = None,
) -> DataFrame:
    """Run an equi-join where a key may have any number of rows in `skewed_df`, but only a few in `lookup_df`.

    Uses a broadcast join if `lookup_df` is within the session's threshold, and `salted_join` otherwise. `heavy` only
    affects partition balance, never the result, so it may come from a cheaper DataFrame with similar keys.
    """
    if how in SALTABLE_JOINS and fits_broadcast(lookup_df):
        return skewed_df.join(lookup_df, list(on), how)
    return salted_join(
        skewed_df, lookup_df, on, how, heavy or SkewedKeys(skewed_df, on)
    )


def split_join_candidates(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows with no match in `lookup_df` and candidates that may match.

    Only the candidates need a join. If `lookup_df` is too large to broadcast, a Bloom filter of its keys is used instead.
    The filter's size is bounded: more keys cause more false positives, but never false negatives.
    """
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, list(on), "left_anti"), df.join(
            lookup_df, list(on), "left_semi"
        )
    slot = pmod(xxhash64(*on), lit(SIEVE_SLOTS))
    bit_positions = (
        pmod(F.hash(lit(seed), *on), lit(64)) for seed in range(SIEVE_BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = broadcast(
        lookup_df.groupBy(slot.alias("_slot")).agg(bit_or(key_mask).alias("_bits"))
    )
    might_match = (col("_slot") == slot) & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return df.join(bloom_filter, might_match, "left_anti"), df.join(
        bloom_filter, might_match, "left_semi"
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    heavy: SkewedKeys | None = None,
) -> DataFrame:
    """Run a left equi-join where a key may have any number of rows on either side.

    The hot keys of `right` use an inner join with the sides swapped. This is safe because they always match, unless null.
    """
    right_hot_keys = SkewedKeys(right, on)
    if fits_broadcast(right) or not right_hot_keys.pieces:
        return skew_join(left, right, on, "left", heavy)
    is_hot_key = reduce(
        and_, (col(key).isNotNull() for key in on), right_hot_keys.salt_count(on) > 1
    )
    non_hot_joined = skew_join(
        left.filter(~is_hot_key), right.filter(~is_hot_key), on, "left", heavy
    )
    return non_hot_joined.unionByName(
        salted_join(
            right.filter(is_hot_key),
            left.filter(is_hot_key),
            on,
            "inner",
            right_hot_keys,
        )
    )
