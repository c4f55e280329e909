"""Pack documents into training sequences of several allowed lengths, using variable-sized best-fit bin packing.

Only documents that exceed the maximum length are split. The chunks are hashed into partitions of bounded size. In
each partition, chunks are placed longest first into the open sequence with the tightest fit. If none has room, a new
sequence is opened at the length with the lowest estimated cost per token. Finally, every sequence is resized to the
cheapest length that fits its tokens (Friesen and Langston, "Variable sized bin packing", 1986).
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from fanpulse.llm.documents import drop_null_doc_ids
from fanpulse.llm.tasks import Columns, map_groups
from fanpulse.llm.token_counts import count_tokens
from fanpulse.scratch import materialize_with_metrics

# Training cost per sequence, in tokens: a fixed overhead, the sequence length, and a quadratic attention term.
DEFAULT_COSTS = {
    length: 64 + length + length**2 / 65_536 for length in (512, 1024, 2048, 4096, 8192)
}
PLACEMENT_SCHEMA = "doc_id long, token_start long, n_tokens int, bin_id long, bin_capacity int, bin_offset int"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    costs: Mapping[int, float] = DEFAULT_COSTS,
) -> DataFrame:
    """Run `pack_lengths` on each text's token count plus one end token, so null and empty texts are placed too."""
    return pack_lengths(
        count_tokens(docs, tokenizer_path).withColumn("n_tokens", col("n_tokens") + 1),
        costs,
    )


def pack_lengths(
    lengths: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    share_pieces: int = 20_000,
) -> DataFrame:
    """Assign each chunk of `lengths` (`doc_id`, `n_tokens`) to a sequence. `costs` maps allowed lengths to costs.

    A chunk covers `n_tokens` of the document from `token_start`. It is placed at `bin_offset` in sequence `bin_id`,
    whose length is `bin_capacity`. Every token is placed once, and duplicate rows are placed separately; rows with a
    zero or null token count produce no chunks. Ties are broken by id, so the result is independent of the input's
    order and partitioning.
    """
    if not costs or min(costs) < 1 or share_pieces < 1:
        raise ValueError(
            "costs must name positive lengths, and share_pieces must be positive"
        )
    max_length = max(costs)
    doc_length = col("n_tokens").cast("long")
    starts = explode(sequence(lit(0), doc_length - 1, lit(max_length)))
    exploded = (
        drop_null_doc_ids(lengths)
        .filter(doc_length > 0)
        .select(col("doc_id").cast("long"), starts.alias("token_start"), doc_length)
    )
    chunk_size = least(doc_length - col("token_start"), lit(max_length)).cast("int")
    chunks, metrics = materialize_with_metrics(
        exploded.withColumn("n_tokens", chunk_size), count=count("*")
    )
    n_partitions = max(math.ceil(metrics["count"] / share_pieces), 1)
    partitioned = chunks.withColumn(
        "share", pmod(xxhash64("doc_id", "token_start"), lit(n_partitions))
    )
    return map_groups(
        partitioned, ["share"], partial(_pack_partition, dict(costs)), PLACEMENT_SCHEMA
    )


def build_sequences(
    placements: DataFrame, tokens: DataFrame, pad_id: int = 0
) -> DataFrame:
    """Build the packed sequences from placements and one (`doc_id`, `ids`) row per document, as in token shards.

    Each sequence has a `bin_id`, `ids` padded to its capacity, and the `doc_ids` and `lengths` of its chunks in order.
    """
    placement = struct(
        "token_start", "n_tokens", "bin_id", "bin_capacity", "bin_offset"
    )
    # Collect each document's placements into one row before the join, so a long document is shuffled only once.
    doc_placements = placements.groupBy("doc_id").agg(
        collect_list(placement).alias("places")
    )
    chunks = (
        tokens.select("doc_id", "ids")
        .join(doc_placements, "doc_id")
        .select("doc_id", "ids", inline("places"))
    )
    chunk_tokens = F.slice(
        "ids", col("token_start").cast("int") + 1, col("n_tokens")
    ).alias("ids")
    chunks = chunks.select(
        "bin_id",
        "bin_capacity",
        struct("bin_offset", "doc_id", "n_tokens", chunk_tokens).alias("one"),
    )
    bins = chunks.groupBy("bin_id", "bin_capacity").agg(
        sort_array(collect_list("one")).alias("held"),
        F.sum("one.n_tokens").cast("int").alias("fill"),
    )
    padded_ids = concat(
        flatten("held.ids"),
        array_repeat(lit(pad_id), col("bin_capacity") - col("fill")),
    )
    return bins.select("bin_id", padded_ids, "held.doc_id", "held.n_tokens").toDF(
        "bin_id", "ids", "doc_ids", "lengths"
    )


def _pack_partition(costs: dict[int, float], share: pa.Table) -> Columns:
    share = share.sort_by(
        [
            ("n_tokens", "ascending"),
            ("doc_id", "descending"),
            ("token_start", "descending"),
        ]
    )
    sizes = share["n_tokens"].to_pylist()
    bins, offsets, bin_loads = _pack_best_fit(sizes, costs)
    capacities = [
        min((cost, length) for length, cost in costs.items() if length >= load)[1]
        for load in bin_loads
    ]
    base_bin_id = share["share"][0].as_py() << 32
    bin_columns = (
        [base_bin_id + bin_idx for bin_idx in bins],
        [capacities[bin_idx] for bin_idx in bins],
        offsets,
    )
    return share["doc_id"], share["token_start"], sizes, *bin_columns


def _pack_best_fit(
    sizes: list[int], costs: dict[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each chunk's bin and offset, and each bin's token count. `sizes` must be in ascending order."""
    prefix_sums = [0, *accumulate(sizes)]

    def estimate_cost_per_token(length: int, chunk_idx: int) -> tuple[float, int]:
        free_space = length - sizes[chunk_idx]
        candidate_tokens = prefix_sums[bisect_right(sizes, free_space, hi=chunk_idx)]
        return (
            costs[length] / (sizes[chunk_idx] + min(free_space, candidate_tokens)),
            length,
        )

    bins = [0] * len(sizes)
    offsets = [0] * len(sizes)
    bin_loads = []
    open_bins = []
    for chunk_idx, size in reversed(list(enumerate(sizes))):
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_idx = open_bins.pop(best_fit_idx)
        else:
            free_space, bin_idx = min(
                estimate_cost_per_token(length, chunk_idx)
                for length in costs
                if length >= size
            )[1], len(bin_loads)
            bin_loads.append(0)
        bins[chunk_idx], offsets[chunk_idx] = bin_idx, bin_loads[bin_idx]
        bin_loads[bin_idx] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_idx))
    return bins, offsets, bin_loads
