"""Read and write a tokenized corpus as compressed binary shards, sorted by ascending `doc_id`.

`<path>/shards` contains the files, and `<path>/index` is a table of each shard's offset in the global token stream.
A shard consists of `SHARD_HEADER`, document ids and lengths as big-endian 64-bit integers, a CRC-32 of the
preceding bytes, the `range_coder` blocks, and a trailing zero byte.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    lag,
    raise_error,
    spark_partition_id,
    substring,
    when,
)

from fanpulse.llm.arrays import to_list_array, offsets
from fanpulse.llm.binary_files import (
    FILE_TERMINATOR,
    read_binary_files,
    write_binary_files,
)
from fanpulse.llm.documents import texts
from fanpulse.llm.range_coder import (
    CHECKSUM,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
    ids_crc32,
    split_blocks,
)
from fanpulse.llm.tasks import Columns, as_rows, map_partitions
from fanpulse.llm.tokenizer import broadcast_tokenizer, load_encoder
from fanpulse.operators.skew import broadcast_if_small

MAGIC = b"TOKENS01"
SUFFIX = ".tokens"
# Header fields that follow the magic bytes.
HEADER_FIELDS = ("first_doc_id", "last_doc_id", "n_docs", "n_ids")
SHARD_HEADER = struct.Struct(f">{len(MAGIC)}s{len(HEADER_FIELDS)}q")
# The writer needs little other memory, so it can afford a 160 MiB token cache.
CACHE_SLOT_BITS = 22
INDEX_SCHEMA = "file string, first_doc_id long, last_doc_id long, n_docs long, n_ids long, start long"


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    shard_ids: int = 8_000_000,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to a new directory at `path`.

    A shard contains whole documents and is closed once it reaches `shard_ids` tokens. A null or empty text is written
    as `end_id` alone, and duplicate rows are preserved. The index is written last and marks the output as complete.
    """
    if not 0 <= end_id < 1 << 24:
        raise ValueError("end_id must be a token id")
    spark = docs.sparkSession
    sorted_docs = _range_partition_by_id(texts(docs)).sortWithinPartitions(
        "doc_id", "text"
    )
    build_shards = partial(
        _build_shards, broadcast_tokenizer(spark, tokenizer_path), end_id, shard_ids
    )
    write_binary_files(
        map_partitions(sorted_docs, build_shards, "content binary"),
        f"{path}/shards",
        SUFFIX,
    )

    header_columns = (
        _header_field(field_index).alias(name)
        for field_index, name in enumerate(HEADER_FIELDS)
    )
    shards = _read_shard_files(spark, path).select("file", *header_columns)
    # The unpartitioned window only processes one narrow row per file.
    window = Window.orderBy("first_doc_id", "last_doc_id", "file")
    has_overlap = lag("last_doc_id").over(window) > col("first_doc_id")
    start_offset = F.sum("n_ids").over(window) - col("n_ids")
    overlap_error = raise_error(
        "the documents moved between partitions while they were written; save them first"
    )
    shards.withColumn(
        "start", when(has_overlap, overlap_error).otherwise(start_offset)
    ).write.parquet(f"{path}/index")


def read_token_shards(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode and validate all shards, returning `doc_id`, global offset `start`, `n_tokens`, `ids_crc32` and `ids`.

    If `with_ids` is false, shards are still fully decoded but `ids` is omitted. A corrupt shard fails the job.
    """
    index = (
        spark.read.schema(INDEX_SCHEMA)
        .parquet(f"{path}/index")
        .select("file", col("start").alias("shard_start"))
    )
    schema = (
        "file string, doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )
    docs = map_partitions(
        _read_shard_files(spark, path),
        lambda batches: (
            _read_shard(*shard, with_ids)
            for batch in batches
            for shard in as_rows(batch)
        ),
        schema,
    )
    indexed_docs = docs.join(broadcast_if_small(index, index.count()), "file")
    return indexed_docs.withColumn("start", col("shard_start") + col("start")).drop(
        "file", "shard_start"
    )


def _range_partition_by_id(docs: DataFrame) -> DataFrame:
    """Range-partition by `doc_id`, skipping the shuffle if ranges are already disjoint and parallelism is sufficient."""
    partition_bounds = docs.groupBy(spark_partition_id()).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    id_ranges = sorted(partition_bounds.select("first", "last").collect())
    has_enough_partitions = (
        len(id_ranges) >= docs.sparkSession.sparkContext.defaultParallelism
    )
    is_disjoint = all(
        previous["last"] < current["first"] for previous, current in pairwise(id_ranges)
    )
    return (
        docs
        if has_enough_partitions and is_disjoint
        else docs.repartitionByRange("doc_id")
    )


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    return read_binary_files(spark, f"{path}/shards", f"*{SUFFIX}")


def _header_field(field_index: int) -> Column:
    return conv(
        F.hex(substring("content", len(MAGIC) + 8 * field_index + 1, 8)), 16, -10
    ).cast("long")


def _build_shards(
    definition: Broadcast,
    end_id: int,
    shard_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    buffer, token_count = [], 0
    for batch in batches:
        ids, lengths = load_encoder(definition.value, CACHE_SLOT_BITS).encode(
            batch["text"].to_pylist()
        )
        ids = np.insert(
            ids.astype(np.promote_types(ids.dtype, np.min_scalar_type(end_id))),
            lengths.cumsum(),
            end_id,
        )
        buffer.append((batch["doc_id"].to_numpy().copy(), lengths + 1, ids))
        token_count += len(ids)
        if token_count >= shard_ids:
            yield [[_serialize_shard(*map(np.concatenate, zip(*buffer)))]]
            buffer, token_count = [], 0
    if buffer:
        yield [[_serialize_shard(*map(np.concatenate, zip(*buffer)))]]


def _serialize_shard(
    doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray
) -> bytes:
    header = SHARD_HEADER.pack(MAGIC, doc_ids[0], doc_ids[-1], len(doc_ids), len(ids))
    header += np.array([doc_ids, lengths], ">i8").tobytes()
    return b"".join(
        [
            header,
            CHECKSUM.pack(zlib.crc32(header)),
            *encode_blocks(ids),
            FILE_TERMINATOR,
        ]
    )


def _read_shard(file_name: str, content: bytes, with_ids: bool) -> Columns:
    magic, _, _, n_docs, n_ids = SHARD_HEADER.unpack_from(content)
    header = content[: SHARD_HEADER.size + 16 * n_docs]
    if magic != MAGIC or not content.startswith(
        CHECKSUM.pack(zlib.crc32(header)), len(header)
    ):
        raise CorruptBlockError(f"the head of {file_name} does not match its checksum")
    doc_ids, lengths = (
        np.frombuffer(header, ">i8", offset=SHARD_HEADER.size)
        .reshape(2, -1)
        .astype(np.int64)
    )
    ids, n_decoded = np.empty(n_ids, np.uint32), 0
    for block in decode_blocks(
        split_blocks(
            memoryview(content)[len(header) + CHECKSUM.size : -len(FILE_TERMINATOR)]
        )
    ):
        ids[n_decoded : n_decoded + len(block)] = block
        n_decoded += len(block)
    if n_decoded != n_ids:
        raise CorruptBlockError(f"{file_name} holds {n_decoded} of its {n_ids} ids")
    starts = offsets(lengths)[:-1]
    checksums = [
        ids_crc32(ids[start : start + length])
        for start, length in zip(starts.tolist(), lengths.tolist())
    ]
    columns = [[file_name] * n_docs, doc_ids, starts, lengths, checksums]
    return (
        [*columns, to_list_array(ids.view(np.int32), lengths)] if with_ids else columns
    )
