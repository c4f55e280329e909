"""Deduplicated WARC 1.1 archives: each payload is stored once, and duplicate captures become revisit records.

Only headers are shuffled to find duplicates: they are grouped by payload digest, and each revisit is joined to its
original response, on both write and read.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha1,
    struct,
    unhex,
    xxhash64,
)

from fanpulse.llm.binary_files import (
    FILE_TERMINATOR,
    read_binary_files,
    write_binary_files,
)
from fanpulse.llm.documents import materialize_lookup
from fanpulse.llm.tasks import BATCH_BYTES, Columns, as_columns, as_rows, map_partitions
from fanpulse.operators.skew import skew_join
from fanpulse.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for a missing URL, since the WARC format requires one.
UNKNOWN_URL = "about:invalid"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
COMPRESSION_LEVEL = 4
RECORD_SCHEMA = (
    "file string, record_id string, record_type string, page_id long, url string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured: datetime | None = None,
    file_bytes: int = 64 << 20,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to `.warc.gz` files in a new directory.

    When pages share a payload of at least `min_revisit_bytes`, the one with the largest id becomes the response and
    the rest become revisits. Null `html` is written as an empty payload, rows with a null id are dropped, and duplicate
    rows are preserved. `captured` is the timestamp for all records and defaults to now. A file is closed once it
    reaches `file_bytes`.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.filter(col("page_id").isNotNull()).select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    url_bytes = coalesce(octet_length("original_url"), lit(0))
    revisits = materialize_lookup(
        _find_revisits(captures, min_revisit_bytes), url_bytes
    )
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = captures.join(revisits, "page_id", "left")
    files = map_partitions(
        records, partial(_build_warc_files, date, file_bytes), "content binary"
    )
    write_binary_files(files, path, ".warc.gz")


def read_records(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from a directory's `.warc` and `.warc.gz` files, using `RECORD_SCHEMA`.

    A response's digest (lowercase hex) and size are computed from its payload. A revisit keeps its declared digest
    and has a null size and payload. A truncated record or SHA-1 digest mismatch fails the job.
    """
    return map_partitions(
        read_binary_files(spark, path, "*.{warc,warc.gz}"),
        partial(_parse_warc_files, with_payloads),
        RECORD_SCHEMA,
    )


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Like `read_records`, but resolve each revisit to its response's size, payload and page id (`refers_to`).

    If several responses share the digest, the one with the largest id is used. If none match, all three stay null.
    """
    records = materialize(read_records(spark, path, with_payloads))
    responses, revisits = (
        records.filter(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    revisit_digests = materialize_lookup(
        revisits.select("payload_digest").distinct(), 40
    )
    original = F.max(
        struct(col("page_id").alias("refers_to"), "payload_bytes", "payload")
    ).alias("original")
    originals = (
        responses.join(revisit_digests, "payload_digest", "left_semi")
        .groupBy("payload_digest")
        .agg(original)
    )
    headers = revisits.drop("payload_bytes", "payload")
    resolved = skew_join(
        headers,
        originals.select("payload_digest", "original.*"),
        ["payload_digest"],
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `page_id`, `original_id` and `original_url` of each revisit."""
    # SHA-1 collisions can be crafted, so payloads are treated as equal only if a second hash also matches.
    digest = struct(
        unhex(sha1("payload")).alias("sha1"), xxhash64("payload").alias("xxhash64")
    )
    candidates = captures.filter(F.length("payload") >= min_bytes)
    headers = materialize(candidates.select("page_id", "url", digest.alias("digest")))
    original = F.max(
        struct(col("page_id").alias("original_id"), col("url").alias("original_url"))
    )
    originals = (
        headers.groupBy("digest")
        .agg(original.alias("original"), count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = skew_join(
        headers.drop("url"), originals.select("digest", "original.*"), ["digest"]
    )
    return duplicates.filter("page_id != original_id").drop("digest").distinct()


def _build_warc_files(
    date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    members, size = [], 0
    for batch in batches:
        for capture in as_rows(batch):
            members.append(_build_capture_record(date, *capture))
            size += len(members[-1])
            if size >= file_bytes:
                yield [[_serialize_file(date, members)]]
                members, size = [], 0
    if members:
        yield [[_serialize_file(date, members)]]


def _serialize_file(date: str, members: list[bytes]) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    warcinfo = _serialize_record(
        fields, b"software: fanpulse\r\nformat: WARC File Format 1.1\r\n"
    )
    # A gzip member ends with the high byte of its uncompressed size, which is zero for sizes below 16 MiB.
    trailer = (
        b"" if members[-1].endswith(FILE_TERMINATOR) else gzip.compress(b"", mtime=0)
    )
    return b"".join([warcinfo, *members, trailer])


def _build_capture_record(
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
) -> bytes:
    digest = _labelled_digest(payload)
    http_headers = HTTP_HEAD % len(payload)
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is None:
        return _serialize_record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_id, digest, date),
        "WARC-Refers-To-Target-URI": _escape_uri(original_url),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return _serialize_record(fields | revisit_fields, http_headers)


def _serialize_record(fields: dict, block: bytes) -> bytes:
    """Serialize a record as its own gzip member so that readers can seek to it."""
    fields = fields | {
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block),
        COMPRESSION_LEVEL,
        mtime=0,
    )


def _record_id(page_id: int, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{digest}/{page_id}').urn}>"


def _labelled_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _escape_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in the URL to prevent header injection."""
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else UNKNOWN_URL
    )


def _parse_warc_files(
    with_payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows, size = [], 0
    for file_name, content in (file for batch in batches for file in as_rows(batch)):
        stream = (
            gzip.GzipFile(fileobj=io.BytesIO(content))
            if file_name.endswith(".gz")
            else io.BytesIO(content)
        )
        for fields, block in _iter_records(file_name, stream):
            if fields.get("warc-type") in ("response", "revisit"):
                rows.append(_record_to_row(file_name, fields, block, with_payloads))
                size += len(block)
            if size >= 8 * BATCH_BYTES:
                yield as_columns(rows)
                rows, size = [], 0
    yield as_columns(rows)


def _iter_records(
    file_name: str, stream: BinaryIO
) -> Iterator[tuple[dict[str, str], bytes]]:
    for version in filter(bytes.strip, iter(stream.readline, b"")):
        fields = {}
        while line := stream.readline().strip():
            field, _, value = line.partition(b":")
            fields[field.decode(errors="replace").lower()] = value.strip().decode(
                errors="replace"
            )
        length = int(fields.get("content-length", -1))
        block = stream.read(max(length, 0))
        if not version.startswith(b"WARC/") or len(block) != length:
            raise ValueError(f"{file_name} holds a broken record")
        yield fields, block


def _record_to_row(
    file_name: str, fields: dict[str, str], block: bytes, with_payload: bool
) -> tuple:
    record_type = fields["warc-type"]
    record_id = fields.get("warc-record-id")
    url = fields.get("warc-target-uri")
    page_id = (
        int(fields["warc-page-id"])
        if re.fullmatch(r"-?\d+", fields.get("warc-page-id", ""))
        else None
    )
    metadata = (
        file_name,
        record_id,
        record_type,
        page_id,
        None if url == UNKNOWN_URL else url,
    )
    declared_digest = _sha1_as_hex(fields.get("warc-payload-digest", ""))
    if record_type == "revisit":
        return *metadata, declared_digest, None, None
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if is_http else block
    digest = hashlib.sha1(payload).hexdigest()
    if declared_digest not in (None, digest):
        raise ValueError(
            f"the payload of {record_id} in {file_name} does not match its digest"
        )
    return *metadata, digest, len(payload), payload if with_payload else None


def _sha1_as_hex(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value
