"""Pages survive deduplicated archives. All pages, addresses and broken records are made up for the tests."""

import gzip
import hashlib
import re
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from fanpulse.llm import warc
from fanpulse.llm.binary_files import read_binary_files, write_binary_files
from tests.support import collect_sorted_tuples

LARGE, NEARLY = "é" * 500, "x" * 999
RECORD_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\n\0" * 30
)
PAGES = [
    *((page_id, f"https://z.example/{page_id}", LARGE) for page_id in range(-3, 40)),
    (50, None, NEARLY),
    (51, "https://z.example/ü", NEARLY),
    (52, "https://z.example/a", None),
    (53, "https://z.example/a", ""),
    (54, "https://z.example/b", RECORD_LIKE_PAYLOAD),
    (55, None, RECORD_LIKE_PAYLOAD),
    (56, "https://z.example/long", "y" * 3_000_000),
]


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).withColumn("payload", lit("mine"))


def test_revisits_resolve_to_highest_page_id_with_same_payload(
    spark, as_if_large, tmp_path
):
    rows = [*PAGES, PAGES[0], PAGES[42]]
    path = str(tmp_path / "web archive")
    warc.write_archives(
        pages(spark, [*rows, (None, None, LARGE)]), path, file_bytes=2_000
    )
    expected = []
    for page_id, url, html in sorted(rows, key=lambda row: row[0]):
        payload = (html or "").encode()
        canonical_id = (
            max(other_id for other_id, _, other_html in rows if other_html == html)
            if len(payload) >= 1_000
            else page_id
        )
        reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                url,
                payload,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *reference,
            )
        )
    columns = (
        "page_id",
        "url",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert collect_sorted_tuples(warc.read_archives(spark, path), *columns) == expected


def test_archives_are_valid_gzip_with_standard_warc_headers(spark, tmp_path):
    rows = [
        (1, "https://z.example/a\r\nWARC-Type: forged", LARGE),
        (2, "https://z.example/b", LARGE),
    ]
    captured_at = datetime(2025, 6, 2, tzinfo=UTC)
    warc.write_archives(
        pages(spark, rows).coalesce(1), str(tmp_path / "out"), captured=captured_at
    )
    (file,) = (tmp_path / "out").glob("part-*.warc.gz")
    content = gzip.decompress(file.read_bytes()).decode()
    records = content.split("WARC/1.1\r\n")[1:]
    info, revisit, response = (
        dict(re.findall(r"(WARC-\S+): (.*)\r", record)) for record in records
    )
    assert [record["WARC-Type"] for record in (info, revisit, response)] == [
        "warcinfo",
        "revisit",
        "response",
    ]
    assert content.count(LARGE) == 1
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == response["WARC-Target-URI"]
    assert (
        revisit["WARC-Refers-To-Date"]
        == response["WARC-Date"]
        == "2025-06-02T00:00:00Z"
    )
    assert revisit["WARC-Profile"] == warc.REVISIT_PROFILE


def test_serializes_file_with_large_final_record():
    content = warc._serialize_file(
        "2025-06-02T00:00:00Z", [warc._serialize_record({}, bytes(17 << 20))]
    )
    assert content.endswith(b"\0") and gzip.decompress(content).endswith(b"\0\r\n\r\n")


def test_orphan_revisit_is_unresolved_and_truncated_record_raises(spark, tmp_path):
    header = f"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:{'A' * 32}\r\nContent-Length: "
    (tmp_path / "lonely.warc").write_bytes(f"{header}0\r\n\r\n\r\n\r\n".encode())
    assert collect_sorted_tuples(
        warc.read_archives(spark, str(tmp_path)), "payload_digest", "payload_bytes"
    ) == [("0" * 40, None)]
    (tmp_path / "cut.warc").write_bytes(f"{header}99\r\n\r\nshort".encode())
    with pytest.raises(PythonException, match="broken record"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_task_retries_do_not_duplicate_output_files(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    contents = [(bytes([i, *range(255, -1, -1)]),) for i in range(6)]
    contents_df = spark.createDataFrame(contents, "content binary").coalesce(2)
    files_df = contents_df.mapInArrow(fail_on_first_attempt, contents_df.schema)
    write_binary_files(files_df, str(tmp_path / "out"), ".bin")
    assert (
        collect_sorted_tuples(
            read_binary_files(spark, str(tmp_path / "out"), "*.bin"), "content"
        )
        == contents
    )
