import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark import TaskContext

from staymart.llm.warc import (
    list_archives,
    build_page_chunks,
    read_archives,
    build_record_index,
    write_archives,
)
from staymart.llm.warc_format import CorruptArchiveError, read_chunks, write_records
from tests.llm.made_up import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, sort_rows, table

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 10


def pages(spark, rows):
    return table(
        spark, "page_id url html", rows, [*CONFLICTING_COLUMNS, "record_id", "payload"]
    )


def make_raw_warc_record(record_type, block, *extra_headers):
    header_lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <urn:{record_type}>",
        *extra_headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, no_broadcasts, tmp_path
):
    url = "http://site.example/a b\r\nc?é"
    cases = [
        *(
            (page_id, url, html, None)
            for page_id, html in enumerate(EDGE_CASE_TEXTS, 100)
        ),
        *((page_id, None, "é" * 49 + "x", None) for page_id in (1, 2, 2)),
        *(
            (page_id, url, "é" * 50, original_id)
            for page_id, original_id in [(5, -3), (-3, None), (None, -3), (-3, -3)]
        ),
        (6, "", RECORD_LIKE_PAYLOAD, None),
        *((page_id, url, RECORD_LIKE_PAYLOAD, 6) for page_id in range(200, 500)),
        (7, url, "x" * 128, None),
    ]
    chunks_df = build_page_chunks(
        pages(spark, [case[:3] for case in cases]), chunk_bytes=64
    )
    round_trip_df = read_archives(
        write_archives(chunks_df, str(tmp_path / "with space")), chunk_bytes=100
    )
    index = build_record_index(round_trip_df).collect()
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, _, html, original_id in cases
        for payload in [(html or "").encode()]
    ]
    assert sort_rows(row[:5] for row in index) == sort_rows(expected)
    assert len({row.record_id for row in index}) == len(cases)

    payloads = defaultdict(bytes)
    for chunk in round_trip_df.orderBy("chunk_no").collect():
        payloads[chunk.record_id] += chunk.data
        prefix = payloads[chunk.record_id]
        assert len(chunk.data) <= 100
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(prefix),
            hashlib.sha256(prefix).hexdigest(),
        )
    assert sorted(payloads.values()) == sorted(
        b"" if case[3] else (case[2] or "").encode() for case in cases
    )
    raw_warc = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    )
    assert (
        raw_warc.startswith(b"WARC/1.1\r\n")
        and raw_warc.count(RECORD_LIKE_PAYLOAD.encode()) == 1
    )
    assert b"WARC-Target-URI: http://site.example/a%20b%0D%0Ac?%C3%A9\r\n" in raw_warc


def test_retries_and_orphan_files_add_no_duplicates_and_existing_output_is_rejected(
    spark, tmp_path
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("stopped by the test")

    chunks_df = build_page_chunks(
        pages(spark, [(page_id, None, f"page {page_id}") for page_id in range(50)])
    )
    write_archives(
        chunks_df.mapInArrow(fail_on_first_attempt, chunks_df.schema), str(tmp_path)
    )
    Path(tmp_path, "lost-attempt.warc.gz").write_bytes(
        next(tmp_path.glob("*.warc.gz")).read_bytes()
    )
    assert read_archives(list_archives(spark, str(tmp_path))).count() == 50
    with pytest.raises(Exception, match="already exists"):
        write_archives(chunks_df, str(tmp_path))


def test_reads_third_party_archives(spark, tmp_path):
    sha1 = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    headers = [
        "Content-Type: application/http;\r\n msgtype=response",
        f"WARC-Payload-Digest: sha1:{sha1}",
    ]
    Path(tmp_path, "plain.warc").write_bytes(
        make_raw_warc_record("warcinfo", b"software: none")
    )
    response = make_raw_warc_record(
        "response", b"HTTP/1.1 200 OK\r\nServer: none\r\n\r\nbody", *headers
    )
    Path(tmp_path, "packed.warc.gz").write_bytes(
        gzip.compress(response + make_raw_warc_record("resource", b""))
    )
    chunks = (
        read_archives(list_archives(spark, str(tmp_path)))
        .select("record_type", "data")
        .collect()
    )
    assert dict(chunks) == {
        "warcinfo": b"software: none",
        "response": b"body",
        "resource": b"",
    }


# Deliberately corrupted archives.
@pytest.mark.parametrize(
    ("archive", "fault"),
    [
        (make_raw_warc_record("resource", b"0123456789")[:-9], "cut off"),
        (
            make_raw_warc_record(
                "resource", b"body", f"WARC-Payload-Digest: sha256:{'0' * 64}"
            ),
            "stated digest",
        ),
        (b"<html>not an archive</html>", "no record"),
    ],
)
def test_corrupt_archive_raises_error(archive, fault):
    with pytest.raises(CorruptArchiveError, match=fault):
        list(read_chunks(io.BytesIO(archive), 4))


def test_streams_large_record_with_bounded_memory(tmp_path):
    chunk_data = b"x" * 65_536
    n_chunks = 500
    digest = hashlib.sha256(b"x" * 65_536 * 500).hexdigest()
    record = {
        "record_id": "urn:large",
        "record_type": "response",
        "url": None,
        "page_id": 1,
        "data": chunk_data,
    }
    record |= {"payload_bytes": len(chunk_data) * n_chunks, "payload_digest": digest}
    chunks = [
        {**record, "chunk_no": chunk_no, "is_last": chunk_no == n_chunks - 1}
        for chunk_no in range(n_chunks)
    ]
    tracemalloc.start()
    with open(tmp_path / "large.warc.gz", "wb") as archive:
        write_records(archive, chunks, "2020-01-01T00:00:00Z")
    with gzip.open(tmp_path / "large.warc.gz") as archive:
        digests = [
            chunk["digest_so_far"] for chunk in read_chunks(archive, len(chunk_data))
        ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert digests[-1] == digest and peak_bytes < record["payload_bytes"] / 10
    with pytest.raises(ValueError, match="lacks chunk 2"):
        write_records(io.BytesIO(), chunks[:2], "2020-01-01T00:00:00Z")


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        build_record_index(
            read_archives(
                write_archives(build_page_chunks(pages(spark, [])), str(tmp_path))
            )
        ).collect()
        == []
    )
