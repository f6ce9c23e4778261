"""Stream WARC 1.1 records in chunks, without buffering a full payload in memory."""

from __future__ import annotations

import base64
import hashlib
import itertools
import string
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"

_MAX_LINE_BYTES = 1 << 24
_GZIP_LEVEL, _GZIP_FRAMING = 3, 31


class CorruptArchiveError(ValueError):
    """An archive is cut off or malformed, or a payload does not have its stated digest."""


def write_records(archive: BinaryIO, chunks: Iterable[Mapping], date: str) -> int:
    """Write one gzip member per record and return the record count. ``chunks`` must be ordered by record and chunk."""
    record_count = 0
    chunks = iter(chunks)
    for first_chunk in chunks:
        compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FRAMING)
        archive.write(compressor.compress(_build_record_headers(first_chunk, date)))
        for chunk_no, chunk in enumerate(
            itertools.chain([first_chunk], chunks, [None])
        ):
            if chunk is None or (chunk["record_id"], chunk["chunk_no"]) != (
                first_chunk["record_id"],
                chunk_no,
            ):
                raise ValueError(
                    f"record {first_chunk['record_id']} lacks chunk {chunk_no}"
                )
            archive.write(compressor.compress(chunk["data"]))
            if chunk["is_last"]:
                break
        archive.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
        record_count += 1
    return record_count


def read_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield one or more payload chunks, with record metadata, for each record in an uncompressed stream.

    The payload of an HTTP message is its raw body. Declared SHA-1 and SHA-256 digests are verified.
    """
    while version := archive.readline(_MAX_LINE_BYTES):
        if not version.strip():
            continue
        fields, _ = _read_header_fields(archive, _MAX_LINE_BYTES)
        if (
            not version.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError(f"no record begins at {version[:40]!r}")
        remaining_bytes = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            remaining_bytes -= _read_header_fields(archive, remaining_bytes)[1]
        yield from _read_payload_chunks(archive, fields, remaining_bytes, chunk_bytes)


def _build_record_headers(record: Mapping, date: str) -> bytes:
    """Build the WARC and HTTP headers. For a revisit record, they describe the omitted payload."""
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record["payload_bytes"],
    }
    http_headers = _encode_header_block("HTTP/1.1 200 OK", http_fields)
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            record["url"] or "about:blank", safe=string.punctuation
        ),
        "WARC-Payload-Digest": f"sha256:{record['payload_digest']}",
        PAGE_ID_FIELD: record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + record["payload_bytes"],
    }
    if record["record_type"] == "revisit":
        refers_to = f"<{record['refers_to_id']}>"
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": refers_to,
            "Content-Length": len(http_headers),
        }
    return _encode_header_block("WARC/1.1", fields) + http_headers


def _encode_header_block(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def _read_header_fields(
    archive: BinaryIO, max_bytes: int
) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line. Return the fields, keyed by lowercase name, and the number of bytes read."""
    fields, name, bytes_read = {}, "", 0
    while line := archive.readline(min(max_bytes - bytes_read, _MAX_LINE_BYTES)):
        bytes_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name in fields:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            raw_name, _, value = text.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields, bytes_read


def _read_payload_chunks(
    archive: BinaryIO, fields: Mapping[str, str], size: int, chunk_bytes: int
) -> Iterator[dict]:
    record_id, refers_to_id, url = (
        fields.get(f"warc-{name}", "").strip("<>") or None
        for name in ("record-id", "refers-to", "target-uri")
    )
    page_id = fields.get(PAGE_ID_FIELD.lower())
    record = {
        "record_id": record_id,
        "record_type": fields.get("warc-type"),
        "page_id": int(page_id) if page_id else None,
        "url": url,
        "refers_to_id": refers_to_id,
    }
    algorithm, _, expected = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    hashers = {
        name: hashlib.new(name) for name in {"sha256"} | ({"sha1"} & {algorithm})
    }
    is_complete = (
        record["record_type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & fields.keys()
    )
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = archive.read(end - start)
        if len(data) < end - start:
            raise CorruptArchiveError(f"record {record_id} is cut off")
        for hasher in hashers.values():
            hasher.update(data)
        if (
            end == size
            and is_complete
            and algorithm in hashers
            and not _matches_digest(expected, hashers[algorithm].digest())
        ):
            raise CorruptArchiveError(
                f"record {record_id} does not have its stated digest"
            )
        running_stats = {
            "bytes_so_far": end,
            "digest_so_far": hashers["sha256"].hexdigest(),
        }
        yield {
            **record,
            "chunk_no": chunk_no,
            "is_last": end == size,
            "data": data,
            **running_stats,
        }


def _matches_digest(encoded: str, digest: bytes) -> bool:
    """Return whether the lowercase string ``encoded`` is the hex or Base32 encoding of ``digest``."""
    return encoded.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
