"""Read and write WARC archives as DataFrames of payload chunks.

A record spans one or more rows keyed by ``record_id`` and ``chunk_no``. Shuffles, Arrow batches, the writer and the
reader all operate on individual chunks, so their memory use does not depend on the largest payload. On read, each
chunk carries a running digest of the payload; the last chunk holds the digest of the full payload.

Archives can be stored on any file system that both Spark and PyArrow can access from every executor.
"""

from __future__ import annotations

import io
import itertools
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    lit,
    md5,
    octet_length,
    posexplode_outer,
    rank,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from staymart.llm import warc_format
from staymart.llm.corpus import MAX_DOC_ID, let, coalesce_empty
from staymart.llm.workers import rows_to_batches, batches_to_rows, ship_library
from staymart.operators.joins import join_lookup
from staymart.storage.files import Folder
from staymart.storage.scratch import checkpoint

CHUNK_BYTES = 64 << 10
MANIFEST = "manifest.parquet"

_BUFFER_BYTES = 1 << 20
_READ_CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)


def build_page_chunks(
    pages: DataFrame, chunk_bytes: int = CHUNK_BYTES, min_revisit_bytes: int = 100
) -> DataFrame:
    """Convert each row of ``pages`` (``page_id``, ``url``, ``html``) to a chunked record for :func:`write_archives`.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the lowest ``page_id`` becomes
    the ``response``, and the rest become ``revisit`` records that reference it, each with a single empty chunk.

    Null html becomes an empty payload, a null url is written as ``about:blank``, and null IDs sort last. Ties are
    broken by record ID, a hash of the row. Empty input produces no chunks. Other columns are ignored.
    """
    payload = coalesce_empty("html").cast("binary")
    records = pages.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        octet_length(payload).cast("bigint").alias("payload_bytes"),
        sha2(payload, 256).alias("payload_digest"),
    )
    records = records.withColumn(
        "record_id", _record_id(to_json(struct("page_id", "url", "payload_digest")))
    )

    sort_key = struct(coalesce("page_id", lit(MAX_DOC_ID)), "record_id").alias("place")
    eligible = (
        records.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest", sort_key)
        .count()
    )
    originals = eligible.groupBy("payload_digest").agg(
        F.min("place").alias("first"), F.sum("count").alias("copies")
    )
    duplicates = join_lookup(
        eligible, originals.where("copies > 1"), ["payload_digest"]
    ).where("place != first OR count > 1")
    duplicates = duplicates.selectExpr(
        "place.record_id", "first.record_id AS original_id"
    )

    def split_payload(payload_col: Column) -> Column:
        starts = sequence(
            lit(1), greatest(octet_length(payload_col), lit(1)), lit(chunk_bytes)
        )
        return transform(
            starts, lambda start: substring(payload_col, start, chunk_bytes)
        )

    chunks = records.select(
        "*",
        posexplode_outer(let(col("payload"), split_payload)).alias("chunk_no", "data"),
    )
    window = Window.partitionBy("record_id").orderBy("chunk_no")
    chunks = chunks.drop("payload").withColumn(
        "twin", row_number().over(window) - rank().over(window)
    )
    is_revisit = isnotnull("original_id") & (
        (col("original_id") != col("record_id")) | (col("twin") > 0)
    )
    columns = {
        "record_type": when(is_revisit, "revisit").otherwise("response"),
        "refers_to_id": when(is_revisit, col("original_id")),
        "is_last": is_revisit
        | ((col("chunk_no").cast("bigint") + 1) * chunk_bytes >= col("payload_bytes")),
        "data": when(is_revisit, b"").otherwise(col("data")),
    }
    chunks = chunks.join(duplicates, "record_id", "left").where(
        ~is_revisit | (col("chunk_no") == 0)
    )
    return chunks.withColumns(columns).drop("original_id")


def write_archives(
    chunks: DataFrame, folder: str, captured_at: datetime | None = None
) -> DataFrame:
    """Stream the output of :func:`build_page_chunks` to ``.warc.gz`` files in ``folder``, one per partition.

    Returns the manifest (``archive``, ``records``), which is also saved in the folder; fails if one already exists.
    Each task attempt writes its own file and only committed attempts are listed in the manifest, so retries and lost
    executors do not duplicate records. Duplicate input rows, numbered by ``twin``, get distinct record IDs.
    """
    spark = chunks.sparkSession
    ship_library(spark)
    location = Folder(spark, folder).uri
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = batches_to_rows(batches, "data")
        if first_row := next(rows, None):
            archive = f"{location}/{uuid4().hex}.warc.gz"
            fs, path = _resolve(archive)
            with fs.open_output_stream(
                f"{path}.open", compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                record_count = warc_format.write_records(
                    stream, itertools.chain([first_row], rows), date
                )
            fs.move(f"{path}.open", path)
            yield pa.record_batch({"archive": [archive], "records": [record_count]})

    duplicate_id = when(
        col("twin") > 0, _record_id(concat("record_id", col("twin").cast("string")))
    )
    sorted_chunks = chunks.repartition("record_id").sortWithinPartitions(
        "record_id", "twin", "chunk_no"
    )
    sorted_chunks = sorted_chunks.withColumn(
        "record_id", duplicate_id.otherwise(col("record_id"))
    )
    sorted_chunks.mapInArrow(
        write_partition, "archive string, records bigint"
    ).write.parquet(f"{location}/{MANIFEST}")
    return list_archives(spark, location)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``archive`` paths in a folder's manifest, falling back to a recursive listing of its WARC files."""
    if Folder(spark, folder).exists(MANIFEST):
        return spark.read.parquet(f"{folder}/{MANIFEST}")
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select(col("path").alias("archive"))


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped files listed in the ``archive`` column into chunks, using about one task per file.

    Every record has at least one chunk. ``bytes_so_far`` and ``digest_so_far`` (SHA-256) cover the payload through
    the end of each chunk. A corrupt archive fails the job.
    """
    ship_library(archives.sparkSession)

    def iter_archive_chunks(archive: str) -> Iterator[dict]:
        fs, path = _resolve(archive)
        with io.BufferedReader(fs.open_input_stream(path), _BUFFER_BYTES) as stream:
            for chunk in warc_format.read_chunks(stream, chunk_bytes):
                yield {"archive": archive, **chunk}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in batches_to_rows(batches, "archive"):
            yield from rows_to_batches(
                iter_archive_chunks(row["archive"]), _READ_CHUNK_SCHEMA, "data"
            )

    paths = archives.select("archive").repartition(max(1, archives.count()))
    return paths.mapInArrow(read_partition, from_arrow_schema(_READ_CHUNK_SCHEMA))


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record from :func:`read_archives`, with the payload size and digest computed on read.

    A revisit takes the size and digest of the record it references, and that record's ``page_id`` as ``refers_to``.
    These are null if the referenced record is missing from ``chunks``.
    """
    records = checkpoint(chunks.where("is_last").drop("data"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload_metadata = struct(col("bytes_so_far"), col("digest_so_far"), "page_id")
    grouped_by_id = records.where(~is_revisit).groupBy(
        col("record_id").alias("stored_in")
    )
    # Force a sort-merge join: Spark estimates the size of the records from the archive list and would broadcast them.
    originals = grouped_by_id.agg(F.min(payload_metadata).alias("own")).hint("merge")
    join_key = when(is_revisit, col("refers_to_id")).otherwise(col("record_id"))
    return join_lookup(
        records.withColumn("stored_in", join_key), originals, ["stored_in"], "left"
    ).select(
        "page_id",
        col("own.bytes_so_far").alias("payload_bytes"),
        col("own.digest_so_far").alias("payload_digest"),
        "record_type",
        when(is_revisit, col("own.page_id")).alias("refers_to"),
        (col("chunk_no") + 1).alias("n_chunks"),
        "record_id",
    )


def _record_id(name: Column) -> Column:
    """Build a name-based UUID so that record IDs are deterministic."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _resolve(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style location to a PyArrow file system and path."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", location):
        return LocalFileSystem(), local_match[1]
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
