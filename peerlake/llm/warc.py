"""Write web pages as WARC archives, and read archives of any size in parallel byte ranges.

Tasks open the files through PyArrow, so a folder may be on a mounted disk, HDFS, S3 or GCS.
"""

import base64
import hashlib
import string
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from peerlake.llm.documents import BATCH_BYTES, materialize_step
from peerlake.llm.shipping import ship_package
from peerlake.llm.warc_records import (
    Archive,
    CorruptRange,
    Record,
    build_gzip_member,
    split_message,
)
from peerlake.operators.joins import find_skewed_keys, salted_lookup
from peerlake.sources.files import Location
from peerlake.sources.scratch import materialize_with_cleanup

# WARC 1.1 profile for a revisit record whose payload is identical to another record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Extracts the page id from the record ids written by this module.
PAGE_ID_PATTERN = r"^<urn:page:(-?[0-9]+):"
# The `record_type` of a row that represents a corrupt byte range.
DAMAGED = "damaged"

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
    compression_level: int = 4,
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) and return `records` per `archive`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is
    written as a response, and the others as revisits that refer to it and omit the payload. Each
    task writes one archive to a hidden temporary file and renames it on completion, so retries
    leave no partial or duplicate archives. Raises `FileExistsError` if the folder already contains
    archives.

    A null `html` becomes an empty payload, and a null `url` becomes `about:blank`. Whitespace,
    control and non-ASCII characters in a URL are percent-encoded. Duplicate rows are written as
    identical records. A null id is treated as the smallest.
    """
    spark = pages.sparkSession
    target = Location(spark, folder)
    if target.names("*.warc.gz"):
        raise FileExistsError(f"{target} holds archives already")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )

    def write() -> DataFrame:
        digests = materialize_step(
            hashed_pages.withColumn("size", F.length("payload")).drop("payload")
        )
        originals = materialize_step(
            digests.where(F.col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(
                F.max(F.struct("page_id", "url")).alias("original"),
                F.count("*").alias("pages"),
            )
            .where("pages > 1")
            .drop("pages")
        )
        records = salted_lookup(
            hashed_pages,
            originals,
            "digest",
            "left",
            find_skewed_keys(digests, "digest"),
        )
        write_partition = partial(_write_archive, str(target), date, compression_level)
        return records.mapInArrow(write_partition, "archive string, records long")

    ship_package(spark)
    target.make_folder()
    return materialize_with_cleanup(spark, write)


def read_warc(
    spark: SparkSession,
    path: str,
    range_bytes: int = 32 << 20,
    payloads: bool = True,
    strict: bool = True,
) -> DataFrame:
    """Read the `*.warc.gz` files at `path` into one row per record, without needing an index.

    Files are split into byte ranges. A task scans its range for gzip's magic bytes, validates each
    candidate offset by decoding records from it, and fully reads those that start in the range.

    `payload` is the body as transferred for HTTP records, and the whole block for other records. It
    is null for revisits, or if `payloads` is false. `payload_bytes` and the hex SHA-1
    `payload_digest` are computed from the payload, except for revisits, where they come from the
    headers and describe the full payload. If there are no files, the result is empty.

    If `strict`, a corrupt file fails the job. Otherwise each corrupt range becomes one row of type
    `DAMAGED`, with its `offset` and `length`, and reading resumes after it. Two corrupt ranges less
    than 64 KB apart are reported as one, which includes the records between them.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes))
    ranges = files.where("length > 0").select("path", F.explode(starts).alias("start"))
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // range_bytes, spark.sparkContext.defaultParallelism
    )
    ship_package(spark)
    read_partition = partial(_read_ranges, range_bytes, payloads, strict)
    return ranges.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified Hadoop path."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _write_archive(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    task_context, (fs, root) = TaskContext.get(), _resolve_file_system(folder)
    name = f"part-{task_context.partitionId():06}.warc.gz"
    temp_path = f"{root}/.{name}.{task_context.taskAttemptId()}.draft"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as archive:
        for batch in chain([first_batch], batches):
            record_count += len(batch)
            for page in batch.to_pylist():
                archive.write(build_gzip_member(*_build_page_record(page, date), level))
    fs.move(temp_path, f"{root}/{name}")
    yield pa.record_batch({"archive": [f"{folder}/{name}"], "records": [record_count]})


def _build_page_record(page: dict, date: str) -> tuple[dict[str, str], bytes]:
    def format_record_id(row: dict) -> str:
        return f"<urn:page:{'' if row['page_id'] is None else row['page_id']}:{page['digest']}>"

    def format_target_uri(row: dict) -> str:
        return quote(row["url"] or "about:blank", safe=string.punctuation)

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": format_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": format_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    ).encode()
    original = page["original"]
    if original is None or original["page_id"] == page["page_id"]:
        return headers, http_head + page["payload"]
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": format_record_id(original),
        "WARC-Refers-To-Target-URI": format_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return headers | revisit_headers, http_head


def _read_ranges(
    range_bytes: int, payloads: bool, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        uri, start = split["path"], split["start"]
        fs, path = _resolve_file_system(uri)
        with fs.open_input_file(path) as file:
            for record in Archive(uri, file).records(
                start, start + range_bytes, strict
            ):
                row = {
                    "archive": uri,
                    "offset": record.start,
                    "length": record.end - record.start,
                }
                rows.append(row | _record_to_row(record, payloads))
                buffered_bytes += row["length"] + len(rows[-1]["payload"] or b"")
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: Record | CorruptRange, payloads: bool) -> dict:
    if isinstance(record, CorruptRange):
        return {"record_type": DAMAGED, "payload": None}
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        split_message(record.block) if is_http else ({}, record.block)
    )
    if headers["warc-type"] == "revisit":
        raw_length = http_headers.get("content-length", "")
        size = (
            int(raw_length) if raw_length.isdecimal() and len(raw_length) < 19 else None
        )
        digest = _sha1_digest_to_hex(headers.get("warc-payload-digest", ""))
        payload = None
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "refers_to_id": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if payloads else None,
    }


def _sha1_digest_to_hex(digest_header: str) -> str | None:
    """Convert a Base32 or Base16 SHA-1 digest header to hex. Return None for any other format."""
    algorithm, _, value = digest_header.upper().partition(":")
    if algorithm == "SHA1":
        with suppress(ValueError):
            return (
                base64.b32decode(value) if len(value) == 32 else bytes.fromhex(value)
            ).hex()
    return None
