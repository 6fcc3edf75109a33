"""Write pages as WARC records, and read WARC files of any size in parallel byte-range splits.

Tasks open files directly through Arrow, so the folder must be accessible from every executor: a shared mount,
HDFS or an object store.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matchlytics.folders import Folder
from matchlytics.llm.arrays import MAX_SLICE_BYTES, slice_by_text_bytes
from matchlytics.llm.frames import null_to_empty, get_max_partition_bytes, workspace
from matchlytics.llm.warc_format import Archive, Member, encode_member, payload_digest
from matchlytics.operators.joins import SizedFrame, lookup_join
from matchlytics.scratch import Scratch

PAGE_ID_HEADER = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PLACEHOLDER_URL = "about:blank"
COMPRESSION_LEVEL = 4
BUFFER_BYTES = 1 << 20
WARC_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to WARC files in a new or empty ``folder``.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls first) is written as a
    ``response``, and the rest as ``revisit`` records that refer to it and omit the payload. Duplicate rows produce
    duplicate records, and a null URL is written as ``about:blank``.

    Tasks write to a hidden staging folder, and only files from task attempts that Spark accepted are moved into
    place, so a lost executor leaves no partial or duplicate files.
    """
    spark = pages.sparkSession
    target = Folder(pages.sparkSession, folder)
    if any(not name.startswith(("_", ".")) for name in target.names()):
        raise FileExistsError(f"{folder} is not empty")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    url = coalesce("url", lit(PLACEHOLDER_URL)).alias("url")
    captures = pages.select(
        struct("page_id", url).alias("page"),
        null_to_empty("html").cast("binary").alias("text"),
    )
    captures = captures.withColumn("fingerprint", unhex(sha2("text", 256)))
    with workspace(spark) as scratch, Scratch(spark, inside=target) as staging:
        originals = (
            captures.where(octet_length("text") >= min_revisit_bytes)
            .groupBy("fingerprint")
            .agg(F.min("page").alias("original"), count("*").alias("copies"))
            .where(col("copies") > 1)
        )
        records = lookup_join(
            captures, SizedFrame.saved(originals, scratch), "fingerprint"
        )
        write_partition = partial(
            _write_files,
            folder=staging.absolute_path(),
            date=date,
            file_bytes=file_bytes,
        )
        for staged_file in (
            records.select("page", "original", "text")
            .mapInArrow(write_partition, "name string")
            .collect()
        ):
            (staging / staged_file["name"]).move_to(target / staged_file["name"])


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int | None = None
) -> DataFrame:
    """Read all records from the ``.warc.gz`` files in ``folder`` and its subfolders.

    Each row has the ``file`` and ``offset`` of its gzip member, the ``record_type``, the ``headers`` keyed by
    lowercase name, the ``payload`` without HTTP headers, and the base32 SHA-1 ``payload_digest``. The digest is
    computed from the payload, except for revisits, where it comes from the header. Corrupt data produces a row of
    type ``damaged``, and reading resumes at the next valid member.

    Each task scans a range of ``split_bytes`` for the gzip magic number, validates each match by decoding it, and
    reads the records that start in its range. ``split_bytes`` defaults to Spark's file split size.
    """
    split_bytes = split_bytes or get_max_partition_bytes(spark)
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(folder)
    )
    start = explode(sequence(lit(0), col("length") - 1, lit(split_bytes))).alias(
        "start"
    )
    splits = files.where(col("length") > 0).select("path", "length", start)
    splits = splits.withColumn("stop", least(col("start") + split_bytes, "length"))
    return splits.repartition(max(1, splits.count())).mapInArrow(
        _read_splits, from_arrow_schema(WARC_RECORD_SCHEMA)
    )


def extract_pages(records: DataFrame) -> DataFrame:
    """Return the ``page_id``, ``url`` and ``html`` of every response and revisit, restoring revisit payloads.

    ``html`` is null for a revisit whose response is not in ``records``, and ``page_id`` is null for archives
    written by other tools.
    """
    page_id = col("headers")[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id")
    url = col("headers")["warc-target-uri"].alias("url")
    html = make_valid_utf8(col("payload").cast("string")).alias("html")
    responses = records.where(col("record_type") == "response").select(
        page_id, url, "payload_digest", html
    )
    scratch = Scratch(records.sparkSession)
    revisits = scratch.save(
        records.where(col("record_type") == "revisit").select(
            page_id, url, "payload_digest"
        )
    )
    revisit_digests = SizedFrame.saved(
        revisits.select("payload_digest").distinct(), scratch
    ).join_side
    payloads = responses.join(revisit_digests, "payload_digest", "left_semi").select(
        "payload_digest", "html"
    )
    restored_revisits = lookup_join(
        revisits,
        SizedFrame.saved(payloads.dropDuplicates(["payload_digest"]), scratch),
        "payload_digest",
    )
    return responses.unionByName(restored_revisits).drop("payload_digest")


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_page_member(
    page: dict, original: dict | None, text: bytes, date: str
) -> bytes:
    digest = payload_digest(text)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(date, page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_HEADER] = page["page_id"]
    if original in (None, page):
        return encode_member(
            headers, HTTP_HEADER_TEMPLATE % len(text) + text, COMPRESSION_LEVEL
        )
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(date, original, digest),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
    }
    return encode_member(headers, HTTP_HEADER_TEMPLATE % len(text), COMPRESSION_LEVEL)


def _encode_warcinfo_member(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return encode_member(
        headers,
        b"software: matchlytics\r\nformat: WARC File Format 1.1\r\n",
        COMPRESSION_LEVEL,
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    members = (
        _encode_page_member(**row, date=date)
        for batch in slice_by_text_bytes(batches)
        for row in batch.to_pylist()
    )
    for first_member in members:
        filename = f"pages-{uuid.uuid4().hex}.warc.gz"
        file_system, path = _resolve_path(f"{folder}/{filename}")
        with file_system.open_output_stream(
            path, compression=None, buffer_size=BUFFER_BYTES
        ) as file:
            bytes_written = file.write(_encode_warcinfo_member(filename, date))
            for member in chain([first_member], members):
                bytes_written += file.write(member)
                if bytes_written >= file_bytes:
                    break
        yield pa.record_batch({"name": [filename]})


def _member_to_rows(member: Member) -> Iterator[dict]:
    if not member.records:
        yield {"record_type": "damaged", "payload": b""}
    for record in member.records:
        record_type = record.headers["warc-type"]
        payload = record.payload
        header_digest = record.headers.get("warc-payload-digest", "").removeprefix(
            "sha1:"
        )
        digest = header_digest if record_type == "revisit" else payload_digest(payload)
        yield {
            "record_type": record_type,
            "headers": record.headers,
            "payload": payload,
            "payload_digest": digest,
        }


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        file_system, path = _resolve_path(split["path"])
        with io.BufferedReader(file_system.open_input_file(path), BUFFER_BYTES) as file:
            for member in Archive(file, split["length"]).owned_by(
                split["start"], split["stop"]
            ):
                for row in _member_to_rows(member):
                    rows.append({"file": split["path"], "offset": member.offset, **row})
                    buffered_bytes += len(row["payload"]) + member.end - member.offset
                if buffered_bytes >= MAX_SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, WARC_RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, WARC_RECORD_SCHEMA)
