"""Write pages to Zstandard-compressed WARC files and read such files (see ``warc_format``), one stream per file."""

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querywake.llm.files import create_output_dir, create_file, open_file
from querywake.llm.tasks import (
    SLICE_BYTES,
    Columns,
    RecordBatches,
    map_partitions,
    checkpoint_and_cleanup,
)
from querywake.llm.warc_format import (
    WarcRecord,
    WarcError,
    format_record,
    read_records,
    start_archive,
)
from querywake.operators.generic.joins import lookup_join
from querywake.sources.filesystem import join_path

ARCHIVE_SUFFIX = ".warc.zst"

_PAGE_ID_FIELD = "Page-ID"
# WARC 1.1 profile for revisit records whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_BYTES = 64 << 10
_SAMPLE_BYTES = 2 << 20
_RECORD_SCHEMA = "file string, offset long, length long, fields map<string, string>, payload binary, error string"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return each ``file`` and its ``records`` count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is written as a response
    and the others as revisits that reference it. Each file has its own compression dictionary and rolls over at about
    ``file_bytes``. ``folder`` must be new or empty, and stays empty for empty input. ``captured_at`` defaults to now.

    A null ``html`` becomes an empty payload. A null or empty URL is written as ``about:blank``, and spaces and control
    characters in URLs are percent-encoded. Rows with a null ID are always responses. Duplicate rows produce duplicate
    records.
    """
    folder = create_output_dir(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    # Group only IDs and digests by payload. Full pages are shuffled by ID, so duplicate payloads do not cause skew.
    candidates = (
        hashed.filter(F.length("payload") >= min_revisit_bytes)
        .select("page_id", "digest")
        .dropna()
        .distinct()
    )
    originals = candidates.groupBy("digest").agg(F.min("page_id").alias("original"))
    revisits = lookup_join(candidates, originals, "digest").filter(
        F.col("page_id") != F.col("original")
    )
    # Sort deterministically so that a retried task writes identical files.
    ordered = lookup_join(
        hashed, revisits, ["page_id", "digest"], "left"
    ).sortWithinPartitions("page_id", "digest", "url")
    write_fn = partial(
        _write_partition, folder=folder, date=date, file_bytes=file_bytes
    )
    return checkpoint_and_cleanup(
        map_partitions(ordered, write_fn, "file string, records long")
    )


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 256 << 20,
) -> DataFrame:
    """Recursively read the ``.warc.zst`` files at ``path``, returning one row per record.

    The columns are ``file``; the ``offset`` and ``length`` of the record's frame; ``record_type``, ``record_id`` and
    ``url``; all header ``fields`` keyed by lowercase name; ``payload``; and ``error``. Validation covers the frame
    checksum, WARC version, mandatory fields, content length, block digest and the ``max_record_bytes`` size limit. An
    invalid record fails the job if ``strict`` is set; otherwise it becomes a row with only its location and ``error``.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=f"*{ARCHIVE_SUFFIX}", recursiveFileLookup=True)
        .load(path)
    )

    def read_partition(slices: RecordBatches) -> Iterator[Columns]:
        for file in (
            file for path_batch in slices for file in path_batch["path"].to_pylist()
        ):
            with open_file(file) as stream:
                records = read_records(
                    io.BufferedReader(stream, SLICE_BYTES), max_record_bytes
                )
                while batch := _next_record_batch(records):
                    if strict and (
                        invalid := next(
                            (record for record in batch if record.error), None
                        )
                    ):
                        raise WarcError(
                            f"{file} at byte {invalid.offset}: {invalid.error}"
                        )
                    columns = ("offset", "length", "fields", "payload", "error")
                    yield {
                        name: [getattr(record, name) for record in batch]
                        for name in columns
                    } | {"file": [file] * len(batch)}

    header_names = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    header_cols = [
        F.try_element_at("fields", F.lit(name)).alias(column)
        for column, name in header_names.items()
    ]
    records = map_partitions(files.select("path"), read_partition, _RECORD_SCHEMA)
    return records.select(
        "file", "offset", "length", *header_cols, "fields", "payload", "error"
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Index the response and revisit ``records`` from :func:`read_archives`, resolving each revisit to its response.

    Returns ``page_id``; ``payload_bytes`` and the SHA-256 ``payload_digest`` of the full payload; ``record_type``;
    ``refers_to``, the ``page_id`` that a revisit references; and ``url``. If a revisit's response is missing, the
    columns taken from the response are null. ``page_id`` is null for archives not written by this module.
    """
    metadata = checkpoint_and_cleanup(
        records.filter(F.col("record_type").isin("response", "revisit")).select(
            F.try_element_at("fields", F.lit(_PAGE_ID_FIELD.lower()))
            .try_cast("long")
            .alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            F.lit(None).cast("long").alias("refers_to"),
            "url",
            "record_id",
            F.try_element_at("fields", F.lit("warc-refers-to")).alias("target"),
        )
    )
    responses, revisits = (
        metadata.filter(F.col("record_type") == warc_type)
        for warc_type in ("response", "revisit")
    )
    response_fields = F.struct(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    originals = responses.groupBy(F.col("record_id").alias("target")).agg(
        F.min(response_fields).alias("original")
    )
    resolved = lookup_join(revisits, originals, "target", "left").select(
        "page_id", "record_type", "url", "original.*"
    )
    return responses.drop("record_id", "target").unionByName(resolved)


def _write_partition(
    slices: RecordBatches, folder: str, date: str, file_bytes: int
) -> Iterator[Columns]:
    records = (
        _format_page_record(date, **page)
        for batch in slices
        for page in batch.to_pylist()
    )
    for file_index in count():
        samples, sample_bytes = [], 0
        while sample_bytes < min(_SAMPLE_BYTES, file_bytes) and (
            record := next(records, None)
        ):
            samples.append(record)
            sample_bytes += len(record)
        if not samples:
            return
        file = join_path(
            folder,
            f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}{ARCHIVE_SUFFIX}",
        )
        num_written = 0
        with create_file(file) as stream:
            compressor = start_archive(
                stream,
                [sample[:_DICTIONARY_BYTES] for sample in samples],
                _DICTIONARY_BYTES,
            )
            for num_written, record in enumerate(chain(samples, records), start=1):
                stream.write(compressor.compress(record))
                if num_written >= len(samples) and stream.tell() >= file_bytes:
                    break
        yield {"file": [file], "records": [num_written]}


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (payload if original is None else b"")
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(url if page_id is None else page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields[_PAGE_ID_FIELD] = str(page_id)
    if original is not None:
        fields |= {
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Profile": _REVISIT_PROFILE,
        }
    return format_record(fields, block)


def _record_id(page_key: int | str | None, digest: str) -> str:
    """Build a deterministic record ID, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_key!r}:{digest}').urn}>"


def _next_record_batch(records: Iterator[WarcRecord]) -> list[WarcRecord]:
    batch, batch_bytes = [], 0
    while batch_bytes < SLICE_BYTES and (record := next(records, None)):
        batch.append(record)
        batch_bytes += record.length + len(record.block or b"")
    return batch
