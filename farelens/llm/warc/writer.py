"""Write pages to gzipped WARC files, deduplicating payloads with revisit records."""

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.batches import Batches, map_batches, slice_batches
from farelens.llm.frames import join_lookup, text_or_empty
from farelens.llm.storage import new_output_folder, publish_file
from farelens.llm.warc.records import build_record

MIN_REVISIT_BYTES = 100
MAX_FILE_BYTES = 1 << 30
COMPRESSION_LEVEL = 3
PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _record(page: dict, date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_HEADER_CHARS.sub(
            lambda match: quote(match[0]), page["url"] or ""
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_FIELD] = page["page_id"]
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(page["refers_to"], page["digest"]),
        }
    return build_record(
        fields,
        _HTTP_HEAD % len(page["payload"]) + (b"" if is_revisit else page["payload"]),
    )


def _with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    payload = text_or_empty("html").cast("binary")
    hashed_df = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    duplicates = (
        hashed_df.filter(F.octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n_pages"))
        .filter("n_pages > 1")
        .drop("n_pages")
    )
    refers_to = F.nullif("first_id", "page_id").alias("refers_to")
    return join_lookup(hashed_df, duplicates, "digest", "page_id").select(
        "page_id", "url", "digest", refers_to, "payload"
    )


def _write_files(members: Iterator[bytes], folder: str, max_file_bytes: int) -> Batches:
    for file_index, first_member in zip(count(), members):
        name = f"part-{TaskContext.get().partitionId():08d}-{file_index:04d}.warc.gz"
        n_records = 0
        with publish_file(folder, name) as stream:
            for n_records, member in enumerate(chain([first_member], members), 1):
                stream.write(member)
                if (n_bytes := stream.tell()) >= max_file_bytes:
                    break
        yield pa.record_batch(
            {"file": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write each (`page_id`, `url`, `html`) row as a WARC record in its own gzip member, and return the manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: all rows with the smallest page ID become
    responses, and the rest become revisits. Null HTML produces an empty payload, and a null URL an empty target URI.
    Spaces and control characters in URLs are percent-encoded. A revisit never references a page with a null ID.
    Empty input produces no archives. Other columns are ignored. The output folder must be new or empty.
    """
    output_dir = new_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        records = (
            _record(page, date)
            for batch in slice_batches(batches)
            for page in batch.to_pylist()
        )
        members = (
            zlib.compress(record, COMPRESSION_LEVEL, 16 + zlib.MAX_WBITS)
            for record in records
        )
        return _write_files(members, output_dir, max_file_bytes)

    manifest_df = map_batches(
        _with_revisits(pages, min_revisit_bytes),
        write_partition,
        "file string, n_records long, n_bytes long",
    )
    manifest_df.write.parquet(f"{output_dir}/manifest")
    return pages.sparkSession.read.parquet(f"{output_dir}/manifest")
