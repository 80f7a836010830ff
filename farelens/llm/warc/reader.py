"""Read a folder of possibly corrupt WARC files into a table of records and a log of quarantined byte ranges."""

import re
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelens.files import open_file
from farelens.llm.batches import SLICE_BYTES, Batches, map_batches
from farelens.llm.frames import join_lookup
from farelens.llm.warc.salvage import MAX_RECORD_BYTES, Segment, recover_records
from farelens.llm.warc.writer import PAGE_ID_FIELD

# Maps each string column to its WARC header field.
_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "refers_to_record": "warc-refers-to",
}
_SCAN_SCHEMA = ", ".join(
    [
        "file string, start bigint, end bigint, damage string, page_id bigint",
        *(f"{name} string" for name in _FIELDS),
        "payload binary",
    ]
)
_INTEGER = re.compile(r"-?[0-9]{1,19}")


def _segment_to_row(path: str, segment: Segment) -> dict:
    row = {
        "file": path,
        "start": segment.start,
        "end": segment.end,
        "damage": segment.damage,
    }
    if record := segment.record:
        row |= {
            name: record.fields.get(field) or None for name, field in _FIELDS.items()
        } | {"payload": record.payload}
        id_match = _INTEGER.fullmatch(record.fields.get(PAGE_ID_FIELD.lower(), ""))
        if id_match and -(1 << 63) <= int(id_match[0]) < 1 << 63:
            row["page_id"] = int(id_match[0])
    return row


def scan_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Stream all `.warc` and `.warc.gz` files under a folder, returning one row per record or gap.

    Every row has a `file` and a byte range from `start` to `end`. Gaps have the validation error in `damage`. Records
    have `record_type`, `record_id`, `date`, `url`, `refers_to_record`, `page_id` and `payload`, with nulls for missing
    fields. Corrupt data never fails the job. Empty files and folders without archives produce no rows.
    """
    schema = StructType.fromDDL(_SCAN_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Batches) -> Batches:
        rows, n_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_file(path) as file:
                for segment in recover_records(file, max_record_bytes):
                    rows.append(_segment_to_row(path, segment))
                    n_bytes += len(path) + len(rows[-1].get("payload", b""))
                    if n_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return map_batches(reader.load(folder).select("path"), scan_partition, schema)


def get_quarantined_gaps(scan_df: DataFrame) -> DataFrame:
    """Return the byte ranges rejected by `scan_archives`, as `file`, `start`, `end` and `damage`."""
    return scan_df.where("damage IS NOT NULL").select("file", "start", "end", "damage")


def with_payload_digests(scan_df: DataFrame) -> DataFrame:
    """Replace each scanned payload with its size in bytes and its SHA-256 digest."""
    return scan_df.withColumns(
        {
            "payload_bytes": F.octet_length("payload").cast("bigint"),
            "payload_digest": F.sha2("payload", 256),
        }
    ).drop("payload")


def resolve_revisits(digests_df: DataFrame) -> DataFrame:
    """Return responses and revisits, giving each revisit the payload size and digest of its original response.

    `digests_df` should be the materialized output of `with_payload_digests`. `refers_to` is the original response's
    page ID. If that response is missing, `refers_to`, `payload_bytes` and `payload_digest` are null.
    """
    pages = digests_df.where("record_type IN ('response', 'revisit')").drop("damage")
    revisits = pages.where("record_type = 'revisit'")
    responses = pages.where("record_type = 'response'")
    referenced_df = responses.join(
        revisits.selectExpr("refers_to_record AS record_id").distinct(), "record_id"
    )
    originals = referenced_df.groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.min(
            F.struct(
                F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
            )
        ).alias("original")
    )
    metadata = revisits.drop("payload_bytes", "payload_digest")
    resolved_df = join_lookup(
        metadata, originals, "refers_to_record", "record_id"
    ).select(*metadata.columns, "original.*")
    return responses.unionByName(resolved_df, allowMissingColumns=True)
