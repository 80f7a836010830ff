"""Read and write a corpus as a folder of compressed token files, sorted by document ID.

The folder contains `part-*.tokens` files (see `blocks` for the format) and a Parquet `manifest` table. The manifest
is written last and records each file's document count, token count and global token offset.
"""

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelens.files import FileSystemClient, open_file
from farelens.llm.batches import Batches, map_batches, slice_batches, sanitize_text
from farelens.llm.frames import quoted_col, text_or_empty
from farelens.llm.storage import new_output_folder, publish_file
from farelens.llm.tokens import blocks
from farelens.llm.tokens.encoding import SLICE_BYTES, TextEncoder, read_tokenizer
from farelens.session import create_local_df

END_ID = 0
PARTITIONS_PER_FILE = 3

_MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, file string"
)
_IDS_PER_BATCH = 1 << 20


def _choose_file_count(docs: DataFrame) -> int:
    """Choose one file per `PARTITIONS_PER_FILE` input partitions, rounded up to a multiple of the core count."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return n_cores * max(
        1, math.ceil(docs.rdd.getNumPartitions() / PARTITIONS_PER_FILE / n_cores)
    )


def _encode_documents(
    batches: Batches, definition: str, end_id: int
) -> Iterator[blocks.Document]:
    encoder = TextEncoder(definition)
    for batch in slice_batches(batches, SLICE_BYTES):
        ids, counts = encoder.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(counts), end_id)
        yield from zip(
            batch["doc_id"].to_pylist(), np.split(ids, np.cumsum(counts + 1))
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    n_files: int | None = None,
    block_ids: int = blocks.BLOCK_IDS,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, write in ascending integer `key` order, and return the manifest.

    Null or empty text produces only `end_id`. Null keys sort first. Rows with the same key, including duplicates,
    are all written, ordered by text hash. Empty input produces an empty manifest. Other columns are ignored.
    `docs` is scanned twice and should be materialized. The output folder must be new or empty.
    """
    spark = docs.sparkSession
    output_dir = new_output_folder(spark, folder)
    definition = read_tokenizer(tokenizer_path)

    def write_partition(batches: Batches) -> Batches:
        documents = _encode_documents(batches, definition, end_id)
        if first_doc := next(documents, None):
            name = f"part-{TaskContext.get().partitionId():08d}.tokens"
            with publish_file(output_dir, name) as stream:
                n_documents, n_tokens = blocks.write_documents(
                    stream, chain([first_doc], documents), block_ids
                )
            yield pa.record_batch(
                {"file": [name], "n_documents": [n_documents], "n_tokens": [n_tokens]}
            )

    input_df = docs.select(
        quoted_col(key).cast("bigint").alias("doc_id"), quoted_col(text).alias("text")
    )
    # The two extra partition keys allow rows with the same ID, even exact duplicates, to be split across files.
    keyed_df = input_df.withColumns(
        {
            "text_hash": F.xxhash64(text_or_empty("text")),
            "origin": F.spark_partition_id(),
        }
    )
    partitioned_df = keyed_df.repartitionByRange(
        n_files or _choose_file_count(input_df), "doc_id", "text_hash", "origin"
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text_hash").select(
        "doc_id", sanitize_text("text").alias("text")
    )
    entries, start = [], 0
    # Collects only one row per file.
    for row in sorted(
        map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA).collect()
    ):
        entries.append((*row, start))
        start += row.n_tokens
    create_local_df(spark, entries, f"{_MANIFEST_SCHEMA}, start bigint").coalesce(
        1
    ).write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(f"{output_dir}/manifest")


def _read_file_rows(
    path: str, manifest_entry: dict, with_ids: bool
) -> Iterator[list[dict]]:
    """Yield a file's documents in bounded batches of rows, validating the totals against the manifest."""
    rows = []
    start = manifest_entry["start"]
    n_documents = 0
    with open_file(path) as stream:
        for n_documents, (doc_id, ids) in enumerate(blocks.read_documents(stream), 1):
            row = {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": zlib.crc32(ids),
            }
            rows.append(
                row | {"file": path, "ids": ids.view("<i4") if with_ids else None}
            )
            start += len(ids)
            if start - rows[0]["start"] >= _IDS_PER_BATCH:
                yield rows
                rows = []
    if (n_documents, start - manifest_entry["start"]) != (
        manifest_entry["n_documents"],
        manifest_entry["n_tokens"],
    ):
        raise blocks.CorruptTokenFileError(
            "The file does not hold what the manifest lists"
        )
    if rows:
        yield rows


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode and validate a folder of token files, one file per task. A corrupt or missing block fails the job.

    Returns one row per document: `doc_id`, `start` (global token offset), `n_tokens`, `ids_crc32` (checksum of the
    token IDs as little-endian 32-bit integers), `file` and, if `with_ids` is true, `ids`.
    """
    input_dir = FileSystemClient(spark, folder).qualified(folder)
    schema = StructType.fromDDL(
        _DOCUMENT_SCHEMA + (", ids array<int>" if with_ids else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Batches) -> Batches:
        for manifest_entry in chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            path = f"{input_dir}/{manifest_entry['file']}"
            try:
                for rows in _read_file_rows(path, manifest_entry, with_ids):
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
            except blocks.CorruptTokenFileError as error:
                raise blocks.CorruptTokenFileError(f"{path}: {error}") from error

    manifest_df = spark.read.parquet(f"{input_dir}/manifest")
    return map_batches(
        manifest_df.repartition(max(1, manifest_df.count())), read_partition, schema
    )
