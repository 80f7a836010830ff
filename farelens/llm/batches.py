"""Apply Python functions to text columns inside Spark tasks, using size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelens.llm.frames import text_or_empty
from farelens.shipping import ship_package

SLICE_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]

_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Ship this package to the executors and apply `func` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def sanitize_text(col_name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so that Python can decode the text."""
    return F.make_valid_utf8(text_or_empty(col_name))


def slice_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the last column of each slice holds at most `max_bytes`, or one oversized value."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch.columns[-1]).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(batch):
            limit = max_bytes + (end_offsets[start - 1] if start else 0)
            end = max(start + 1, int(np.searchsorted(end_offsets, limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def map_texts(
    df: DataFrame,
    passthrough_cols: Sequence[str | Column],
    text_col: str,
    output_ddl: str,
    func: Callable[[pa.Array], Sequence],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each row's `passthrough_cols`, followed by the fields that `func` computes from its full text.

    `func` receives an array of non-null texts and returns one sequence of values per field in `output_ddl`.
    """
    input_df = df.select(*passthrough_cols, sanitize_text(text_col))
    derived_schema = StructType.fromDDL(output_ddl)
    schema = StructType([*input_df.schema.fields[:-1], *derived_schema.fields])
    names = schema.names
    types = to_arrow_schema(derived_schema).types

    def process_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, slice_bytes):
            *passthrough, texts = batch.columns
            derived = [
                pa.array(values, dtype)
                for values, dtype in zip(func(texts), types, strict=True)
            ]
            yield pa.record_batch([*passthrough, *derived], names=names)

    return map_batches(input_df, process_batches, schema)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def normalise_texts(texts: pa.Array) -> list[bytes]:
    """Return lowercase UTF-8 texts with everything except letters, marks and digits replaced by spaces."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return [text.translate(_SEPARATORS_TO_SPACES) for text in as_bytes(cleaned)]


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range i has `counts[i]` values starting at `starts[i]` in increments of `step`."""
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts - step * offsets, counts) + np.arange(
        0, step * counts.sum(), step
    )
