"""Read a Parquet table whose files may have different schemas, preserving each file's original schema."""

from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farelens.files import FileSystemClient, open_file
from farelens.session import create_local_df
from farelens.shipping import ship_package


def _read_file_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schemas = []
        for path in batch["path"].to_pylist():
            with open_file(path) as file:
                schemas.append(
                    repr(
                        sorted(
                            (field.name, str(field.type))
                            for field in pq.read_schema(file)
                        )
                    )
                )
        yield batch.append_column("layout", pa.array(schemas, pa.string()))


def read_grouped_by_schema(spark: SparkSession, table_path: str) -> list[DataFrame]:
    """Return one DataFrame per group of files with the same column names and types. Footers are read on executors."""
    # A placeholder schema is enough to list files and stops Spark from reading a footer for schema inference.
    paths = [
        unquote(uri)
        for uri in spark.read.schema("listed int").parquet(table_path).inputFiles()
    ]
    paths_df = create_local_df(spark, zip(paths), "path string")
    ship_package(spark)
    schema_hashes = paths_df.mapInArrow(
        _read_file_schemas, "path string, layout string"
    ).selectExpr("path", "sha2(layout, 256)")
    paths_by_schema = defaultdict(list)
    for path, schema_hash in schema_hashes.collect():
        paths_by_schema[schema_hash].append(path)
    options = (
        {"basePath": table_path}
        if FileSystemClient(spark, table_path).is_folder(table_path)
        else {}
    )
    return [
        spark.read.options(**options).parquet(*files)
        for files in paths_by_schema.values()
    ]
