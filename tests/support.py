"""Test helpers for running DuckDB queries, comparing tables and building small input datasets."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelens.models.linear import LinearModel
from farelens.models.specs import ModelSpec
from farelens.models.store import save_model
from farelens.schema import TABLES, to_ddl
from farelens.session import create_local_df
from farelens.workspace import Workspace

NAN = float("nan")
# A Wednesday, off-peak.
NOON = datetime(2024, 1, 10, 12)


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if files := [
                str(file)
                for file in (path.glob("*.parquet") if path.is_dir() else [path])
            ]:
                connection.read_parquet(files).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    columns = sorted(
        table.column_names,
        key=lambda name: (pa.types.is_floating(table[name].type), name),
    )
    return (
        table.select(columns)
        .sort_by([(name, "ascending") for name in columns])
        .to_pandas()
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types, null counts and rows match in any order, comparing floats within `tolerance`."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    actual_columns, expected_columns = (
        {
            name: (table[name].type, table[name].null_count)
            for name in table.column_names
        }
        for table in tables
    )
    assert actual_columns == expected_columns
    pd.testing.assert_frame_equal(
        *map(_to_sorted_pandas, tables), rtol=tolerance, atol=tolerance
    )


def make_trip(row_id: int, **overrides) -> dict:
    """Build a valid synthetic training trip. Overriding `pickup` shifts both the pickup and dropoff timestamps."""
    pickup = overrides.pop("pickup", NOON)
    return {
        **{name: 0.0 for name, dtype in TABLES["trips"].items() if dtype == "double"},
        "row_id": row_id,
        "file_month": "2024-01",
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup and pickup + timedelta(minutes=10),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 10,
        "dolocationid": 20,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 14.0,
        **overrides,
    }


def make_input_df(spark: SparkSession, table_name: str, rows: list) -> DataFrame:
    """Create a DataFrame with an input table's schema from dictionaries or tuples in column order."""
    values = [
        (
            [row.get(column) for column in TABLES[table_name]]
            if isinstance(row, dict)
            else row
        )
        for row in rows
    ]
    return create_local_df(spark, values, to_ddl(TABLES[table_name]))


def write_rows(path: Path, table_name: str, rows: list) -> None:
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(TABLES[table_name], row, strict=True))
        )
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[table_name])))
        ),
        path,
    )


def make_data_dir(data_dir: Path, **tables: list) -> str:
    """Create a data directory with the given tables, copying the rest from the smallest test dataset."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        if name in tables:
            write_rows(data_dir / f"{name}.parquet", name, tables[name])
        else:
            (data_dir / f"{name}.parquet").write_bytes(
                (Path(data_folder("sf0.001")) / f"{name}.parquet").read_bytes()
            )
    return str(data_dir)


def save_flat_rate_model(
    workspace: Workspace, location: str, rate_per_mile: float
) -> None:
    """Save a stub model that predicts the fare from trip distance alone."""
    save_model(
        workspace,
        location,
        LinearModel(
            ModelSpec.of("ridge"), ("trip_distance",), np.array([rate_per_mile, 0.0])
        ),
    )


def collect_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dictionary keyed by `key_columns`, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
