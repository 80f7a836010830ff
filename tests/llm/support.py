"""Small test corpora and helpers. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.tables import TABLES
from farelens.session import create_local_df

# Output and intermediate column names used by the operators, for testing name collisions.
CLASHING_NAMES = """row key value rank size count salt _salt _slice digest content bits fingerprint component_id shard
    slot epoch step block weight origin n_tokens language confidence accepted host item_id payload findings
    a.b""".split()


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


LONG_TEXT = random_text(1, 250_000)

# Covers nulls in every column, empty, blank and very long texts, a duplicate row, and an ID shared by two texts.
EDGE_CASE_DOCUMENTS = [
    (5, None, "en", "a", None),
    (6, "", None, "a", 0),
    (7, " \t\n", "en", None, 3),
    (None, random_text(2, 30), "en", "b", 150),
    (None, None, None, None, None),
    (8, random_text(3, 40), "en", "b", 200),
    (8, random_text(3, 40), "en", "b", 200),
    (8, random_text(4, 40), "en", "b", 200),
    (-(2**63), random_text(3, 40).upper(), "en", "a", 200),
    (2**63 - 1, LONG_TEXT, "en", "a", len(LONG_TEXT)),
    (9, "Émile\x00 \U0001f600 ÄB c", "fr", "", 13),
]


def make_corpus_df(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame with a corpus table's schema, padding missing trailing columns with nulls."""
    n_columns = TABLES[table_name].count(",") + 1
    return create_local_df(
        spark,
        [(*row, *[None] * (n_columns - len(row))) for row in rows],
        TABLES[table_name],
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_corpus_df(spark, "documents", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def read_stored_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def sort_rows(rows) -> list[tuple]:
    """Sort rows deterministically for comparison, preserving nulls and duplicates."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
