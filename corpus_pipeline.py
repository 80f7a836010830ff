"""From raw documents to token files: language filter, near-dedup, decontamination, source mixing and encoding.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the last preserve
the input columns. See each stage's operator for how it handles nulls, duplicates and empty tables.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelens.llm.decontamination import drop_contaminated
from farelens.llm.language_id import drop_rejected_languages
from farelens.llm.language_model import fit_language_model
from farelens.llm.mixing import mix_documents
from farelens.llm.queries import write_and_index_tokens
from farelens.llm.simhash import drop_near_duplicates
from farelens.llm.stages import run_stages
from farelens.llm.tables import read_table
from farelens.scratch import scratch_table
from farelens.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages labelled in the input data."""
    model = fit_language_model(read_table(spark, sf_dir, "documents"))
    return drop_rejected_languages(docs, model, address="source")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark test item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count.

    The mixing plan is written to `output_dir`. Its `step` and `slot` columns define the document read order.
    """
    return mix_documents(docs, plan_dir=output_dir)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files and return each stored document's file, start offset, length and checksum."""
    return write_and_index_tokens(docs, output_dir)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents` in order, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


def build_corpus(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like `run`, but persist all outputs to `output_dir` and skip completed stages. Return one row per stage."""
    return run_stages(
        spark, STAGES, sf_dir, output_dir, inputs=("documents", "benchmark")
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder that holds the corpus tables"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="new folder for the results, or that of a run to go on with",
    )
    args = parser.parse_args(argv)
    build_corpus(build_session(), args.data, args.output).show(truncate=False)


if __name__ == "__main__":
    main()
