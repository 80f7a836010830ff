"""Jobs that run each corpus operator on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import (
    decontamination,
    exact_dedup,
    language_id,
    main_text,
    mixing,
    sharding,
    simhash,
)
from farelens.llm.frames import text_or_empty
from farelens.llm.language_model import fit_language_model
from farelens.llm.privacy import detection
from farelens.llm.privacy.identifiers import PII_TYPES
from farelens.llm.tables import read_table
from farelens.llm.tokens import encoding, store
from farelens.llm.warc import reader, writer
from farelens.scratch import scratch_table, new_scratch_path

N_SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and return each page's record as read back by the fault-tolerant reader.

    Byte ranges that fail validation are logged to the `quarantine` table alongside the archives.
    """
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    writer.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = scratch_table(
        reader.with_payload_digests(reader.scan_archives(spark, archive_dir))
    )
    reader.get_quarantined_gaps(records).write.parquet(f"{archive_dir}/quarantine")
    return reader.resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def detect_text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of each document and each page's main text. Each row has a `doc_id` or a `page_id`.

    Document labels are used only to train the text model. The host is a document's source, or comes from a page's URL.
    """
    documents = read_table(spark, data_dir, "documents")
    page_cols = [
        "page_id",
        F.col("url").alias("address"),
        language_id.declared_language(F.col("html")).alias("tag"),
    ]
    texts = documents.select(
        "doc_id", "text", F.col("source").alias("address")
    ).unionByName(
        main_text.extract_main_text(read_table(spark, data_dir, "pages"), page_cols),
        allowMissingColumns=True,
    )
    model = fit_language_model(documents)
    return language_id.identify_languages(
        texts, model, ["doc_id", "page_id"], address="address", declared="tag"
    )


def assign_document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes across shards and co-locating similar metadata."""
    text_bytes = text_or_empty("text").cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        *SHARD_DIMENSIONS,
    )
    doc_metadata = scratch_table(doc_metadata)
    tree = sharding.fit_kd_tree(doc_metadata, SHARD_DIMENSIONS, n_shards=n_shards)
    return sharding.with_slots(
        tree.assign(doc_metadata).drop(*SHARD_DIMENSIONS)
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def write_and_index_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write documents to token files and return each one's location, length and checksum as decoded from the files."""
    token_dir = output_dir or new_scratch_path(docs.sparkSession, "tokens")
    store.write_token_files(docs, token_dir)
    return store.read_token_files(docs.sparkSession, token_dir, with_ids=False)


def tokenize_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as range-coded token IDs and return an index of the files' contents."""
    return write_and_index_tokens(read_table(spark, data_dir, "documents"), output_dir)


def build_source_mixture(
    spark: SparkSession,
    data_dir: str,
    mixture: mixing.MixtureConfig = mixing.MixtureConfig(),
) -> DataFrame:
    """Build the document sampling plan for a training run, downweighting large sources."""
    token_counts = encoding.count_tokens(
        read_table(spark, data_dir, "documents"), ["doc_id", "source"]
    )
    return mixing.plan_mixture(token_counts, mixture)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark test item and, if so, which."""
    return decontamination.contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def _format_findings(findings: Column) -> Column:
    return F.array_join(
        F.transform(
            findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def find_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the plain identifiers, plus all detected `spans`."""
    findings = detection.find_pii(read_table(spark, data_dir, "documents"))
    return findings.withColumn(
        "plain", F.expr("filter(findings, found -> NOT found.disguised)")
    ).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(plain, found -> found.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PII_TYPES
        ),
        F.sha2(_format_findings(F.col("plain")), 256).alias("base_sha256"),
        _format_findings(F.col("findings")).alias("spans"),
        F.expr("bigint(size(findings) - size(plain)) AS n_disguised"),
    )


def extract_page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest ID among documents with the same text, ignoring ASCII case."""
    groups = exact_dedup.exact_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumnRenamed("digest", "text_sha256")
