"""Run a pipeline of corpus stages, checkpointing to a persistent directory so an interrupted run can resume.

Each stage attempt gets a new directory, `<stage>/<number>`, so nothing is ever overwritten. It contains the `rows`
table, any stage-specific `files`, and a completion marker, which is written last. The marker records the lineage:
a fingerprint of the input files and the attempts of all upstream stages.
"""

import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from farelens.llm.tables import read_table
from farelens.session import create_local_df
from farelens.sources.tables import table_path
from farelens.workspace import Workspace

Stage = Callable[..., DataFrame]

_COMPLETION_MARKER = "finished.json"
_REPORT_SCHEMA = "stage string, n_rows bigint, reused boolean, folder string"


def _fingerprint_inputs(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> str:
    """Return a fingerprint that changes when a table file is added, removed or rewritten. Reads only file metadata."""
    listing = spark.read.load(
        [table_path(data_dir, name) for name in tables],
        "binaryFile",
        recursiveFileLookup=True,
    )
    n_files, digest = listing.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{n_files} files, {digest}"


def _resolve_attempt(workspace: Workspace, name: str, marker: dict) -> tuple[str, bool]:
    """Return (path, is_complete) for the stage's latest completed attempt matching `marker`, or for a new attempt."""
    versions = workspace.versions(name)
    for version in versions:
        if workspace.read_json(
            f"{name}/{version}/{_COMPLETION_MARKER}"
        ) == marker and workspace.has(f"{name}/{version}/rows"):
            return f"{name}/{version}", True
    return f"{name}/{max(versions, default=0) + 1}", False


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
    inputs: Sequence[str] = ("documents",),
) -> DataFrame:
    """Run the stages on `documents`, skipping completed ones. Return each stage's `n_rows`, `reused` and `folder`.

    A stage takes a session, the previous stage's output and the data directory. If it also accepts `output_dir`, it
    gets a directory for its own files. All stages rerun when a table in `inputs` changes. Stages are identified only
    by name, so rename a stage when its settings change. `output_dir` must be new, empty or from an earlier run, and
    must not be shared by concurrent runs. Empty input passes through all stages.
    """
    workspace = Workspace(spark, output_dir)
    report = []
    docs = read_table(spark, data_dir, "documents")
    lineage = [_fingerprint_inputs(spark, data_dir, inputs)]
    for name, stage in stages:
        marker = {"made_from": lineage}
        attempt, is_complete = _resolve_attempt(workspace, name, marker)
        if not is_complete:
            accepts_output_dir = "output_dir" in inspect.signature(stage).parameters
            stage_kwargs = (
                {"output_dir": workspace.path(f"{attempt}/files")}
                if accepts_output_dir
                else {}
            )
            stage(spark, docs, data_dir, **stage_kwargs).write.parquet(
                workspace.path(f"{attempt}/rows")
            )
            workspace.write_json(f"{attempt}/{_COMPLETION_MARKER}", marker)
        docs = workspace.read(f"{attempt}/rows")
        lineage = [*lineage, attempt]
        report.append((name, docs.count(), is_complete, workspace.path(attempt)))
    return create_local_df(spark, report, _REPORT_SCHEMA)
