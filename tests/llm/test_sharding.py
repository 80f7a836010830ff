import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelens.llm import queries
from farelens.llm.sharding import fit_kd_tree, with_slots, write_shards
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    make_documents_df,
    read_stored_rows,
    with_clashing_columns,
)


def brute_force_shards(
    points: list[tuple], axis_ranges: list[int], first_shard: int, n_shards: int
) -> dict[int, int]:
    """Recursively assign (id, weight, *coordinates) points to shards. Values must be distinct on each axis."""
    if n_shards == 1:
        return {point[0]: first_shard for point in points}
    coordinates = list(zip(*points))[2:]
    axis = max(
        range(len(axis_ranges)),
        key=lambda axis: (max(coordinates[axis]) - min(coordinates[axis]))
        / axis_ranges[axis],
    )
    points, n_left_shards = (
        sorted(points, key=lambda point: point[2 + axis]),
        n_shards // 2,
    )
    remaining_weight = sum(point[1] for point in points) * n_left_shards // n_shards
    split_index = 0
    while 2 * remaining_weight >= points[split_index][1]:
        remaining_weight = remaining_weight - points[split_index][1]
        split_index = split_index + 1
    left_assignments = brute_force_shards(
        points[:split_index], axis_ranges, first_shard, n_left_shards
    )
    return left_assignments | brute_force_shards(
        points[split_index:],
        axis_ranges,
        first_shard + n_left_shards,
        n_shards - n_left_shards,
    )


def test_query_balances_shard_bytes_and_assigns_consecutive_slots(spark, medium):
    layout = queries.assign_document_shards(spark, medium).toPandas()
    texts = {row[0]: row[1].encode() for row in read_stored_rows(medium, "documents")}
    assert sort_rows(
        layout[["doc_id", "size", "text_crc32"]].values.tolist()
    ) == sort_rows(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    shard_sizes = layout.groupby("shard")["size"].sum()
    assert (
        shard_sizes.index.tolist() == list(range(16))
        and (shard_sizes - shard_sizes.mean()).abs().max() < layout["size"].max()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in layout.groupby("shard").slot
    )
    assert set(layout.law) == {"bytes"} and layout.grown_shard.isna().all()


def test_kd_tree_matches_recursive_reference(spark):
    df = spark.range(3001).selectExpr(
        "id AS doc_id",
        "1 + pmod(hash(id), 90) AS size",
        "id * id AS x",
        "id * 1237 % 3001 AS y",
    )
    points = sort_rows(df)
    tree = fit_kd_tree(
        df, ["x", "y"], target_bytes=sum(point[1] for point in points) // 7 + 1
    )
    assert tree.n_shards == 7
    assert dict(
        tree.assign(df).select("doc_id", "shard").collect()
    ) == brute_force_shards(points, [3000**2, 3000], 0, 7)


def test_splits_hot_key_and_colocates_rare_key(spark, either_size):
    df = spark.range(800).selectExpr(
        "id AS doc_id", "1 AS size", "if(id < 600, 'hot', 'rare') AS source"
    )
    sharded_df = fit_kd_tree(df, ["source"], n_shards=4).assign(df)
    expected = [(0, "hot", 200), (1, "hot", 200), (2, "hot", 200), (3, "rare", 200)]
    assert (
        sort_rows(
            with_slots(sharded_df).groupBy("shard", "source").agg(F.max("slot") + 1)
        )
        == expected
    )


def test_assigns_shard_and_slot_to_every_edge_case_row(spark):
    edge_case_value = F.expr(
        "element_at(array(double('nan'), double('inf'), -1D, NULL), 1 + int(pmod(doc_id, 4)))"
    )
    docs_df = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    ).withColumn("x0", edge_case_value)
    tree = fit_kd_tree(docs_df, ["x0", "source", "a.b"], weight="n_chars", n_shards=16)
    sharded_df = with_slots(tree.assign(docs_df))
    assert sharded_df.columns == docs_df.columns and sort_rows(
        row[:5] for row in sharded_df.collect()
    ) == sort_rows(EDGE_CASE_DOCUMENTS)
    slots_by_shard = (
        sharded_df.groupBy("shard").agg(F.sort_array(F.collect_list("slot"))).collect()
    )
    assert all(
        0 <= shard < 16 and slots == list(range(len(slots)))
        for shard, slots in slots_by_shard
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    for size_kwargs in ({"n_shards": 4}, {"target_bytes": 10}):
        assert with_slots(
            fit_kd_tree(
                docs_df, ["lang", "n_chars"], weight="n_chars", **size_kwargs
            ).assign(docs_df)
        ).isEmpty()


def test_writes_one_file_per_shard_in_slot_order(spark, tmp_path):
    df = (
        spark.range(40)
        .selectExpr("id AS doc_id", "1 AS size", "-id AS x")
        .repartition(4)
    )
    write_shards(df, fit_kd_tree(df, ["x"], target_bytes=20), str(tmp_path / "shards"))
    (file,) = (tmp_path / "shards" / "shard=0").glob("*.parquet")
    assert pq.read_table(file)["doc_id"].to_pylist() == list(range(20, 40))


@pytest.mark.parametrize(
    "sizes", [{}, {"n_shards": 0}, {"n_shards": 2, "target_bytes": 2}]
)
def test_requires_exactly_one_of_n_shards_or_target_bytes(spark, sizes):
    with pytest.raises(ValueError, match="not both"):
        fit_kd_tree(spark.range(1), ["id"], **sizes)
