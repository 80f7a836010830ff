import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from farelens.llm import queries
from farelens.llm.components import connected_components
from farelens.llm.hamming import find_hamming_pairs
from farelens.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from farelens.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    make_documents_df,
    random_text,
    read_stored_rows,
    with_clashing_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    ids, texts = zip(
        *sorted(
            (row[:2] for row in rows), key=lambda row: (row[0] is None, row[0] or 0)
        )
    )
    fingerprints = list(map(plain_fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(ids)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    roots = find_connected_components(range(len(ids)), edges)
    sizes = Counter(roots.values())
    return [
        (ids[i], f"{fingerprints[i]:016x}", ids[root], sizes[root])
        for i, root in roots.items()
    ]


def test_query_matches_brute_force(spark, medium):
    assert sort_rows(queries.find_near_duplicates(spark, medium)) == sort_rows(
        brute_force_clusters(read_stored_rows(medium, "documents"))
    )


def test_edge_case_rows_and_many_near_duplicates_match_brute_force(spark, either_size):
    near_duplicates = [
        (100 + i, f"{random_text(9, 150)} {random_text(i, 2)}") for i in range(150)
    ]
    rows = (
        EDGE_CASE_DOCUMENTS
        + near_duplicates
        + [(1, "one"), (2, "ONE\ttwo"), (3, "one two"), (4, "one\x1ctwo")]
    )
    expected = brute_force_clusters(rows)
    assert len({row[1] for row in expected}) > 2 * len({row[2] for row in expected})
    assert sort_rows(
        find_near_duplicate_groups(
            with_clashing_columns(make_documents_df(spark, rows))
        )
    ) == sort_rows(expected)


def test_deduplication_keeps_one_complete_row_per_group(spark, either_size):
    docs_df = with_clashing_columns(
        make_documents_df(
            spark,
            EDGE_CASE_DOCUMENTS + [(3, "twice", "en", "b"), (3, "twice", "en", "a")],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [EDGE_CASE_DOCUMENTS[i] for i in (0, 3, 7, 8, 9, 10)] + [
        (3, "twice", "en", "a", None)
    ]
    assert sort_rows(row[:5] for row in deduplicated_df.collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(0, 256), (1, 2), (3, 256), (3, 2), (4, 3)]
)
def test_finds_all_hamming_pairs_regardless_of_bucket_splits(
    spark, max_distance, bucket_size
):
    rng = random.Random(3)
    centers = [0, 2**64 - 1, 2**63, rng.getrandbits(64)]
    bit_ranges = [range(64), range(8), range(28, 36), range(52, 64)]
    flipped_bits = (
        rng.sample(rng.choice(bit_ranges), rng.randint(0, 5)) for _ in range(500)
    )
    fingerprints = list(
        {rng.choice(centers) ^ sum(1 << bit for bit in bits) for bits in flipped_bits}
    )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    expected = [
        (a, b)
        for a, b in combinations(sorted(signed_fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    pairs_df = find_hamming_pairs(
        create_local_df(spark, zip(signed_fingerprints), "bits bigint"),
        max_distance,
        bucket_size,
    )
    assert sort_rows(pairs_df) == sort_rows(expected)


@pytest.mark.parametrize("edges_per_task", [40, 10**6])
def test_connected_components_handles_long_path_star_and_isolated_pairs(
    spark, edges_per_task
):
    path = random.Random(5).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_local_df(spark, edges, "a long, b long").repartition(8), edges_per_task
    )
    assert sort_rows(components_df) == sort_rows(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
