import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_sample_data_dir, collect_tuples
from tillhouse.llm import queries
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    grid_masks,
    link_fingerprints,
    near_duplicate_groups,
    popcount_embedding,
    simhash,
    assign_comparison_tiles,
)
from tillhouse.session import settings


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def brute_force_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_pairs(fingerprints, max_distance=4):
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


def test_simhash_is_bitwise_majority_of_shingle_hashes(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b\x0bC\x1cd É e f",
        "a a a a a b",
        "a b c d",
        random_text(1, 3000),
    ]
    tokenized = [
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
        for text in texts
    ]
    shingles = [
        (doc_id, " ".join(words[start : start + 4]))
        for doc_id, words in enumerate(tokenized)
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = collect_tuples(
        create_df(spark, shingles, "n bigint, shingle string").select(
            "n", F.xxhash64("shingle")
        )
    )
    for doc_id, fingerprint in collect_sorted_by_id(
        documents(spark, texts).select("doc_id", simhash("text"))
    ):
        doc_hashes = [value for n, value in hashes if n == doc_id]
        assert fingerprint == signed(
            sum(
                (2 * sum(h >> bit & 1 for h in doc_hashes) > len(doc_hashes)) << bit
                for bit in range(64)
            )
        )


@pytest.mark.parametrize("bits", [2, 3, 8])
def test_embedding_encodes_popcount_per_segment(spark, bits):
    values = [signed(random.Random(seed).getrandbits(64)) for seed in range(20)] + [
        0,
        -1,
    ]
    points = collect_tuples(
        create_df(spark, zip(values), "f bigint").select(
            "f", popcount_embedding(F.col("f"), bits)
        )
    )
    popcounts = {
        value: np.array(
            [
                (value % 2**64 >> offset & 2**bits - 1).bit_count()
                for offset in range(0, 64, bits)
            ]
        )
        for value in values
    }
    for (a, point_a), (b, point_b) in combinations(points, 2):
        manhattan = abs(popcounts[a] - popcounts[b]).sum()
        assert (
            ((point_a ^ point_b) % 2**64).bit_count()
            == manhattan
            <= ((a ^ b) % 2**64).bit_count()
        )


@pytest.mark.parametrize(
    ("points", "grids"), [(0, 15), (10**6, 15), (10**8, 35), (10**10, 210)]
)
def test_grid_masks_tolerate_any_four_bit_flips(points, grids):
    masks = grid_masks(points, 4, 2)
    bit_flips = (
        sum(1 << bit for bit in random.Random(seed).sample(range(64), 4))
        for seed in range(2000)
    )
    assert len(masks) == grids and all(
        any(not mask & flipped for mask in masks) for flipped in bit_flips
    )


@pytest.mark.parametrize(
    "options", [{}, {"block_size": 20}, {"segment_bits": 8, "max_distance": 3}]
)
def test_connected_components_match_brute_force(spark, options):
    rng, values = random.Random(0), [0, 2**64 - 1, 0x0123456789ABCDEF]
    for i in range(900):
        base = rng.choice(values) if i % 3 else 0
        values.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    values = sorted(set(map(signed, values)))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        edges = collect_tuples(
            link_fingerprints(
                create_df(spark, zip(values), "fingerprint bigint"), **options
            )
        )
    pairs = [
        (values[a], values[b])
        for a, b in brute_force_pairs(values, options.get("max_distance", 4))
    ]
    assert brute_force_components(values, edges) == brute_force_components(
        values, pairs
    )


def test_only_members_outside_largest_component_are_compared_with_entire_cell(spark):
    members = spark.range(2003).selectExpr(
        "id div 1003 AS cell", "id AS fingerprint", "least(id, 3) AS component"
    )
    tiles = (
        assign_comparison_tiles(members, block_size=20)
        .groupBy("tile")
        .agg(F.collect_list("fingerprint"))
    )
    tiles = [set(tile) for _, tile in tiles.collect()]
    assert len(tiles) == 1000 // 20 and all(
        {0, 1, 2} <= tile and len(tile) <= 40 for tile in tiles
    )
    assert set.union(*tiles) == set(range(1003))


@pytest.mark.parametrize("block_size", [4, 50])
def test_finds_sparse_edges_across_blocks_of_skewed_cell(spark, block_size):
    """The fingerprints have identical per-segment popcounts, so they all embed to the same point."""
    codes = random.Random(0).sample(range(2**16), 400)
    values = [
        sum(1 << 2 * segment + (code >> segment & 1) for segment in range(16))
        for code in codes
    ]
    edges = collect_tuples(
        link_fingerprints(
            create_df(spark, zip(values), "fingerprint bigint"), block_size=block_size
        )
    )
    expected = brute_force_components(
        values, [(values[a], values[b]) for a, b in brute_force_pairs(values)]
    )
    assert (
        brute_force_components(values, edges) == expected
        and 100 < len(set(expected.values())) < 300
    )


def test_deduplication_keeps_one_row_per_group(spark, as_if_large):
    long_text = random_text(1, 200_000)
    other_text = random_text(2, 50)
    null_id_text = random_text(3, 50)
    rows = [
        (9, long_text),
        (4, long_text + " more"),
        (None, long_text),
        (5, None),
        (6, ""),
        (7, other_text),
        (7, other_text),
        (7, "x"),
    ]
    rows += [(None, null_id_text)] * 2 + [
        (doc_id, "A common text") for doc_id in range(100, 3000)
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string")
    )
    group_sizes = collect_tuples(
        near_duplicate_groups(docs).groupBy("component_id").count()
    )
    assert dict(group_sizes) == {4: 3, 5: 2, 7: 3, None: 2, 100: 2900}
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=rows.index) == [
        rows[i] for i in (1, 3, 5, 7, 8, 10)
    ]


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert (
        near_duplicate_groups(docs).count() == drop_near_duplicates(docs).count() == 0
    )


def test_near_duplicates_query_matches_brute_force(spark):
    rows = collect_sorted_by_id(
        queries.near_duplicates(spark, get_sample_data_dir("sf0.01"))
    )
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows)
    expected = brute_force_components(
        range(1000), brute_force_pairs(int(row.fingerprint, 16) for row in rows)
    )
    assert {row.doc_id: row.component_id for row in rows} == expected
