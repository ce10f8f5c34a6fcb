"""Tests for SimHash fingerprints, tiling, blocking and graph contraction against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from plumbline.llm import jobs
from plumbline.llm.components import connected_components
from plumbline.llm.simhash import (
    TilingConfig,
    find_near_duplicates,
    group_fingerprints,
    find_near_duplicate_edges,
    candidate_tile_pairs,
    blocking_masks,
)
from plumbline.operators import lookup
from plumbline.runtime import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    reference_connected_components,
    words_of,
)
from tests.support.frames import assert_rows_equal


def simhash(text: str | None) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - 2, 1)) if words else ()
    shingles = [" ".join(words[start : start + 3]).encode() for start in starts]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def find_connected_components(
    fingerprints: dict[int, int], radius: int = 3
) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= radius]
    return reference_connected_components(fingerprints, edges)


def generate_random_walks(n_walks: int, max_bit_flips: int) -> list[int]:
    """Generate fingerprints along random walks that flip 0 to ``max_bit_flips`` bits per step."""
    rng, fingerprints = random.Random(0), []
    for bits in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(n_walks))]:
        for _ in range(15):
            fingerprints.append(bits)
            bits ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips))
            )
    return fingerprints


def test_job_matches_all_pairs_comparison(spark, given_dir, corpus):
    fingerprints = dict(zip(corpus["doc_id"], map(simhash, corpus["text"])))
    component_ids = find_connected_components(fingerprints)
    expected = [
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert_rows_equal(jobs.simhash_dedup(spark, given_dir), expected)


def test_assigns_component_to_each_edge_case_row(odd_docs, no_docs):
    component_ids = {2: 1, 3: 1, 6: 5, 7: 5, 8: 5, 12: 11}
    expected = [
        (doc_id, to_signed_int64(simhash(text)), component_ids.get(doc_id, doc_id))
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal(find_near_duplicates(odd_docs), expected)
    assert find_near_duplicates(no_docs).isEmpty()


@pytest.mark.parametrize(
    ("radius", "tiling", "broadcast_bytes"),
    [
        (3, TilingConfig(tile_size=3, zone_size=20), 0),
        (5, TilingConfig(tile_size=16), 1 << 20),
    ],
)
def test_components_match_reference_across_tiling_and_broadcast_settings(
    spark, monkeypatch, radius, tiling, broadcast_bytes
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    fingerprints = dict(enumerate([*generate_random_walks(40, radius + 1), *[7] * 300]))
    rows = [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints.items()]
    fingerprints_df = create_local_dataframe(
        spark, rows, "doc_id long, fingerprint long"
    )
    components_df = group_fingerprints(fingerprints_df, radius, tiling).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(
        components_df, find_connected_components(fingerprints, radius).items()
    )


@given(st.integers(0, 50), st.sets(st.integers(0, 63), max_size=6), st.integers(0, 2))
def test_near_duplicates_share_blocking_key_at_any_corpus_size(
    log_size, differing_bits, radius_margin
):
    masks = blocking_masks(
        2**log_size, len(differing_bits) + radius_margin, zone_size=1000
    )
    assert any(all(not mask >> bit & 1 for bit in differing_bits) for mask in masks)


def test_block_size_is_bounded_for_thirty_billion_documents():
    masks = blocking_masks(30 * 10**9, 3, TilingConfig().zone_size)
    assert len(masks) == 10
    assert all(
        30 * 10**9 >> (mask % 2**64).bit_count() <= TilingConfig().zone_size
        for mask in masks
    )


def test_prunes_tile_pairs_when_popcount_difference_exceeds_radius(spark):
    fingerprints_df = create_local_dataframe(
        spark, [(2**popcount - 1,) for popcount in range(20)], "fingerprint long"
    )
    pairs_df = candidate_tile_pairs(fingerprints_df, 3, TilingConfig())
    popcounts_df = pairs_df.selectExpr("bit_count(left[0])", "bit_count(right[0])")
    assert_rows_equal(
        popcounts_df, [(a, b) for a in range(20) for b in range(a, min(a + 4, 20))]
    )


def test_dense_cluster_produces_linear_edge_count(spark):
    cluster = [
        (to_signed_int64(1 << a | 1 << b),) for a, b in combinations(range(64), 2)
    ]
    fingerprints_df = create_local_dataframe(spark, cluster, "fingerprint long")
    assert (
        len(cluster) - 1
        <= find_near_duplicate_edges(fingerprints_df, 4, TilingConfig()).count()
        <= 2 * len(cluster)
    )


def test_contracts_path_and_star_graphs_across_tasks(spark):
    nodes = random.Random(0).sample(range(-(10**6), 10**6), 900)
    edges = [
        *pairwise(sorted(nodes[:300])),
        *pairwise(nodes[300:500]),
        *((nodes[500], leaf) for leaf in nodes[501:800]),
        *zip(nodes[800::2], nodes[801::2]),
    ]
    node_labels = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), 200
    ).collect()
    assert len(node_labels) == len(nodes)
    assert reference_connected_components(
        nodes, node_labels
    ) == reference_connected_components(nodes, edges)
    assert len({row.label for row in node_labels}) == 53
