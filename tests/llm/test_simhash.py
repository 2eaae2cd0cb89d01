from itertools import combinations

import numpy as np
import pytest
import xxhash

from fitloom.llm.bit_slices import find_pairs_within_radius
from fitloom.llm.components import connected_components
from fitloom.llm.jobs import near_duplicate_report
from fitloom.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    build_candidate_tiles,
    spanning_links,
)
from fitloom.runtime import create_small_dataframe


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_component_labels(fingerprints, ids, radius=4):
    fingerprints = np.array(fingerprints, np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def make_near_duplicate_fingerprints(count, seed=0):
    """Generate fingerprints by flipping up to six bits of earlier ones, creating chains and near misses."""
    rng = np.random.default_rng(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << int(bit) for bit in rng.choice(64, rng.integers(1, 7), replace=False)
        )
        fingerprints.append(fingerprints[rng.integers(len(fingerprints))] ^ flip_mask)
    return np.array(list(dict.fromkeys(fingerprints)), np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20])
def test_find_pairs_within_radius_matches_brute_force(radius):
    fingerprints = np.repeat(make_near_duplicate_fingerprints(700), 2)
    stops = np.minimum(
        (np.arange(len(fingerprints)) // 900 + 1) * 900, len(fingerprints)
    )
    actual = {
        pair
        for left, right in find_pairs_within_radius(fingerprints, stops, radius, 0xFF0)
        for pair in zip(left, right)
    }
    within_radius = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    assert actual == {
        (i, j) for i, j in zip(*np.nonzero(within_radius)) if i < j < stops[i]
    }


@pytest.mark.parametrize("count", [10, 10**8, 10**11])
def test_fingerprints_within_hamming_distance_four_share_a_bucket(count):
    masks = np.array(bucket_masks(count, 4)).view(np.uint64)
    flip_masks = np.bitwise_or.reduce(
        np.uint64(1) << np.random.default_rng(0).integers(0, 64, (5000, 4), np.uint64),
        axis=1,
    )
    assert ((flip_masks[:, None] & masks) == 0).any(axis=1).all()
    assert count / 2 ** int(np.bitwise_count(masks).min()) < 4096


def test_tiling_preserves_connected_components(spark_without_broadcasts):
    fingerprints = make_near_duplicate_fingerprints(600)
    signed = fingerprints.view(np.int64).tolist()
    fingerprints_df = create_small_dataframe(
        spark_without_broadcasts, zip(signed), "fingerprint bigint"
    )
    roots = dict(
        connected_components(spanning_links(fingerprints_df, tile_side=60)).collect()
    )
    assert [roots.get(value, value) for value in signed] == reference_component_labels(
        fingerprints, signed
    )


def test_tiles_cover_unconnected_pairs_without_self_joining_large_component(table):
    members = [(value, 0, 0) for value in range(410)] + [
        (value, 0, 1) for value in range(300)
    ]
    buckets_df = table("fingerprint bigint, mask bigint, cell bigint", members)
    roots_df = table(
        "fingerprint bigint, root bigint", [(value, 0) for value in range(400)]
    )
    tiles = build_candidate_tiles(buckets_df, roots_df, tile_side=5).toPandas()
    covered_pairs = {
        pair
        for _, tile in tiles.groupby(["a", "b"])
        for pair in combinations(sorted(tile.fingerprint), 2)
    }
    assert covered_pairs >= {
        (low, high) for high in range(400, 410) for low in range(high)
    }
    assert set(tiles.cell) == {0} and len(tiles) == 400 * 2 + 10 * 81


def test_connected_components_on_path_and_star_graphs(table):
    edges = [(node, node + 1) for node in range(40)] + [
        (500, leaf) for leaf in range(100, 500)
    ]
    edges += [(77, 77), (None, 88)]
    roots = dict(connected_components(table("a bigint, b bigint", edges)).collect())
    assert roots == dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 501), 100)


def test_handles_edge_case_rows(odd_docs, odd_rows):
    actual = near_duplicate_groups(odd_docs).collect()
    fingerprints = [plain_simhash(text) for _, text in odd_rows]
    groups = reference_component_labels(
        fingerprints, [99 if doc_id is None else doc_id for doc_id, _ in odd_rows]
    )
    expected = zip(
        [doc_id for doc_id, _ in odd_rows],
        fingerprints,
        [None if group == 99 else group for group in groups],
    )
    assert sorted(
        ((doc_id, value % 2**64, group) for doc_id, value, group in actual), key=str
    ) == sorted(expected, key=str)


def test_drop_near_duplicates_keeps_one_row_per_group(odd_docs, no_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        0,
        3,
        3,
        4,
        6,
        7,
        8,
        9,
        None,
    ]
    assert drop_near_duplicates(no_docs).collect() == []


def test_near_duplicate_report_matches_reference(spark, corpus_dir, documents):
    fingerprints = list(map(plain_simhash, documents.text))
    expected = zip(
        documents.index,
        [f"{value:016x}" for value in fingerprints],
        reference_component_labels(fingerprints, documents.index),
    )
    assert sorted(near_duplicate_report(spark, corpus_dir).collect()) == sorted(
        expected
    )
