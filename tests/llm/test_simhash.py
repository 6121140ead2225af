"""Tests SimHash fingerprints and their connected components against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from clickloom.llm.jobs import near_duplicate_groups
from clickloom.llm.simhash import (
    PigeonRing,
    drop_near_duplicates,
    group_near_duplicates,
    build_similarity_edges,
)
from clickloom.operators.components import connected_components
from clickloom.session import create_local_dataframe
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    read_table_rows,
    split_words,
)
from tests.support import collect_rows


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints):
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(list(components), 2):
        if ((left ^ right) % 2**64).bit_count() <= 3 and components[
            left
        ] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_connected_components(value for _, value in fingerprints)
    docs_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in docs_with_id
                    if other_value in components[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize(
    "ring", [PigeonRing(), PigeonRing(3, 4, 3), PigeonRing(2, 16, 9)]
)
def test_filters_keep_all_pairs_within_max_distance(ring):
    bit_patterns = (
        bits
        for distance in range(ring.max_distance + 1)
        for bits in combinations(range(64), distance)
    )
    xor_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_patterns], np.uint64
    )
    assert ring.has_viable_chain(xor_masks).all()
    assert (
        (xor_masks[:, None] & np.array(ring.signatures(), np.uint64) == 0)
        .any(axis=1)
        .all()
    )


def test_chain_filter_prunes_most_candidate_pairs():
    xor_masks = np.random.default_rng(0).integers(
        0, 2**64, 10_000, np.uint64
    ) & ~np.uint64(PigeonRing().signatures()[0])
    assert PigeonRing().has_viable_chain(xor_masks).mean() < 0.1


def test_edge_case_rows_match_reference(spark):
    docs_df = documents(spark, make_edge_case_rows(), clashing=True)
    expected = reference_duplicate_groups(make_edge_case_rows())
    groups = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in group_near_duplicates(docs_df).collect()
    ]
    assert sorted(groups, key=repr) == sorted(expected, key=repr)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    components = reference_connected_components(value for _, value, _ in expected)
    retained_docs = [
        (row.doc_id, min(components[reference_fingerprint(row.text)]))
        for row in deduplicated_df.collect()
    ]
    assert Counter(retained_docs) == Counter(
        {(component_id, min(components[value])) for _, value, component_id in expected}
    )


def test_stored_corpus_matches_reference(spark, data_dir):
    expected = reference_duplicate_groups(
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir)
    )
    actual = [
        tuple(row.values())
        for row in collect_rows(near_duplicate_groups(spark, data_dir))
    ]
    assert sorted(actual) == sorted(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    )


def test_splitting_skewed_buckets_preserves_connected_components(spark):
    rng = random.Random(0)
    dense_cluster = {
        -(2**62) ^ sum(1 << bit for bit in rng.sample(range(24), 6)) for _ in range(500)
    }
    fingerprints = dense_cluster | {2 ** (3 * step) - 1 for step in range(21)}
    edges_df = build_similarity_edges(
        create_local_dataframe(
            spark, [(value,) for value in fingerprints], "fingerprint long"
        ),
        max_bucket=40,
    )
    roots = dict(connected_components(edges_df).collect())
    assert {value: roots.get(value, value) for value in fingerprints} == {
        value: min(component)
        for value, component in reference_connected_components(fingerprints).items()
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
