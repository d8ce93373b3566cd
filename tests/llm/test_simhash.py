import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from sparkmart.llm.queries import read_corpus_table, simhash_groups
from sparkmart.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.builders import to_multiset, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_ids, generate_text


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_near_duplicate(a, b):
    return ((a ^ b) % 2**64).bit_count() <= 4


def reference_groups(rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if is_near_duplicate(*map(fingerprints.get, pair))
    )
    component_ids = find_connected_components(fingerprints, edges)
    return [(doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id, _ in rows]


@pytest.mark.parametrize("depth", range(4))
def test_any_four_free_bits_are_excluded_by_some_mask(depth):
    fixed_mask = 0
    for _ in range(depth):
        fixed_mask = build_covering_masks(4, fixed_mask)[6]
    free_bits = np.array(
        [1 << bit for bit in range(64) if not fixed_mask >> bit & 1], np.uint64
    ).view(np.int64)
    differences = np.bitwise_or.reduce(
        free_bits[list(combinations(range(len(free_bits)), min(4, len(free_bits))))],
        axis=1,
    )
    masks = np.array(build_covering_masks(4, fixed_mask))
    assert (differences[:, None] & masks == 0).any(axis=1).all()
    assert (masks & fixed_mask == fixed_mask).all() and (
        len(free_bits) <= 4 or (masks != fixed_mask).all()
    )


@pytest.mark.parametrize("max_bucket", [2**15, 16])
def test_spanning_edges_preserve_components_even_with_split_buckets(spark, max_bucket):
    random, fingerprints = Random(3), set()
    for walk in range(6):
        fingerprint, mutable_bits = random.getrandbits(63) - 2**62, random.sample(
            range(63), 8 if walk == 0 else 40
        )
        for _ in range(100):
            fingerprint ^= sum(
                1 << bit
                for bit in random.sample(mutable_bits, random.choice([1, 4, 4, 5]))
            )
            fingerprints.add(fingerprint)
    edges = (
        find_spanning_edges(
            make_df(spark, zip(fingerprints), "fingerprint long"), 4, max_bucket
        )
        .distinct()
        .collect()
    )
    brute_force_edges = (
        pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, brute_force_edges
    )


def test_groups_match_brute_force_on_edge_cases(spark):
    original = generate_text(1, 600)
    edited = [original + " " + generate_text(seed, seed) for seed in range(0, 60, 6)]
    rows = with_ids(
        [*EDGE_CASE_TEXTS, *edited, original.upper(), generate_text(2, 30_000)]
    )
    rows += rows[2:5]
    actual = find_near_duplicate_groups(documents(spark, rows)).collect()
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == to_multiset(reference_groups(rows))


def test_simhash_groups_query_matches_brute_force(spark, small_tables):
    rows = (
        read_corpus_table(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = (
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_groups(rows)
    )
    assert to_multiset(simhash_groups(spark, small_tables)) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 3000)
    rows = [
        (4, text),
        (2, text + " more"),
        (2, text + " more"),
        (2, text + " less"),
        (None, text),
        (7, None),
        (8, ""),
    ]
    docs_df = documents(
        spark, [*rows, (None, generate_text(2, 50)), (None, generate_text(3, 50))]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id") == to_multiset(
        [(2,), (7,), (None,), (None,)]
    )
    assert drop_near_duplicates(docs_df.limit(0)).count() == 0
