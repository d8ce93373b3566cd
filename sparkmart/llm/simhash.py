"""Near-duplicate detection with 64-bit SimHash fingerprints.

Fingerprints within a given Hamming distance are found by covering locality-sensitive hashing (Pagh, "Locality-sensitive
hashing without false negatives", 2016): the masks are built so that any two such fingerprints match under at least one
of them, so there are no false negatives.

To keep large duplicate groups cheap, fingerprints are deduplicated before the search, oversized buckets are split
recursively on their unmasked bits, and each bucket emits at most one edge per member instead of all pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.batches import map_rows
from sparkmart.llm.documents import wrap_rows_in_struct, row_key, text_bytes
from sparkmart.llm.storage import store
from sparkmart.llm.words import hash_all
from sparkmart.operators.graph import connected_components
from sparkmart.operators.partitioning import spread

FINGERPRINT_BITS = 64


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer. A bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = hash_all(map(b" ".join, zip(*shifted)))
    bit_counts = (
        np.unpackbits(hashes.astype(">u8").view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def build_covering_masks(max_distance: int, fixed_bits: int = 0) -> list[int]:
    """Build signed masks containing ``fixed_bits``, such that any ``max_distance`` other bits are excluded by some mask.

    Each free bit is labelled with a non-zero binary vector of length ``max_distance + 1``, and each such vector
    defines a mask of the bits whose label is not orthogonal to it. ``max_distance`` labels cannot span the space, so
    some vector is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (max_distance + 1))
    # Assign odd-weight labels first to keep the masks balanced and non-empty when few bits are free.
    labels = sorted(
        vectors, key=lambda label: (label.bit_count() % 2 == 0, label.bit_count())
    )
    bit_labels = list(
        zip(
            (bit for bit in range(FINGERPRINT_BITS) if not fixed_bits >> bit & 1),
            cycle(labels),
        )
    )
    masks = [
        sum(1 << bit for bit, label in bit_labels if (label & vector).bit_count() % 2)
        for vector in vectors
    ]
    return (np.array(masks, np.uint64).view(np.int64) | fixed_bits).tolist()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket_size: int = 2**15,
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns ``doc_id``, ``row_key``, ``fingerprint``, ``group`` and ``component_id`` (the smallest id in the group).

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle; null or blank text has fingerprint zero, which is matched like any other. Duplicate rows are
    preserved, a group with only null ids has a null ``component_id``, and empty input returns no rows.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            (simhash(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    hashed = store(
        docs.select(
            "doc_id", row_key(docs), fingerprint(text_bytes()).alias("fingerprint")
        )
    )
    distinct = store(
        hashed.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("rows")
        )
    )
    edges = find_spanning_edges(
        distinct.select("fingerprint"), max_distance, max_bucket_size
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")

    # Most documents are singletons and need no group label.
    duplicates = distinct.join(components, "fingerprint", "left").filter(
        "rows > 1 OR component IS NOT NULL"
    )
    members = store(
        duplicates.withColumn("group", F.coalesce("component", "fingerprint"))
    )
    min_ids = members.groupBy("group").agg(F.min("first_id").alias("component_id"))
    groups = store(
        members.join(store(min_ids), "group").select(
            "fingerprint", "group", "component_id"
        )
    )
    defaults = {
        "group": F.coalesce("group", "fingerprint"),
        "component_id": F.coalesce("component_id", "doc_id"),
    }
    return (
        hashed.join(groups, "fingerprint", "left")
        .withColumns(defaults)
        .select(*hashed.columns, *defaults)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per group, with all its columns, choosing the smallest id and breaking ties by ``row_key``."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    min_id_rows = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    canonical_keys = store(
        min_id_rows.groupBy("group")
        .agg(F.min("row_key").alias("row_key"))
        .select("row_key")
    )
    return (
        wrap_rows_in_struct(docs)
        .join(canonical_keys, "row_key", "left_semi")
        .dropDuplicates(["row_key"])
        .select("row.*")
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 2**15
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect distinct ``fingerprint`` values into near-duplicate groups.

    The connected components are the same as those of all pairs within ``max_distance``. ``max_bucket_size`` limits
    how many fingerprints a task compares at a time and does not affect the components.
    """
    if max_bucket_size < 2**max_distance:
        raise ValueError("A bucket must hold at least 2 ** max_distance fingerprints.")
    bucket_cols = ["mask", "bits"]
    pending = fingerprints.withColumn(
        "masks", F.lit(build_covering_masks(max_distance)).cast("array<long>")
    )
    finalized = []

    @F.arrow_udf("array<long>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        return pa.array(
            [build_covering_masks(max_distance, mask) for mask in masks.to_pylist()],
            pa.list_(pa.int64()),
        )

    while True:
        entries = spread(pending, "fingerprint").select(
            "fingerprint", F.explode("masks").alias("mask")
        )
        entries = entries.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized = store(
            entries.groupBy(*bucket_cols)
            .count()
            .filter(F.col("count") > max_bucket_size)
            .drop("count")
        )
        if oversized.isEmpty():
            break
        finalized.append(entries.join(oversized, bucket_cols, "left_anti"))
        pending = store(
            entries.join(
                oversized.withColumn("masks", refine_masks("mask")), bucket_cols
            ).drop(*bucket_cols)
        )

    buckets = reduce(DataFrame.unionByName, finalized, entries).groupBy(*bucket_cols)
    candidate_buckets = buckets.agg(
        F.collect_list("fingerprint").alias("members")
    ).filter(F.size("members") > 1)

    def emit_edges(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            {"a": a, "b": b}
            for row in rows
            for a, b in _find_bucket_edges(row["members"], max_distance)
        )

    return map_rows(candidate_buckets.select("members"), emit_edges, "a long, b long")


def _find_bucket_edges(
    members: list[int], max_distance: int
) -> Iterator[tuple[int, int]]:
    """Find the bucket's components by BFS and yield edges from each one's smallest fingerprint to its other members."""
    unvisited = np.sort(np.array(members, np.int64))
    while len(unvisited) > 1:
        component, unvisited = unvisited[:1].tolist(), unvisited[1:]
        for fingerprint in component:
            is_neighbour = (
                np.bitwise_count((unvisited ^ fingerprint).view(np.uint64))
                <= max_distance
            )
            if is_neighbour.any():
                component += unvisited[is_neighbour].tolist()
                unvisited = unvisited[~is_neighbour]
            if not len(unvisited):
                break
        yield from ((component[0], other) for other in component[1:])
