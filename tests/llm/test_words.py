import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkmart.llm.batches import iter_chunks
from sparkmart.llm.blocks import (
    merge_count_blocks,
    count_pairs,
    pack_arrays,
    unpack_arrays,
)
from sparkmart.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    WHITE_SPACE,
    hash_all,
    split_words,
)


@given(st.lists(st.binary(max_size=40), max_size=6))
def test_split_words_matches_reference_regex(texts):
    for separators, word_pattern in (
        (WHITE_SPACE, rb"[^\x20\x09-\x0D]+"),
        (ASCII_NON_ALPHANUMERIC, rb"[a-z0-9\x80-\xff]+"),
    ):
        vocabulary, word_ids, offsets = split_words(texts, separators)
        actual = [
            vocabulary[word_ids[start:end]].tolist()
            for start, end in zip(offsets, offsets[1:])
        ]
        assert actual == [re.findall(word_pattern, text.lower()) for text in texts]


def test_hash_all_matches_spark_xxhash64(spark):
    assert (
        hash_all(["é x".encode()]).view(np.int64)[0]
        == spark.range(1).select(F.xxhash64(F.lit("é x"))).first()[0]
    )


@given(
    st.lists(
        st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 3), max_size=20),
        min_size=1,
        max_size=4,
    )
)
def test_packed_arrays_round_trip(lists):
    arrays = [np.array(values, np.int64) for values in (*lists, sorted(lists[0]))]
    assert [array.tolist() for array in unpack_arrays(pack_arrays(*arrays))] == [
        array.tolist() for array in arrays
    ]


def test_merged_blocks_match_global_pair_counts():
    rows, columns, weights = np.random.default_rng(0).integers(0, 9, (3, 200))
    blocks = [
        count_pairs(rows[indices], columns[indices], weights[indices])
        for indices in np.split(np.arange(200), [3, 90])
    ]
    assert all(
        map(
            np.array_equal,
            merge_count_blocks(blocks),
            count_pairs(rows, columns, weights),
        )
    )


def test_chunks_are_bounded_even_for_empty_items():
    assert list(iter_chunks(["", "", "", "long one", "a"], max_size=2)) == [
        ["", ""],
        ["", "long one"],
        ["a"],
    ]
