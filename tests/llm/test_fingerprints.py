import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sparkmart.llm.fingerprints import (
    format_fingerprints,
    build_fingerprint_table,
    jaccard_similarity,
    winnow,
)
from tests.builders import to_multiset, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_ids, generate_text
from tests.plans import get_physical_plan


def rotate_left(value, bits):
    return (value << bits | value >> 64 - bits) % 2**64


def reference_winnow(text, ngram_size, window_size):
    """Winnow sequentially with a rolling hash, selecting the rightmost minimum in each window."""
    word_hashes = [
        xxh64_intdigest(word, 42)
        for word in re.findall(r"[!-\u0DFF]+|\S", (text or "").lower(), re.ASCII)
    ]
    hashes, rolling_hash = [], 0
    for i, word_hash in enumerate(word_hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ word_hash
            ^ (
                rotate_left(word_hashes[i - ngram_size], ngram_size)
                if i >= ngram_size
                else 0
            )
        )
        if i >= min(ngram_size, len(word_hashes)) - 1:
            hashes.append(rolling_hash - 2**64 * (rolling_hash >> 63))
    windows = (
        range(len(hashes))[start : start + window_size]
        for start in range(max(1, len(hashes) - window_size + 1))
    )
    min_positions = {
        min(reversed(positions), key=hashes.__getitem__)
        for positions in windows
        if positions
    }
    return [(hashes[i], i) for i in min_positions]


@pytest.mark.parametrize(("gram", "window"), [(5, 8), (1, 1), (2, 3), (3, 7)])
def test_fingerprints_match_sequential_reference(spark, gram, window):
    short_texts_with_ties = [
        generate_text(size, size, vocabulary=2) for size in range(1, 30)
    ]
    rows = with_ids(
        [*EDGE_CASE_TEXTS, *short_texts_with_ties, generate_text(0, 50_000)]
    )
    rows += [rows[5], (None, "no id")]
    expected = (
        (doc_id, *fingerprint)
        for doc_id, text in rows
        for fingerprint in reference_winnow(text, gram, window)
    )
    assert to_multiset(
        build_fingerprint_table(documents(spark, rows), gram, window)
    ) == to_multiset(expected)


def test_locates_all_shared_passages_at_guarantee_threshold(spark):
    passages = [generate_text(seed, 5 + 8 - 1) for seed in range(100)]
    left = [
        (i, f"{generate_text(1000 + i, 20)} {passage} {generate_text(2000 + i, 9)}")
        for i, passage in enumerate(passages)
    ]
    right = [
        (
            i,
            f"{generate_text(3000 + i, 3)} {text.upper()} {generate_text(4000 + i, 30)}",
        )
        for i, text in enumerate(passages)
    ]
    left_df, right_df = (
        build_fingerprint_table(documents(spark, rows)) for rows in (left, right)
    )
    offsets_df = (
        left_df.join(right_df, ["doc_id", "hash"])
        .select("doc_id", left_df["position"] - right_df["position"])
        .distinct()
    )
    assert to_multiset(offsets_df) == to_multiset((i, 17) for i in range(100))


def test_jaccard_similarity_of_identical_disjoint_and_overlapping_texts(spark):
    text = generate_text(1, 2000)
    pairs = [
        (text, text),
        (None, ""),
        (text, generate_text(2, 2000)),
        (text, None),
        (text, text[: len(text) // 2]),
    ]
    result_df = make_df(spark, pairs, "a string, b string").select(
        jaccard_similarity(winnow(F.col("a")), winnow(F.col("b")))
    )
    assert [row[0] for row in result_df.collect()] == [
        1,
        1,
        0,
        0,
        pytest.approx(0.5, abs=0.05),
    ]


def test_fingerprinting_uses_no_python_udf_or_shuffle(spark):
    texts_df = spark.range(1).select(F.col("id").cast("string").alias("text"))
    result_df = texts_df.select(format_fingerprints(winnow(F.col("text"))))
    assert result_df.first()[0] == f"0:{xxh64_intdigest('0', 42):X}"
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    assert build_fingerprint_table(documents(spark, [])).count() == 0
