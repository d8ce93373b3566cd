from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkmart.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from sparkmart.llm.queries import source_mix
from tests.builders import to_multiset, make_df
from tests.llm.corpus import documents, generate_text

# Sorted by code point, the sources are B, a, blank, é and null, so their weights are 1, 2, 3, 1 and 2.
SIZES = {
    "B": [37] * 200 + [1600],
    "a": [50, 50],
    "blank": [0, 0],
    "é": [70] * 10,
    None: [11] * 200,
}
TARGETS = {"B": 3200, "a": 300, "blank": 0, "é": 2100, None: 6400}


@pytest.fixture(scope="module")
def docs(spark):
    sizes = [
        (source, size) for source, doc_sizes in SIZES.items() for size in doc_sizes
    ]
    texts = [
        generate_text(i, size).replace(" w1", "\n\tw1") or None
        for i, (_, size) in enumerate(sizes)
    ]
    return documents(
        spark,
        [
            (i, text, "en", source)
            for i, (text, (source, _)) in enumerate(zip(texts, sizes))
        ],
    )


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, assign_cyclic_weights(docs))


def test_each_source_meets_exact_target_and_truncates_at_most_one_document(plan):
    rows = plan.collect()
    for source, target in TARGETS.items():
        source_rows = [row for row in rows if row.source == source]
        assert sorted(row.size for row in source_rows) == SIZES[source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sum(SIZES[source]), target)
        }
        assert sum(row.taken for row in source_rows) == target
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert sum(not count.is_integer() for count in epochs) <= 1 and max(
            epochs
        ) <= min(3, min(epochs) + 1)


def test_mix_depends_on_seed_but_not_partitioning(docs, plan, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    weights = assign_cyclic_weights(docs)
    assert to_multiset(plan_mix(docs.repartition(5), weights)) == to_multiset(plan)
    assert to_multiset(plan_mix(docs, weights, seed=1)) != to_multiset(plan)


def test_mixed_corpus_word_counts_match_plan(docs, plan):
    mixed_df = apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    original_texts = dict(docs.select("doc_id", "text").collect())
    word_counts = Counter()
    for doc_id, text, n_chars in mixed_df.select("doc_id", "text", "n_chars").collect():
        assert original_texts[doc_id].startswith(text) and n_chars == len(text)
        word_counts[doc_id] += len(text.split())
    assert word_counts == dict(
        plan.filter("taken > 0").select("doc_id", "taken").collect()
    )


def test_counts_duplicate_rows_and_excludes_unweighted_sources(spark):
    docs = documents(
        spark, [(None, "a b", "en", "x")] * 2 + [(1, generate_text(1, 6), "en", "y")]
    )
    plan = plan_mix(
        docs,
        make_df(spark, [("x", 1.0), ("absent", 5.0)], "source string, weight double"),
    )
    assert to_multiset(apply_mix(docs, plan), "doc_id", "text") == {(None, "a b"): 5}


def test_empty_input_produces_empty_mix(spark):
    docs = documents(spark, [])
    assert apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs))).count() == 0


def test_source_mix_allocates_full_word_budget(spark, small_tables):
    source_totals = (
        source_mix(spark, small_tables)
        .groupBy("source", "target")
        .agg(F.sum("size"), F.sum("taken"))
        .collect()
    )
    assert sum(row.target for row in source_totals) == pytest.approx(
        sum(size for *_, size, _ in source_totals)
    )
    assert all(
        abs(sampled - target) <= 0.5 and target <= 3 * size
        for _, target, size, sampled in source_totals
    )
