"""Tests for data skew caused by one duplicated row or page payload dominating a table."""

import pytest
from pyspark.sql import functions as F

from sparkmart.llm.decontamination import find_contamination
from sparkmart.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from sparkmart.llm.repeats import MAX_COPIES_PER_GROUP, salt_duplicates
from sparkmart.llm.token_shards import write_token_shards
from sparkmart.llm.tokenizer import Tokenizer
from sparkmart.llm.warc import read_pages, write_archives
from tests.builders import to_multiset, make_df
from tests.llm.corpus import documents, with_ids, generate_text
from tests.plans import checking_writes, count_scanned_and_shuffled_rows

COPIES = 30 * MAX_COPIES_PER_GROUP + 7
OTHER_DOCUMENTS = with_ids(generate_text(seed, 9) for seed in range(50))


@pytest.fixture(autouse=True)
def all_partitions(settings):
    """Disable AQE partition coalescing, which would merge these small partitions and hide any skew."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def build_skewed_documents(spark, text):
    duplicates_df = spark.range(0, COPIES, 1, 4).select(
        F.lit(None).cast("long").alias("doc_id"), F.lit(text).alias("text")
    )
    return (
        documents(spark, OTHER_DOCUMENTS)
        .select("doc_id", "text", "source")
        .unionByName(duplicates_df, allowMissingColumns=True)
    )


def assert_spread(rows):
    max_partition_rows = (
        rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert (max_partition_rows or 0) < COPIES / 2


def test_salts_duplicates_only_for_hot_keys(spark):
    rows = [(None, "a")] * (MAX_COPIES_PER_GROUP + 1) + [
        (None, "b"),
        (1, "c"),
        (1, "c"),
    ]
    salted_df = salt_duplicates(make_df(spark, rows, "doc_id long, row_key string"))
    expected_salted_rows = [
        (None, "a", salt) for salt in range(MAX_COPIES_PER_GROUP + 1)
    ]
    assert to_multiset(salted_df) == to_multiset(
        [*expected_salted_rows, (None, "b", 0), (1, "c", None), (1, "c", None)]
    )


def test_mix_avoids_skew_and_meets_budget(spark):
    docs_df = build_skewed_documents(spark, "one two three four five six seven")
    with checking_writes(assert_spread):
        plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df), share=1.5)
        mixed_df = apply_mix(docs_df, plan_df)
    assert_spread(mixed_df)
    word_counts_df = mixed_df.groupBy("source").agg(F.sum(F.size(F.split("text", " "))))
    assert to_multiset(word_counts_df) == to_multiset(
        plan_df.select("source", F.round("target")).distinct()
    )


def test_token_shards_avoid_skew_and_preserve_duplicates(spark, tmp_path):
    docs_df = build_skewed_documents(spark, None)
    tokenizer = Tokenizer.load()
    with checking_writes(lambda rows: "tokens" in rows.columns and assert_spread(rows)):
        index_df = write_token_shards(docs_df, f"{tmp_path}/first", tokenizer)
    assert (
        index_df.select(F.explode("doc_ids").alias("doc_id"))
        .filter("doc_id IS NULL")
        .count()
        == COPIES
    )
    repartitioned_index_df = write_token_shards(
        docs_df.repartition(3), f"{tmp_path}/second", tokenizer
    )
    assert to_multiset(repartitioned_index_df, "slot", "sha256") == to_multiset(
        index_df, "slot", "sha256"
    )


def test_merges_benchmark_windows_once_per_distinct_row(spark):
    docs_df = build_skewed_documents(spark, generate_text(-100, 20))
    hit_counts = []
    benchmark_df = make_df(
        spark, [(1, generate_text(-100, 20))], "item_id long, text string"
    )
    _, shuffled_rows = count_scanned_and_shuffled_rows(
        spark,
        lambda: hit_counts.extend(
            find_contamination(docs_df, benchmark_df).select("n_hit").collect()
        ),
    )
    assert (
        to_multiset(hit_counts) == {(20,): COPIES, (0,): len(OTHER_DOCUMENTS)}
        and shuffled_rows < 2 * COPIES
    )


def test_resolves_revisits_of_one_page_without_skew(spark, tmp_path):
    html = generate_text(1, 100)
    pages_df = spark.range(COPIES).select(
        F.col("id").alias("page_id"), F.lit("u").alias("url"), F.lit(html).alias("html")
    )
    index_df = write_archives(pages_df, str(tmp_path))
    resolved_df = read_pages(index_df, index_df, str(tmp_path))
    assert_spread(resolved_df)
    record_counts_df = resolved_df.groupBy(
        "record_type", "refers_to", F.col("payload").cast("string")
    ).count()
    assert to_multiset(record_counts_df) == to_multiset(
        [("response", None, html, 1), ("revisit", 0, html, COPIES - 1)]
    )
