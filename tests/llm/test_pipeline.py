import pytest

import corpus_pipeline
from sparkmart.llm.storage import store
from tests.builders import to_multiset, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_ids, generate_text

QUESTION = generate_text(-1, 20)


def write_tables(spark, folder, docs, labels, items):
    docs.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # "grumpkin" is an insult made up for the test.
    toxic = [
        (100 + i, f"{generate_text(100 + i, 300, 500)} grumpkin", "en", "a")
        for i in range(60)
    ]
    clean = [
        (200 + i, generate_text(200 + i, 300, 500), "en", "ab"[i % 2])
        for i in range(200)
    ]
    duplicates = [(500, clean[0][1].upper(), None, None), clean[1]]
    contaminated = [(600, f"{generate_text(600, 200, 500)} {QUESTION}", "en", "b")]
    docs = documents(
        spark, [*with_ids(EDGE_CASE_TEXTS), *toxic, *clean, *duplicates, *contaminated]
    )
    labels = [(row[0], int(row in toxic)) for row in toxic[:50] + clean]
    write_tables(spark, tmp_path, docs, labels, [(1, QUESTION)])

    removed_ids = {
        "toxicity": [row[0] for row in toxic],
        "near_duplicates": [1, 2, 500, 201],
        "decontamination": [600],
    }
    *filter_stages, (_, mixing_stage), (_, sharding_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = store(stage(spark, docs, str(tmp_path)))
        assert filtered_df.dtypes == docs.dtypes and to_multiset(
            filtered_df
        ) <= to_multiset(docs)
        assert to_multiset(docs, "doc_id") - to_multiset(
            filtered_df, "doc_id"
        ) == to_multiset(zip(removed_ids[name]))
        docs = filtered_df

    mixed_df = store(mixing_stage(spark, docs, str(tmp_path)))
    assert mixed_df.dtypes == docs.dtypes
    word_counts = {
        source: sum(
            len(row.text.split()) for row in mixed_df.collect() if row.source == source
        )
        for source in "ab"
    }
    assert word_counts["b"] == pytest.approx(2 * word_counts["a"], abs=2)
    sharded_ids = {
        doc_id
        for row in sharding_stage(spark, mixed_df, str(tmp_path)).collect()
        for doc_id in row.doc_ids
    }
    assert sharded_ids == {row.doc_id for row in mixed_df.collect()}


def test_empty_input_writes_manifest_to_configured_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(corpus_pipeline.SHARD_DIR_CONFIG_KEY, str(tmp_path / "shards"))
    write_tables(spark, tmp_path, documents(spark, []), [], [])
    assert corpus_pipeline.run(session, str(tmp_path)).count() == 0
    assert (tmp_path / "shards/manifest.json").exists()


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    write_tables(spark, tmp_path, documents(spark, with_ids("abcd")), [], [])
    conditions = {
        "first": "doc_id > 0",
        "second": "raise_error('lost') IS NULL",
        "last": "doc_id < 3",
    }
    stage_calls = []

    def make_filter_stage(name):
        def stage(spark, docs, sf_dir):
            stage_calls.append(name)
            return docs.filter(conditions[name])

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*map(make_filter_stage, conditions)]
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), f"{tmp_path}/stages")
    conditions["second"] = "doc_id > 1"
    assert to_multiset(
        corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), f"{tmp_path}/stages"
        ),
        "doc_id",
    ) == {(2,): 1}
    assert stage_calls == ["first", "second", "second", "last"]
