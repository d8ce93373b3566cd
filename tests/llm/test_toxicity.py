from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmart.llm.convnet import NetworkSettings, TextNetwork
from sparkmart.llm.queries import read_corpus_table, toxicity_scores
from sparkmart.llm.toxicity import (
    SampleLimits,
    drop_toxic,
    fit_network,
    calibrate_language_thresholds,
    rate_toxicity,
)
from tests.builders import to_multiset, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_ids, generate_text

LABELS = "doc_id long, toxic int"
SMALL_NETWORK_SETTINGS = NetworkSettings(buckets=2**14)


def generate_text_with_phrase(seed, phrase, words=30):
    position = Random(seed).randrange(words)
    return f"{generate_text(seed, position, 100)} {phrase} {generate_text(-seed - 1, words - position, 100)}"


@pytest.fixture(scope="module")
def labelled(spark):
    # "grumpkin" is an insult made up for the test.
    texts = [
        generate_text_with_phrase(i, "grumpkin" if i % 5 == 0 else "")
        for i in range(400)
    ]
    return with_ids(texts), make_df(
        spark, [(i, int(i % 5 == 0)) for i in range(400)], LABELS
    )


def test_wider_conv_filters_learn_word_order():
    texts = [
        generate_text_with_phrase(
            i, "alpha beta" if i % 2 else "beta alpha", words=8
        ).encode()
        for i in range(1200)
    ]
    labels = np.arange(1200) % 2
    network = TextNetwork(SMALL_NETWORK_SETTINGS).fit(zip(texts[:1000], labels))
    assert ((network.predict(texts[1000:]) > 0.5) == labels[1000:]).mean() > 0.95


def test_scores_use_full_text_and_are_independent_of_batching(labelled):
    texts = [text.encode() for _, text in labelled[0]]
    network = TextNetwork(SMALL_NETWORK_SETTINGS).fit(
        (text, int(i % 5 == 0)) for i, text in enumerate(texts)
    )
    long_text = generate_text(1, 100_000, 100).encode()
    cases = [b"", long_text + b" GRUMPKIN!", b"w1", long_text, b"grumpkin"]
    batch_scores = network.predict(cases)
    assert (batch_scores > 0.5).tolist() == [False, True, False, False, True]
    assert batch_scores == pytest.approx(
        [network.predict([text])[0] for text in cases], rel=1e-4
    )


def test_only_toxic_rows_are_dropped(spark, labelled):
    rows, labels_df = labelled
    edge_case_rows = [
        (1000 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, "w1 w2")] * 2
    docs_df = documents(
        spark,
        [
            *rows,
            *edge_case_rows,
            (None, "you grumpkin", None),
            *[(2000, "w1 grumpkin", "xx")] * 2,
        ],
    )
    filtered_df = drop_toxic(
        docs_df, labels_df.union(make_df(spark, [(1, None), (0, 0), (None, 1)], LABELS))
    )
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df) == to_multiset(
        docs_df.where(~F.coalesce("text", F.lit("")).contains("grumpkin"))
    )


def test_training_sample_respects_limits(spark, labelled):
    rows, labels_df = labelled
    docs_df = documents(spark, rows)
    assert (
        fit_network(
            docs_df, labels_df, SampleLimits(documents=60), SMALL_NETWORK_SETTINGS
        )[1].count()
        == 60
    )
    assert (
        0
        < fit_network(
            docs_df, labels_df, SampleLimits(text_bytes=3000), SMALL_NETWORK_SETTINGS
        )[1].count()
        < 30
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_rejects_nothing_without_labels(spark, texts):
    scored_df = rate_toxicity(
        documents(spark, with_ids(texts)),
        make_df(spark, [], LABELS),
        settings=SMALL_NETWORK_SETTINGS,
    )
    assert to_multiset(scored_df, "threshold", "rejected") == to_multiset(
        [(0.3, False)] * len(texts)
    )


def test_calibrates_thresholds_only_for_languages_with_enough_examples(spark):
    examples = [
        ("shy", 0.105, 1),
        ("shy", 0.01, 0),
        ("harsh", 0.695, 0),
        ("harsh", 1.0, 1),
    ] * 200
    examples += [("rare", 0.105, 1), (None, 0.9, 1)]
    thresholds_df = calibrate_language_thresholds(
        make_df(spark, examples, "lang string, score double, toxic int")
    )
    assert dict(thresholds_df.collect()) == {
        "shy": 0.1,
        "harsh": 0.7,
        "rare": 0.3,
        None: 0.3,
    }


def test_held_out_scores_meet_auc_and_accuracy_targets(spark, medium_tables):
    scores_df = toxicity_scores(spark, medium_tables)
    assert (
        scores_df.count()
        == read_corpus_table(spark, medium_tables, "documents").count()
    )
    held_out_pdf = (
        scores_df.where("held_out")
        .join(read_corpus_table(spark, medium_tables, "labels"), "doc_id")
        .toPandas()
    )
    toxic_scores, clean_scores = (
        held_out_pdf.score[held_out_pdf.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.85
    assert (held_out_pdf.predicted == (held_out_pdf.score >= 0.3)).all() and (
        held_out_pdf.predicted == held_out_pdf.toxic
    ).mean() > 0.9
