import math
import re
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmart.llm import seating
from sparkmart.llm.language_model import ModelSettings, score_documents
from sparkmart.llm.queries import language_model_scores, read_corpus_table
from sparkmart.llm.seating import PitmanYorPrior, resample_table_counts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_ids, generate_text

SHORT_CHAIN = ModelSettings(burn_in=0, samples=1)
END = ""


def tokens(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        END,
    ]


def assert_counts_and_base_scores(actual, rows, is_training):
    counts = Counter(
        token for doc_id, text in rows if is_training(doc_id) for token in tokens(text)
    )
    tokens_by_doc = defaultdict(list)
    total = counts.total()
    for doc_id, text in rows:
        tokens_by_doc[doc_id] += tokens(text)
    assert Counter(row.doc_id for row in actual) == Counter(tokens_by_doc.keys())
    for row in actual:
        train_counts = [counts[token] for token in tokens_by_doc[row.doc_id]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(train_counts),
            np.count_nonzero(train_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in train_counts)
        )
        assert -math.inf < row.score < 0


class ChineseRestaurantProcess:
    """Reference implementation that tracks every table and resamples one customer at a time."""

    def __init__(self, prior, parent, rng, uniform=None):
        self.prior = prior
        self.parent = parent
        self.random = rng
        self.uniform = uniform
        self.tables = defaultdict(list)

    def weights(self, dish):
        new_table_weight = self.prior.strength + self.prior.discount * sum(
            map(len, self.tables.values())
        )
        parent_prob = self.parent.predict(dish) if self.parent else self.uniform
        return [
            *(size - self.prior.discount for size in self.tables[dish]),
            new_table_weight * parent_prob,
        ]

    def predict(self, dish):
        return sum(self.weights(dish)) / (
            self.prior.strength + sum(map(sum, self.tables.values()))
        )

    def seat(self, dish):
        weights = self.weights(dish)
        sizes = self.tables[dish]
        (table,) = self.random.choices(range(len(weights)), weights)
        if table == len(sizes):
            sizes.append(0)
            if self.parent:
                self.parent.seat(dish)
        sizes[table] += 1

    def unseat(self, dish):
        sizes = self.tables[dish]
        (table,) = self.random.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        if not sizes[table]:
            del sizes[table]
            if self.parent:
                self.parent.unseat(dish)


def sample_table_counts(customers, tables, total_tables, parent_prob, prior, num_draws):
    noise = np.random.default_rng(0).integers(0, 2**64, num_draws, np.uint64)
    return resample_table_counts(
        np.full(num_draws, customers),
        np.full(num_draws, tables),
        total_tables,
        parent_prob,
        0.0,
        prior,
        noise,
    )


def test_resampled_table_counts_match_enumerated_distribution():
    prior = PitmanYorPrior(0.6, 2.0)
    other_tables = 7
    parent_prob = 0.3
    expected = np.zeros(7)

    def enumerate_seatings(sizes, weight):
        if sum(sizes) == 6:
            expected[len(sizes)] += weight
            return
        enumerate_seatings(
            [*sizes, 1],
            weight
            * (prior.strength + prior.discount * (other_tables + len(sizes)))
            * parent_prob,
        )
        for table, size in enumerate(sizes):
            enumerate_seatings(
                [*sizes[:table], size + 1, *sizes[table + 1 :]],
                weight * (size - prior.discount),
            )

    enumerate_seatings([1], 1.0)
    actual = np.bincount(
        sample_table_counts(6, 2, other_tables + 2, parent_prob, prior, 200_000)
    )
    assert actual / actual.sum() == pytest.approx(expected / expected.sum(), abs=0.004)


@pytest.mark.parametrize("parent", [1e-7, 1e-5, 1e-4, 1e-3])
def test_large_count_approximation_matches_exact_sampler(monkeypatch, parent):
    exact = sample_table_counts(1000, 1, 10**6, parent, PitmanYorPrior(0.8, 1.0), 3000)
    monkeypatch.setattr(seating, "EXACT_CUSTOMERS", 999)
    approximate = sample_table_counts(
        1000, 1, 10**6, parent, PitmanYorPrior(0.8, 1.0), 3000
    )
    assert approximate.mean() == pytest.approx(exact.mean(), abs=0.25 * exact.std())
    assert approximate.std() == pytest.approx(exact.std(), rel=0.15)


def test_scores_match_reference_gibbs_sampler(spark):
    rng = Random(1)
    settings = ModelSettings(PitmanYorPrior(0.5, 3.0), PitmanYorPrior(0.5, 1.0))
    words = [f"w{i}" for i in range(30)]
    train_texts = [
        " ".join(rng.choices(words, [1 / rank for rank in range(1, 31)], k=20))
        for _ in range(50)
    ]
    test_texts = [generate_text(seed, 30, vocabulary=32) for seed in range(5)]
    docs = documents(spark, with_ids(train_texts + test_texts))
    scores = dict(
        score_documents(docs, F.col("doc_id") < len(train_texts), settings)
        .select("doc_id", "score")
        .collect()
    )

    root = ChineseRestaurantProcess(
        settings.root_prior, None, rng, uniform=1 / (len(words) + 2)
    )
    contexts = defaultdict(
        lambda: ChineseRestaurantProcess(settings.context_prior, root, rng)
    )
    bigrams = {
        text: list(zip([END, *tokens(text)], tokens(text)))
        for text in train_texts + test_texts
    }
    samples = []
    for sweep in range(30):
        for context, word in (
            bigram for text in train_texts for bigram in bigrams[text]
        ):
            if sweep:
                contexts[context].unseat(word)
            contexts[context].seat(word)
        samples.append(
            [
                [contexts[context].predict(word) for context, word in bigrams[text]]
                for text in test_texts
            ]
        )
    expected = np.log10(np.mean(samples[10:], axis=0)).sum(axis=1)
    assert [
        scores[len(train_texts) + i] for i in range(len(test_texts))
    ] == pytest.approx(expected, rel=0.015)


def test_edge_case_and_skewed_bigram_scores_are_independent_of_partitioning(spark):
    rows = with_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 3000, vocabulary=200),
            generate_text(2, 50),
            "hot " * 30_000,
        ]
    )
    rows += [rows[4], (None, "w1 w2"), (-5, "w1 hot hot")]
    docs = documents(spark, rows)
    is_training = F.col("doc_id") % 2 == 0
    actual = score_documents(docs, is_training, SHORT_CHAIN).collect()
    assert_counts_and_base_scores(
        actual, rows, lambda doc_id: doc_id is not None and doc_id % 2 == 0
    )

    fine_grid_settings = replace(SHORT_CHAIN, cell_bytes=9000, chunk_bytes=500)
    rescored = (
        score_documents(docs.repartition(2), is_training, fine_grid_settings)
        .select("doc_id", "score")
        .collect()
    )
    assert dict(rescored) == pytest.approx(
        {row.doc_id: row.score for row in actual}, rel=1e-9
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, "a b")], [(1, 3, 0, 0, 0, 0, 1)])]
)
def test_all_tokens_are_out_of_vocabulary_without_training_documents(
    spark, rows, expected
):
    assert (
        score_documents(documents(spark, rows), F.lit(False), SHORT_CHAIN).collect()
        == expected
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_tables):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    rows = (
        read_corpus_table(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = language_model_scores(spark, small_tables).collect()
    assert_counts_and_base_scores(actual, rows, is_training)
    assert all(row.held_out != is_training(row.doc_id) for row in actual)
    assert np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.8
