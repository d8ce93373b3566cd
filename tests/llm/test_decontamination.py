import re

import pytest

from sparkmart.llm.decontamination import drop_contaminated, find_contamination
from sparkmart.llm.queries import benchmark_overlap
from tests.builders import to_multiset, make_df
from tests.comparison import assert_matches_definition
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_ids, generate_text

ITEMS = "item_id long, text string"
QUESTION = generate_text(1, 30)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def build_ngrams(words, ngram_size):
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def reference_matches(text, items):
    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        ngram_size = min(10, len(tokenize(item_text)))
        item_ngrams = set(build_ngrams(tokenize(item_text), ngram_size)) - {()}
        for start, ngram in enumerate(build_ngrams(words, ngram_size)):
            if ngram in item_ngrams:
                matched_positions |= {*range(start, start + ngram_size)}
                item_ids |= {item_id} - {None}
    return len(words), sorted(matched_positions), sorted(item_ids)


def slice_question(start, end):
    return " ".join(QUESTION.split()[start:end])


@pytest.mark.parametrize("gram_words", [6, 2])
def test_contamination_matches_brute_force(spark, gram_words):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (10, slice_question(5, 20)),
        (2, "Two, words"),
        (3, "same " * 12),
        (4, "É"),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (None, "nameless item"),
        (7, generate_text(2, 300, vocabulary=2)),
    ]
    texts = [
        f"{generate_text(start, 3)} {slice_question(start, start + 10)} {generate_text(-start, start)}"
        for start in range(21)
    ]
    texts += [
        slice_question(0, 9),
        slice_question(9, 18),
        QUESTION.upper().replace(" ", " --\n"),
    ]
    texts += [f"{QUESTION} x {QUESTION} {QUESTION}"]
    texts += [
        *EDGE_CASE_TEXTS,
        "a nameless item",
        generate_text(3, 500, vocabulary=2),
        f"{generate_text(4, 30_000)} {slice_question(3, 13)}",
    ]
    rows = with_ids(texts)
    actual = find_contamination(
        documents(spark, rows + rows[:2]),
        make_df(spark, items, ITEMS),
        gram_words=gram_words,
    )
    actual = actual.collect()

    assert sorted(row.doc_id for row in actual) == sorted(
        doc_id for doc_id, _ in rows + rows[:2]
    )
    for row in actual:
        matched_positions = [
            position for span in row.spans for position in range(*span)
        ]
        assert (row.n_words, matched_positions, row.item_ids) == reference_matches(
            texts[row.doc_id], items
        )
        assert row.n_hit == len(matched_positions) and all(
            a.end < b.start for a, b in zip(row.spans, row.spans[1:])
        )


def test_only_contaminated_rows_are_dropped(spark):
    rows = [
        (1, QUESTION),
        (1, "clean"),
        (None, slice_question(2, 12)),
        (None, None),
        *[(2, slice_question(0, 9))] * 2,
    ]
    docs = documents(spark, rows)
    clean_df = drop_contaminated(docs, make_df(spark, [(1, QUESTION)], ITEMS))
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df, "doc_id", "text") == {
        (1, "clean"): 1,
        (None, None): 1,
        (2, slice_question(0, 9)): 2,
    }


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, QUESTION)]), ([(1, QUESTION)], [])]
)
def test_empty_corpus_or_benchmark_produces_no_matches(spark, rows, items):
    result_df = find_contamination(documents(spark, rows), make_df(spark, items, ITEMS))
    assert to_multiset(result_df, "n_words", "n_hit") == to_multiset(
        [(30, 0)] * len(rows)
    )


def test_benchmark_overlap_matches_sql_definition(spark, small_tables):
    assert_matches_definition(
        benchmark_overlap(spark, small_tables), "benchmark_overlap", small_tables
    )
