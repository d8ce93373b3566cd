import hashlib

import numpy as np
import pytest

from sparkmart.llm.queries import read_corpus_table, training_sequences
from sparkmart.llm.storage import get_task_folder
from sparkmart.llm.token_shards import (
    feistel_permutation,
    iterate_sequences,
    read_layout,
    read_token_shards,
    write_token_shards,
)
from sparkmart.llm.tokenizer import Tokenizer
from tests.builders import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_ids, generate_text

ROWS = [
    *with_ids(
        [
            *EDGE_CASE_TEXTS,
            "<|endoftext|>",
            generate_text(0, 3000),
            *(generate_text(i, i % 7) for i in range(2500)),
        ]
    )
]
ROWS += [ROWS[4], ROWS[4], (None, "no id")]
SHAPE = {"sequence_length": 32, "sequences_per_shard": 100}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def written(spark, tokenizer, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards")
    return (
        shard_dir,
        write_token_shards(
            documents(spark, ROWS), str(shard_dir), tokenizer, **SHAPE
        ).collect(),
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1000, 4097])
def test_feistel_permutation_is_bijective(size):
    assert sorted(feistel_permutation(np.arange(size), size, key=7)) == list(
        range(size)
    )


def test_feistel_permutation_is_pseudorandom_and_deterministic_per_key():
    indices = np.arange(20_000)
    slots = [feistel_permutation(indices, len(indices), key) for key in (1, 2)]
    assert np.abs(np.corrcoef([indices, *slots]) - np.eye(3)).max() < 0.03
    assert feistel_permutation(indices[77:78], len(indices), 1) == slots[0][77]
    assert feistel_permutation(np.array([2**40]), 2**40 + 1, 1) <= 2**40


def test_shards_decode_to_original_documents(written, tokenizer):
    shard_dir, index = written
    assert (
        sorted(row.slot for row in index)
        == sorted(row.sequence_no for row in index)
        == list(range(len(index)))
    )
    encoding = tokenizer.encoding()
    end_token = tokenizer.end_token
    decoded_docs = []
    token_buffer = []
    for row in sorted(index, key=lambda row: row.sequence_no):
        stored_tokens = np.fromfile(
            shard_dir / row.shard,
            "<u2",
            SHAPE["sequence_length"],
            offset=row.byte_offset,
        )
        assert hashlib.sha256(stored_tokens).hexdigest() == row.sha256
        assert row.n_tokens == len(stored_tokens) or row.sequence_no == len(index) - 1
        doc_ids = iter(row.doc_ids)
        for token in stored_tokens[: row.n_tokens].tolist():
            if token != end_token:
                token_buffer.append(token)
            else:
                decoded_docs.append((next(doc_ids), encoding.decode(token_buffer)))
                token_buffer = []
    assert to_multiset(decoded_docs) == to_multiset(
        (doc_id, text or "") for doc_id, text in ROWS
    )


def test_readers_resume_from_given_slot(spark, written):
    shard_dir, index = written
    digests = [row.sha256 for row in sorted(index)]
    resumed_sequences = list(
        iterate_sequences(get_task_folder(spark, str(shard_dir)), start=150)
    )
    assert [
        hashlib.sha256(tokens).hexdigest() for tokens in resumed_sequences
    ] == digests[150:]
    spark_rows = sorted(read_token_shards(spark, str(shard_dir), start=150).collect())
    assert spark_rows == [
        (slot, tokens.tolist())
        for slot, tokens in enumerate(resumed_sequences, start=150)
    ]


def test_shard_bytes_are_independent_of_partitioning_and_wave_count(
    spark, written, tokenizer, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": "3"})
    write_token_shards(
        documents(spark, ROWS[::-1]).repartition(2),
        str(tmp_path),
        tokenizer,
        waves=1,
        **SHAPE,
    )
    expected, actual = (
        [path.read_bytes() for path in sorted(shard_dir.glob("*.bin"))]
        for shard_dir in (written[0], tmp_path)
    )
    assert expected == actual and len(expected) > 5


def test_empty_input_writes_manifest_without_shards(spark, tokenizer, tmp_path):
    assert (
        write_token_shards(documents(spark, []), str(tmp_path), tokenizer).count() == 0
    )
    assert read_layout(get_task_folder(spark, str(tmp_path))).n_shards == 0


def test_encoder_matches_reference_on_long_text_and_round_trips_long_whitespace(
    tokenizer,
):
    encode = tokenizer.document_encoder()
    encoding = tokenizer.encoding()
    text = generate_text(1, 60_000).replace("7 ", "  \n ")
    assert np.frombuffer(encode(text), "<u2")[:-1].tolist() == encoding.encode_ordinary(
        text
    )
    padded_text = " " * 1_100_000 + "x"
    assert (
        encoding.decode(np.frombuffer(encode(padded_text), "<u2")[:-1].tolist())
        == padded_text
    )


def test_training_sequences_include_every_document(spark, small_tables):
    packed_doc_ids = {
        doc_id
        for row in training_sequences(spark, small_tables).collect()
        for doc_id in row.doc_ids
    }
    assert packed_doc_ids == {
        row.doc_id
        for row in read_corpus_table(spark, small_tables, "documents").collect()
    }
