"""Score documents with a hierarchical Pitman-Yor language model (Teh, 2006) trained on the corpus itself.

In the Chinese restaurant process representation, each context word has a restaurant whose customers are the tokens that
follow it. These restaurants share one parent, the root, whose customers are their tables and whose base distribution is
uniform. Gibbs sweeps resample the seating at both levels, and a word's probability is its predictive probability
averaged over the samples after burn-in.

The context-by-word count matrix is hash-partitioned into a square grid of cells, one per task. This mitigates skew by
spreading a frequent context or word across a whole grid row or column. In each sweep, every cell resamples the table
counts of its bigrams and sends partial sums per context and per word to the shard that owns the key. The shard
aggregates them, resamples its words' table counts in the root and replies with the totals. As in other distributed
samplers (Newman et al., 2009), each update is conditioned on the other counts from the previous sweep.

No counts are pruned, and only four totals per sweep are collected to the driver. Words are keyed by a 63-bit hash.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, groupby
from math import isqrt
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.batches import iter_chunks, map_rows, row_bytes
from sparkmart.llm.blocks import (
    CountBlock,
    merge_count_blocks,
    count_pairs,
    distinct,
    group_indices_by_label,
    pack_arrays,
    sum_by_index,
    unpack_arrays,
)
from sparkmart.llm.documents import text_bytes
from sparkmart.llm.seating import PitmanYorPrior, resample_table_counts
from sparkmart.llm.storage import store
from sparkmart.llm.words import (
    WHITE_SPACE,
    hash_all,
    lengths_to_offsets,
    splitmix64,
    split_words,
)
from sparkmart.workspace import drop_materialized

_MESSAGE_SCHEMA = (
    "shard int, kind int, sweep int, sender int, body binary, numbers array<long>"
)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# Message kinds, in the order a shard receives them.
_COUNTS, _SEATING, _ROOT_SEATING, _CONTEXT_SUMS, _WORD_SUMS, _TOKENS, _DOCUMENT_SUMS = (
    range(7)
)

# Key of the end-of-text token, which also serves as the context for a text's first word.
_END_TOKEN_KEY = 0

# Packed arrays hold only integers, so null ids use an arbitrary sentinel and scores are encoded in fixed point.
_NULL_ID_SENTINEL = -0x5D1C_93A7_E2B4_860F
_SCORE_UNIT = -(2.0**-34)


@dataclass(frozen=True)
class ModelSettings:
    """Priors and Gibbs sampler settings.

    ``cell_bytes`` and ``chunk_bytes`` are measured in bytes of text. They bound memory use and do not affect scores.
    """

    context_prior: PitmanYorPrior = PitmanYorPrior(discount=0.8, strength=1.0)
    root_prior: PitmanYorPrior = PitmanYorPrior(discount=0.8, strength=30.0)
    burn_in: int = 4
    samples: int = 3
    seed: int = 0
    cell_bytes: int = 24 * 2**20
    chunk_bytes: int = 12 * 2**20


class _RootTotals(NamedTuple):
    """Aggregate counts for the root restaurant after a sweep."""

    words: int = 0
    tokens: int = 0
    customers: int = 0
    tables: int = 0


class _SeatingState(NamedTuple):
    """Sampler state of a cell after a sweep, with one value per bigram in each array."""

    tables: np.ndarray
    context_customers: np.ndarray
    context_tables: np.ndarray
    root_chance: np.ndarray
    root_gain: np.ndarray


def score_documents(
    docs: DataFrame, train_filter: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the documents that match ``train_filter``, then score all documents.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Returns one row per
    ``doc_id`` with ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` (log10 probability
    of the text), ``perplexity`` and ``base_score`` (log10 probability under an add-one smoothed unigram model). All
    out-of-vocabulary words share one additional vocabulary entry.

    A null or blank text has only the end-of-text token. Rows with the same id, including null, are scored as separate
    texts and their counts and scores are summed. With no training documents, every token is out of vocabulary and
    scores 0. Empty input produces an empty result.
    """
    doc_id = F.coalesce("doc_id", F.lit(_NULL_ID_SENTINEL))
    is_training = F.coalesce(train_filter, F.lit(False))
    texts = docs.select(doc_id, text_bytes(), is_training).toDF(
        "doc_id", "text", "training"
    )
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    min_cells = max(
        -(-total_bytes // settings.cell_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    side = isqrt(min_cells - 1) + 1

    cells = store(
        _shuffle_and_process(
            _map_chunks_to_messages(
                texts, partial(_count_bigrams, side=side), settings
            ),
            side**2,
            _merge_counts,
        )
    )
    seatings, roots = _sample_seatings(cells, side, settings)

    partition_offsets = _compute_partition_offsets(cells, side)
    offsets_col = F.lit(partition_offsets)
    partition_id = F.explode(
        F.sequence(offsets_col[F.col("shard")], offsets_col[F.col("shard") + 1] - 1)
    )
    model = cells.unionByName(
        seatings.filter(F.col("kind") != _ROOT_SEATING)
    ).withColumn("shard", partition_id)
    tokens = _map_chunks_to_messages(
        texts,
        partial(_partition_tokens, side=side, first_lanes=partition_offsets),
        settings,
    )
    scorer = partial(_score_tokens, side=side, roots=roots, settings=settings)
    partial_sums = _shuffle_and_process(
        model.unionByName(tokens), int(partition_offsets[-1]), scorer
    )
    return _shuffle_and_process(
        partial_sums, side**2, _aggregate_scores, _SCORES_SCHEMA
    ).withColumns(
        {
            "doc_id": F.nullif("doc_id", F.lit(_NULL_ID_SENTINEL)),
            "train_tokens": F.lit(roots[max(roots)].tokens).cast("long"),
            "perplexity": 10 ** (-F.col("score") / F.col("n_tokens")),
        }
    )


def _map_chunks_to_messages(
    texts: DataFrame,
    mapper: Callable[[list[dict]], Iterator[dict]],
    settings: ModelSettings,
) -> DataFrame:
    """Apply ``mapper`` to each chunk of documents and return the resulting messages."""

    def process_partition(docs: Iterator[dict]) -> Iterator[dict]:
        return chain.from_iterable(
            map(mapper, iter_chunks(docs, settings.chunk_bytes, row_bytes))
        )

    return map_rows(texts, process_partition, _MESSAGE_SCHEMA)


def _shuffle_and_process(
    messages: DataFrame,
    num_shards: int,
    handler: Callable,
    schema: str = _MESSAGE_SCHEMA,
) -> DataFrame:
    """Repartition into one task per shard and call ``handler(shard, inbox)`` with its messages sorted by kind."""

    def process_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for shard, inbox in groupby(rows, itemgetter("shard")):
            yield from handler(shard, inbox)

    return map_rows(
        messages.repartitionById(num_shards, "shard").sortWithinPartitions(
            "shard", "kind"
        ),
        process_partition,
        schema,
    )


def _build_message(shard: int, kind: int, *arrays: np.ndarray, **fields) -> dict:
    return {"shard": shard, "kind": kind, "body": pack_arrays(*arrays), **fields}


def _group_by_kind(messages: Iterable[dict]) -> dict[int, list[dict]]:
    return defaultdict(
        list,
        {kind: list(group) for kind, group in groupby(messages, itemgetter("kind"))},
    )


def _extract_bigrams(docs: list[dict], side: int) -> tuple[np.ndarray, ...]:
    """Return each token's document index in ``docs``, context key, word key and grid cell as parallel arrays."""
    vocabulary, word_ids, offsets = split_words(
        [doc.pop("text") for doc in docs], WHITE_SPACE
    )
    words = np.insert(
        (hash_all(vocabulary) >> 1).view(np.int64)[word_ids],
        offsets[1:],
        _END_TOKEN_KEY,
    )
    buckets = (words % side).astype(np.int32)
    doc_indices = np.repeat(np.arange(len(docs), dtype=np.int32), np.diff(offsets) + 1)
    return doc_indices, np.roll(words, 1), words, np.roll(buckets, 1) * side + buckets


def _count_bigrams(docs: list[dict], side: int) -> Iterator[dict]:
    """Pre-aggregate bigram counts before the shuffle. Bigrams absent from the training set are kept with count 0."""
    doc_indices, contexts, words, cells = _extract_bigrams(docs, side)
    weights = np.array([doc["training"] for doc in docs])[doc_indices]
    for cell, indices in group_indices_by_label(cells):
        yield _build_message(
            cell,
            _COUNTS,
            *count_pairs(contexts[indices], words[indices], weights[indices]),
            numbers=[len(indices)],
        )


def _merge_counts(cell: int, inbox: Iterator[dict]) -> Iterator[dict]:
    messages = list(inbox)
    merged = merge_count_blocks(
        [CountBlock(*unpack_arrays(message["body"])) for message in messages]
    )
    yield _build_message(
        cell,
        _COUNTS,
        *merged,
        numbers=[sum(message["numbers"][0] for message in messages)],
    )


def _sample_seatings(
    cells: DataFrame, side: int, settings: ModelSettings
) -> tuple[DataFrame, dict[int, _RootTotals]]:
    """Run the Gibbs sampler and return the messages and root totals for each sweep after burn-in.

    Each restaurant is initialized with one table per distinct word.
    """
    state = cells.limit(0)
    root = _RootTotals()
    states = []
    roots = {}
    for sweep in range(1 + settings.burn_in + settings.samples):
        sweep_kwargs = {"sweep": sweep, "root": root, "settings": settings}
        is_root = F.col("kind") == _ROOT_SEATING
        cell_updates = _shuffle_and_process(
            cells.unionByName(state.filter(~is_root)),
            side**2,
            partial(_reseat_cell, side=side, **sweep_kwargs),
        )
        replies = _shuffle_and_process(
            cell_updates.unionByName(state.filter(is_root)),
            side**2,
            partial(_reseat_root, **sweep_kwargs),
        )
        prev_state = state
        state = store(replies.withColumn("sweep", F.lit(sweep)))
        root = _RootTotals(
            *state.filter(is_root)
            .agg(*(F.zeroifnull(F.sum(F.col("numbers")[i])) for i in range(4)))
            .first()
        )
        if sweep and sweep - 1 not in roots:
            drop_materialized(prev_state)
        if sweep > settings.burn_in:
            states.append(state)
            roots[sweep] = root
    return reduce(DataFrame.unionByName, states), roots


def _generate_random_bits(
    keys: np.ndarray, sweep: int, settings: ModelSettings
) -> np.ndarray:
    """Derive pseudorandom bits from only the keys, sweep and seed, so task retries draw the same sample."""
    return splitmix64(
        keys.view(np.uint64) ^ hash_all([b"%d/%d" % (settings.seed, sweep)])
    )


def _reseat_cell(
    cell: int,
    inbox: Iterator[dict],
    side: int,
    sweep: int,
    root: _RootTotals,
    settings: ModelSettings,
) -> Iterator[dict]:
    messages_by_kind = _group_by_kind(inbox)
    block = CountBlock(*unpack_arrays(messages_by_kind[_COUNTS][0]["body"]))
    rows, columns = block.places()
    tables = np.minimum(block.counts, 1)
    if sweep:
        # A bigram seen once always has exactly one table, so only repeated bigrams need resampling.
        repeated_indices = np.flatnonzero(block.counts > 1)
        prev_state = _read_seating(
            block, repeated_indices, messages_by_kind, side, root, settings
        )
        context_hashes = splitmix64(block.row_keys.view(np.uint64)).view(np.int64)[
            rows[repeated_indices]
        ]
        random_bits = _generate_random_bits(
            context_hashes ^ block.column_keys[columns[repeated_indices]],
            sweep,
            settings,
        )
        sampler_args = (
            prev_state.tables,
            prev_state.context_tables,
            prev_state.root_chance,
            prev_state.root_gain,
        )
        tables[repeated_indices] = resample_table_counts(
            block.counts[repeated_indices],
            *sampler_args,
            settings.context_prior,
            random_bits,
        )

    yield _build_message(cell, _SEATING, tables)
    for kind, keys, key_indices in (
        (_CONTEXT_SUMS, block.row_keys, rows),
        (_WORD_SUMS, block.column_keys, columns),
    ):
        customer_sums = sum_by_index(key_indices, block.counts)
        table_sums = sum_by_index(key_indices, tables)
        for shard, indices in group_indices_by_label(keys % side**2):
            yield _build_message(
                shard,
                kind,
                keys[indices],
                customer_sums[indices],
                table_sums[indices],
                sender=cell,
            )


def _reseat_root(
    shard: int,
    inbox: Iterator[dict],
    sweep: int,
    root: _RootTotals,
    settings: ModelSettings,
) -> Iterator[dict]:
    """Aggregate partial sums and send each cell the totals for its keys, plus resampled root table counts for words."""
    messages_by_kind = _group_by_kind(inbox)
    yield from messages_by_kind[_SEATING]
    for kind in (
        kind for kind in (_CONTEXT_SUMS, _WORD_SUMS) if messages_by_kind[kind]
    ):
        keys_per_cell, *partial_sums = zip(
            *(unpack_arrays(message["body"]) for message in messages_by_kind[kind])
        )
        keys, key_indices = distinct(np.concatenate(keys_per_cell))
        totals = [
            sum_by_index(key_indices, np.concatenate(sums)) for sums in partial_sums
        ]
        if kind == _WORD_SUMS:
            counts, customers = totals
            tables = np.minimum(customers, 1)
            if sweep:
                sampler_args = (
                    *unpack_arrays(messages_by_kind[_ROOT_SEATING][0]["body"]),
                    root.tables,
                    1 / (root.words + 1),
                    0.0,
                )
                tables = resample_table_counts(
                    customers,
                    *sampler_args,
                    settings.root_prior,
                    _generate_random_bits(keys, sweep, settings),
                )
            totals.append(tables)
            yield _build_message(
                shard,
                _ROOT_SEATING,
                tables,
                numbers=[np.count_nonzero(counts), *map(np.sum, totals)],
            )
        for message, indices in zip(
            messages_by_kind[kind],
            np.split(
                key_indices, np.cumsum([len(cell_keys) for cell_keys in keys_per_cell])
            ),
        ):
            yield _build_message(
                message["sender"],
                kind,
                *(values[indices] for values in totals),
                sender=shard,
            )


def _gather_reply_totals(
    keys: np.ndarray, replies: list[dict], side: int
) -> np.ndarray:
    """Combine shard replies into an array aligned with ``keys``, with one row per statistic."""
    by_shard = np.concatenate(
        [
            unpack_arrays(reply["body"])
            for reply in sorted(replies, key=itemgetter("sender"))
        ],
        axis=1,
    )
    totals = np.empty_like(by_shard)
    totals[
        :,
        np.concatenate(
            [indices for _, indices in group_indices_by_label(keys % side**2)]
        ),
    ] = by_shard
    return totals


def _read_seating(
    block: CountBlock,
    bigram_indices: np.ndarray | slice,
    messages_by_kind: dict,
    side: int,
    root: _RootTotals,
    settings: ModelSettings,
) -> _SeatingState:
    rows, columns = np.divmod(block.codes[bigram_indices], len(block.column_keys))
    context_customers, context_tables = _gather_reply_totals(
        block.row_keys, messages_by_kind[_CONTEXT_SUMS], side
    )
    _, customers, tables = _gather_reply_totals(
        block.column_keys, messages_by_kind[_WORD_SUMS], side
    )
    prior = settings.root_prior
    root_probs = prior.predict(
        customers, tables, root.customers, root.tables, 1 / (root.words + 1)
    )
    prob_per_customer = prior.predict(
        customers, tables, root.customers, root.tables, 0.0
    ) / np.maximum(customers, 1)
    bigram_tables = unpack_arrays(messages_by_kind[_SEATING][0]["body"])[0][
        bigram_indices
    ]
    return _SeatingState(
        bigram_tables,
        context_customers[rows],
        context_tables[rows],
        root_probs[columns],
        prob_per_customer[columns],
    )


def _compute_partition_offsets(cells: DataFrame, side: int) -> np.ndarray:
    """Return offsets that assign cell ``i`` to the scoring partitions in ``[offsets[i], offsets[i + 1])``.

    Cells skewed by frequent bigrams get multiple partitions.
    """
    token_counts = np.zeros(side**2)
    for cell, count in cells.select("shard", F.col("numbers")[0]).collect():
        token_counts[cell] = count
    return lengths_to_offsets(
        np.maximum(1, np.round(token_counts / max(1, token_counts.mean())))
    ).astype(np.int32)


def _partition_tokens(
    docs: list[dict], side: int, first_lanes: np.ndarray
) -> Iterator[dict]:
    doc_indices, contexts, words, cells = _extract_bigrams(docs, side)
    doc_ids = np.array([doc["doc_id"] for doc in docs], np.int64)
    for partition_id, indices in group_indices_by_label(
        first_lanes[cells]
        + _compute_salts(doc_ids)[doc_indices] % np.diff(first_lanes)[cells]
    ):
        unique_doc_indices, lengths = np.unique(
            doc_indices[indices], return_counts=True
        )
        yield _build_message(
            partition_id,
            _TOKENS,
            doc_ids[unique_doc_indices],
            lengths,
            *distinct(contexts[indices]),
            *distinct(words[indices]),
        )


def _compute_salts(doc_ids: np.ndarray) -> np.ndarray:
    return (splitmix64(doc_ids.view(np.uint64)) >> 33).astype(np.int32)


def _score_tokens(
    lane: int,
    inbox: Iterator[dict],
    side: int,
    roots: dict[int, _RootTotals],
    settings: ModelSettings,
) -> Iterator[dict]:
    """Score a stream of tokens against one model cell and send per-document partial sums to each document's shard."""
    groups = groupby(inbox, lambda message: message["kind"] == _TOKENS)
    root = roots[max(roots)]
    partial_sums = []
    block, bigram_scores, word_counts = _score_bigrams(
        list(next(groups)[1]), side, roots, settings
    )
    for message in chain.from_iterable(messages for _, messages in groups):
        doc_ids, lengths, contexts, rows, words, columns = unpack_arrays(
            message["body"]
        )
        counts = word_counts[np.searchsorted(block.column_keys, words)]
        base_scores = _to_fixed_point(
            np.log10((counts + 1) / (root.tokens + root.words + 1))
        )
        codes, bigram_indices = np.unique(
            block.code_of(contexts, rows, words, columns), return_inverse=True
        )
        scores = bigram_scores[np.searchsorted(block.codes, codes)]
        metrics = np.sign(counts)[columns], base_scores[columns], scores[bigram_indices]
        partial_sums.append(
            [
                doc_ids,
                lengths,
                *(
                    np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])
                    for values in metrics
                ),
            ]
        )
    partial_sums = np.concatenate(partial_sums or [np.zeros((1, 0), np.int64)], axis=1)
    for shard, indices in group_indices_by_label(
        _compute_salts(partial_sums[0]) % side**2
    ):
        yield _build_message(
            shard,
            _DOCUMENT_SUMS,
            *partial_sums[:, indices[np.argsort(partial_sums[0, indices])]],
        )


def _to_fixed_point(scores: np.ndarray) -> np.ndarray:
    return np.rint(scores / _SCORE_UNIT).astype(np.int64)


def _aggregate_scores(shard: int, inbox: Iterator[dict]) -> Iterator[dict]:
    doc_ids, *metrics = np.concatenate(
        [unpack_arrays(message["body"]) for message in inbox], axis=1
    )
    unique_doc_ids, doc_indices = distinct(doc_ids)
    counts = (sum_by_index(doc_indices, values) for values in metrics[:2])
    scores = (np.bincount(doc_indices, values) * _SCORE_UNIT for values in metrics[2:])
    for row in zip(*(column.tolist() for column in (unique_doc_ids, *counts, *scores))):
        yield dict(zip(("doc_id", "n_tokens", "n_known", "base_score", "score"), row))


def _score_bigrams(
    messages: list[dict],
    side: int,
    roots: dict[int, _RootTotals],
    settings: ModelSettings,
) -> tuple[CountBlock, np.ndarray, np.ndarray]:
    """Return a cell's count block, the log10 of each bigram's mean predictive probability, and global word counts."""
    block = CountBlock(*unpack_arrays(_group_by_kind(messages)[_COUNTS][0]["body"]))
    prob_sums = np.zeros(len(block.codes))
    for sweep, root in roots.items():
        messages_by_kind = _group_by_kind(
            message for message in messages if message["sweep"] == sweep
        )
        *predict_args, _ = _read_seating(
            block, slice(None), messages_by_kind, side, root, settings
        )
        prob_sums += settings.context_prior.predict(block.counts, *predict_args)
    word_counts, *_ = _gather_reply_totals(
        block.column_keys, messages_by_kind[_WORD_SUMS], side
    )
    return block, _to_fixed_point(np.log10(prob_sums / len(roots))), word_counts
