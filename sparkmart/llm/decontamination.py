"""Detect benchmark contamination in documents using winnowing.

Documents and benchmark items are fingerprinted the same way: each window of words is represented by its minimum n-gram
hash. Identical windows have identical fingerprints, so a join on fingerprints has no false negatives. Each candidate
match is then expanded to its surrounding windows, which are verified word for word and merged into spans. The result
is exact; hashes are only used to generate candidates.

A size-bounded Bloom filter drops fingerprints that cannot match any item before the shuffle, so full texts are read
once and never shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sparkmart.llm.batches import iter_chunks
from sparkmart.llm.documents import row_key, text_bytes, text_or_empty, without
from sparkmart.llm.storage import store
from sparkmart.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    hash_all,
    splitmix64,
    split_words,
)

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WINNOWED_SCHEMA = "n_words long, anchors array<struct<width: int, fingerprint: long, start: long, words: array<binary>>>"
_CHUNK_BYTES = 2 * 2**20

_FILTER_BITS_PER_FINGERPRINT = 2**10
_MAX_FILTER_BYTES = 32 * 2**20


def find_contamination(
    docs: DataFrame, items: DataFrame, window_words: int = 10, gram_words: int = 6
) -> DataFrame:
    """Find the passages in each document that match a benchmark item.

    Returns ``doc_id``, ``row_key``, ``n_words``, ``n_hit``, ``spans`` and sorted ``item_ids`` for each row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window_words``
    consecutive words from a row of ``items`` (``item_id``, ``text``), or all words of a shorter item. ``n_hit`` counts
    the document words covered by a matching window, and ``spans`` lists them as zero-based [``start``, ``end``)
    ranges. ``gram_words`` only affects performance.

    Null or wordless texts have zero words, and such items produce no windows. Items with a null id still match but are
    omitted from ``item_ids``. Duplicate items count once, and duplicate documents get the same result. Empty ``docs``
    produces an empty result.
    """
    item_width = F.least(
        F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)), F.lit(window_words)
    ).alias("own_width")
    widths = [
        row.own_width
        for row in items.select(item_width).where("own_width > 0").distinct().collect()
    ]
    winnowed_items = items.select(
        "item_id", item_width, _build_winnow_column(widths, gram_words).alias("item")
    )
    item_anchors = store(
        winnowed_items.select("*", F.inline("item.anchors"))
        .where("width = own_width")
        .drop("item")
    )

    winnow_col = _build_winnow_column(
        widths, gram_words, _build_bloom_filter(item_anchors)
    ).alias("doc")
    winnowed_docs = store(
        docs.select("doc_id", row_key(docs), winnow_col).select(
            "doc_id", "row_key", "doc.*"
        )
    )
    item_fingerprints = store(item_anchors.select("width", "fingerprint").distinct())
    candidates = winnowed_docs.select("row_key", F.inline("anchors")).join(
        item_fingerprints, item_fingerprints.columns, "left_semi"
    )

    join_keys = ["fingerprint", "window"]
    item_windows = store(
        _expand_anchors_to_windows(item_anchors)
        .select(*join_keys, "item_id")
        .distinct()
    )
    matches = store(
        _expand_anchors_to_windows(candidates).join(
            item_windows, join_keys, "left_semi"
        )
    )
    matched_items = store(matches.select("row_key", *join_keys).distinct()).join(
        item_windows, join_keys
    )
    item_ids = matched_items.groupBy("row_key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )

    return winnowed_docs.join(
        _merge_spans(matches).join(item_ids, "row_key"), "row_key", "left"
    ).select(
        "doc_id",
        "row_key",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop documents that contain a window from any benchmark item, preserving all columns."""
    return without(
        docs,
        store(
            find_contamination(docs, items, window_words)
            .where("n_hit > 0")
            .select("row_key")
        ),
    )


def _build_bloom_filter(anchors: DataFrame) -> np.ndarray:
    """Build a Bloom filter of 64-bit slots, indexed by the low bits of each fingerprint.

    Saturating the filter only increases the false positive rate.
    """
    target_bits = anchors.count() * _FILTER_BITS_PER_FINGERPRINT
    slots = np.zeros(
        min(2 ** (target_bits // 64).bit_length(), _MAX_FILTER_BYTES // 8), np.int64
    )
    slot_index = (
        F.shiftrightunsigned("fingerprint", 6).bitwiseAND(len(slots) - 1).alias("slot")
    )
    bitmasks = (
        anchors.groupBy(slot_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits"))
        .toArrow()
    )
    slots[bitmasks["slot"].to_numpy()] = bitmasks["bits"].to_numpy()
    return slots


def _build_winnow_column(
    widths: Sequence[int], gram_words: int, bloom_filter: np.ndarray | None = None
) -> Column:
    """Build a struct column with each text's word count and anchors.

    An anchor is a fingerprint together with the words of the windows that selected it.
    """
    result_type = StructType.fromDDL(_WINNOWED_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def winnow(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks((text.as_py() for text in texts), _CHUNK_BYTES)
        results = [
            pa.array(
                _extract_anchors(chunk, widths, gram_words, bloom_filter), arrow_type
            )
            for chunk in chunks
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return winnow(text_bytes())


def _extract_anchors(
    texts: list[bytes],
    widths: Sequence[int],
    gram_words: int,
    bloom_filter: np.ndarray | None,
) -> list[dict]:
    vocabulary, word_ids, offsets = split_words(texts, ASCII_NON_ALPHANUMERIC)
    hashes = hash_all(vocabulary)[word_ids]
    lengths = np.diff(offsets)
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    results = [{"n_words": length, "anchors": []} for length in lengths.tolist()]
    for width in (width for width in widths if width <= len(word_ids)):
        candidates = winnow_windows(hashes, text_indices, width, min(gram_words, width))
        if bloom_filter is not None:
            candidates = candidates[
                :,
                bloom_filter[candidates[0] >> 6 & len(bloom_filter) - 1]
                >> (candidates[0] & 63)
                & 1
                == 1,
            ]
        for fingerprint, start, end in candidates.T.tolist():
            text_index = text_indices[start]
            words = vocabulary[word_ids[start:end]].tolist()
            anchor = {
                "width": width,
                "fingerprint": fingerprint,
                "start": start - offsets[text_index],
                "words": words,
            }
            results[text_index]["anchors"].append(anchor)
    return results


def winnow_windows(
    word_hashes: np.ndarray, text_indices: np.ndarray, width: int, gram_words: int
) -> np.ndarray:
    """Select the minimum n-gram hash in each window of ``width`` words, taking the rightmost on ties.

    Returns an array with three rows: each selected hash, and the start and end offsets of the windows that selected
    it. Windows never cross text boundaries.
    """
    num_ngrams = len(word_hashes) - gram_words + 1
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for shift in range(gram_words):
        ngram_hashes = (
            ngram_hashes * np.uint64(1_000_003)
            + word_hashes[shift : shift + num_ngrams]
        )
    ngram_hashes = splitmix64(ngram_hashes).view(np.int64)

    starts = np.flatnonzero(
        text_indices[: len(text_indices) - width + 1] == text_indices[width - 1 :]
    )
    offsets_from_right = sliding_window_view(ngram_hashes, width - gram_words + 1)[
        :, ::-1
    ].argmin(axis=1)
    min_indices = starts + (width - gram_words) - offsets_from_right[starts]
    is_run_start = np.diff(min_indices, prepend=-1) != 0
    is_run_end = np.diff(min_indices, append=-1) != 0
    return np.stack(
        [
            ngram_hashes[min_indices[is_run_start]],
            starts[is_run_start],
            starts[is_run_end] + width,
        ]
    )


def _expand_anchors_to_windows(anchors: DataFrame) -> DataFrame:
    """Explode each anchor into one row per window, with its ``start``, ``end`` and text."""
    exploded = anchors.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width")))
    )
    start = F.col("start") + F.col("shift")
    words = F.slice("words", F.col("shift") + 1, F.col("width"))
    window_text = F.array_join(words.cast("array<string>"), " ")
    return exploded.withColumns(
        {"start": start, "end": start + F.col("width"), "window": window_text}
    ).drop("words", "shift")


def _merge_spans(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into spans."""
    window_spec = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = windows.select("row_key", "start", "end").distinct()
    with_span_starts = intervals.withColumn(
        "opens", F.when(F.col("start") <= prev_max_end, None).otherwise(F.col("start"))
    )
    grouped = with_span_starts.withColumn(
        "start", F.max("opens").over(window_spec)
    ).groupBy("row_key", "start")
    return (
        grouped.agg(F.max("end").alias("end"))
        .groupBy("row_key")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )
