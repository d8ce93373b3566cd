"""Vectorized tokenization of text batches into flat arrays, and 64-bit token hashing."""

from collections.abc import Iterable, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

# Same seed as Spark's xxhash64, so hashes computed in Python match those computed in SQL.
HASH_SEED = 42

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. The tokens of text ``i`` are ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray


def split_words(texts: Sequence[bytes], separators: bytes) -> TokenizedTexts:
    """Lowercase ASCII letters and split each text on the ASCII bytes in ``separators``."""
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = np.frombuffer(
        b" ".join([*texts, b""]).translate(translation_table), np.uint8
    )
    word_mask = data != ord(" ")
    word_boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]

    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data[word_mask]),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    bounds = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return TokenizedTexts(
        words.dictionary.to_numpy(zero_copy_only=False),
        words.indices.to_numpy(),
        bounds,
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def hash_all(values: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value."""
    return np.fromiter(map(xxh64_intdigest, values, repeat(HASH_SEED)), np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64, a bijective mixer of unsigned 64-bit integers with full avalanche."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
