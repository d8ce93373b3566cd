"""Sparse count matrix blocks and compact serialization of integer arrays for shuffles.

A corpus has about as many word pairs as words. Shuffling one row per pair would take several times the size of the
text, whereas packing thousands of pairs together takes only a few bytes per pair.
"""

import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

# Per-array header: length, bytes per value, and whether the values are delta-encoded.
_HEADER_FORMAT = "<QB?"


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Compress integer arrays, delta-encoding the sorted ones and splitting values into byte planes."""
    parts = []
    for values in arrays:
        deltas = np.diff(values, prepend=0)
        is_delta_encoded = deltas.min(initial=0) >= 0
        encoded = (deltas if is_delta_encoded else values).astype("<i8")
        byte_width = (int(encoded.view("<u8").max(initial=0)).bit_length() + 7) // 8
        planes = encoded.view(np.uint8).reshape(-1, 8).T[:byte_width]
        parts += [
            struct.pack(_HEADER_FORMAT, len(encoded), byte_width, is_delta_encoded),
            *(plane.tobytes() for plane in planes),
        ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, parts)))
    # Flush a compression block after each part so that it gets its own entropy coding table.
    compressed_parts = [
        compressor.compress(part) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join([*compressed_parts, compressor.flush()])


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    data = zstandard.decompress(packed)
    offset = 0
    arrays = []
    while offset < len(data):
        length, byte_width, is_delta_encoded = struct.unpack_from(
            _HEADER_FORMAT, data, offset
        )
        offset += struct.calcsize(_HEADER_FORMAT)
        encoded = np.zeros(length, "<i8")
        for plane in encoded.view(np.uint8).reshape(-1, 8).T[:byte_width]:
            plane[:] = np.frombuffer(data, np.uint8, length, offset)
            offset += length
        arrays.append(np.cumsum(encoded, out=encoded) if is_delta_encoded else encoded)
    return arrays


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct label and its indices in ``labels``, sorted by label. Labels must be non-negative."""
    sorted_indices = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    label_counts = np.bincount(labels)
    unique_labels = np.flatnonzero(label_counts)
    return zip(
        unique_labels.tolist(),
        np.split(sorted_indices, np.cumsum(label_counts[unique_labels])),
    )


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices, without sorting the full input."""
    encoded = pa.array(values).dictionary_encode()
    unique_values, inverse = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    return unique_values, inverse[encoded.indices.to_numpy()]


def sum_by_index(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(indices, values).astype(np.int64)


class CountBlock(NamedTuple):
    """Sparse counts of key pairs. A pair's code is its row-major index over the sorted row and column keys."""

    row_keys: np.ndarray
    column_keys: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column index of each pair."""
        return np.divmod(self.codes, len(self.column_keys))

    def code_of(self, row_keys, rows, column_keys, columns) -> np.ndarray:
        """Return this block's codes for the pairs (``row_keys[rows]``, ``column_keys[columns]``)."""
        row_mapping = np.searchsorted(self.row_keys, row_keys)
        column_mapping = np.searchsorted(self.column_keys, column_keys)
        return row_mapping[rows] * len(self.column_keys) + column_mapping[columns]


def count_pairs(
    row_keys: np.ndarray, column_keys: np.ndarray, weights: np.ndarray
) -> CountBlock:
    (row_keys, rows), (column_keys, columns) = distinct(row_keys), distinct(column_keys)
    codes, inverse = np.unique(rows * len(column_keys) + columns, return_inverse=True)
    return CountBlock(row_keys, column_keys, codes, sum_by_index(inverse, weights))


def merge_count_blocks(blocks: Sequence[CountBlock]) -> CountBlock:
    row_keys = np.unique(np.concatenate([block.row_keys for block in blocks]))
    column_keys = np.unique(np.concatenate([block.column_keys for block in blocks]))
    merged = CountBlock(row_keys, column_keys, codes=None, counts=None)

    def remap_codes(block: CountBlock) -> np.ndarray:
        rows, columns = block.places()
        return merged.code_of(block.row_keys, rows, block.column_keys, columns)

    codes, inverse = np.unique(
        np.concatenate([remap_codes(block) for block in blocks]), return_inverse=True
    )
    return merged._replace(
        codes=codes,
        counts=sum_by_index(
            inverse, np.concatenate([block.counts for block in blocks])
        ),
    )
