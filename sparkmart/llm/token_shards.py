"""Pre-shuffled token shards that a trainer can read sequentially.

Documents are tokenized, terminated with the end token and concatenated. The resulting stream is split into fixed-length
sequences. A keyed Feistel permutation maps each sequence to a slot, so shuffling needs no sort or lookup table.
Each shard file holds a contiguous range of slots at a fixed stride, so a slot's offset can be computed directly and a
reader can resume from just the number of sequences it has consumed.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.llm.batches import iter_chunks, map_rows
from sparkmart.llm.documents import row_key, text_bytes
from sparkmart.llm.repeats import salt_duplicates
from sparkmart.llm.storage import (
    TaskFolder,
    lean_writes,
    create_task_folder,
    store,
    get_task_folder,
)
from sparkmart.llm.tokenizer import Tokenizer
from sparkmart.llm.words import hash_all, splitmix64
from sparkmart.operators.ranking import with_cumulative_sum
from sparkmart.workspace import drop_materialized

INDEX_SCHEMA = "slot long, sequence_no long, shard string, byte_offset long, n_tokens int, doc_ids array<long>, sha256 string"
_SEGMENT_SCHEMA = "slot long, start long, doc_id long, tokens binary"
_MANIFEST_FILE = "manifest.json"

_FEISTEL_ROUNDS = 8
_DOCUMENTS_PER_BUCKET = 1024
_CHUNK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards, stored alongside them as ``manifest.json``."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_token: int
    key: int
    tokenizer_sha256: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes

    def place(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset of a slot."""
        shard, row = divmod(slot, self.sequences_per_shard)
        return f"shard-{shard:08d}.bin", row * self.stride


def feistel_permutation(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map ``indices`` through the permutation of ``range(size)`` determined by ``key``.

    The Feistel network's domain is the next power of four. Out-of-range results are permuted again (cycle-walking),
    which takes fewer than four passes on average.
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    low_mask = np.uint64(2**half_bits - 1)
    round_keys = hash_all(
        b"%d/%d" % (key, round_no) for round_no in range(_FEISTEL_ROUNDS)
    )
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    if (values >= size).any():
        raise ValueError(f"Only numbers from 0 to {size - 1} can be permuted.")
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & low_mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64(right ^ round_key) & low_mask)
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    key: int = 0,
    waves: int = 2,
) -> DataFrame:
    """Write the shards, index and manifest to a new ``folder`` and return the index, with one row per sequence.

    The index has the ``slot``, the ``sequence_no`` in the stream, the ``shard`` and ``byte_offset``, ``n_tokens`` before
    padding, the ordered ``doc_ids`` and the ``sha256`` of the stored bytes. Only the stream's last sequence is padded,
    with end tokens. The shards are written in ``waves`` jobs, each of which shuffles only its share of the tokens.

    Null or empty text encodes to just the end token, long texts span multiple sequences, and duplicate rows are
    preserved. Empty input produces no shards. The output bytes are deterministic for given rows and ``key``,
    regardless of partitioning or retries. The manifest is written last and marks the folder as complete.
    """
    spark = docs.sparkSession
    target = create_task_folder(spark, folder)
    tokenized = store(_tokenize_and_bucket(docs, tokenizer, key))
    bucket_sizes = store(tokenized.groupBy("bucket").agg(F.sum("size").alias("size")))
    bucket_offsets = with_cumulative_sum(bucket_sizes, ["bucket"], "size").selectExpr(
        "bucket", "cumulative - size AS base"
    )
    token_stream = tokenized.join(store(bucket_offsets), "bucket").selectExpr(
        "doc_id", "base + start AS start", "tokens"
    )

    layout = ShardLayout(
        n_tokens=bucket_sizes.agg(F.sum("size")).first()[0] or 0,
        sequence_length=sequence_length,
        sequences_per_shard=sequences_per_shard,
        dtype=tokenizer.dtype.str,
        end_token=tokenizer.end_token,
        key=key,
        tokenizer_sha256=tokenizer.sha256,
    )
    shards_per_wave = max(1, -(-layout.n_shards // waves))
    for first_shard in range(0, max(1, layout.n_shards), shards_per_wave):
        index = _write_shard_batch(
            token_stream,
            target,
            layout,
            range(first_shard, first_shard + shards_per_wave),
        )
        with lean_writes(spark):
            index.write.mode("append").parquet(f"{folder}/index")
    with target.create(_MANIFEST_FILE) as manifest:
        manifest.write(json.dumps(asdict(layout), indent=2).encode())
    drop_materialized(tokenized)
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _tokenize_and_bucket(docs: DataFrame, tokenizer: Tokenizer, key: int) -> DataFrame:
    """Tokenize each document, hash it to a ``bucket`` and compute its ``start`` token offset within that bucket."""

    @F.arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = tokenizer.document_encoder()
        for texts in batches:
            yield pa.array(
                [encode(text.as_py().decode(errors="replace")) for text in texts],
                pa.binary(),
            )

    texts = salt_duplicates(
        docs.select("doc_id", row_key(docs), text_bytes().alias("text"))
    )
    bucket = F.pmod(
        F.xxhash64("row_key", "salt", F.lit(key)),
        F.lit(1 + docs.count() // _DOCUMENTS_PER_BUCKET),
    )
    tokenized = texts.select(
        "doc_id", "row_key", "salt", tokenize("text").alias("tokens")
    ).withColumns(
        {
            "bucket": bucket,
            "size": (F.length("tokens") / tokenizer.dtype.itemsize).cast("long"),
        }
    )
    # Number duplicate rows so that they hash differently and do not sort next to each other.
    duplicate_no = F.row_number().over(
        Window.partitionBy("bucket", "row_key").orderBy("row_key")
    )
    shuffle_window = Window.partitionBy("bucket").orderBy(
        F.xxhash64("copy", "row_key", F.lit(key)), "row_key"
    )
    start = F.sum("size").over(
        shuffle_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    numbered = tokenized.repartition("bucket").withColumn("copy", duplicate_no)
    return numbered.select("bucket", start.alias("start"), "size", "doc_id", "tokens")


def _write_shard_batch(
    token_stream: DataFrame, target: TaskFolder, layout: ShardLayout, shards: range
) -> DataFrame:
    """Return the index rows for a range of shards. Evaluating the result writes the shard files.

    Slots are dense and equally sized, so balanced range partitions can be computed without sampling.
    """
    slots = range(
        shards.start * layout.sequences_per_shard,
        shards.stop * layout.sequences_per_shard,
    )
    segments = map_rows(
        token_stream,
        lambda rows: _split_into_segments(rows, layout, slots),
        _SEGMENT_SCHEMA,
    )
    n_partitions = min(
        len(shards),
        int(token_stream.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    partition_id = F.expr(
        f"int((slot - {slots.start}) div {layout.sequences_per_shard} * {n_partitions} div {len(shards)})"
    )
    partitioned = segments.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("slot", "start")
    return map_rows(
        partitioned, lambda rows: _write_shards(rows, target, layout), INDEX_SCHEMA
    )


def _split_into_segments(
    documents: Iterator[dict], layout: ShardLayout, slot_range: range
) -> Iterator[dict]:
    """Split documents at sequence boundaries and yield the segments whose slot is in ``slot_range``."""
    seq_len = layout.sequence_length
    token_bytes = layout.token_bytes
    for chunk in iter_chunks(
        documents, _CHUNK_BYTES, lambda document: len(document["tokens"])
    ):
        segments = [
            (doc, seq_no)
            for doc in chunk
            for seq_no in range(
                doc["start"] // seq_len,
                -(-(doc["start"] + len(doc["tokens"]) // token_bytes) // seq_len),
            )
        ]
        slots = feistel_permutation(
            np.array([seq_no for _, seq_no in segments]), layout.n_sequences, layout.key
        )
        for (doc, seq_no), slot in zip(segments, slots.tolist()):
            if slot in slot_range:
                begin = max(0, seq_no * seq_len - doc["start"])
                end = (seq_no + 1) * seq_len - doc["start"]
                tokens = doc["tokens"][begin * token_bytes : end * token_bytes]
                yield {
                    "slot": slot,
                    "start": doc["start"] + begin,
                    "doc_id": doc["doc_id"],
                    "tokens": tokens,
                }


def _write_shards(
    segments: Iterator[dict], target: TaskFolder, layout: ShardLayout
) -> Iterator[dict]:
    padding = np.full(layout.sequence_length, layout.end_token, layout.dtype).tobytes()
    for name, shard_segments in groupby(
        segments, lambda segment: layout.place(segment["slot"])[0]
    ):
        with target.create(name) as shard:
            for slot, slot_segments in groupby(shard_segments, itemgetter("slot")):
                parts = list(slot_segments)
                tokens = b"".join(part["tokens"] for part in parts)
                sequence = tokens + padding[len(tokens) :]
                shard.write(sequence)
                yield {
                    "slot": slot,
                    "sequence_no": parts[0]["start"] // layout.sequence_length,
                    "shard": name,
                    "byte_offset": layout.place(slot)[1],
                    "n_tokens": len(tokens) // layout.token_bytes,
                    "doc_ids": [part["doc_id"] for part in parts],
                    "sha256": hashlib.sha256(sequence).hexdigest(),
                }


def read_layout(source: TaskFolder) -> ShardLayout:
    with source.open(_MANIFEST_FILE) as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def iterate_sequences(
    source: TaskFolder, start: int = 0, stop: int | None = None
) -> Iterator[np.ndarray]:
    """Yield the sequences in slots [``start``, ``stop``) in training order, reading sequentially after one seek."""
    layout = read_layout(source)
    for name, locations in groupby(
        map(layout.place, range(layout.n_sequences)[start:stop]), itemgetter(0)
    ):
        with source.open(name) as shard:
            yield from (
                np.frombuffer(shard.read_at(layout.stride, offset), layout.dtype)
                for _, offset in locations
            )


def read_token_shards(spark: SparkSession, folder: str, start: int = 0) -> DataFrame:
    """Read all sequences from slot ``start`` onwards as (``slot``, ``tokens``) rows."""
    source = get_task_folder(spark, folder)
    layout = read_layout(source)
    shard_size = layout.sequences_per_shard

    def read_shards(shards: Iterator[dict]) -> Iterator[dict]:
        for shard in map(itemgetter("id"), shards):
            first_slot = max(start, shard * shard_size)
            for slot, tokens in enumerate(
                iterate_sequences(source, first_slot, (shard + 1) * shard_size),
                first_slot,
            ):
                yield {"slot": slot, "tokens": tokens.astype(np.int32)}

    return map_rows(
        spark.range(start // shard_size, layout.n_shards),
        read_shards,
        "slot long, tokens array<int>",
    )
