"""Convert raw documents to shuffled token shards in five stages: ``spark-submit corpus_pipeline.py DATA SHARDS``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage; ``sf_dir`` is the
directory containing ``documents``, ``labels`` and ``benchmark``. All stages but the last preserve the schema of
``docs``, including any extra columns. Null text is treated as empty, a null id, language or source is treated as an
ordinary value, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from sparkmart import files
from sparkmart.llm.decontamination import drop_contaminated
from sparkmart.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from sparkmart.llm.queries import held_out, read_corpus_table
from sparkmart.llm.simhash import drop_near_duplicates
from sparkmart.llm.storage import lean_writes, store
from sparkmart.llm.token_shards import write_token_shards
from sparkmart.llm.tokenizer import Tokenizer
from sparkmart.llm.toxicity import drop_toxic
from sparkmart.session import build_session
from sparkmart.sinks.staging import replacing
from sparkmart.workspace import (
    drop_materialized,
    scratch_folder,
    short_lived_intermediates,
)

# Session config key for the shard output directory, which must be new. Defaults to one under ``spark.checkpoint.dir``.
SHARD_DIR_CONFIG_KEY = "spark.sparkmart.shards.dir"


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold, holding out 25% of the labels for evaluation."""
    return drop_toxic(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~held_out(4))
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per SimHash cluster. Exact duplicates and blank texts are also deduplicated."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate and drop documents to match cyclic source weights of 1, 2, 3, using at most three epochs."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs), max_epochs=3))


def token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, as token ids in training order and return the sequence index."""
    folder = spark.conf.get(SHARD_DIR_CONFIG_KEY, None) or scratch_folder(
        spark, "token-shards"
    )
    return write_token_shards(docs, folder, Tokenizer.load())


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_shards", token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = source_docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        if previous_docs is not source_docs:
            drop_materialized(previous_docs)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage to ``folder/<stage>`` and resume from the first incomplete one.

    A failed job only loses the stage in progress. The shards are always written. Use a new ``folder`` if the input
    tables change.
    """
    *checkpointed_stages, (_, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    is_complete = True
    for name, stage in checkpointed_stages:
        path = f"{folder}/{name}"
        is_complete = is_complete and files.is_complete(spark, path)
        if not is_complete:
            result_df = stage(spark, docs, sf_dir)
            with replacing(spark, path) as staging_path, lean_writes(spark):
                result_df.write.parquet(staging_path, compression="zstd")
        docs = spark.read.parquet(path)
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled token shards."
    )
    parser.add_argument(
        "data", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "shards", help="a new folder for the shards, their index and their manifest"
    )
    parser.add_argument(
        "--stages",
        metavar="PATH",
        help="keep each stage's documents here, and resume from them",
    )
    args = parser.parse_args()

    spark = build_session(settings={SHARD_DIR_CONFIG_KEY: args.shards})
    with short_lived_intermediates(spark):
        index_df = (
            run_with_checkpoints(spark, args.data, args.stages)
            if args.stages
            else run(spark, args.data)
        )
        print(f"{index_df.count()} sequences in {args.shards}")


if __name__ == "__main__":
    main()
