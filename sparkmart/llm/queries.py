"""Queries that run each operator on the full tables in a data directory and summarize results as metrics and digests.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text) as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.chat import ChatTemplate, extract_target_text
from sparkmart.llm.decontamination import find_contamination
from sparkmart.llm.language_model import score_documents
from sparkmart.llm.mixing import assign_cyclic_weights, plan_mix
from sparkmart.llm.simhash import find_near_duplicate_groups
from sparkmart.llm.token_shards import write_token_shards
from sparkmart.llm.tokenizer import Tokenizer
from sparkmart.llm.toxicity import BASE_THRESHOLD, rate_toxicity
from sparkmart.llm.warc import read_pages, write_archives
from sparkmart.sources.tables import table_path
from sparkmart.workspace import scratch_folder


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(num_folds: int) -> Column:
    """Flag about one in ``num_folds`` documents as held out from training, based on a hash of ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == 2).alias("held_out")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back via the index, and return each page's record type, size and digest."""
    archive_dir = scratch_folder(spark, "archives")
    index = write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_pages(index, index, archive_dir).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a model trained on 6/7 of the documents."""
    scores = score_documents(
        read_corpus_table(spark, data_dir, "documents"), ~held_out(7)
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scores.select("doc_id", held_out(7), *metric_cols)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix, with source weights cycling 1, 2, 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 3/4 of the labels and compare each document's toxicity score to the base and per-document thresholds."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    predicted = (F.col("score") >= BASE_THRESHOLD).cast("int").alias("predicted")
    scores = rate_toxicity(docs, labels.filter(~held_out(4)))
    return scores.select(
        "doc_id", held_out(4), "score", predicted, "threshold", "rejected"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count, with a count and digest of the matching benchmark items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled token shards and return each sequence's location, documents and digest."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return write_token_shards(
        docs, scratch_folder(spark, "token-shards"), Tokenizer.load()
    )


def compute_conversation_digests(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse chat examples and hash each conversation's turns and target text for auditing against the source data."""
    turns = F.when(F.col("is_whole"), template.parse(F.col("text"))).alias("turns")
    reply = F.struct("n_turns", extract_target_text(template).alias("text")).alias(
        "reply"
    )
    parsed = examples.select("conv_id", F.length("text").alias("chars"), turns, reply)
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    # The collected list is bounded: a conversation's combined replies are no longer than its last example.
    target_text = F.array_join(F.sort_array(F.collect_list("reply"))["text"], "")
    return parsed.groupBy("conv_id").agg(
        F.max(F.size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(serialized_turns, ""), 256)).alias("turns_sha256"),
        F.length(target_text).cast("long").alias("loss_chars"),
        F.sha2(target_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )
