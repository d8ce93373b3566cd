"""Mix data sources according to target weights, with exact word budgets.

Each document gets a pseudorandom sort key from a hash. Documents are range-sorted by source and key, and a distributed
prefix sum gives each document's word offset within its source. Each source is read in that order, for multiple epochs
if needed, until its budget is met. Large sources span as many range partitions as they need, and only ids and sizes
are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.documents import (
    WORD_PATTERN,
    wrap_rows_in_struct,
    row_key,
    text_or_empty,
)
from sparkmart.llm.repeats import MAX_COPIES_PER_GROUP, salt_duplicates, replicate_rows
from sparkmart.llm.storage import store
from sparkmart.operators.ranking import with_cumulative_sum, with_row_number


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return (``source``, ``weight``) rows, assigning ``cycle`` round-robin in source code point order, nulls last."""
    ranked = with_row_number(
        store(docs.select("source").distinct()),
        [F.col("source").asc_nulls_last()],
        "place",
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("place") - 1) % len(cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document.

    Returns ``doc_id``, ``row_key``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` for each input row.
    All sizes are in words.

    The total budget is ``share`` times the corpus word count, split across sources by ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_epochs`` times the source size, and any shortfall is redistributed to
    the other sources. The words sampled from a source sum to its rounded target.

    A null source is treated like any other, and sources without a positive weight contribute nothing. Null or blank
    texts have size 0. Duplicate rows are counted separately, and empty input produces an empty result. The result
    depends on ``seed`` and the rows, but not on row order or partitioning.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = store(
        docs.select(
            "doc_id",
            row_key(docs),
            F.struct("source").alias("origin"),
            word_count.alias("size"),
        )
    )
    sort_keys = ["origin", F.xxhash64("row_key", "salt", F.lit(seed)), "row_key"]
    cumulative_sizes = with_cumulative_sum(
        salt_duplicates(doc_sizes), sort_keys, "size"
    )
    doc_offsets = store(
        cumulative_sizes.withColumn("start", F.col("cumulative") - F.col("size"))
    )

    source_totals = doc_offsets.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.min("start").alias("source_start")
    )
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    sources = source_totals.join(source_weights, "origin", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    plan = doc_offsets.join(_with_targets(store(sources), share, max_epochs), "origin")

    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    remaining_budget = budget % epoch_size - (F.col("start") - F.col("source_start"))
    full_epoch_words = F.call_function("div", budget, epoch_size) * F.col("size")
    sampled_words = full_epoch_words + F.greatest(
        F.least("size", remaining_budget), F.lit(0)
    )
    return plan.select(
        "doc_id",
        "row_key",
        "origin.source",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources cover the shortfall."""
    capacity = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= F.col("weight") * words_per_weight
        remaining_words, uncapped_weight = sources.agg(
            F.sum("source_size") * share
            - F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumn(
                "target",
                F.least(capacity.cast("double"), F.col("weight") * words_per_weight),
            )
        words_per_weight = remaining_words / uncapped_weight


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus with the columns of ``docs``, emitting a row each time ``plan`` samples a document.

    Copies keep their original id. The document that exhausts a source's budget is truncated at that word, and its
    ``n_chars`` is updated if the column exists. Documents with no words are always excluded.
    """
    join_keys = ["row_key", "origin"]
    grouped_plan = plan.filter("taken > 0").groupBy(
        "row_key", F.struct("source").alias("origin"), "size"
    )
    allocations = store(
        grouped_plan.agg(
            F.sum("taken").alias("taken"),
            F.expr("(sum(taken) + size - 1) div size AS copies"),
        )
    )
    unique_docs = (
        wrap_rows_in_struct(docs)
        .withColumn("origin", F.struct("row.source"))
        .dropDuplicates(join_keys)
    )
    is_skewed = F.col("copies") > MAX_COPIES_PER_GROUP
    regular_copies = unique_docs.join(
        allocations.filter(~is_skewed), join_keys
    ).withColumn("copy", F.expr("explode(sequence(0, copies - 1))"))
    skewed_copies = replicate_rows(
        unique_docs.join(allocations.filter(is_skewed), join_keys),
        F.col("copies"),
        "copy",
    )
    copies = regular_copies.unionByName(skewed_copies).withColumn(
        "left", F.col("taken") - F.col("copy") * F.col("size")
    )

    truncated_text = _take_first_words(F.col("row.text"), F.col("left"))
    truncated_row = F.col("row").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        truncated_row = truncated_row.withField(
            "n_chars", F.length(truncated_text).cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.col("left") < F.col("size"), truncated_row).otherwise(
        F.col("row")
    )
    return copies.select(output_row.alias("row")).select("row.*")


def _take_first_words(text: Column, num_words: Column) -> Column:
    words_with_whitespace = F.regexp_extract_all(
        text, F.lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    return F.array_join(F.slice(words_with_whitespace, 1, num_words.cast("int")), "")
