"""Score documents for toxicity with a convolutional classifier and filter them with per-language thresholds.

The network has a fixed size. A single task trains it on a bounded sample of the labelled documents and saves it to
shared storage. Scoring tasks load it from there and score each text without truncation. All labelled documents held out
from training are used to calibrate the thresholds.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmart.llm.batches import iter_chunks, map_rows
from sparkmart.llm.convnet import NetworkSettings, TextNetwork
from sparkmart.llm.documents import row_key, text_bytes, without
from sparkmart.llm.storage import TaskFolder, create_task_folder, store
from sparkmart.sources.tables import create_local_df
from sparkmart.workspace import scratch_folder

# The cost of a false positive; a false negative costs 1 minus this. It is therefore also the optimal threshold
# for a language whose scores are perfectly calibrated.
BASE_THRESHOLD = 0.3

_THRESHOLD_STEPS = 100
_CALIBRATION_FOLDS = 10
_CHUNK_BYTES = 2 * 2**20
_WEIGHTS_FILE = "weights.bin"


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the training sample. Toxic documents get up to ``toxic_share`` of the budget, however rare."""

    documents: int = 15_000
    text_bytes: int = 48 * 2**20
    bytes_per_text: int = 2**20
    toxic_share: float = 1 / 3


@dataclass(frozen=True)
class SavedNetwork:
    """The storage location and settings of a trained network."""

    folder: TaskFolder
    settings: NetworkSettings

    def load(self) -> TextNetwork:
        with self.folder.open(_WEIGHTS_FILE) as stream:
            return TextNetwork(self.settings).load(stream)


def rate_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Score each row for toxicity and flag those at or above their language's threshold.

    Returns ``doc_id``, ``row_key``, ``lang``, ``score`` (0 to 1), ``threshold`` and ``rejected``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); null labels are ignored and the maximum per document is used.
    Scores depend only on the text. Null text is scored as empty, a null language is treated as its own language, and
    duplicate rows are preserved. Nothing is rejected if there are no toxic examples. Empty input returns no rows.
    """
    non_null_labels = labels.filter(F.col("toxic").isNotNull())
    labels = store(
        non_null_labels.groupBy("doc_id").agg(
            F.max(F.col("toxic").cast("boolean").cast("int")).alias("toxic")
        )
    )
    network, train_keys = fit_network(docs, labels, limits, settings)
    scores = store(score_toxicity(docs, network))

    holdout = scores.join(train_keys, "row_key", "left_anti").join(labels, "doc_id")
    thresholds = store(calibrate_language_thresholds(holdout)).withColumnRenamed(
        "lang", "calibrated"
    )
    rated = scores.join(
        thresholds, F.col("lang").eqNullSafe(F.col("calibrated")), "left"
    ).drop("calibrated")
    return rated.fillna({"threshold": BASE_THRESHOLD}).withColumn(
        "rejected", F.col("score") >= F.col("threshold")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the documents that ``rate_toxicity`` rejects, preserving all columns."""
    return without(
        docs, store(rate_toxicity(docs, labels).filter("rejected").select("row_key"))
    )


def fit_network(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    settings: NetworkSettings,
    folder: str | None = None,
) -> tuple[SavedNetwork, DataFrame]:
    """Train a network on a sample, save it to a new ``folder`` and return it with the sample's ``row_key`` values."""
    spark = docs.sparkSession
    saved_network = SavedNetwork(
        create_task_folder(spark, folder or scratch_folder(spark, "toxicity-network")),
        settings,
    )
    sample, log_odds_offset = _draw_sample(docs, labels, limits)

    def fit(rows: Iterable[dict]) -> list[dict]:
        network = TextNetwork(settings).fit(_deduplicate_examples(rows))
        network.output_bias -= log_odds_offset
        with saved_network.folder.create(_WEIGHTS_FILE) as stream:
            network.save(stream)
        return [{"file": _WEIGHTS_FILE}]

    keys = F.broadcast(
        create_local_df(
            spark, sample.items(), StructType.fromDDL("row_key string, toxic int")
        )
    )
    texts = (
        docs.select(row_key(docs), text_bytes().alias("text"))
        .join(keys, "row_key")
        .distinct()
    )
    # Spark launches no task for an empty sample, so fit on the driver in that case.
    if store(
        map_rows(texts.coalesce(1).sortWithinPartitions("row_key"), fit, "file string")
    ).isEmpty():
        fit([])
    return saved_network, keys.select("row_key")


def _draw_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[dict[str, int], float]:
    """Return a stratified sample as labels by ``row_key``, and the log-odds offset from its unequal sampling rates."""
    sizes = docs.select("doc_id", row_key(docs), F.length(text_bytes()).alias("size"))
    eligible = (F.pmod(F.xxhash64("doc_id"), F.lit(_CALIBRATION_FOLDS)) > 0) & (
        F.col("size") <= limits.bytes_per_text
    )
    candidates = store(sizes.join(labels, "doc_id").filter(eligible))
    class_counts = dict(candidates.groupBy("toxic").count().collect())

    sample, log_rates = {}, []
    for label, share in enumerate((1 - limits.toxic_share, limits.toxic_share)):
        shuffled = candidates.filter(F.col("toxic") == label).orderBy(
            F.xxhash64("row_key")
        )
        sampled_rows = shuffled.take(int(share * limits.documents))
        n_selected = np.searchsorted(
            np.cumsum([row.size for row in sampled_rows]),
            share * limits.text_bytes,
            "right",
        )
        sample |= {row.row_key: label for row in sampled_rows[:n_selected]}
        log_rates.append(log((n_selected + 1) / (class_counts.get(label, 0) + 1)))
    return sample, log_rates[1] - log_rates[0]


def _deduplicate_examples(rows: Iterable[dict]) -> Iterator[tuple[bytes, int]]:
    """Yield (text, label) for the first occurrence of each distinct text."""
    seen = set()
    for row in rows:
        if (digest := sha256(row["text"]).digest()) not in seen:
            seen.add(digest)
            yield row["text"], row["toxic"]


def score_toxicity(docs: DataFrame, saved_network: SavedNetwork) -> DataFrame:
    """Return (``doc_id``, ``row_key``, ``lang``, ``score``) for each row, without a shuffle."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = saved_network.load()
        for texts in batches:
            chunks = iter_chunks((text.as_py() for text in texts), _CHUNK_BYTES)
            yield pa.chunked_array(
                map(network.predict, chunks), pa.float64()
            ).combine_chunks()

    return docs.select(
        "doc_id", row_key(docs), "lang", score(text_bytes()).alias("score")
    )


def calibrate_language_thresholds(
    examples: DataFrame, base_threshold: float = BASE_THRESHOLD
) -> DataFrame:
    """Return the minimum-cost ``threshold`` for each ``lang``, given examples with a ``score`` and ``toxic`` label.

    Each language is smoothed with one perfectly calibrated pseudo-observation per score bin, so a language with
    few labels stays close to ``base_threshold``.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    observed = examples.groupBy("lang", score_bin).agg(
        (F.sum("toxic") - base_threshold * F.count("*")).alias("gain")
    )
    bins = (
        observed.select("lang")
        .distinct()
        .withColumn("step", F.explode(F.lit([*range(1, _THRESHOLD_STEPS)])))
    )
    prior = bins.withColumn(
        "gain", (F.col("step") + 0.5) / _THRESHOLD_STEPS - base_threshold
    )

    cumulative_gain = F.sum("gain").over(
        Window.partitionBy("lang").orderBy(F.desc("step"))
    )
    candidates = (
        observed.filter("step > 0")
        .unionByName(prior)
        .withColumn("gain", cumulative_gain)
    )
    best_bin = F.max_by("step", F.struct(F.round("gain", 6), "step"))
    return candidates.groupBy("lang").agg(
        (best_bin / _THRESHOLD_STEPS).alias("threshold")
    )
