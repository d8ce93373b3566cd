"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only built-in Spark functions.

A rolling hash is computed over every ``ngram_size`` consecutive words. The minimum of every ``window_size`` consecutive
hashes is kept with its position, taking the rightmost on ties. Two texts that share ``ngram_size + window_size - 1``
consecutive words therefore share a fingerprint within that passage. Each step is a single pass over arrays within a
row, so there is no shuffle and the cost is linear in the text length.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode scripts from Latin through Sinhala separate words with spaces. Many from Thai onward do not, so each of those
# characters is treated as a word.
_WORD_PATTERN = r"[!-\u0DFF]+|\S"


def winnow(text: Column, ngram_size: int = 5, window_size: int = 8) -> Column:
    """Return a text's fingerprints in order, as structs of ``hash`` and ``position`` (zero-based word offset).

    Case and whitespace are normalized. A text with fewer than ``ngram_size`` words forms one n-gram, and fewer than
    ``window_size`` n-grams form one window, so only null or blank texts have no fingerprints.
    """
    if min(ngram_size, window_size) < 1:
        raise ValueError("gram and window must be positive.")
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    hashes = _evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda values: _rolling_hashes(values, ngram_size),
    )
    # Structs compare field by field, so negating the position breaks ties in favor of the rightmost hash.
    ranked = F.transform(
        hashes,
        lambda value, index: F.struct(value.alias("hash"), (-index).alias("rank")),
    )
    selected = _evaluate_once(
        _window_minima(ranked, window_size), _deduplicate_consecutive
    )
    return F.transform(
        selected,
        lambda entry: F.struct(
            entry["hash"].alias("hash"), (-entry["rank"]).alias("position")
        ),
    )


def build_fingerprint_table(
    docs: DataFrame, ngram_size: int = 5, window_size: int = 8
) -> DataFrame:
    """Return one (``doc_id``, ``hash``, ``position``) row per fingerprint.

    Join two such tables on ``hash`` to locate shared passages. Rows are processed independently: duplicate rows produce
    duplicate fingerprints, and null or blank texts produce no rows.
    """
    return docs.select(
        "doc_id", F.inline(winnow(F.col("text"), ngram_size, window_size))
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' distinct fingerprint hashes, or 1 if neither has any."""
    intersection = F.array_intersect(left["hash"], right["hash"])
    union = F.array_union(left["hash"], right["hash"])
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def format_fingerprints(fingerprints: Column) -> Column:
    """Format fingerprints as comma-separated ``position:hash`` pairs, with hashes in hexadecimal."""
    formatted = F.transform(
        fingerprints,
        lambda entry: F.concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return F.array_join(formatted, ",")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda computed: func(computed))[0]


def _rolling_hashes(word_hashes: Column, ngram_size: int) -> Column:
    """Compute the cyclic polynomial hash of every n-gram. Each pass rotates all hashes and XORs in the next word."""

    def update_hash(acc: Column, word_hash: Column) -> Column:
        rotated = F.shiftleft(acc, 1).bitwiseOR(F.shiftrightunsigned(acc, 63))
        return F.coalesce(rotated.bitwiseXOR(word_hash), acc)

    num_ngrams = F.greatest(F.size(word_hashes) - ngram_size + 1, F.lit(1))
    hashes = F.slice(word_hashes, 1, num_ngrams)
    for shift in range(1, ngram_size):
        hashes = F.zip_with(
            hashes, F.slice(word_hashes, shift + 1, num_ngrams), update_hash
        )
    return hashes


def _window_minima(values: Column, window_size: int) -> Column:
    """Compute the sliding minimum over ``window_size`` values. Each pass doubles the covered width, up to that size."""
    covered_width = 1
    while covered_width < window_size:
        shift = min(covered_width, window_size - covered_width)
        values = _evaluate_once(values, lambda minima: _min_with_shifted(minima, shift))
        covered_width += shift
    return values


def _min_with_shifted(values: Column, shift: int) -> Column:
    clamped_shift = F.greatest(F.least(F.lit(shift), F.size(values) - 1), F.lit(0))
    length = F.size(values) - clamped_shift
    return F.zip_with(
        F.slice(values, 1, length),
        F.slice(values, clamped_shift + 1, length),
        lambda a, b: F.least(a, b),
    )


def _deduplicate_consecutive(minima: Column) -> Column:
    return F.filter(
        minima,
        lambda entry, index: ~entry["rank"].eqNullSafe(
            F.get(minima, index - 1)["rank"]
        ),
    )
