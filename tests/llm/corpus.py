"""Small synthetic corpora for tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "row row_key origin size score fingerprint start tokens bucket found left taken toxic a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two  WORDS",
    "same " * 40,
    "É é İ ß   no-break space \U0001f600 \x00 \x1c 漢字かな",
    "trailing line end\n",
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text[, lang[, source]]) tuples, adding all ``CONFLICTING_COLUMN_NAMES``."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return (
        make_df(spark, full_rows, DOCUMENT_COLUMNS)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
        .coalesce(3)
    )


def with_ids(texts: Iterable[str | None]) -> list[tuple]:
    return list(enumerate(texts))
