"""Read and write indexed web archives (WARC).

Each record has an index row with its file, offset, length, URL and digest. Readers select index rows with any filter
or join and fetch only those records: the selection is sorted by file and offset, and nearby records are
coalesced into single range reads.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.batches import map_rows
from sparkmart.llm.storage import (
    TaskFolder,
    lean_writes,
    create_task_folder,
    store,
    get_task_folder,
)
from sparkmart.llm.warc_format import (
    compress,
    decompress,
    build_warcinfo_record,
    build_page_record,
    parse_record,
    scan_gzip_members,
)
from sparkmart.operators.partitioning import spread_in_order

_COMMON_FIELDS_DDL = "page_id long, url string, record_type string, record_id string, refers_to_record string, digest string"
INDEX_SCHEMA = f"{_COMMON_FIELDS_DDL}, file string, offset long, length long"
RECORD_SCHEMA = f"{_COMMON_FIELDS_DDL}, payload binary"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    max_file_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new ``folder`` and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is stored as a
    response and the others as revisits of it. Null html becomes an empty payload, a null URL becomes ``about:blank``,
    and a page with a null id is always a response. Duplicate rows produce duplicate records, and empty input produces
    an empty index. Spaces and control characters in URLs are percent-encoded.

    Writing the index to ``folder/index`` commits the archive: a task that runs twice may leave an orphan file that the
    index does not reference.
    """
    spark = pages.sparkSession
    target = create_task_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    with_revisits = captures.join(
        _find_revisits(captures, min_revisit_bytes), ["page_id", "digest"], "left"
    ).drop("digest")
    index = map_rows(
        with_revisits,
        lambda rows: _write_files(rows, target, date, max_file_bytes),
        INDEX_SCHEMA,
    )
    with lean_writes(spark):
        index.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return (``page_id``, ``digest``, ``refers_to``) for duplicate payloads, without shuffling the payloads."""
    digests = store(
        captures.filter(F.length("payload") >= min_bytes).select("page_id", "digest")
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("copies")
    )
    duplicates = digests.join(
        store(originals.filter("copies > 1").drop("copies")), "digest"
    )
    return store(duplicates.filter("page_id > refers_to")).distinct()


def _write_files(
    pages: Iterator[dict], target: TaskFolder, date: str, max_file_bytes: int
) -> Iterator[dict]:
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.warc.gz"
        with target.create(name) as stream:
            offset = stream.write(compress(build_warcinfo_record(name, date)))
            for page in chain([first_page], pages):
                record = build_page_record(page, date)
                length = stream.write(compress(record))
                yield _build_index_row(record, name, offset, length)
                offset += length
                if offset >= max_file_bytes:
                    break


def _build_index_row(record: bytes, name: str, offset: int, length: int) -> dict:
    return parse_record(record) | {
        "payload": None,
        "file": name,
        "offset": offset,
        "length": length,
    }


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Index the response and revisit records of externally written ``*.warc.gz`` files in ``folder``."""
    source = get_task_folder(spark, folder)
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )

    def scan_files(rows: Iterator[dict]) -> Iterator[dict]:
        for name in map(itemgetter("name"), rows):
            with source.open(name) as stream:
                yield from (
                    _build_index_row(record, name, offset, length)
                    for offset, length, record in scan_gzip_members(stream)
                )

    index = map_rows(
        listing.select(F.substring_index("path", "/", -1).alias("name")),
        scan_files,
        INDEX_SCHEMA,
    )
    return store(index.filter(F.col("record_type").isin("response", "revisit")))


def read_records(
    selection: DataFrame,
    folder: str,
    max_gap_bytes: int = 2**16,
    max_read_bytes: int = 2**23,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Read the records for the index rows in ``selection``. Revisits are not resolved and have an empty payload.

    The ``carried`` columns are passed through from ``selection``. A record referenced by multiple rows is returned once
    per row, and may be read by several tasks if the rows differ in those columns.
    """
    source = get_task_folder(selection.sparkSession, folder)

    def fetch_records(entries: Iterator[dict]) -> Iterator[dict]:
        for name, file_entries in groupby(entries, itemgetter("file")):
            spans = (
                (entry["offset"], entry["offset"] + entry["length"], entry)
                for entry in file_entries
            )
            with source.open(name) as stream:
                for batch in coalesce_ranges(spans, max_gap_bytes, max_read_bytes):
                    yield from _read_coalesced_range(stream, batch)

    sort_cols = [*dict.fromkeys(["file", "offset", "length", *carried])]
    fields = [
        RECORD_SCHEMA,
        *(
            f"`{name}` {selection.schema[name].dataType.simpleString()}"
            for name in carried
        ),
    ]
    return map_rows(
        spread_in_order(selection.select(sort_cols), *sort_cols),
        fetch_records,
        ", ".join(fields),
    )


def _read_coalesced_range(stream: pa.NativeFile, batch: list[tuple]) -> Iterator[dict]:
    """Fetch the (start, end, index row) spans of ``batch`` in one read and parse each distinct record once."""
    base_offset = batch[0][0]
    data = stream.read_at(batch[-1][1] - base_offset, base_offset)
    for (start, end), spans in groupby(batch, itemgetter(0, 1)):
        record = parse_record(decompress(data[start - base_offset : end - base_offset]))
        yield from (entry | record for *_, entry in spans)


def coalesce_ranges(
    spans: Iterable[tuple], max_gap_bytes: int, max_read_bytes: int
) -> Iterator[list[tuple]]:
    """Group sorted (start, end, ...) spans into batches of one range read each. An oversized span gets its own batch.

    Duplicate spans each count towards ``max_read_bytes``, which keeps the batch size bounded.
    """
    batch, batch_bytes = [], 0
    for span in spans:
        start, end, *_ = span
        gap = max(0, start - batch[-1][1]) if batch else 0
        batch_bytes += gap + end - start
        if batch and (gap > max_gap_bytes or batch_bytes > max_read_bytes):
            yield batch
            batch, batch_bytes = [], end - start
        batch.append(span)
    if batch:
        yield batch


def read_pages(selection: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Read (``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload``) for a ``selection`` of ``index`` rows.

    A revisit resolves to the payload and page id of the response it refers to; both are null if that response is not in
    the index. Revisits are joined only to the response's location and fetch the payload from there, so payloads are
    never shuffled and the revisits of a heavily duplicated page are distributed across tasks.
    """
    is_revisit = F.col("record_type") == "revisit"
    responses = read_records(selection.filter(~is_revisit), folder).withColumn(
        "refers_to", F.lit(None).cast("long")
    )

    join_key = "refers_to_record"
    locations = index.filter(~is_revisit).select(
        F.col("record_id").alias(join_key), "file", "offset", "length"
    )
    referenced_ids = selection.filter(is_revisit).select(join_key).distinct()
    originals = store(
        locations.join(referenced_ids, join_key, "left_semi").dropDuplicates([join_key])
    )
    # Include the revisit's own offset to distinguish records written from duplicate rows.
    revisit = F.struct("page_id", "url", "record_type", "offset").alias("revisit")
    revisits = read_records(
        selection.filter(is_revisit), folder, carried=["offset"]
    ).select(join_key, revisit)
    with_locations = store(revisits.join(originals, join_key, "left"))

    fetched = read_records(
        with_locations.filter("file IS NOT NULL"), folder, carried=["revisit"]
    )
    resolved = fetched.select(
        "revisit.*", F.col("page_id").alias("refers_to"), "payload"
    )
    unresolved = with_locations.filter("file IS NULL").select("revisit.*")
    pages = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [responses, resolved, unresolved],
    )
    return pages.select("page_id", "url", "record_type", "refers_to", "payload")
