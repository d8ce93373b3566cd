import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from sparkmart.llm.queries import warc_round_trip
from sparkmart.llm.warc import (
    coalesce_ranges,
    index_archives,
    read_pages,
    read_records,
    write_archives,
)
from sparkmart.llm.warc_format import build_page_record, parse_record
from tests.builders import to_multiset, make_df
from tests.comparison import assert_matches_definition
from tests.llm.corpus import generate_text

COLUMNS = "page_id long, url string, html string"
SHARED, TOO_SMALL = "é" * 50, "x" * 99

# The injected WARC record and header are synthetic test data.
PAGES = [
    (5, "http://a.example/5", SHARED),
    (3, "http://a.example/3", SHARED),
    *[(9, "http://a.example/9", SHARED)] * 2,
    (None, "http://a.example/none", SHARED),
    (10, "http://a.example/10", TOO_SMALL),
    (11, "http://a.example/11", TOO_SMALL),
    (12, None, None),
    (
        13,
        "http://a.example/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
    ),
    (-14, "http://a.example/long", generate_text(1, 200_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    pages_df = make_df(spark, PAGES, COLUMNS).withColumns(
        dict.fromkeys(["digest", "payload", "refers_to"], F.lit(1))
    )
    return archive_dir, write_archives(
        pages_df.coalesce(2), str(archive_dir), max_file_bytes=1000
    )


def test_all_pages_round_trip_with_full_payload(archive):
    archive_dir, index_df = archive
    actual = to_multiset(
        read_pages(index_df, index_df, str(archive_dir)),
        "page_id",
        "record_type",
        "refers_to",
        "payload",
    )
    expected_revisits = {5: ("revisit", 3), 9: ("revisit", 3)}
    assert actual == to_multiset(
        (
            page_id,
            *expected_revisits.get(page_id, ("response", None)),
            (html or "").encode(),
        )
        for page_id, _, html in PAGES
    )


def test_index_row_points_to_standard_gzip_member(archive):
    archive_dir, index_df = archive
    row = index_df.filter("page_id = 3").first()
    record = gzip.decompress(
        (archive_dir / row.file).read_bytes()[row.offset : row.offset + row.length]
    )
    assert record.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and record.endswith(f"{SHARED}\r\n\r\n".encode())
    assert (row.url, row.digest) == (
        "http://a.example/3",
        f"sha256:{hashlib.sha256(SHARED.encode()).hexdigest()}",
    )
    assert len(list(archive_dir.glob("*.warc.gz"))) > 2


def test_rebuilt_index_matches_original(spark, archive):
    archive_dir, index_df = archive
    assert to_multiset(index_archives(spark, str(archive_dir))) == to_multiset(index_df)


def test_selected_revisit_resolves_to_response_payload(archive):
    archive_dir, index_df = archive
    revisit_df = index_df.filter("page_id = 5")
    assert to_multiset(read_records(revisit_df, str(archive_dir)), "payload") == {
        (b"",): 1
    }
    assert to_multiset(
        read_pages(revisit_df, index_df, str(archive_dir)), "payload"
    ) == {(SHARED.encode(),): 1}


def test_revisit_without_indexed_response_has_null_payload(archive):
    archive_dir, index_df = archive
    pages_df = read_pages(
        index_df.filter("page_id = 5"),
        index_df.filter("page_id <> 3"),
        str(archive_dir),
    )
    assert to_multiset(pages_df) == {
        (5, "http://a.example/5", "revisit", None, None): 1
    }


def test_duplicate_ranges_are_split_across_reads_at_size_limit():
    assert [
        *map(len, coalesce_ranges([(7, 37)] * 8, max_gap_bytes=5, max_read_bytes=100))
    ] == [3, 3, 2]


def test_coalesces_only_nearby_ranges():
    byte_ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (40, 200), (200, 210)]
    expected = [byte_ranges[:3], byte_ranges[3:4], byte_ranges[4:5], byte_ranges[5:]]
    assert (
        list(coalesce_ranges(byte_ranges, max_gap_bytes=5, max_read_bytes=100))
        == expected
    )


def test_rejects_corrupt_records():
    record = build_page_record(
        {"page_id": 1, "url": "u", "payload": b"intact", "refers_to": None},
        "2023-07-30T00:00:00Z",
    )
    # The corrupt records are synthetic test data.
    for corrupt_record in (record.replace(b"intact", b"broken"), record[:-6], b"junk"):
        with pytest.raises(ValueError):
            parse_record(corrupt_record)


def test_empty_input_writes_empty_archive_and_overwrite_fails(spark, tmp_path):
    index_df = write_archives(make_df(spark, [], COLUMNS), str(tmp_path))
    assert read_pages(index_df, index_df, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, [], COLUMNS), str(tmp_path))


def test_round_trip_query_matches_definition(spark, small_tables):
    assert_matches_definition(
        warc_round_trip(spark, small_tables), "warc_round_trip", small_tables
    )
