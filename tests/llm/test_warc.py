"""Tests for WARC reading and writing. All pages are synthetic, and some archives are intentionally corrupted."""

import gzip
import io
import random

import pytest

from matchlytics.llm.warc import extract_pages, read_archives, write_archives
from matchlytics.llm.warc_format import GZIP_MAGIC, Archive, encode_member
from tests.builders import at, collect_sorted_rows
from tests.llm.corpora import LONG_TEXT, pages, generate_text


def member(block, level=6):
    return encode_member({"WARC-Type": "resource"}, block, level)


def read_in_ranges(data, split_bytes):
    """Read ``data`` split by split and return each record's block, or None for each corrupt region."""
    archive = Archive(io.BytesIO(data), len(data))
    splits = (
        (start, min(start + split_bytes, len(data)))
        for start in range(0, len(data), split_bytes)
    )
    members = (
        gzip_member for split in splits for gzip_member in archive.owned_by(*split)
    )
    return [
        block
        for gzip_member in members
        for block in [record.block for record in gzip_member.records] or [None]
    ]


@pytest.mark.parametrize("size", [1, 7, 300, 10**6])
def test_reads_each_record_exactly_once_for_any_split_size(size):
    nested = member(b"inner one") + member(b"inner two")
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        gzip.compress(b"not a record"),
        nested,
        b"\r\n\r\nWARC/1.1\r\n",
        nested,
    ]
    assert (
        read_in_ranges(b"".join(member(block, level=0) for block in blocks), size)
        == blocks
    )


def test_archive_nested_in_large_record_is_not_parsed_as_records():
    rng = random.Random(1)
    blocks = [
        b"first",
        b"".join(member(rng.randbytes(900)) for _ in range(300)),
        *(rng.randbytes(999),) * 200,
    ]
    assert read_in_ranges(b"".join(map(member, blocks)), 20_000) == blocks


@pytest.mark.parametrize("size", [11, 10**6])
def test_reports_corruption_and_continues_reading(size):
    data = b"junk" + member(b"a") + member(b"b")[:-5] + member(b"c") + member(b"d")[:30]
    assert read_in_ranges(data, size) == [None, b"a", None, b"c", None]


def test_single_gzip_member_archive_is_read_by_first_split():
    assert read_in_ranges(
        gzip.compress(gzip.decompress(member(b"a") + member(b"b"))), 9
    ) == [b"a", b"b"]


def test_pages_round_trip_across_multiple_files_and_splits(
    spark, tmp_path, either_join
):
    rows = [
        (n, f"http://h/{n}", f"<p>{generate_text(n % 25, 60)} é😀\r\n\r\n")
        for n in range(10, 70)
    ]
    rows += [
        (None, "http://h/é ?", "unnamed"),
        (1, None, None),
        (2, "u", ""),
        (3, "u", LONG_TEXT),
    ]
    rows += [(4, "u", "x")] * 2
    archive_dir = tmp_path / "web archive"
    write_archives(pages(spark, rows), str(archive_dir), file_bytes=3000)
    records_df = read_archives(spark, str(archive_dir), split_bytes=20_000)
    expected_df = pages(
        spark, [(n, url or "about:blank", html or "") for n, url, html in rows]
    )
    assert collect_sorted_rows(extract_pages(records_df)) == collect_sorted_rows(
        expected_df, "page_id", "url", "html"
    )
    counts_by_type = dict(records_df.groupBy("record_type").count().collect())
    assert counts_by_type == {
        "response": 30,
        "revisit": 36,
        "warcinfo": len(list(archive_dir.iterdir())),
    }


def test_revisit_refers_to_lowest_id_response_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    rows = [
        (2, "http://h/2", "shared"),
        (1, "http://h/1\r\nInjected: yes", "shared"),
        (3, "u", "x"),
        (4, "u", "x"),
    ]
    write_archives(
        pages(spark, rows), str(tmp_path), captured_at=at(), min_revisit_bytes=2
    )
    headers = {
        row.headers.get("warc-page-id"): row.headers
        for row in read_archives(spark, str(tmp_path)).collect()
    }
    assert [headers[page_id]["warc-type"] for page_id in "1234"] == [
        "response",
        "revisit",
        "response",
        "response",
    ]
    assert (
        headers["2"]["warc-refers-to"] == headers["1"]["warc-record-id"]
        and "injected" not in headers["1"]
    )
    assert headers["2"]["warc-date"] == "2024-03-04T00:00:00Z"
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.iterdir()
    )
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), str(tmp_path))


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).isEmpty()
