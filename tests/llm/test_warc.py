"""Round-trip tests for writing and reading WARC archives. All pages are synthetic."""

import gzip
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, collect_records
from tests.support import collect_multiset, create_df
from tunelake.llm import warc

PAGES_SCHEMA = "page_id long, url string, html string, size string"
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <a>\r\nContent-Length: 4\r\n\r\n"
    b"info\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID:\r\n <b>\r\nContent-Length: 24\r\n"
    b"Content-Type: application/http\r\n\r\nHTTP/1.0 200 OK\r\n\r\nhello\r\n\r\n"
)


def test_chunks_reassemble_payload_and_include_running_digest(spark, tmp_path):
    htmls = [None, "", "\r\n\r\nWARC/1.1\r\n", "x" * 1000, "é😀\0" * 100_000]
    rows = [
        (i, "http://a.test/é\r\nWARC-Type: x" if i else None, html)
        for i, html in enumerate(htmls)
    ]
    archives = warc.write_pages(
        create_df(spark, PAGES_SCHEMA, rows), f"{tmp_path}/a b", chunk_bytes=777
    )
    chunks = sorted(
        collect_records(warc.read_chunks(archives, 500)),
        key=lambda chunk: chunk["chunk_no"],
    )
    assert {chunk["record_type"] for chunk in chunks} == {"response"}
    for i, html in enumerate(htmls):
        page_chunks = [chunk for chunk in chunks if chunk["page_id"] == str(i)]
        assert b"".join(chunk["data"] for chunk in page_chunks) == (html or "").encode()
        assert [chunk["is_last"] for chunk in page_chunks] == [False] * (
            len(page_chunks) - 1
        ) + [True]
        digest = sha256()
        for chunk in page_chunks:
            digest.update(chunk["data"])
            assert (
                chunk["digest_so_far"] == digest.hexdigest()
                and len(chunk["data"]) <= 500
            )


def test_large_duplicate_payloads_are_written_as_revisit_records(cluster, tmp_path):
    large, small = "é" * 50, "s" * 99
    rows = [(5, "u", large), (3, "u", large), (3, "u", large), (None, "u", large)]
    rows += [(1, "u", small), (2, "u", small)]
    warc.write_pages(create_df(cluster, PAGES_SCHEMA, rows), str(tmp_path))
    contents = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert contents.count(large.encode()) == 2 and contents.count(b"WARC/1.1\r\n") == 6

    # Simulate a partial file left behind by a lost executor.
    (tmp_path / "pages-lost.warc.gz").write_bytes(gzip.compress(contents)[:100])
    index = warc.index_records(
        warc.read_chunks(warc.list_committed_archives(cluster, str(tmp_path)))
    )
    actual = index.select("page_id", "record_type", "original_page_id", "payload_bytes")
    assert collect_multiset(actual) == Counter(
        [("3", "response", None, 100)] * 2
        + [("5", "revisit", "3", 100), (None, "revisit", "3", 100)]
        + [("1", "response", None, 99), ("2", "response", None, 99)]
    )
    assert all(row["intact"] for row in collect_records(index))


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(THIRD_PARTY_WARC)
    chunks = collect_by_id(
        warc.read_chunks(warc.find_archives(spark, str(tmp_path))), "record_id"
    )
    payloads = {record_id: chunk["data"] for record_id, chunk in chunks.items()}
    assert payloads == {"<a>": b"info", "<b>": b"hello"}


def test_filtered_records_are_rewritten_byte_for_byte(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(THIRD_PARTY_WARC * 2)
    chunks = warc.read_chunks(warc.find_archives(spark, str(tmp_path)), chunk_bytes=2)
    responses = chunks.filter("record_type = 'response'")
    warc.write_chunks(responses.union(responses).orderBy("data"), f"{tmp_path}/kept")
    contents = (
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("kept/*.warc.gz")
    )
    assert (
        b"".join(contents)
        == THIRD_PARTY_WARC[THIRD_PARTY_WARC.rindex(b"WARC/1.0") :] * 2
    )
    assert warc.write_chunks(chunks.limit(0), f"{tmp_path}/none").count() == 0


# Simulate corruption by dropping or modifying chunks.
@pytest.mark.parametrize(
    "damage",
    [
        lambda chunks: chunks.filter("chunk_no != 1"),
        lambda chunks: chunks.filter("NOT is_last"),
        lambda chunks: chunks.withColumn("data", F.lit(b"??")),
    ],
    ids=["gap", "cut", "changed"],
)
def test_writing_corrupt_record_raises(spark, tmp_path, damage):
    (tmp_path / "crawl.warc").write_bytes(THIRD_PARTY_WARC)
    chunks = warc.read_chunks(warc.find_archives(spark, str(tmp_path)), chunk_bytes=2)
    with pytest.raises(
        Exception, match="record 1 of .*crawl.warc has a missing or changed chunk"
    ):
        warc.write_chunks(damage(chunks.filter("record_no = 1")), f"{tmp_path}/kept")


def test_reading_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(THIRD_PARTY_WARC[:-7])
    with pytest.raises(Exception, match="cut.warc: it ends inside a record"):
        collect_records(warc.read_chunks(warc.find_archives(spark, str(tmp_path))))


def test_empty_input_writes_no_archives_or_records(spark, tmp_path):
    archives = warc.write_pages(create_df(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert warc.index_records(warc.read_chunks(archives)).count() == 0
    assert not list(tmp_path.glob("*.warc.gz"))
