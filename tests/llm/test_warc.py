import base64
import gzip
import io
import re
from collections import defaultdict
from hashlib import sha1

import pyarrow as pa
import pytest

from mostrador.llm.jobs import archived_pages
from mostrador.llm.warc import (
    ArchiveConfig,
    describe_records,
    read_chunks,
    write_archives,
    write_chunks,
)
from mostrador.llm.warc_format import read_records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    read_input_rows,
    generate_text,
    has_same_rows,
    table,
    with_conflicting_columns,
)

# Synthetic pages, some of which mimic WARC record framing.
PAGES = [
    *((page_id, None, html) for page_id, html in EDGE_CASE_ROWS),
    (
        1,
        "http://example.com/a b\r\nWARC-Type: revisit/ñ",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ),
    (None, "http://example.com/nameless", "<p>hot</p>"),
    *((100 + i, f"http://example.com/{i}", "<p>hot</p>") for i in range(300)),
]
METADATA_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "intact",
]


def digest(payload):
    return base64.b32encode(sha1(payload).digest()).decode()


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    )


def make_paths_df(spark, *paths):
    return table(spark, [(f"file:{path}",) for path in paths], path=pa.string())


def brute_force(rows, min_revisit_bytes=0):
    ids_by_payload, expected = defaultdict(list), []
    for page_id, _, html in rows:
        ids_by_payload[(html or "").encode()].append(page_id)
    for payload, ids in ids_by_payload.items():
        ids.sort(key=lambda n: (n is not None, n), reverse=True)
        for rank, page_id in enumerate(ids):
            type_and_ref = (
                ("revisit", ids[0])
                if rank and len(payload) >= min_revisit_bytes
                else ("response", None)
            )
            expected.append(
                (page_id, len(payload), digest(payload), *type_and_ref, True)
            )
    return expected


@pytest.mark.parametrize("min_revisit_bytes", [0, 11])
def test_round_trip_matches_brute_force(spread_spark, tmp_path, min_revisit_bytes):
    config = ArchiveConfig(min_revisit_bytes, chunk_bytes=1001, file_bytes=9000)
    archives_df = write_archives(pages(spread_spark, PAGES), str(tmp_path), config)
    records_df = describe_records(read_chunks(archives_df))
    assert has_same_rows(
        records_df.select(METADATA_COLUMNS), brute_force(PAGES, min_revisit_bytes)
    )
    assert (
        records_df.select("record_id").distinct().count() == len(PAGES)
        and archives_df.count() > 5
    )
    assert (
        records_df.filter("page_id = 1").first().url
        == "http://example.com/a%20b%0D%0AWARC-Type:%20revisit/%C3%B1"
    )


def test_archived_pages_job_matches_brute_force(spark, data_root):
    expected = brute_force(
        read_input_rows(data_root, "pages", "page_id", "url", "html")
    )
    assert has_same_rows(archived_pages(spark, str(data_root / "sf0.01")), expected)


def test_chunks_have_bounded_size_and_cumulative_digests(spark, tmp_path):
    payload = ("ñ" + generate_text(1, 5000)).encode()
    archives_df = write_archives(
        pages(spark, [(1, "u", payload.decode())]),
        str(tmp_path),
        ArchiveConfig(chunk_bytes=777),
    )
    chunks = (
        read_chunks(archives_df, chunk_bytes=1000).orderBy("chunk_number").collect()
    )
    assert [chunk.data for chunk in chunks] == [
        payload[i : i + 1000] for i in range(0, len(payload), 1000)
    ]
    assert all(
        chunk.digest_so_far == digest(payload[: chunk.bytes_so_far]) for chunk in chunks
    )
    assert [chunk.is_last for chunk in chunks] == [False] * (len(chunks) - 1) + [True]

    (archive_path,) = tmp_path.glob("*.warc.gz")
    header, block = gzip.decompress(archive_path.read_bytes()).split(b"\r\n\r\n", 1)
    assert header.startswith(b"WARC/1.1\r\n") and block.endswith(
        b"\r\n\r\n" + payload + b"\r\n\r\n"
    )
    assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4


def test_reads_uncompressed_third_party_archives_and_reports_corruption(
    spark, tmp_path
):
    # Synthetic archive with a folded header, a mismatched digest and a dangling revisit record.
    archive = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Record-ID: <urn:a>\r\nWARC-Payload-Digest: sha1:AAAA\r\n"
        b"content-length: 5\r\n\r\nhello\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:b>\r\nWARC-Refers-To: <urn:z>\r\n"
        b"Content-Length: 0\r\n\r\n\r\n\r\n"
    )
    (tmp_path / "whole.warc").write_bytes(archive)
    (tmp_path / "cut.warc").write_bytes(archive[: archive.index(b"llo")])
    records_df = describe_records(
        read_chunks(make_paths_df(spark, tmp_path / "whole.warc"))
    ).select(METADATA_COLUMNS)
    dangling_revisit = (None, None, None, "revisit", None, None)
    assert has_same_rows(
        records_df,
        [(None, 5, digest(b"hello"), "resource", None, False), dangling_revisit],
    )
    with pytest.raises(Exception, match="cut.warc is damaged"):
        read_chunks(make_paths_df(spark, tmp_path / "cut.warc")).collect()


def response(block: bytes) -> bytes:
    headers = b"WARC-Type: response\r\nWARC-Date: 1970-01-01T00:01:00Z\r\nContent-Type: application/http\r\n"
    return b"WARC/1.0\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


def test_write_chunks_copies_filtered_records_exactly_and_rejects_missing_chunks(
    spark, tmp_path
):
    # Synthetic HTTP responses.
    records = [
        response(
            b"HTTP/1.1 200 OK\r\ncontent-type: video/mp4\r\nX-Own: kept\r\n\r\n"
            + bytes(range(256)) * 40
        ),
        response(b"HTTP/2 404\r\n\r\ngone"),
        response(b"HTTP/1.0 200 OK\r\nContent-Type: text/plain\r\n\r\n"),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    chunks_df = read_chunks(
        make_paths_df(spark, tmp_path / "crawl.warc"), chunk_bytes=1000
    )
    metadata_df = chunks_df.filter("is_last").selectExpr(
        "http_status", "content_type", "unix_seconds(captured_at)"
    )
    assert has_same_rows(
        metadata_df, [(200, "video/mp4", 60), (404, None, 60), (200, "text/plain", 60)]
    )

    write_chunks(
        chunks_df.filter("http_status = 200").repartition(3).cache(), f"{tmp_path}/copy"
    )
    (copy_path,) = tmp_path.glob("copy/*.warc.gz")
    assert gzip.decompress(copy_path.read_bytes()) == records[0] + records[2]
    for missing_chunk in (0, 4, 10):
        with pytest.raises(Exception, match="record 0 has a missing"):
            write_chunks(
                chunks_df.filter(f"chunk_number != {missing_chunk}"),
                f"{tmp_path}/without-{missing_chunk}",
            )


def test_unterminated_header_read_is_bounded():
    record = next(read_records(io.BytesIO(response(b"x" * (3 << 20))), 1 << 16))
    assert (
        len(record.head) < 2 << 20
        and [len(chunk[0]) for chunk in record.chunks] == [1 << 16] * 32
    )


def test_empty_table(spark, tmp_path):
    chunks_df = read_chunks(write_archives(pages(spark, []), f"{tmp_path}/pages"))
    assert (
        describe_records(chunks_df).collect()
        == write_chunks(chunks_df, f"{tmp_path}/copy").collect()
        == []
    )
