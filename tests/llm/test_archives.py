"""Tests for web archives in ZIP packages: round trips and compatibility with other tools."""

import gzip
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from spoolhouse.llm import warc, zip_directory
from spoolhouse.llm.archive_reader import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from spoolhouse.llm.archive_writer import write_packages
from tests.llm.corpus import make_edge_case_rows, with_conflicting_columns
from tests.support import sort_rows, collect_sorted

PAGE_SCHEMA = "page_id long, url string, html string"
PAGE_ID_EXPR = "bigint(headers['page-id']) AS page_id"


def read_back(packages):
    records = read_records(read_index(packages)).selectExpr("*", PAGE_ID_EXPR)
    return resolve_revisits(records, ["page_id", "payload"]).selectExpr(
        "page_id",
        "string(original.payload)",
        "record_type",
        "original.page_id AS holder",
        "error",
    )


def make_warc_record(record_type: str, block: bytes, *headers: str) -> bytes:
    header_lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        *headers,
        f"content-length: {len(block)}",
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def write_external_package(
    path: Path, archives: dict[str, list[bytes]], compression=zipfile.ZIP_STORED
):
    """Write a package containing the given archives and a gzipped index."""
    index_lines = ['!meta 0 {"format": "made up"}']
    with zipfile.ZipFile(path, "w") as package:
        for name, records in archives.items():
            package.writestr(f"archive/{name}", b"".join(records), compression)
            for i, record in enumerate(records):
                byte_range = {
                    "offset": sum(map(len, records[:i])),
                    "length": len(record),
                }
                fields = {"url": f"{name}/{i}", "filename": name, **byte_range}
                index_lines.append(f"key 20250101000000 {json.dumps(fields)}")
        blocks = [gzip.compress(f"{line}\n".encode()) for line in index_lines]
        package.writestr("indexes/index.cdx.gz", b"".join(blocks))


@pytest.mark.parametrize("zip64_from", [2**31, 40, 0])
def test_zip_directory_matches_stdlib(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {"empty": b"", "größe.txt": b"abc" * 900_000, "small": b"PK\x05\x06"}
    with zipfile.ZipFile(stream := io.BytesIO(), "w") as package:
        for i, (name, content) in enumerate(contents.items()):
            package.writestr(
                name, content, [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED][i % 2]
            )
        package.comment = (
            b"a comment with PK\x05\x06 like an end record, and more after it"
        )
    assert (b"PK\x06\x06" in stream.getvalue()) == (zip64_from < 2**31)

    file = pa.BufferReader(stream.getvalue())
    members = zip_directory.read_directory(file)
    assert list(members.values()) == [
        (
            info.filename,
            info.compress_type,
            info.CRC,
            info.file_size,
            info.compress_size,
            info.header_offset,
        )
        for info in package.infolist()
    ]
    assert {
        n: zip_directory.open_member(file, m).read() for n, m in members.items()
    } == contents


def test_rejects_corrupt_zip_files():
    with zipfile.ZipFile(stream := io.BytesIO(), "w") as package:
        package.writestr("name", b"content")
    # Intentionally corrupt a valid ZIP file in several ways.
    valid_zip = stream.getvalue()
    for corrupt_zip in (
        b"",
        valid_zip[:-1],
        valid_zip[9:],
        valid_zip.replace(b"PK\x01\x02", b"PK\x01\x03"),
    ):
        with pytest.raises(ValueError):
            zip_directory.read_directory(pa.BufferReader(corrupt_zip))
    tampered_file = pa.BufferReader(valid_zip.replace(b"content", b"contest"))
    with pytest.raises(ValueError, match="checksum"):
        zip_directory.open_member(
            tampered_file, zip_directory.read_directory(tampered_file)["name"]
        ).read()


def test_edge_case_pages_round_trip(frame, tmp_path, either_join):
    # The last page intentionally mimics a WARC record boundary.
    texts = [
        *make_edge_case_rows(),
        (50, "no id"),
        (51, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    ]
    urls = [
        None,
        "",
        "!",
        "http://example.com/a b\r\nWARC-Type: revisit",
        "https://例え.example/?q",
    ]
    pages = [(page_id, urls[i % 5], html) for i, (page_id, html) in enumerate(texts)]
    output_dir = str(tmp_path / "100% archived")
    packages = write_packages(
        with_conflicting_columns(frame, pages, PAGE_SCHEMA),
        output_dir,
        package_bytes=400,
    )

    original_ids = {"": 1, "no id": 50}
    expected = [
        (page_id, html or "", original_ids.get(html or "", page_id))
        for page_id, html in texts
    ]
    assert collect_sorted(read_back(packages)) == sort_rows(
        (
            page_id,
            html,
            "response" if page_id == original_id else "revisit",
            original_id,
            None,
        )
        for page_id, html, original_id in expected
    )
    assert sum(row.records for row in packages.collect()) == len(pages)
    for path in Path(output_dir).iterdir():
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )


def test_payload_deduplication_respects_min_revisit_bytes(
    frame, tmp_path, tiny_hot_keys
):
    pages = [
        (page_id, None, "long enough" if page_id % 2 else "tiny")
        for page_id in range(90)
    ]
    packages = write_packages(
        frame(pages, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes=5
    )
    original_ids = collect_sorted(read_back(packages), "page_id", "holder")
    assert original_ids == [
        (page_id, 89 if page_id % 2 else page_id) for page_id in range(90)
    ]


def test_reads_external_package_and_reports_corrupt_records(spark, tmp_path):
    http_headers = b"HTTP/1.1 404 No\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunked = http_headers + b"2;x\r\nab\r\n1\r\nc\r\n0\r\n\r\n"
    response = make_warc_record(
        "response", chunked, "Content-Type:\r\n application/http"
    )
    # These three records are intentionally corrupt.
    corrupt_records = [
        make_warc_record(
            "resource",
            b"changed",
            f"WARC-Payload-Digest: sha1:{warc.payload_digest(b'')}",
        ),
        make_warc_record("resource", b"cut short")[:-9],
        gzip.compress(response)[:-5],
    ]
    plain_warc_records = [make_warc_record("resource", b"\xff"), *corrupt_records]
    archives = {"a.warc.gz": [gzip.compress(response)], "b.warc": plain_warc_records}
    write_external_package(tmp_path / "foreign one.wacz", archives)

    index = read_index(list_packages(spark, str(tmp_path)))
    records = read_records(index).orderBy("offset").collect()
    assert [(row.status, row.payload) for row in records[:2]] == [
        (404, b"abc"),
        (None, b"\xff"),
    ]
    assert [row.error is None for row in records] == [True, True, False, False, False]
    assert collect_sorted(read_records(index.where("url = 'b.warc/0'")), "payload") == [
        (b"\xff",)
    ]


def test_rejects_deflated_archive_with_package_name_in_error(spark, tmp_path):
    archives = {"a.warc": [make_warc_record("resource", b"x")]}
    write_external_package(tmp_path / "squeezed.wacz", archives, zipfile.ZIP_DEFLATED)
    with pytest.raises(
        Exception, match="squeezed.wacz can't be read: a.warc is not a stored"
    ):
        read_index(list_packages(spark, str(tmp_path))).collect()


def test_empty_input_writes_no_packages(frame, tmp_path):
    packages = write_packages(frame([], PAGE_SCHEMA), str(tmp_path / "none"))
    assert (
        read_back(packages.unionByName(frame([(None, 0)], packages.schema))).collect()
        == []
    )
    assert not (tmp_path / "none").exists()
