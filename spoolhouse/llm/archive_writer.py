"""Write web pages as WARC records inside ZIP packages (WACZ), deduplicating payloads."""

import hashlib
import json
import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolhouse.functions.identifiers import column
from spoolhouse.llm import arrays, warc
from spoolhouse.llm.archive_reader import locate
from spoolhouse.llm.frames import join_lookup_table, store, sanitize_text
from spoolhouse.sources.files import Folder
from spoolhouse.sources.scratch import ScratchFolder

PAGE_ID_HEADER = "Page-ID"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_PAGE_LIST = "pages/pages.jsonl"
_PAGE_LIST_HEADER = {"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}
# Cap the record count because each package's index is sorted in memory.
_RECORDS_PER_PACKAGE = 200_000
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]|^!")


class _Page(NamedTuple):
    """A page to write. ``response_id`` is the id of the page whose record contains the payload."""

    id: int | None
    response_id: int | None
    url: str
    payload: bytes


def write_packages(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    package_bytes: int = 2**30,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row, and return the ``path`` and number of ``records`` of each package.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    integer id becomes a response record and the rest become revisit records that refer to it.
    Smaller payloads and duplicates of a response's row are always written as responses. Null HTML
    becomes an empty payload, null ids rank lowest, and a missing URL becomes ``about:blank``.
    Spaces and control characters in URLs are percent-encoded. Other columns are ignored, and
    nothing is written for empty input.

    A failed task may leave an orphaned file. The returned DataFrame lists only packages from
    successful tasks, so use it instead of listing the output directory.
    """
    spark = pages_df.sparkSession
    location = Folder(pages_df.sparkSession, output_dir).location
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span] for batch in batches for span in arrays.spans(batch["payload"])
        )
        remaining_pages = (
            _Page(*row) for chunk in chunks for row in zip(*chunk.to_pydict().values())
        )
        for first_page in remaining_pages:
            path = f"{location}/{uuid.uuid4().hex}.wacz"
            record_count = _write_package(
                chain([first_page], remaining_pages), path, warc_date, package_bytes
            )
            yield pa.record_batch({"path": [path], "records": [record_count]})

    hashed_df = pages_df.select(
        column(id_column).cast("long").alias("id"),
        sanitize_text(url_column).alias("url"),
        F.coalesce(column(html_column).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    grouped_by_digest = hashed_df.where(
        F.length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    digest_counts_df = grouped_by_digest.agg(
        F.max("id").alias("response_id"), F.count("*").alias("copies")
    )
    with ScratchFolder(spark, "payloads") as scratch:
        duplicate_digests = store(
            digest_counts_df.where("copies > 1").drop("copies"), scratch
        )
        joined_df = join_lookup_table(
            hashed_df, duplicate_digests, ["digest"], spread_by=F.col("id"), how="left"
        )
        joined_df = joined_df.withColumn("response_id", F.coalesce("response_id", "id"))
        packages_df = joined_df.select(*_Page._fields).mapInArrow(
            write_partition, "path string, records long"
        )
        return store(packages_df).rows


def _write_package(
    pages: Iterator[_Page], location: str, warc_date: str, package_bytes: int
) -> int:
    """Write pages until the input is exhausted or the package is full; return the record count."""
    filesystem, path = locate(location)
    filesystem.create_dir(posixpath.dirname(path))
    index_lines = []
    page_entries = [_PAGE_LIST_HEADER]
    bytes_written = 0
    checksum = hashlib.sha256()
    with filesystem.open_output_stream(path) as stream, zipfile.ZipFile(
        stream, "w"
    ) as package:
        with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
            for page in pages:
                url = (
                    _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), page.url)
                    or "about:blank"
                )
                record, index_line = _build_record_and_index_line(
                    page, url, warc_date, offset=bytes_written
                )
                bytes_written += archive.write(record)
                checksum.update(record)
                index_lines.append(index_line)
                page_entries.append({"url": url, "ts": warc_date})
                if (
                    bytes_written >= package_bytes
                    or len(index_lines) == _RECORDS_PER_PACKAGE
                ):
                    break

        members = [(_ARCHIVE, bytes_written, checksum)]
        lines_by_member = {
            _INDEX: sorted(index_lines),
            _PAGE_LIST: (f"{json.dumps(entry)}\n" for entry in page_entries),
        }
        for name, lines in lines_by_member.items():
            content = "".join(lines).encode()
            package.writestr(name, content, zipfile.ZIP_DEFLATED, compresslevel=1)
            members.append((name, len(content), hashlib.sha256(content)))
        package.writestr("datapackage.json", _build_manifest(members, warc_date))
    return len(index_lines)


def _build_record_and_index_line(
    page: _Page, url: str, warc_date: str, offset: int
) -> tuple[bytes, str]:
    digest = f"sha1:{warc.payload_digest(page.payload)}"
    is_revisit = page.id != page.response_id

    def make_record_id(page_id: int | None) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {warc_date}').urn}>"
        )

    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page.id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page.response_id) if is_revisit else None,
        PAGE_ID_HEADER: page.id,
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEADER_TEMPLATE % len(page.payload) + (
        b"" if is_revisit else page.payload
    )
    record = warc.pack_record(headers, block)
    return record, warc.format_index_line(
        url,
        re.sub(r"\D", "", warc_date),
        mime="warc/revisit" if is_revisit else "text/html",
        status="200",
        digest=digest,
        offset=str(offset),
        length=str(len(record)),
        filename=posixpath.basename(_ARCHIVE),
    )


def _build_manifest(members: list[tuple], created_at: str) -> str:
    resources = [
        {
            "name": posixpath.basename(path),
            "path": path,
            "bytes": size,
            "hash": f"sha256:{checksum.hexdigest()}",
        }
        for path, size, checksum in members
    ]
    metadata = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": created_at,
    }
    return json.dumps(metadata | {"resources": resources}, indent=2)
