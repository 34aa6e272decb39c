"""Read web archives packaged as ZIP files (WACZ) without extracting them.

A package contains WARC files as stored (uncompressed) members under ``archive/``, and CDXJ indexes
under ``indexes/``. The ZIP central directory and an index line together give a record's byte range
in the package. The index is a DataFrame, so filtering it prunes the byte ranges to read, and many
tasks can read one large package in parallel.

Tasks open packages through Arrow filesystems: local or mounted directories, HDFS, S3 and GCS.
"""

import gzip
import posixpath
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spoolhouse.llm import warc, zip_directory
from spoolhouse.llm.frames import shuffle_partitions, store
from spoolhouse.operators.joins import salted_join

INDEX_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "member": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "mime": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "status": pa.int32(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)

_READ_RANGE_BYTES = 4 * 2**20
_BATCH_BYTES = 8 * 2**20
_BATCH_ROWS = 5000


def list_packages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.wacz`` file in a directory."""
    reader = spark.read.options(pathGlobFilter="*.wacz", recursiveFileLookup=True)
    return reader.load(input_dir, "binaryFile").select("path")


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return one ``INDEX_SCHEMA`` row per record, with its byte range, for each package ``path``.

    Null paths, duplicate paths and other columns are ignored. Empty input produces empty output.
    If a package is corrupt, has no index or uses ZIP compression for its archives, the job fails
    with an error that names the package.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return _to_record_batches(
            (entry for path in paths for entry in _read_index_entries(path)),
            INDEX_SCHEMA,
        )

    paths_df = packages_df.select("path").dropna().distinct()
    num_partitions = shuffle_partitions(packages_df.sparkSession)
    return paths_df.repartition(num_partitions, "path").mapInArrow(
        read_partition, from_arrow_schema(INDEX_SCHEMA)
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Read each index row's byte range into one ``RECORD_SCHEMA`` row.

    ``payload_digest`` is computed from the bytes read. ``error`` is set if a record is corrupt or
    its SHA-1 doesn't match the declared digest. Revisit records have no payload or digest of their
    own; see :func:`resolve_revisits`.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_ranges = (
            byte_range
            for batch in batches
            for byte_range in zip(*batch.to_pydict().values())
        )
        return _to_record_batches(_read_ranges(byte_ranges), RECORD_SCHEMA)

    # Set the partition count explicitly, or Spark would derive it from the small size of the index.
    num_partitions = shuffle_partitions(index_df.sparkSession)
    offset_bucket = F.expr(f"offset div {_READ_RANGE_BYTES}")
    ranges_df = (
        index_df.select("path", "offset", "length")
        .dropna()
        .repartition(num_partitions, "path", offset_bucket)
    )
    sorted_df = ranges_df.sortWithinPartitions("path", "offset")
    return sorted_df.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def resolve_revisits(records_df: DataFrame, columns: list[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that contains the payload.

    For a revisit this is the referenced record, or null if that record is missing. For any other
    record it is the record itself. The input is materialized, so select only what you need first.
    """
    materialized_df, row_count, _ = store(records_df.drop("original"))
    is_revisit = F.col("record_type") == "revisit"
    original_struct = F.struct(*columns)
    non_revisits_df = materialized_df.where(
        ~is_revisit | F.isnull("record_type")
    ).withColumn("original", original_struct)
    grouped_by_id = non_revisits_df.groupBy(F.col("record_id").alias("refers_to"))
    originals_df = grouped_by_id.agg(F.first("original").alias("original"))
    revisits_df = materialized_df.where(is_revisit)
    resolved_df = salted_join(
        revisits_df, originals_df, ["refers_to"], "left", row_count=row_count
    )
    return non_revisits_df.unionByName(resolved_df)


def locate(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Hadoop-style location to an Arrow filesystem and path."""
    uri = location if location.startswith("/") else quote(location, ":/@")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _open_input_file(location: str) -> pa.NativeFile:
    filesystem, path = locate(location)
    return filesystem.open_input_file(path)


def _read_index_entries(path: str) -> Iterator[dict]:
    try:
        with _open_input_file(path) as file:
            members = zip_directory.read_directory(file).values()
            archives = {
                posixpath.basename(member.name): (
                    member,
                    zip_directory.data_offset(file, member),
                )
                for member in members
                if member.name.startswith("archive/")
                and member.method == zip_directory.STORED
            }
            for entry in map(warc.parse_index_line, _read_index_lines(file, members)):
                if (name := posixpath.basename(entry["filename"])) not in archives:
                    raise ValueError(f"{name} is not a stored member")
                member, data_start = archives[name]
                offset, length = int(entry["offset"]), int(entry["length"])
                if not 0 <= offset <= offset + length <= member.size:
                    raise ValueError(f"an index entry lies outside {name}")
                record_location = {
                    "path": path,
                    "member": member.name,
                    "offset": data_start + offset,
                }
                yield entry | record_location | {"length": length}
    except (ValueError, KeyError) as exc:
        raise ValueError(f"{path} can't be read: {exc}") from exc


def _read_index_lines(
    file: pa.NativeFile, members: Iterable[zip_directory.Member]
) -> Iterator[bytes]:
    indexes = [
        member
        for member in members
        if member.name.startswith("indexes/")
        and member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    if not indexes:
        raise ValueError("it has no index")
    for member in indexes:
        stream = zip_directory.open_member(file, member)
        lines = gzip.open(stream) if member.name.endswith(".gz") else stream
        yield from (
            line for line in lines if line.strip() and not line.startswith(b"!")
        )


def _read_ranges(byte_ranges: Iterable[tuple[str, int, int]]) -> Iterator[dict]:
    for path, file_ranges in groupby(byte_ranges, key=itemgetter(0)):
        with _open_input_file(path) as file:
            for range_group in _group_contiguous_ranges(file_ranges):
                start = range_group[0][0]
                data = file.read_at(sum(range_group[-1]) - start, start)
                for offset, length in range_group:
                    record = data[offset - start : offset - start + length]
                    yield {
                        "path": path,
                        "offset": offset,
                        **_parse_record_fields(record),
                    }


def _group_contiguous_ranges(
    byte_ranges: Iterable[tuple[str, int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group contiguous byte ranges so that each group can be fetched in a single read."""
    range_group = []
    for _, offset, length in byte_ranges:
        if range_group and (
            offset != sum(range_group[-1])
            or offset - range_group[0][0] > _READ_RANGE_BYTES
        ):
            yield range_group
            range_group = []
        range_group.append((offset, length))
    yield range_group


def _parse_record_fields(data: bytes) -> dict:
    try:
        record = warc.unpack_record(data)
        status, payload = record.status_and_payload()
    except ValueError as exc:
        return {"error": str(exc)}
    get_header = record.headers.get
    fields = {
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "url": get_header("warc-target-uri"),
        "refers_to": get_header("warc-refers-to"),
        "headers": record.headers,
        "status": status,
    }
    if get_header("warc-type") == "revisit":
        return fields
    digest = warc.payload_digest(payload)
    algorithm, _, expected_digest = (
        get_header("warc-payload-digest", "").upper().partition(":")
    )
    digest_mismatch = (
        algorithm == "SHA1"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    )
    error = "the payload does not match its digest" if digest_mismatch else None
    return fields | {"payload": payload, "payload_digest": digest, "error": error}


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("payload", b""))
        if batch_bytes >= _BATCH_BYTES or len(batch) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
