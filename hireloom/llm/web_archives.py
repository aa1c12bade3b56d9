"""Read and write web archives packaged as ZIP files (WACZ).

A package holds WARC files under ``archive/``, stored without ZIP compression, and CDXJ indexes under
``indexes/``. Reading takes two steps, so that Spark can filter or join the index in between:

    entries = read_index(list_packages(spark, folder)).where("mime = 'text/html'")
    records = read_warc_records(entries)

Packages are read in place: only the requested byte ranges are fetched, and a large package is split across
tasks. A corrupt package is never skipped; it fails the job with an error that includes its path.
"""

import hashlib
import json
import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hireloom.functions.text import digest, row_hash
from hireloom.llm import warc_records, zip_packages
from hireloom.llm.batches import MEBIBYTE, Batches, to_utf8
from hireloom.operators.lookup import Lookup
from hireloom.session import task_count
from hireloom.storage import task_files
from hireloom.storage.files import make_folder, qualify_path
from hireloom.storage.scratch import materialize
from hireloom.storage.table import Table

# Minimum payload size for deduplication. Smaller payloads are cheaper to store again than to look up.
REVISIT_BYTES = 1000

# Roll over to a new package at this size, or when the in-memory index reaches this many lines.
PACKAGE_BYTES = 1024 * MEBIBYTE
_PACKAGE_RECORDS = 250_000

# Records are assigned to tasks in ranges of READ_RANGE_BYTES. Reads are coalesced across gaps up to _GAP_BYTES.
READ_RANGE_BYTES = 2 * MEBIBYTE
_GAP_BYTES = 64 * 1024

_ARCHIVE = "data.warc.gz"
_PAGE_URN = "urn:hireloom:page:"

_INDEX_ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(
        ["package", "archive", "url", "timestamp", "mime", "digest"], pa.string()
    )
    | dict.fromkeys(["offset", "length"], pa.int64())
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(
        ["package", "record_id", "record_type", "url", "date", "refers_to"], pa.string()
    )
    | {"status": pa.int32(), "content_type": pa.string(), "digest": pa.string()}
    | {"payload_bytes": pa.int64(), "payload": pa.binary()}
)


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list ``*.wacz`` file paths in a ``package`` column, without reading file contents."""
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files.select(F.col("path").alias("package"))


def list_committed_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List the packages from the last successful ``write_pages``, excluding orphan files from failed tasks."""
    return Table(spark, f"{folder}/packages").read()


def read_index(packages: DataFrame) -> DataFrame:
    """Read the index entries of each distinct, non-null ``package``. ``offset`` is relative to the ZIP file's start."""
    paths = (
        packages.select("package")
        .dropna()
        .repartition(task_count(packages.sparkSession), "package")
        .distinct()
    )
    return paths.mapInArrow(_read_indexes, from_arrow_schema(_INDEX_ENTRY_SCHEMA))


def read_warc_records(
    entries: DataFrame, stretch_bytes: int = READ_RANGE_BYTES
) -> DataFrame:
    """Read the WARC record at each ``package, offset, length``, skipping rows where any of these is null."""
    ranges = entries.select("package", "offset", "length").dropna()
    partitioned = ranges.repartition(
        task_count(entries.sparkSession),
        "package",
        F.expr(f"offset DIV {stretch_bytes}"),
    )
    sorted_ranges = partitioned.sortWithinPartitions("package", "offset", "length")
    return sorted_ranges.mapInArrow(
        partial(_read_ranges, stretch_bytes), from_arrow_schema(_RECORD_SCHEMA)
    )


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = REVISIT_BYTES,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row and return the packages. ``captured_at`` is in UTC.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is
    written as a response and the others as revisits of it. A null html becomes an empty payload, and a null
    or empty url becomes ``about:blank``. A page without an id is identified by a content hash and is never
    the target of a revisit. Duplicate rows produce duplicate records, and other columns are ignored.
    """
    spark = pages.sparkSession
    folder = qualify_path(pages.sparkSession, folder)
    payloads = pages.select("page_id", "url", to_utf8("html").alias("payload"))
    # SHA-1 collisions can be forged, so it is only written as metadata and not used as the deduplication key.
    keyed = payloads.withColumn(
        "key", F.when(F.length("payload") >= min_revisit_bytes, digest("payload"))
    )
    groups = keyed.groupBy("key").agg(
        F.max("page_id").alias("original"), F.count("key").alias("copies")
    )
    originals = Lookup(materialize(groups.where("copies > 1").drop("copies")), ["key"])
    fallback_id = F.concat(F.lit("sha256-"), F.hex(row_hash("url", "payload")))
    is_original = F.col("page_id").eqNullSafe(F.col("original"))
    records = originals.join(keyed).select(
        F.concat(
            F.lit(_PAGE_URN), F.coalesce(F.col("page_id").cast("string"), fallback_id)
        ).alias("record_id"),
        F.when(
            ~is_original, F.concat(F.lit(_PAGE_URN), F.col("original").cast("string"))
        ).alias("refers_to"),
        F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank")).alias("url"),
        F.concat(F.lit("sha1:"), F.sha1("payload")).alias("digest"),
        F.length("payload").alias("payload_bytes"),
        "payload",
    )
    make_folder(spark, folder)
    write_partition = partial(_write_packages, folder, captured_at, package_bytes)
    Table(spark, f"{folder}/packages").replace(
        records.mapInArrow(write_partition, "package string, records bigint")
    )
    return list_committed_packages(spark, folder)


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the ``page_id`` from a record id generated by ``write_pages``. Return null for any other id."""
    return F.regexp_extract(record_id, rf"^{_PAGE_URN}(-?\d+)$", 1).try_cast("bigint")


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    try:
        with task_files.open_random_access(package) as file:
            yield file
    except (ValueError, KeyError, struct.error, zlib.error) as exc:
        raise ValueError(f"cannot read the package {package}: {exc}") from exc


def _read_indexes(batches: Batches) -> Batches:
    for package in chain.from_iterable(
        batch["package"].to_pylist() for batch in batches
    ):
        with _open_package(package) as file:
            for entries in batched(_entries(file), 10_000):
                yield pa.RecordBatch.from_pylist(
                    [entry | {"package": package} for entry in entries],
                    _INDEX_ENTRY_SCHEMA,
                )


def _entries(file: pa.NativeFile) -> Iterator[dict]:
    members = [
        member
        for member in zip_packages.read_directory(file)
        if not member.name.endswith("/")
    ]
    archives = {
        member.name: member for member in members if member.name.startswith("archive/")
    }
    data_offsets = {
        name: zip_packages.read_data_offset(file, member)
        for name, member in archives.items()
    }
    indexes = [
        member
        for member in members
        if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    if archives and not indexes:
        raise ValueError("it has no index")
    for index in indexes:
        chunks = zip_packages.read_member(file, index)
        for line in _iter_lines(
            zip_packages.inflate(chunks, zip_packages.GZIP)
            if index.name.endswith(".gz")
            else chunks
        ):
            if not line.strip() or line.startswith(b"!meta "):
                continue
            entry = warc_records.parse_index_line(line)
            archive = archives[
                posixpath.join("archive", entry["filename"].removeprefix("archive/"))
            ]
            offset = int(entry["offset"])
            length = int(entry["length"])
            if archive.method != zip_packages.STORED:
                raise ValueError(
                    f"{archive.name} is compressed by ZIP, so its records have no byte ranges"
                )
            if not 0 <= offset < offset + length <= archive.stored_size:
                raise ValueError(f"its index points outside {archive.name}")
            yield entry | {
                "archive": archive.name,
                "offset": data_offsets[archive.name] + offset,
                "length": length,
            }


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_ranges(stretch_bytes: int, batches: Batches) -> Batches:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for package, entries in groupby(rows, itemgetter("package")):
        with _open_package(package) as file:
            for group in _coalesce_ranges(
                ((row["offset"], row["offset"] + row["length"]) for row in entries),
                stretch_bytes,
            ):
                base_offset = group[0][0]
                data = file.read_at(
                    max(end for _, end in group) - base_offset, base_offset
                )
                records = [
                    _parse_stored_record(data[start - base_offset : end - base_offset])
                    | {"package": package}
                    for start, end in group
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]], stretch_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted byte ranges that are close enough to fetch in a single read."""
    group = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > _GAP_BYTES
            or end - group[0][0] > stretch_bytes
            or len(group) == 4096
        ):
            yield group
            group = []
        group.append((start, end))
    yield group


def _parse_stored_record(data: bytes) -> dict:
    is_uncompressed = data.startswith(b"WARC/")
    return warc_records.parse_record(
        data if is_uncompressed else zlib.decompress(data, zip_packages.GZIP)
    )


def _write_packages(
    folder: str, captured_at: datetime, package_bytes: int, batches: Batches
) -> Batches:
    """Write a partition to uniquely named packages, so a task retry can't overwrite another attempt's output."""
    pages = (
        page
        for batch in batches
        for i in range(0, len(batch), 256)
        for page in batch[i : i + 256].to_pylist()
    )
    for first_page in pages:
        package = f"{folder}/{uuid.uuid4().hex}.wacz"
        with task_files.create(package) as file:
            record_count = _write_package(
                file, chain([first_page], pages), captured_at, package_bytes
            )
        yield pa.record_batch({"package": [package], "records": [record_count]})


def _write_package(
    file: pa.NativeFile,
    pages: Iterator[dict],
    captured_at: datetime,
    package_bytes: int,
) -> int:
    """Write pages up to the package's size or record limit, and return the number written."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    writer = zip_packages.ZipWriter(file)
    index = []
    resources = []

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            record = zlib.compress(
                warc_records.build_page_record(page, date),
                level=3,
                wbits=zip_packages.GZIP,
            )
            index.append(
                warc_records.format_index_line(
                    page, timestamp, _ARCHIVE, offset, len(record)
                )
            )
            offset += len(record)
            yield record
            if offset >= package_bytes or len(index) == _PACKAGE_RECORDS:
                return

    def iter_page_lines() -> Iterator[bytes]:
        yield b'{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}\n'
        for line in index:
            yield json.dumps(
                {"url": warc_records.parse_index_line(line)["url"], "ts": date}
            ).encode() + b"\n"

    def track_resource(path: str, chunks: Iterable[bytes]) -> Iterator[bytes]:
        checksum, size = hashlib.sha256(), 0
        for chunk in chunks:
            checksum.update(chunk)
            size += len(chunk)
            yield chunk
        metadata = {"hash": f"sha256:{checksum.hexdigest()}", "bytes": size}
        resources.append({"name": posixpath.basename(path), "path": path} | metadata)

    def add_resource(path: str, chunks: Iterable[bytes]) -> None:
        writer.add(path, track_resource(path, chunks))

    add_resource(f"archive/{_ARCHIVE}", iter_records())
    add_resource("indexes/index.cdxj", sorted(index))
    add_resource("pages/pages.jsonl", iter_page_lines())
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": date,
        "resources": resources,
    }
    writer.add("datapackage.json", [json.dumps(manifest).encode()])
    writer.finish()
    return len(index)
