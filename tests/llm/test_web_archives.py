"""All pages and URLs in these tests are synthetic, and the malformed packages are intentionally invalid."""

import gzip
import hashlib
import io
import json
import zipfile
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from hireloom.llm import zip_packages
from hireloom.llm.tables import PAGES
from hireloom.llm.web_archives import (
    list_packages,
    extract_page_id,
    read_index,
    read_warc_records,
    write_pages,
)
from tests.comparing import assert_same_rows, values
from tests.llm.corpus import generate_text, with_extra_columns

CAPTURE_TIME = datetime(2026, 10, 5)
LARGE, SMALL = "é" * 500, "x" * 999


def write_third_party_package(
    path, index_name="index.cdx", archive_method=zipfile.ZIP_STORED, shift=0
):
    """Write a WACZ package that mimics third-party output, with one uncompressed and one gzipped WARC file."""
    lines = []
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as package:
        for name, compress in ("plain.warc", bytes), ("packed.warc.gz", gzip.compress):
            header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n <urn:{name}>\r\nContent-Length: 5"
            record = compress(f"{header}\r\n\r\nhello\r\n\r\n".encode())
            package.writestr(f"archive/{name}", b"unindexed" + record, archive_method)
            lines.append(
                f"key 2026 {json.dumps({'filename': name, 'offset': str(9 + shift), 'length': len(record)})}"
            )
        index = [f"{line}\n".encode() for line in ["!meta 0 {}", *lines]]
        package.writestr(
            f"indexes/{index_name}",
            b"".join(map(gzip.compress, index) if ".gz" in index_name else index),
        )


def test_pages_round_trip(spark, tmp_path, large_plans):
    pages = [
        (1, "https://a.example/x y\r\nWARC-Type: forged", LARGE),
        (3, None, LARGE),
        (3, None, LARGE),
        (-2, "", LARGE),
        (None, "https://b.example/é", LARGE),
        (4, "https://c.example", SMALL),
        (5, "https://c.example", SMALL),
        (6, "u", None),
        (7, "u", "\r\n\r\nWARC/1.1\r\n\r\nPK\x05\x06"),
        (8, "u", generate_text(0, 600_000)),
        (None, None, None),
    ]
    pages_df = with_extra_columns(
        spark.createDataFrame(pages, PAGES.schema), ["key", "payload", "original"]
    )
    write_pages(pages_df, str(tmp_path / "with space"), CAPTURE_TIME, package_bytes=600)
    records_df = read_warc_records(
        read_index(list_packages(spark, str(tmp_path / "with space"))),
        stretch_bytes=500,
    )
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 3, None)
            if html == LARGE and page_id != 3
            else ("response", None, payload)
        )
        expected.append(
            (
                page_id,
                len(payload),
                f"sha1:{hashlib.sha1(payload).hexdigest()}",
                *record_fields,
            )
        )
    columns = (
        extract_page_id("record_id"),
        "payload_bytes",
        "digest",
        "record_type",
        extract_page_id("refers_to"),
        "payload",
    )
    assert_same_rows(records_df.select(*columns).collect(), expected)


def test_package_is_readable_by_standard_tools_and_supports_index_filtering(
    spark, tmp_path
):
    pages = [
        (page_id, f"https://site.example/{page_id}", generate_text(page_id, 30))
        for page_id in range(50)
    ]
    packages_df = write_pages(
        spark.createDataFrame(pages, PAGES.schema).coalesce(1),
        str(tmp_path),
        CAPTURE_TIME,
    )
    (path,) = tmp_path.glob("*.wacz")
    with zipfile.ZipFile(path) as package:
        assert (
            gzip.decompress(package.read("archive/data.warc.gz")).count(
                b"WARC-Type: response"
            )
            == 50
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
            )
    filtered_index_df = read_index(packages_df.union(packages_df)).filter(
        "url LIKE '%/17'"
    )
    assert values(read_warc_records(filtered_index_df), "status", "payload") == [
        (200, generate_text(17, 30).encode())
    ]


def test_reads_third_party_packages(spark, tmp_path):
    write_third_party_package(tmp_path / "a.wacz")
    write_third_party_package(tmp_path / "b.wacz", "index.cdx.gz")
    records_df = read_warc_records(read_index(list_packages(spark, str(tmp_path))))
    expected = [("urn:packed.warc.gz", b"hello"), ("urn:plain.warc", b"hello")]
    assert values(records_df, "url", "payload") == sorted(2 * expected)


@pytest.mark.parametrize(
    ("damage", "reason"),
    [
        ({"archive_method": zipfile.ZIP_DEFLATED}, "compressed by ZIP"),
        ({"shift": 1}, "points outside"),
        ({"index_name": "notes.txt"}, "no index"),
    ],
)
def test_malformed_package_error_includes_filename(spark, tmp_path, damage, reason):
    write_third_party_package(tmp_path / "bad.wacz", **damage)
    with pytest.raises(PythonException, match=f"bad.wacz: .*{reason}"):
        read_index(list_packages(spark, str(tmp_path))).collect()


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 100])
def test_reads_central_directory_with_and_without_zip64(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {"small": b"s", "größer": b"x" * 500, "late": b"", "later": b"y" * 500}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = (
            b"PK\x05\x06 is no end record here, though long enough for one"
        )
        for name, content in contents.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name == "later" else zipfile.ZIP_STORED,
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_from == 100)
    file = pa.BufferReader(buffer.getvalue())
    members = zip_packages.read_directory(file)
    assert {
        member.name: b"".join(zip_packages.read_member(file, member))
        for member in members
    } == contents
    with pytest.raises(ValueError, match="checksum"):
        list(
            zip_packages.read_member(
                pa.BufferReader(buffer.getvalue().replace(b"xx", b"xz")), members[1]
            )
        )
    with pytest.raises(ValueError, match="no ZIP end record"):
        zip_packages.read_directory(pa.BufferReader(buffer.getvalue()[:-1]))


def test_empty_input_writes_no_packages(spark, tmp_path):
    packages_df = write_pages(
        spark.createDataFrame([], PAGES.schema), str(tmp_path), CAPTURE_TIME
    )
    assert read_warc_records(read_index(packages_df)).isEmpty()
    assert not list(tmp_path.glob("*.wacz"))
