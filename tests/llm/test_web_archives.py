import base64
import gzip
import hashlib
import io
import json
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coinstrata.llm import queries, warc, web_archives
from coinstrata.llm.corpus import PAGES_SCHEMA
from coinstrata.llm.zip_directory import read_members
from coinstrata.sources.scratch import create_local_df
from tests.llm.texts import index_by_id, make_prose, with_conflicting_columns

CAPTURED_AT = datetime(2026, 3, 1, tzinfo=UTC)


def expected_records(pages: list[tuple]) -> dict[int, tuple]:
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    canonical_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    return {
        page_id: (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *(
                ("response", None)
                if canonical_ids[payload] == page_id
                else ("revisit", canonical_ids[payload])
            ),
        )
        for page_id, payload in payloads.items()
    }


def summarize_records(records) -> dict[int, tuple]:
    return {
        row.page_id: (
            row.payload_bytes,
            row.payload_digest,
            row.record_type,
            row.refers_to,
        )
        for row in records
    }


def make_paths_df(spark, *paths):
    return create_local_df(spark, [(path,) for path in paths], "path string")


@pytest.mark.parametrize("zip64", [False, True])
def test_read_members_returns_byte_ranges(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    contents = {"a": b"first member", "dir/é": b"PK\x05\x06 second", "empty": b""}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = (
            b"PK\x05\x06 is also in this comment, which is made up to mislead"
        )
        for name, content in contents.items():
            package.writestr(name, content)
    data = buffer.getvalue()
    assert (b"PK\x06\x06" in data) == zip64
    assert {
        member.name: data[member.start : member.start + member.size]
        for member in read_members(pa.BufferReader(data))
    } == contents
    for corrupt_data in (data[:-70], data[10:], b"PK"):
        with pytest.raises((ValueError, OSError)):
            read_members(pa.BufferReader(corrupt_data))


def test_pages_round_trip_with_small_packages_and_splits(spark, tmp_path):
    # The third page is crafted so that its body looks like a WARC record and its URL like a header.
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/é b\r\nPage-ID: 9", "\r\n\r\nWARC/1.1\r\n\r\n😀"),
    ]
    pages += [
        (4, "http://b.example", make_prose(1, 200_000)),
        *(
            (n, f"https://www.c.example/{n}", make_prose(n % 9, 40))
            for n in range(5, 60)
        ),
    ]
    pages_df = with_conflicting_columns(
        create_local_df(spark, [*pages, pages[-1]], PAGES_SCHEMA), "payload", "sha1"
    ).coalesce(2)
    packages = web_archives.write_packages(
        pages_df, str(tmp_path), CAPTURED_AT, package_bytes=5000
    )
    records = web_archives.resolve_revisits(
        web_archives.read_packages(packages, str(tmp_path), split_bytes=300)
    ).collect()
    assert len(records) == len(pages) + 1 and packages.count() > 2
    assert summarize_records(records) == expected_records(pages)
    assert {row.page_id: row.payload.decode() for row in records} == {
        page_id: html or "" for page_id, _, html in pages
    }
    for path, count in packages.collect():
        with zipfile.ZipFile(tmp_path / path) as package:
            assert package.testzip() is None
            assert (
                gzip.decompress(package.read("archive/data.warc.gz")).count(
                    b"\r\nWARC-Record-ID: "
                )
                == count
            )


def test_reads_third_party_packages_with_compressed_indexes(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n http://a.example\r\nContent-Length: 5"
    record = header + b"\r\n\r\nhello\r\n\r\n"
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as package:
        for name, index, compress, method in (
            ("a.warc", "a.cdx.gz", gzip.compress, 0),
            ("b.warc", "b.cdxj", bytes, 8),
        ):
            package.writestr(f"archive/{name}", record * 2)
            entries = [
                {
                    "filename": name,
                    "offset": str(n * len(record)),
                    "length": str(len(record)),
                }
                for n in (0, 1)
            ]
            lines = "\n".join(
                [
                    "!meta 0 {}",
                    *(f"example,a)/ 2026 {json.dumps(entry)}" for entry in entries),
                ]
            )
            package.writestr(f"indexes/{index}", compress(lines.encode()), method)
    records = web_archives.read_packages(
        make_paths_df(spark, "other.wacz", "other.wacz", None), str(tmp_path)
    )
    actual = [(row.record_type, row.url, row.payload) for row in records.collect()]
    assert actual == [("resource", "http://a.example", b"hello")] * 4


def test_corrupt_packages_and_records_raise(spark, tmp_path):
    # Deliberately corrupted inputs: an invalid WACZ file, and a record whose digest does not match its payload.
    (tmp_path / "cut.wacz").write_bytes(b"PK\x03\x04 and nothing more")
    with pytest.raises(Exception, match="Cannot read the package cut.wacz"):
        web_archives.read_packages(
            make_paths_df(spark, "cut.wacz"), str(tmp_path)
        ).collect()
    fields = warc.build_header_fields(
        1,
        None,
        warc.encode_digest(hashlib.sha1(b"one").digest()),
        None,
        "2026-03-01T00:00:00Z",
    )
    with pytest.raises(ValueError, match="digest"):
        warc.parse_record(warc.build_record(fields, b"two"))


@pytest.mark.parametrize(
    ("pages", "types"), [([], []), ([(None, None, "x")] * 2, ["response"] * 2)]
)
def test_handles_empty_input_and_null_page_ids(spark, tmp_path, pages, types):
    packages = web_archives.write_packages(
        create_local_df(spark, pages, PAGES_SCHEMA), str(tmp_path), CAPTURED_AT
    )
    records = web_archives.resolve_revisits(
        web_archives.read_packages(packages, str(tmp_path))
    )
    assert [row.record_type for row in records.collect()] == types


def test_corpus_query_matches_reference(spark, corpus):
    pages = [
        tuple(page.values())
        for page in pq.read_table(f"{corpus}/pages.parquet").to_pylist()
    ]
    assert summarize_records(
        index_by_id(queries.archived_pages(spark, corpus), "page_id").values()
    ) == expected_records(pages)
