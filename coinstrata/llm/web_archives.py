"""Read and write WACZ packages: ZIP files with WARC files under ``archive/`` and indexes under ``indexes/``.

Packages are read without extraction. The reader locates members through the ZIP central directory, reads the
indexes in byte ranges, and distributes the records across tasks that fetch only the ranges they need. One large
package therefore gets the same parallelism as many small ones.
"""

import hashlib
import json
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coinstrata.llm import warc
from coinstrata.llm.words import Batches, slice_batches
from coinstrata.llm.zip_directory import (
    DEFLATED,
    STORED,
    Member,
    inflate,
    read_chunks,
    read_members,
)
from coinstrata.sources.files import FileStore
from coinstrata.sources.scratch import materialize
from coinstrata.sources.storage import Folder

RECORDS_SCHEMA = (
    "path string, offset bigint, record_id string, record_type string, url string, page_id bigint, "
    "original_record_id string, payload_digest string, payload_bytes bigint, payload binary"
)
_INDEX_RANGES_SCHEMA = (
    "path string, index struct<name string, method int, start bigint, size bigint>, low bigint, high bigint, "
    "archive_starts map<string, bigint>"
)
_LOCATIONS_SCHEMA = "path string, offset bigint, length bigint"

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
# Limit the records per package because its index is sorted in memory.
_MAX_RECORDS = 200_000
_ENTRIES_PER_BATCH = 10_000
_READ_BYTES = 4 << 20

_Records = Iterator[tuple[dict[str, str], bytes]]


def write_packages(
    pages: DataFrame, root: str, captured_at: datetime, package_bytes: int = 1 << 30
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return each package's ``path`` and ``records``.

    Identical payloads are deduplicated: the page with the largest ID becomes a response and the rest become revisits.
    Null HTML is written as an empty payload, and a missing URL defaults to ``urn:page:<id>``. Duplicate rows produce
    duplicate records. Pages with a null ID are never referenced by a revisit. A failed task may leave an orphan
    file, so read only the returned paths.
    """
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("sha1", F.unhex(F.sha1("payload")))
    digest_counts = payloads.groupBy("sha1").agg(
        F.max("page_id").alias("original_id"), F.count("*").alias("pages")
    )
    # Materialize so Spark knows the size and can broadcast a small result instead of shuffling the pages.
    duplicates = materialize(digest_counts.where(F.col("pages") > 1).drop("pages"))
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(
        _write_packages, _get_file_store(pages, root), warc_date, package_bytes
    )
    return materialize(
        payloads.join(duplicates, "sha1", "left").mapInArrow(
            write, "path string, records bigint"
        )
    )


def read_packages(
    packages: DataFrame,
    root: str,
    with_payload: bool = True,
    split_bytes: int = 4 << 20,
) -> DataFrame:
    """Read all indexed records as ``RECORDS_SCHEMA`` rows from each package ``path``, relative to ``root``.

    ``offset`` is the record's byte offset in the package. Revisits have no payload; see ``resolve_revisits``.
    Indexes and archives are split across tasks in ranges of ``split_bytes``. Null paths are skipped and duplicate
    paths are read once. If a package is corrupt, has no index or applies ZIP compression to its archives, the job
    fails with an error naming that package.
    """
    store = _get_file_store(packages, root)
    partitions = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fields = [
        field
        for field in StructType.fromDDL(RECORDS_SCHEMA)
        if with_payload or field.name != "payload"
    ]
    ranges_schema = StructType.fromDDL(_INDEX_RANGES_SCHEMA)
    records_schema = StructType(fields)
    # These rows are small but expensive to process, so set the partition count to prevent AQE from coalescing.
    return (
        packages.select("path")
        .dropna()
        .repartition(partitions, "path")
        .distinct()
        .mapInArrow(
            partial(
                _plan_index_ranges, store, split_bytes, to_arrow_schema(ranges_schema)
            ),
            ranges_schema,
        )
        .repartition(partitions, "path", "index", "low")
        .mapInArrow(partial(_read_record_locations, store), _LOCATIONS_SCHEMA)
        .repartition(partitions, "path", F.floor(F.col("offset") / split_bytes))
        .sortWithinPartitions("path", "offset")
        .mapInArrow(
            partial(_read_records, store, to_arrow_schema(records_schema)),
            records_schema,
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its original record, and add the original's page ID as ``refers_to``.

    ``refers_to`` is null for other record types and for revisits whose original is missing.
    """
    records = materialize(records.drop("refers_to"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    revisits = records.where(is_revisit)
    others = records.where(~is_revisit)
    originals = (
        others.select(
            F.col("record_id").alias("original_record_id"),
            F.col("page_id").alias("refers_to"),
            *payload_cols,
        )
        .join(
            revisits.select("original_record_id").distinct(),
            "original_record_id",
            "left_semi",
        )
        .dropDuplicates(["original_record_id"])
    )
    resolved = revisits.drop(*payload_cols).join(
        materialize(originals), "original_record_id", "left"
    )
    return others.unionByName(resolved, allowMissingColumns=True)


def _get_file_store(df: DataFrame, root: str) -> FileStore:
    return FileStore.of(df.sparkSession, Folder(df.sparkSession, root).path)


def _write_packages(
    store: FileStore, captured_at: str, package_bytes: int, batches: Batches
) -> Batches:
    filesystem, base = store.open()
    records = _iter_page_records(captured_at, batches)
    for first_record in records:
        name = f"pages-{uuid4().hex}.wacz"
        filesystem.create_dir(base)
        with filesystem.open_output_stream(
            f"{base}/{name}", compression=None, buffer_size=_READ_BYTES
        ) as stream:
            record_count = _write_package(
                stream,
                islice(chain([first_record], records), _MAX_RECORDS),
                package_bytes,
            )
        yield pa.record_batch({"path": [name], "records": [record_count]})


def _iter_page_records(captured_at: str, batches: Batches) -> _Records:
    for batch in slice_batches(batches, "payload"):
        for page in batch.to_pylist():
            digest = warc.encode_digest(page["sha1"])
            fields = warc.build_header_fields(
                page["page_id"], page["url"], digest, page["original_id"], captured_at
            )
            yield fields, warc.build_record(fields, page["payload"])


def _write_package(stream: pa.NativeFile, records: _Records, package_bytes: int) -> int:
    """Write records until the archive reaches ``package_bytes`` or the input ends, and return the record count."""
    lines, size, checksum = [], 0, hashlib.sha256()
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
        with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
            for fields, record in records:
                lines.append(
                    warc.format_index_line(
                        fields, posixpath.basename(_ARCHIVE), size, len(record)
                    )
                )
                checksum.update(record)
                if (size := size + archive.write(record)) >= package_bytes:
                    break
        index = "".join(sorted(lines)).encode()
        package.writestr(_INDEX, index)
        resources = [
            {
                "name": posixpath.basename(path),
                "path": path,
                "bytes": length,
                "hash": f"sha256:{sha256.hexdigest()}",
            }
            for path, length, sha256 in (
                (_ARCHIVE, size, checksum),
                (_INDEX, len(index), hashlib.sha256(index)),
            )
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))
    return len(lines)


@contextmanager
def _open_package(store: FileStore, path: str) -> Iterator[pa.NativeFile]:
    filesystem, base = store.open()
    try:
        with filesystem.open_input_file(f"{base}/{path}") as file:
            yield file
    except (ValueError, KeyError, zlib.error) as error:
        raise ValueError(f"Cannot read the package {path}: {error}") from error


def _plan_index_ranges(
    store: FileStore, split_bytes: int, schema: pa.Schema, batches: Batches
) -> Batches:
    for batch in batches:
        for path in batch["path"].to_pylist():
            with _open_package(store, path) as file:
                members = read_members(file)
                indexes = [
                    member
                    for member in members
                    if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
                ]
                if not indexes:
                    raise ValueError("it has no index")
            archives = (
                member
                for member in members
                if member.name.startswith("archive/") and member.method == STORED
            )
            starts = [
                (posixpath.basename(archive.name), archive.start)
                for archive in archives
            ]
            for index in indexes:
                step = split_bytes if _is_uncompressed(index) else index.size + 1
                common_fields = {
                    "path": path,
                    "index": index._asdict(),
                    "archive_starts": starts,
                }
                ranges = [
                    common_fields | {"low": start, "high": start + step}
                    for start in range(0, index.size, step)
                ]
                yield pa.RecordBatch.from_pylist(ranges, schema)


def _is_uncompressed(index: Member) -> bool:
    return index.method == STORED and not index.name.endswith(".gz")


def _read_index_lines(
    file: pa.NativeFile, index: Member, start: int, end: int
) -> Iterator[bytes]:
    """Yield lines starting in byte range [start, end) of an uncompressed index, or all lines of a compressed one."""
    offset = max(start - 1, 0)
    chunks = read_chunks(file, index.start + offset, index.start + index.size)
    if index.method == DEFLATED:
        chunks = inflate(chunks, -zlib.MAX_WBITS)
    if index.name.endswith(".gz"):
        chunks = inflate(chunks, warc.GZIP_WBITS)
    partial_line = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        for line in lines:
            if offset >= end and _is_uncompressed(index):
                return
            if offset >= start and line.strip() and not line.startswith(b"!"):
                yield line
            offset += len(line) + 1


def _read_record_locations(store: FileStore, batches: Batches) -> Batches:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        starts = dict(split["archive_starts"])
        with _open_package(store, split["path"]) as file:
            lines = _read_index_lines(
                file, Member(**split["index"]), split["low"], split["high"]
            )
            while entries := [
                json.loads(line.split(b" ", 2)[-1])
                for line in islice(lines, _ENTRIES_PER_BATCH)
            ]:
                names = [posixpath.basename(entry["filename"]) for entry in entries]
                if missing := set(names) - starts.keys():
                    raise ValueError(f"{min(missing)} is not a stored member")
                offsets = [
                    starts[name] + int(entry["offset"])
                    for name, entry in zip(names, entries, strict=True)
                ]
                lengths = [int(entry["length"]) for entry in entries]
                yield pa.record_batch(
                    {
                        "path": [split["path"]] * len(entries),
                        "offset": offsets,
                        "length": lengths,
                    }
                )


def _read_records(store: FileStore, schema: pa.Schema, batches: Batches) -> Batches:
    """Read and parse records, coalescing nearby records into a single range read."""
    locations = chain.from_iterable(batch.to_pylist() for batch in batches)
    for path, package_locations in groupby(locations, itemgetter("path")):
        with _open_package(store, path) as file:
            for _, block_locations in groupby(
                package_locations, lambda location: location["offset"] // _READ_BYTES
            ):
                spans = [
                    (location["offset"], location["offset"] + location["length"])
                    for location in block_locations
                ]
                base_offset = spans[0][0]
                data = file.read_at(
                    max(end for _, end in spans) - base_offset, base_offset
                )
                records = [
                    warc.parse_record(data[start - base_offset : end - base_offset])
                    | {"path": path, "offset": start}
                    for start, end in spans
                ]
                yield pa.RecordBatch.from_pylist(records, schema)
