"""List, read and write whole files in Spark tasks using Arrow file systems.

Spark's file sources cannot control output file names, and their scans skip empty and hidden files.
Paths here are relative to a fully qualified ``root``. The object store endpoint and credentials come
from the Spark session, so raw files and tables share one configuration.
"""

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, S3FileSystem
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coinstrata import schemas
from coinstrata.errors import VerificationError
from coinstrata.sources.scratch import create_local_df

RecordBatchIterator = Iterator[pa.RecordBatch]

# Folders that have yet to be listed have a null size.
_ENTRIES = "path string, size_bytes bigint, modified_at timestamp"
# On these stores an upload becomes visible only once it is complete.
_ATOMIC_UPLOADS = ("s3", "gcs")
_COPY_BYTES = 8 << 20
# Maps Hadoop's "fs.s3a." config keys to Arrow's option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "connection.ssl.enabled": "scheme",
}


@dataclass(frozen=True)
class FileStore:
    """A root folder and the connection options a task needs to access it."""

    root: str
    s3_options: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "FileStore":
        """Build a store from the session's S3A config. As in Spark, per-bucket settings win, then runtime settings."""
        uri = urlsplit(root)
        if uri.scheme not in ("s3", "s3a"):
            return cls(root)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        options = {
            option: value
            for key, option in _S3_OPTIONS.items()
            if (
                value := hadoop_conf.get(f"fs.s3a.bucket.{uri.netloc}.{key}")
                or hadoop_conf.get(f"fs.s3a.{key}")
            )
        }
        if "scheme" in options:
            options["scheme"] = (
                "http" if options["scheme"].lower() == "false" else "https"
            )
        return cls(root, {} if options == {"scheme": "https"} else options)

    def open(self) -> tuple[FileSystem, str]:
        """Return the Arrow file system and the root's path within it."""
        if self.s3_options:
            return S3FileSystem(**self.s3_options), self.root.partition("://")[2]
        return FileSystem.from_uri(
            quote(self.root, safe=":/@").replace("s3a://", "s3://", 1)
        )


def list_files(
    spark: SparkSession, root: str, folders: Sequence[str], levels: int = 0
) -> DataFrame:
    """List the path, size and modification time of every file under ``folders``, including empty and hidden files.

    The first ``levels`` levels of the tree are listed one at a time, repartitioning the entries after each.
    If ``levels`` reaches the date folders, no task has to list more than one date at a time.
    """
    store = FileStore.of(spark, root)
    entries_df = create_local_df(
        spark, [(folder, None, None) for folder in folders], _ENTRIES
    )
    for _ in range(levels):
        entries_df = entries_df.mapInArrow(
            partial(_expand_folders, store, False), _ENTRIES
        )
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
    return entries_df.mapInArrow(
        partial(_expand_folders, store, True), _ENTRIES
    ).dropna(subset="size_bytes")


def compute_folder_digests(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> dict[str, str]:
    """Hash the Parquet file names in each folder. Listing runs on the executors; only the digests are collected."""
    if not folders:
        return {}
    paths_df = create_local_df(spark, [(folder,) for folder in folders], "path string")
    digests_df = paths_df.mapInArrow(
        partial(_hash_file_names, FileStore.of(spark, root)),
        "path string, digest string",
    )
    return dict(digests_df.collect())


def read_text_files(root: str, listing_df: DataFrame) -> DataFrame:
    """Read the listed files, with their modification time as ``landed_at`` and their text as ``body``."""
    files_df = listing_df.select("path", F.col("modified_at").alias("landed_at"))
    return files_df.mapInArrow(
        partial(_read_files, FileStore.of(listing_df.sparkSession, root)),
        schemas.RAW_FILES,
    )


def write_text_files(root: str, files: DataFrame) -> int:
    """Write each row's ``body`` to its ``path`` and return the number of files written.

    Each file is written atomically, and task retries are idempotent.
    """
    observation = Observation()
    store = FileStore.of(files.sparkSession, root)
    written_df = files.select("path", "body").mapInArrow(
        partial(_write_files, store), "path string"
    )
    written_df.observe(observation, F.count("*").alias("files")).write.format(
        "noop"
    ).mode("append").save()
    return observation.get["files"]


def copy_files(source_root: str, target_root: str, listing_df: DataFrame) -> None:
    """Atomically copy each listed file to the same ``path`` under ``target_root``, verifying the copy's checksum."""
    stores = (
        FileStore.of(listing_df.sparkSession, root)
        for root in (source_root, target_root)
    )
    copied_df = listing_df.select("path").mapInArrow(
        partial(_copy_files, *stores), "path string"
    )
    copied_df.write.format("noop").mode("append").save()


def _expand_folders(
    store: FileStore, recursive: bool, batches: RecordBatchIterator
) -> RecordBatchIterator:
    filesystem, base = store.open()
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid())
        for folder in batch["path"].filter(batch["size_bytes"].is_null()).to_pylist():
            selector = FileSelector(
                f"{base}/{folder}".rstrip("/"),
                allow_not_found=True,
                recursive=recursive,
            )
            entries = filesystem.get_file_info(selector)
            paths = [entry.path.removeprefix(f"{base}/") for entry in entries]
            sizes = [entry.size if entry.is_file else None for entry in entries]
            yield pa.record_batch(
                [paths, sizes, [entry.mtime for entry in entries]], schema=batch.schema
            )


def _hash_file_names(
    store: FileStore, batches: RecordBatchIterator
) -> RecordBatchIterator:
    filesystem, base = store.open()
    for batch in batches:
        digests = []
        for folder in batch["path"].to_pylist():
            entries = filesystem.get_file_info(
                FileSelector(f"{base}/{folder}", allow_not_found=True)
            )
            names = sorted(
                entry.base_name for entry in entries if entry.extension == "parquet"
            )
            digests.append(
                hashlib.blake2b("/".join(names).encode(), digest_size=16).hexdigest()
            )
        yield batch.append_column("digest", pa.array(digests, pa.string()))


def _read_files(store: FileStore, batches: RecordBatchIterator) -> RecordBatchIterator:
    filesystem, base = store.open()
    for batch in batches:
        for row_index, path in enumerate(batch["path"].to_pylist()):
            with filesystem.open_input_stream(
                f"{base}/{path}", compression=None
            ) as stream:
                body = stream.readall().decode(errors="replace")
            yield batch.slice(row_index, 1).append_column("body", pa.array([body]))


def _write_files(store: FileStore, batches: RecordBatchIterator) -> RecordBatchIterator:
    filesystem, base = store.open()
    for batch in batches:
        for path, body in zip(batch["path"].to_pylist(), batch["body"], strict=True):
            with _atomic_write_path(filesystem, f"{base}/{path}") as write_path:
                with filesystem.open_output_stream(
                    write_path, compression=None
                ) as stream:
                    stream.write(body.as_buffer())
        yield batch.select(["path"])


def _copy_files(
    source: FileStore, target: FileStore, batches: RecordBatchIterator
) -> RecordBatchIterator:
    (source_fs, source_base), (target_fs, target_base) = source.open(), target.open()
    for batch in batches:
        for path in batch["path"].to_pylist():
            source_hash = hashlib.sha256()
            target_hash = hashlib.sha256()
            with _atomic_write_path(
                target_fs, f"{target_base}/{path}", always=True
            ) as temp_path:
                with target_fs.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    for chunk in _chunks(source_fs, f"{source_base}/{path}"):
                        source_hash.update(chunk)
                        stream.write(chunk)
                for chunk in _chunks(target_fs, temp_path):
                    target_hash.update(chunk)
                if source_hash.digest() != target_hash.digest():
                    raise VerificationError(
                        f"The copy of {path} differs from its source"
                    )
        yield batch


def _chunks(filesystem: FileSystem, path: str) -> Iterator[bytes]:
    with filesystem.open_input_file(path) as file:
        for offset in range(0, file.size(), _COPY_BYTES):
            yield file.read(min(_COPY_BYTES, file.size() - offset))


@contextmanager
def _atomic_write_path(
    filesystem: FileSystem, path: str, always: bool = False
) -> Iterator[str]:
    """Yield a path to write to, so that the file appears at ``path`` only after the ``with`` block succeeds."""
    folder = path.rpartition("/")[0]
    is_hierarchical = filesystem.type_name not in _ATOMIC_UPLOADS
    if is_hierarchical:
        filesystem.create_dir(folder)
    write_path = f"{folder}/.{uuid4().hex}.draft" if is_hierarchical or always else path
    yield write_path
    if write_path != path:
        filesystem.move(write_path, path)
