"""Raw layer storage: one file per document, written, listed and read on the executors.

Spark's built-in file sources are unsuitable here. They give no control over output file names, silently
skip empty files and names that start with an underscore, and hold the entire listing on the driver.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from datetime import date
from functools import partial
from itertools import chain, islice
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linehouse.functions.keys import BRONZE_PREFIX, key_date
from linehouse.session import new_scratch_path, task_count
from linehouse.sources.folders import Folder

Batches = Iterator[pa.RecordBatch]
BodyPreprocessor = Callable[[pa.BinaryArray], pa.BinaryArray]

LISTING_SCHEMA = "object_key string, last_modified timestamp, size_bytes bigint"
_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "last_modified": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
    }
)

# Approximate batch sizes for returning file bodies and listing entries to Spark.
_BATCH_BYTES = 32 * 1024 * 1024
_BATCH_ENTRIES = 10_000

# These must be escaped in a path: dot segments, slashes that would create an empty segment, NUL,
# and text that looks like an escape sequence. Typical keys contain none and map to paths unchanged.
_ESCAPE_PATTERN = re.compile("%(?:2E|2F|00|25|-|~/)")
_UNSAFE_PATTERN = re.compile(
    r"(?<![^/])\.(?=\.?(?:/|\Z))|(?<![^/])/|/\Z|\x00|%(?=2E|2F|00|25|-|~)"
)

# Two extra markers decode to the empty string. A key can be another key's parent, but a path cannot be both a
# file and a directory, so only file names may end in a document extension or _OTHER_FILE. _CONTINUED splits a
# name that exceeds the file system's length limit across nested directories.
_DOCUMENT_EXTENSIONS = (".json", ".parquet")
_OTHER_FILE, _CONTINUED = "%-", "%~/"
_MAX_NAME_BYTES = 255
_NAME_CHUNK_PATTERN = re.compile(
    r"(?s)(?:%2E|%2F|%00|%25|%-|\.json\Z|\.parquet\Z|.){1,60}"
)


class RawStore:
    """A bucket or directory of raw documents, addressed by relative object keys."""

    def __init__(self, spark: SparkSession, root: str, *, create: bool = False):
        folder = Folder(spark, root)
        if create:
            folder.create()
        elif not folder.exists():
            raise FileNotFoundError(f"The raw store {root} does not exist")
        self.spark = spark
        self.uri = folder.uri

    def put(self, documents: DataFrame) -> None:
        """Write each ``body`` to its ``object_key``. Keys must be unique across rows."""
        self.putting(documents.select("object_key", "body")).write.format("noop").mode(
            "append"
        ).save()

    def putting(
        self, documents: DataFrame, formatter: Callable[[str], str] | None = None
    ) -> DataFrame:
        """Write each document, then emit its row without ``body``. Rows with a null key pass through unwritten.

        ``formatter`` optionally reformats each body first. Writes are lazy and run when the result is
        evaluated. Each file is written atomically, so task retries are safe.
        """
        return documents.mapInArrow(
            partial(_write_files, self.uri, formatter), documents.drop("body").schema
        )

    def list(
        self,
        sport: str | None = None,
        dates: tuple[date, date] | None = None,
        *,
        layer: str = BRONZE_PREFIX,
    ) -> DataFrame:
        """List the ``object_key``, ``last_modified`` and ``size_bytes`` of every file, optionally for one sport.

        ``dates`` is an inclusive range; date directories outside it are pruned. Sport directories are listed
        first, then the date directories are distributed across tasks. A missing prefix returns no rows.
        """
        root, depth = (layer, 2) if sport is None else (f"{layer}{sport}/", 1)
        root_df = self.spark.range(0, 1, 1, 1).select(lit(root).alias("object_key"))
        entries = root_df.mapInArrow(
            partial(_list_files, self.uri, depth), LISTING_SCHEMA
        )
        if dates is not None:
            entries = entries.filter(key_date(col("object_key")).between(*dates))
        # Listing a directory is cheap, so one task per core is enough.
        directories = entries.repartition(
            self.spark.sparkContext.defaultParallelism, "object_key"
        )
        return directories.mapInArrow(
            partial(_list_files, self.uri, None), LISTING_SCHEMA
        )

    def read(self, objects: DataFrame) -> DataFrame:
        """Add a ``body`` column with the file contents for each ``object_key`` in a batch or streaming DataFrame."""
        return self.with_bodies(
            objects.repartition(task_count(self.spark), "object_key")
        )

    def with_bodies(
        self,
        objects: DataFrame,
        kind: str = "string",
        prepare: BodyPreprocessor | None = None,
    ) -> DataFrame:
        """Like ``read``, but without repartitioning, and with ``body`` cast to ``kind`` (e.g. ``binary``).

        ``prepare`` optionally transforms each array of bodies while it is already in the Python worker.
        """
        schema = objects.withColumn("body", lit(None).cast("binary")).schema
        documents = objects.mapInArrow(partial(_read_files, self.uri, prepare), schema)
        return documents.withColumn("body", col("body").cast(kind))


def create_scratch_raw_store(spark: SparkSession) -> RawStore:
    """Create an empty raw store in the cluster's shared directory."""
    return RawStore(spark, new_scratch_path(spark, "lake"), create=True)


def walk(uri: str, prefix: str, depth: int | None = None) -> Iterator[dict]:
    """Recursively yield listing entries for the files under ``prefix``, which must end in a slash.

    Directories ``depth`` levels down are yielded with a null size instead of being traversed.
    """
    fs, root = resolve_filesystem(uri)

    def walk_dir(path: str, remaining_depth: int | None) -> Iterator[dict]:
        for info in fs.get_file_info(arrow_fs.FileSelector(path, allow_not_found=True)):
            if info.is_file:
                yield {
                    "object_key": _path_to_key(root, info.path),
                    "last_modified": info.mtime,
                    "size_bytes": info.size,
                }
            elif f"{info.path}/".endswith(_CONTINUED):
                yield from walk_dir(info.path, remaining_depth)
            elif remaining_depth == 1:
                yield {
                    "object_key": _path_to_key(root, info.path) + "/",
                    "last_modified": None,
                    "size_bytes": None,
                }
            else:
                yield from walk_dir(info.path, remaining_depth and remaining_depth - 1)

    return walk_dir(_resolve_key_path(fs, root, prefix[:-1], is_folder=True), depth)


def resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), uri.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def _path(root: str, key: str, is_folder: bool = False) -> str:
    names = _UNSAFE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", key).split("/")
    num_dirs = len(names) - (not is_folder)
    for i, name in enumerate(names):
        if i < num_dirs and name.endswith(_DOCUMENT_EXTENSIONS):
            name = "%2E".join(name.rsplit(".", 1))
        elif i == num_dirs and not name.endswith(_DOCUMENT_EXTENSIONS):
            name += _OTHER_FILE
        names[i] = (
            name
            if len(name.encode()) <= _MAX_NAME_BYTES
            else _CONTINUED.join(_NAME_CHUNK_PATTERN.findall(name))
        )
    return "/".join([root, *names])


def _resolve_key_path(
    fs: arrow_fs.FileSystem, root: str, key: str, is_folder: bool = False
) -> str:
    """Resolve a key to its escaped path, falling back to the unescaped path that external writers use."""
    path = _path(root, key, is_folder)
    unescaped_path = f"{root}/{key}"
    if path == unescaped_path or "\0" in key or {"", ".", ".."} & set(key.split("/")):
        return path
    return (
        unescaped_path
        if fs.get_file_info(path).type == arrow_fs.FileType.NotFound
        else path
    )


def _path_to_key(root: str, path: str) -> str:
    markers = (_OTHER_FILE, _CONTINUED)
    return _ESCAPE_PATTERN.sub(
        lambda match: "" if match[0] in markers else unquote(match[0]),
        path[len(root) + 1 :],
    )


def _write_files(
    uri: str, formatter: Callable[[str], str] | None, batches: Batches
) -> Batches:
    fs, root = resolve_filesystem(uri)
    for batch in batches:
        for key, body in zip(batch["object_key"].to_pylist(), batch["body"]):
            if key is not None:
                content = (
                    formatter(body.as_py()).encode() if formatter else body.as_buffer()
                )
                _write_atomically(fs, root, _path(root, key), content)
        yield batch.drop_columns(["body"])


def _write_atomically(
    fs: arrow_fs.FileSystem, root: str, path: str, content: bytes | pa.Buffer
) -> None:
    """Write directly to S3 or GCS, where uploads are atomic; otherwise write a temporary file and rename it."""
    temp_path = path
    if fs.type_name not in ("s3", "gcs"):
        # A rerun overwrites the temporary file of an interrupted run, while concurrent task attempts never collide.
        temp_path = f"{root}/_drafts/{uuid.uuid5(uuid.NAMESPACE_URL, path)}.{TaskContext.get().attemptNumber()}"
        for file_path in (temp_path, path):
            fs.create_dir(file_path.rpartition("/")[0])
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    if temp_path != path:
        fs.move(temp_path, path)


def _list_files(uri: str, depth: int | None, batches: Batches) -> Batches:
    """Expand each directory (an entry without a size) into its contents, up to ``depth`` levels deep."""
    input_entries = (entry for batch in batches for entry in batch.to_pylist())
    expanded_entries = chain.from_iterable(
        (
            walk(uri, entry["object_key"], depth)
            if entry.get("size_bytes") is None
            else [entry]
        )
        for entry in input_entries
    )
    while entries := list(islice(expanded_entries, _BATCH_ENTRIES)):
        yield pa.RecordBatch.from_pylist(entries, _LISTING_ARROW_SCHEMA)


def _read_files(
    uri: str, prepare: BodyPreprocessor | None, batches: Batches
) -> Batches:
    fs, root = resolve_filesystem(uri)
    for batch in batches:
        bodies, buffered_bytes = [], 0
        for end, key in enumerate(batch["object_key"].to_pylist(), 1):
            with fs.open_input_file(_resolve_key_path(fs, root, key)) as stream:
                bodies.append(stream.read())
            buffered_bytes += len(bodies[-1])
            if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                column = pa.array(bodies, pa.binary())
                yield batch[end - len(bodies) : end].append_column(
                    "body", prepare(column) if prepare else column
                )
                bodies, buffered_bytes = [], 0
