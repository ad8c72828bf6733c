"""List, read and write directory trees of many small files on the executors.

Spark's file sources collect every file's status on the driver, which does not scale to millions of files, and they
offer no control over output file names. Here, tasks access the file system directly through Arrow instead.
"""

import re
import uuid
from collections import deque
from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import batched, count
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.errors import DataError
from harvestcast.operators.row_streams import RowIterator, map_partition_rows
from harvestcast.session import apply_defaults, get_task_count
from harvestcast.sources.datasets import replace_dataset
from harvestcast.sources.files import Location, ManagedFolder, get_shared_folder

LISTING_SCHEMA = "path string, landed_at timestamp, size bigint"
FOLDERS_PER_PASS = 1_000
FILE_BATCH_SIZE = 64
ARROW_SCHEMES = {"s3a": "s3"}
# File names that Spark's own listing skips.
HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)


def _open(address: str) -> tuple[FileSystem, str]:
    scheme, host, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", address, re.DOTALL
    ).groups("")
    return FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
    )


def is_accessible_from_executors(folder: Location) -> bool:
    """Return whether Arrow supports an existing folder's file system and has permission to access it."""
    try:
        fs, root = _open(folder.qualified())
        return fs.get_file_info(root).type == FileType.Directory
    except (OSError, ImportError, pa.ArrowException):
        return False


def list_files(spark: SparkSession, address: str, pattern: str) -> DataFrame:
    """List the relative `path`, `landed_at` and `size` of matching files, materialized in the shared folder.

    Each task lists its assigned folders and a bounded number of subfolders. Unvisited folders are repartitioned
    across tasks for the next pass, so a small tree takes one pass and a large one at most one per level.
    """
    max_subfolders = FOLDERS_PER_PASS

    def walk_folders(rows: RowIterator) -> RowIterator:
        (fs, root), queue = _open(address), deque(row["path"] for row in rows)
        remaining_visits = len(queue) + max_subfolders
        while queue and remaining_visits:
            folder, remaining_visits = queue.popleft(), remaining_visits - 1
            for entry in fs.get_file_info(
                FileSelector(f"{root}/{folder}", allow_not_found=True)
            ):
                if HIDDEN_FILE_PATTERN.fullmatch(entry.base_name):
                    continue
                if entry.type == FileType.Directory:
                    queue.append(f"{folder}{entry.base_name}/")
                elif entry.is_file and fnmatchcase(entry.base_name, pattern):
                    yield {
                        "path": folder + entry.base_name,
                        "landed_at": entry.mtime,
                        "size": entry.size,
                    }
        yield from ({"path": folder} for folder in queue)

    listing_dir = ManagedFolder(spark, get_shared_folder(spark), "listing").path
    folders_df = spark.sql("SELECT '' AS path")
    for pass_no in count():
        entries_df = replace_dataset(
            map_partition_rows(folders_df, walk_folders, LISTING_SCHEMA),
            f"{listing_dir}/{pass_no}",
        )
        unvisited_df = entries_df.filter("size IS NULL").select("path")
        if unvisited_df.isEmpty():
            break
        folders_df = unvisited_df.repartition(get_task_count(spark), "path")
    return (
        spark.read.schema(LISTING_SCHEMA)
        .parquet(listing_dir, recursiveFileLookup=True)
        .dropna(subset="size")
    )


def _decode_file_text(content: Column) -> Column:
    return F.coalesce(F.make_valid_utf8(content.cast("string")), F.lit("")).alias(
        "file_text"
    )


def _read_with_arrow(spark: SparkSession, address: str, pattern: str) -> DataFrame:
    def read_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, root = _open(address)

        def read_file(path: str) -> bytes:
            with fs.open_input_stream(f"{root}/{path}", compression=None) as file:
                return file.read()

        for paths in batched(
            (path for batch in batches for path in batch.to_pylist()), FILE_BATCH_SIZE
        ):
            yield pa.array(map(read_file, paths), pa.binary())

    files = list_files(spark, address, pattern).repartition(
        get_task_count(spark), "path"
    )
    return files.select(
        "*", _decode_file_text(F.arrow_udf(read_batches, "binary")("path"))
    )


def relative_path(path: str, root: Location) -> Column:
    """Return a scanned file's path relative to `root`."""
    return F.substr(path, F.lit(len(root.qualified().rstrip("/")) + 2))


def decode_file_uri(address: str) -> Column:
    """Convert a file URI listed by Spark to a path, decoding percent escapes and removing any empty host."""
    return F.regexp_replace(
        F.url_decode(F.replace(address, F.lit("+"), F.lit("%2B"))),
        r"\A(\w+):///",
        "$1:/",
    )


def to_file_tree_rows(binary_files_df: DataFrame, root: Location) -> DataFrame:
    """Convert rows from Spark's `binaryFile` source to the `read_file_tree` schema."""
    return binary_files_df.select(
        relative_path("path", root).alias("path"),
        F.col("modificationTime").alias("landed_at"),
        F.coalesce("length", F.lit(0)).alias("size"),
        _decode_file_text(F.col("content")),
    )


def _read_with_spark(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read files with Spark's `binaryFile` source.

    Spark lists empty files but emits no rows for them, so they are recovered from its listing with an anti join.
    """
    files = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    jvm = spark._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    empty_files = (
        DataFrame(uris, spark)
        .select(decode_file_uri("value").alias("path"))
        .join(files, "path", "left_anti")
    )
    return to_file_tree_rows(
        files.unionByName(empty_files, allowMissingColumns=True),
        Location(spark, folder),
    )


def read_file_tree(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively read matching files into rows of relative `path`, `landed_at`, `size` and `file_text`.

    Empty files are included, and a file is opened only if its text is used. Falls back to Spark's file listing
    on file systems that only Hadoop can access.
    """
    root = Location(apply_defaults(spark), folder)
    if not root.is_folder():
        raise DataError(f"There is no folder {folder}.")
    if is_accessible_from_executors(root):
        return _read_with_arrow(spark, root.qualified(), pattern)
    return _read_with_spark(spark, folder, pattern)


def write_files_if_absent(files: DataFrame, folder: Location) -> None:
    """Write each (path, file_text) row as a file, skipping files that already exist.

    Each file is written to a hidden temporary path and then renamed, so readers never see a partial file.
    """
    address = folder.qualified()

    def write_partition(rows: RowIterator) -> RowIterator:
        fs, root = _open(address)
        for row in rows:
            target_path = f"{root}/{row['path']}"
            if fs.get_file_info(target_path).type == FileType.NotFound:
                fs.create_dir(parent := target_path.rpartition("/")[0])
                with fs.open_output_stream(
                    temp_path := f"{parent}/.{uuid.uuid4().hex}"
                ) as file:
                    file.write(row["file_text"].encode())
                fs.move(temp_path, target_path)
                yield row

    map_partition_rows(
        files.select("path", "file_text"), write_partition, "path string"
    ).write.format("noop").mode("append").save()
