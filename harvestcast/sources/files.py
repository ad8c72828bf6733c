"""Manage folders and marker files on any file system Spark is configured for."""

import tempfile
import uuid
from functools import partial
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession

from harvestcast.session import is_local, run_concurrently

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


class Location:
    """A path accessed through the Hadoop FileSystem API, so that object stores work like local folders."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isDirectory()

    def child_count(self) -> int:
        return len(self._system.listStatus(self._path)) if self.exists() else 0

    def child_names(self) -> list[str]:
        return (
            [child.getPath().getName() for child in self._system.listStatus(self._path)]
            if self.exists()
            else []
        )

    def file_count(self) -> int:
        """Return the number of files at or below the path."""
        return self._system.getContentSummary(self._path).getFileCount()

    def total_bytes(self) -> int:
        """Return the total size of the files at or below the path, or 0 if there are none."""
        return (
            self._system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def size_and_time(self) -> tuple[int, int]:
        """Return the file's size in bytes and its modification time in epoch milliseconds."""
        status = self._system.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime()

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._system.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Move the file or folder to `target`, which must be on the same file system and must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(
                f"{self.qualified()} cannot be moved to {target.qualified()}."
            )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class ManagedFolder(Location):
    """A new folder with a unique name. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._path, True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if not configured_dir and not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach."
        )
    folder = configured_dir or tempfile.mkdtemp(prefix="harvestcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new unique path inside the shared folder."""
    return output_dir or ManagedFolder(spark, get_shared_folder(spark), "output").path


class Scratch:
    """Temporary storage in the shared folder for a job's intermediate tables, deleted when the `with` block exits.

    Materializing a table truncates lineage, protects against executor loss, lets each reader prune columns and
    gives the optimizer accurate size statistics.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = ManagedFolder(spark, get_shared_folder(spark), "scratch")

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back."""
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def tables(self, *dfs: DataFrame) -> list[DataFrame]:
        """Materialize independent DataFrames concurrently using `table`."""
        return run_concurrently(self._spark, *(partial(self.table, df) for df in dfs))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(
        self,
        kind: type[BaseException] | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self._folder.remove()
