"""Exactly-once merges into a date-partitioned Parquet table."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harvestcast.session import cached
from harvestcast.sources import datasets
from harvestcast.sources.files import Location, ManagedFolder

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


def upsert_by_keys(keys: Sequence[str]) -> MergeFn:
    """Return a merge function that upserts a batch, replacing all stored rows with matching keys."""
    return lambda stored, batch: stored.join(
        batch, list(keys), "left_anti"
    ).unionByName(batch)


class MergedTable:
    """A Parquet table that merges numbered batches and rewrites only the affected partitions.

    Spark overwrites partitions one at a time, so an interruption can leave a merge partially applied. The
    merged partitions are therefore fully staged first, and recovery republishes a staged batch instead of
    merging it again. Commit markers are stored in the table's `_log` folder, which Parquet readers skip.
    Only one job may write to a table at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str]
    ) -> None:
        """Open the table, completing any merge that an earlier run staged but didn't publish."""
        self._spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.batch_count = self._log("applied").child_count()
        if self._log(f"staged/{self.batch_count}").exists():
            self._publish()

    def read(self) -> DataFrame:
        """Read the table's current contents. At least one batch must have been applied."""
        return datasets.read_dataset(self._spark, self.path, self._schema())

    def start_with(self, get_initial_rows: Callable[[], DataFrame]) -> "MergedTable":
        """Create the table from the initial rows, unless it already exists."""
        if self.batch_count == 0:
            self._create(get_initial_rows(), None)
        return self

    def unmerged(self, files: DataFrame) -> DataFrame | None:
        """Return the files not recorded by any applied batch, or None if there are none.

        A metadata-only pass finds their earliest landing time, so that the contents of older
        files are neither read nor shuffled.
        """
        file_log = datasets.read_dataset(
            self._spark, f"{self.path}/_log/files", "source_key string, batch int"
        )
        new_files = files.join(
            file_log.filter(F.col("batch") < self.batch_count),
            "source_key",
            "left_anti",
        )
        earliest = new_files.agg(F.min(F.unix_micros("landed_at"))).first()[0]
        return (
            None
            if earliest is None
            else new_files.filter(
                F.col("landed_at") >= F.timestamp_micros(F.lit(earliest))
            )
        )

    def merge(
        self,
        batch: DataFrame,
        merge_fn: MergeFn,
        files: DataFrame | None = None,
        deletes: bool = False,
        gathers: bool = False,
    ) -> None:
        """Merge the next batch into the table. The first batch is written as is.

        `merge_fn(stored, batch)` receives the stored rows of the affected partitions and returns their
        new contents. `files` lists the batch's source files. Set `deletes` if `merge_fn` may leave an
        affected partition empty. Set `gathers` if it keeps each partition's rows co-located, so that
        they can be published without another shuffle.
        """
        if self.batch_count == 0:
            self._create(batch, files)
            return
        staging = ManagedFolder(self._spark, f"{self.path}/_log", "rows")
        with cached(batch):
            affected = datasets.get_partition_names(batch, self.partition_by)
            stored = datasets.filter_to_partitions(
                self.read(), self.partition_by, affected
            )
            staged = datasets.replace_dataset(
                merge_fn(stored, batch).select(*stored.columns), staging.path
            )
        non_empty = (
            datasets.get_partition_names(staged, self.partition_by)
            if deletes
            else affected
        )
        self._record(files)
        manifest = {
            "rows": staging.name,
            "emptied": sorted(set(affected) - set(non_empty)),
            "gathered": gathers,
        }
        self._log("pending.json").write_text(json.dumps(manifest))
        self._log(f"staged/{self.batch_count}").write_text()
        self._publish()
        staging.remove()

    def _create(self, df: DataFrame, files: DataFrame | None) -> None:
        written = datasets.replace_dataset(df, self.path, self.partition_by)
        self._log("schema.json").write_text(df.schema.json())
        self._record(files)
        self._mark_applied(written)

    def _record(self, files: DataFrame | None) -> None:
        if files is not None:
            path = f"{self.path}/_log/files/batch={self.batch_count}"
            files.select("source_key").write.mode("overwrite").parquet(path)

    def _publish(self) -> None:
        manifest = json.loads(self._log("pending.json").read_text())
        staged = self._spark.read.schema(self._schema()).parquet(
            f"{self.path}/_log/{manifest['rows']}"
        )
        overwrite_fn = (
            datasets.replace_gathered_partitions
            if manifest.get("gathered")
            else datasets.replace_partitions
        )
        overwrite_fn(staged, self.path, self.partition_by)
        for partition in manifest["emptied"]:
            datasets.replace_dataset(
                staged.drop(*self.partition_by).limit(0), f"{self.path}/{partition}"
            )
        self._mark_applied(staged)

    def _mark_applied(self, _written: DataFrame) -> None:
        self._log(f"applied/{self.batch_count}").write_text()
        self.batch_count += 1

    def _schema(self) -> StructType:
        return StructType.fromJson(json.loads(self._log("schema.json").read_text()))

    def _log(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/_log/{name}")
