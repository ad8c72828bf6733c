"""Read and write datasets and reports."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harvestcast.sources.files import Location

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def partition_name(partition_by: Sequence[str]) -> Column:
    """The folder that a row belongs in, such as `year=2025/month=3`."""
    return F.concat_ws(
        "/",
        *(F.expr(f"'{name}=' || CAST(`{name}` AS STRING)") for name in partition_by),
    )


def get_partition_names(rows: DataFrame, partition_by: Sequence[str]) -> list[str]:
    """Collect the sorted, distinct partition paths. Use only for date partitions, whose cardinality is bounded."""
    return sorted(
        row[0] for row in rows.select(partition_name(partition_by)).distinct().collect()
    )


def filter_to_partitions(
    rows: DataFrame, partition_by: Sequence[str], partition_names: Collection[str]
) -> DataFrame:
    """Filter to the given partitions, allowing the scan to prune all others."""
    return rows.filter(
        partition_name(partition_by).isin(*partition_names)
        if partition_names
        else F.lit(False)
    )


def partitioned_writer(rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a writer that rebalances partitions to avoid small files and split large partitions across tasks."""
    if not partition_by:
        return rows.write
    return rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def _to_nullable_schema(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def empty_dataset(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognises as empty."""
    return (
        spark.range(0)
        .limit(0)
        .select(F.lit(None).cast(_to_nullable_schema(schema)).alias("row"))
        .select("row.*")
    )


def read_dataset(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet dataset in the schema's column order, or return an empty DataFrame if the path is missing."""
    if not Location(spark, path).exists():
        return empty_dataset(spark, schema)
    read_schema = _to_nullable_schema(schema)
    return (
        spark.read.schema(read_schema)
        .parquet(path)
        .select(*(f"`{name}`" for name in read_schema.names))
    )


def replace_dataset(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Overwrite an entire Parquet dataset and read it back."""
    writer = partitioned_writer(rows, partition_by).options(
        partitionOverwriteMode="static"
    )
    writer.options(**(options or {})).mode("overwrite").parquet(path)
    return read_dataset(rows.sparkSession, path, rows.schema)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in `rows`, using dynamic partition overwrite."""
    writer = partitioned_writer(rows, partition_by).options(
        partitionOverwriteMode="dynamic"
    )
    writer.mode("overwrite").parquet(path)


def replace_gathered_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Like `replace_partitions`, but without the shuffle. Use when each task writes to only a few partitions."""
    rows.write.partitionBy(*partition_by).options(
        partitionOverwriteMode="dynamic"
    ).mode("overwrite").parquet(path)


def append_new(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    subpartition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Append only rows whose keys aren't already stored, so that reruns and restarts are idempotent.

    A key must determine its `partition_by` values, because only those partitions are checked for it.
    `subpartition_by` adds further partition columns when writing.
    """
    spark = rows.sparkSession
    if Location(spark, path).exists():
        folders = (
            [f"{path}/{name}" for name in get_partition_names(rows, partition_by)]
            if partition_by
            else [path]
        )
        if existing_folders := [
            folder for folder in folders if Location(spark, folder).exists()
        ]:
            reader = spark.read.schema(rows.select(*keys).schema).option(
                "recursiveFileLookup", True
            )
            existing_keys_df = reader.format(file_format).load(existing_folders)
            rows = rows.join(existing_keys_df, list(keys), "left_anti").select(
                *rows.columns
            )
    writer = partitioned_writer(rows, [*partition_by, *subpartition_by])
    if file_format == "json":
        writer = writer.options(**JSON_OPTIONS)
    writer.mode("append").format(file_format).save(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a JSON Lines dataset."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a JSON Lines dataset, one document per row, and read it back."""
    rows.write.options(**JSON_OPTIONS).mode("overwrite").json(path)
    return read_json(rows.sparkSession, path, rows.schema)


def report_path(output_dir: str, name: str) -> str:
    """Return the path of a job's named report."""
    return f"{output_dir}/reports/{name}"


def write_report(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the named JSON report and read it back."""
    return write_json(rows, report_path(output_dir, name))


def read_report(
    spark: SparkSession, output_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read the named JSON report."""
    return read_json(spark, report_path(output_dir, name), schema)
