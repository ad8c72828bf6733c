"""Shared helpers for corpus operators: row keys, collision-safe column additions, and lineage truncation."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from harvestcast.functions.values import evaluate_once
from harvestcast.session import apply_defaults
from harvestcast.sources.files import ManagedFolder, Scratch, get_shared_folder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SLICE_BYTES = 1 << 20


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def row_key() -> Column:
    """Return a composite key that distinguishes documents with null or duplicate IDs. Duplicate rows share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def content_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "_record")
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def prepare_for_skew_join(aggregated_df: DataFrame, key: str) -> DataFrame:
    """Prepare a DataFrame aggregated by `key` for a join that may be skewed on that key.

    Spark splits a skewed partition only if both sides come directly from a shuffle. Hiding the aggregate's
    partitioning from the optimizer forces another shuffle of this small side.
    """
    return aggregated_df.withColumn(key, evaluate_once(F.col(key), lambda x: x))


def enrich_from_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join to `lookup_df` on its `key` column and add the struct fields returned by `derive_fields`.

    `derive_fields` receives the matching row as a struct, or null if there is no match. AQE handles skewed keys.
    """
    key_col = unique_column_name(df, "_key")
    match_col = unique_column_name(df, "_facts")
    lookup_struct = F.struct(*lookup_df.drop("key").columns)
    packed_df = prepare_for_skew_join(lookup_df, "key").select(
        F.col("key").alias(key_col), lookup_struct.alias(match_col)
    )
    return with_struct_fields(
        df.withColumn(key_col, join_key).join(packed_df, key_col, "left"),
        derive_fields(F.col(match_col)),
    ).drop(key_col, match_col)


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti join the documents against `excluded_df` on `doc_id` and `text_hash`."""
    key_col = unique_column_name(docs_df, "_key")
    keys_df = excluded_df.select(F.struct("doc_id", "text_hash").alias(key_col))
    return (
        docs_df.withColumn(key_col, row_key())
        .join(keys_df, key_col, "left_anti")
        .drop(key_col)
    )


def slice_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return (start, end) bounds of row slices totalling about `target_size` each. Oversized rows are never split."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    )


def make_batched_text_udf(
    schema: str, make_processor: Callable[[], Callable[[pa.Array], list]]
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that maps texts to structs, processing about one megabyte at a time.

    `make_processor` is called once per task. It returns a function that maps texts, with nulls replaced by
    empty strings, to one sequence of values per field of `schema`.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process = make_processor()
        for batch in batches:
            texts = batch.fill_null("")
            for start, end in slice_bounds(
                pc.binary_length(texts).to_numpy(), SLICE_BYTES
            ):
                columns = zip(process(texts[start:end]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(v, field.type) for v, field in columns], fields=fields
                )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def to_bytes_array(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Yield scratch storage for temporary tables in the shared folder, and delete it on exit.

    Writing a table makes its upstream shuffle files unnecessary, so eager shuffle cleanup is enabled
    unless the session is explicitly configured otherwise.
    """
    original_setting = apply_defaults(spark).conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, original_setting or "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        if original_setting is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new Parquet table in the shared folder and read it back, for use by lazily evaluated results."""
    spark = df.sparkSession
    path = ManagedFolder(spark, get_shared_folder(spark), label).path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
