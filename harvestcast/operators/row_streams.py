"""Stream a partition's rows through a generator, for transformations that keep lightweight state between rows."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RowIterator = Iterator[dict[str, Any]]

MAX_BATCH_ROWS = 2_000
MAX_BATCH_BYTES = 4 * 2**20


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> RowIterator:
    """Yield rows from Arrow record batches, converting a few megabytes at a time."""
    for batch in batches:
        rows_per_slice = max(
            1, len(batch) * MAX_BATCH_BYTES // max(batch.nbytes, MAX_BATCH_BYTES)
        )
        for offset in range(0, len(batch), rows_per_slice):
            yield from batch.slice(offset, rows_per_slice).to_pylist()


def rows_to_batches(rows: RowIterator, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Buffer rows into batches of bounded size. Missing fields become null, and fields not in `schema` are ignored."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row.values() if isinstance(value, bytes | str)
        )
        if len(buffer) == MAX_BATCH_ROWS or buffer_size >= MAX_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_partition_rows(
    df: DataFrame, transform: Callable[[RowIterator], RowIterator], schema: str
) -> DataFrame:
    """Call `transform` once per partition, passing the partition's rows in order."""
    arrow_schema = ddl_to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: rows_to_batches(
            transform(batches_to_rows(batches)), arrow_schema
        ),
        schema,
    )
