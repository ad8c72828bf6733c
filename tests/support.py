"""Test helpers for building small input tables, reading outputs and comparing rows."""

import json
import math
import os
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from harvestcast.columns import TRACKED_PRODUCT_KEYS, prediction_column
from harvestcast.sources.tables import SCHEMAS

TABLE_SCHEMAS = SCHEMAS | {
    "forecasts": "market_id bigint, run_date date, feature_date date, "
    + "".join(f"{prediction_column(key)} double, " for key in TRACKED_PRODUCT_KEYS)
    + "model_group string"
}
Rows = list[dict[str, Any]]


def sample_dir(scale: str = "sf0.001") -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(name: str, rows: Iterable[tuple | dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write each given table as a single Parquet file and create empty files for any tables still missing."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        if name in tables or not (data_dir / f"{name}.parquet").exists():
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])),
                data_dir / f"{name}.parquet",
            )
    return str(data_dir)


def append_table_file(data_dir: Path, name: str, rows: Iterable[tuple | dict]) -> None:
    """Append a part file to a table stored as a Parquet directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def load(data_dir: str, name: str) -> Rows:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(result: DataFrame | pa.Table | Rows) -> Rows:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pylist() if isinstance(table, pa.Table) else table


def list_data_files(directory: Path) -> set[Path]:
    """Recursively list the part files in a directory, skipping hidden subdirectories."""
    files = directory.rglob("part-*")
    return {
        file
        for file in files
        if not any(
            part.startswith(("_", ".")) for part in file.relative_to(directory).parts
        )
    }


def read_json_lines(directory: Path) -> Rows:
    """Read all JSON Lines records under a directory, rejecting non-standard values such as NaN and Infinity."""

    def reject_constant(constant: str) -> None:
        raise AssertionError(f"{constant} is not JSON")

    lines = (
        line
        for file in sorted(list_data_files(directory))
        for line in file.read_text("utf-8").split("\n")
        if line
    )
    return [json.loads(line, parse_constant=reject_constant) for line in lines]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql).arrow())


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _close(got: Any, expected: Any) -> bool:
    if isinstance(got, list) and isinstance(expected, list):
        return len(got) == len(expected) and all(map(_close, got, expected))
    if isinstance(got, float) and isinstance(expected, float | int):
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9)
    return got == expected


def assert_same_rows(
    got: DataFrame | pa.Table | Rows, expected: DataFrame | pa.Table | Rows
) -> None:
    """Assert that both inputs have the same columns and rows, ignoring order, with a float tolerance of 1e-9."""
    tables = [
        [
            {name: _normalize_value(value) for name, value in row.items()}
            for row in collect_rows(t)
        ]
        for t in (got, expected)
    ]
    assert len(tables[0]) == len(
        tables[1]
    ), f"{len(tables[0])} rows instead of {len(tables[1])}"
    if not tables[0]:
        return
    assert set(tables[0][0]) == set(tables[1][0])
    approx_columns = {
        name
        for table in tables
        for row in table
        for name, value in row.items()
        if isinstance(value, float | list)
    }
    sort_columns = sorted(tables[0][0], key=lambda name: (name in approx_columns, name))
    for row, expected_row in zip(
        *(
            sorted(table, key=lambda r: [str(r[n]) for n in sort_columns])
            for table in tables
        ),
        strict=True,
    ):
        mismatches = {
            name: (row[name], expected_row[name])
            for name in sort_columns
            if not _close(row[name], expected_row[name])
        }
        assert not mismatches, f"(got, expected) {mismatches} in {expected_row}"
