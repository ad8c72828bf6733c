"""Register stored actuals and predictions as SQL tables in the session catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from harvestcast.columns import TRACKED_PRODUCT_KEYS, prediction_column, target_column
from harvestcast.functions.values import finite_or_null_sql

ACTUALS_TABLE = "features_actual"
PREDICTIONS_TABLE = "predictions_curated"
COMPARISON_VIEW = "actual_vs_pred"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class MonitoringCatalog:
    """A namespace with external Parquet tables for actuals and predictions, and a view that compares them."""

    def __init__(self, spark: SparkSession, namespace: str) -> None:
        self._spark = spark
        self._namespace = "`" + namespace.replace("`", "``") + "`"

    def create_namespace(self, location: str) -> None:
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._namespace} LOCATION {_quote_sql_literal(location)}"
        )

    def create_table(
        self, name: str, schema: StructType, partition_by: Sequence[str], location: str
    ) -> None:
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._namespace}.{name} ({schema.toNullable().toDDL()}) "
            f"USING parquet PARTITIONED BY ({', '.join(partition_by)}) LOCATION {_quote_sql_literal(location)}"
        )

    def create_comparison_view(
        self, keys: Sequence[str] = TRACKED_PRODUCT_KEYS
    ) -> None:
        """Create or replace the view that joins predictions to actuals.

        Including year and month in the join keys lets a run date filter prune partitions of the actuals table.
        """
        comparison_columns = ", ".join(
            f"{target_column(key)} AS actual_{key}, {finite_or_null_sql(prediction_column(key))} AS pred_{key}"
            for key in keys
        )
        self._spark.sql(
            f"""CREATE OR REPLACE VIEW {self._namespace}.{COMPARISON_VIEW} AS
                SELECT p.market_id, p.run_date, a.date, {comparison_columns}
                FROM {self._namespace}.{PREDICTIONS_TABLE} p
                JOIN {self._namespace}.{ACTUALS_TABLE} a
                  ON a.market_id = p.market_id AND a.date = p.feature_date
                 AND a.year = year(p.feature_date) AND a.month = month(p.feature_date)"""
        )

    def refreshed(self, name: str) -> DataFrame:
        """Register any newly written partitions and return the table."""
        qualified_name = f"{self._namespace}.{name}"
        self._spark.catalog.recoverPartitions(qualified_name)
        return self._spark.table(qualified_name)
