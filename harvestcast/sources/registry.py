"""Model persistence and the model version registry."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestcast.functions.trees import MODEL_COLUMNS, MODEL_SCHEMA
from harvestcast.operators.decisions import VERSION_SUBJECT, join_first_decision
from harvestcast.operators.scoring import APPROVED, PENDING, REJECTED
from harvestcast.sources.datasets import append_new, empty_dataset, read_dataset
from harvestcast.sources.files import ManagedFolder
from harvestcast.sources.tables import read_table, table_path

VERSION_SCHEMA = (
    "package_id bigint, market_id bigint, version_no int, created_at timestamp, approval_status string, "
    "trigger string, model_location string, report_location string, "
    "fitted_rows bigint, validation_rows bigint, mae double, rmse double, shared_model string"
)
SETTLEMENT_SCHEMA = (
    "package_id bigint, settled_as string, decision_id bigint, decided_at timestamp"
)
TRIGGER_KEY = ["market_id", "trigger"]
MODEL_REFERENCE_COLUMNS = ["model_location", "shared_model"]
SHARED_LOCATION_COLUMN = "shared_location"
# A model row can be several megabytes, so row groups are flushed early to keep read batches small.
MODEL_FILE_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def save_models(models: DataFrame, path: str) -> None:
    """Overwrite the model rows at `path`. Executors write them as Parquet; nothing is pickled."""
    models.write.options(**MODEL_FILE_OPTIONS).mode("overwrite").parquet(path)


def load_models(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """Load the model rows at `path`, reading only the columns needed for scoring."""
    schema = f"market_id bigint, {MODEL_SCHEMA}"
    return (
        read_dataset(spark, path, schema)
        if missing_ok
        else spark.read.schema(schema).parquet(path)
    )


def package_id() -> Column:
    """Derive a deterministic version ID from `market_id` and `trigger`, so each pair has one version."""
    return F.xxhash64(*TRIGGER_KEY)


class ModelRegistry:
    """Append-only tables of model versions, with their model and report locations, and of approval decisions.

    A version refers either to a per-market tree ensemble or to the MLlib model named by `shared_model`. Each
    market approves or rejects a shared model independently.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.folder = folder

    def versions(self) -> DataFrame:
        """Return every version with its current approval status and, if decided, its `decision_id` and `decided_at`."""
        registered = read_dataset(
            self._spark, f"{self.folder}/versions", VERSION_SCHEMA
        )
        decisions = read_dataset(
            self._spark, f"{self.folder}/settlements", SETTLEMENT_SCHEMA
        )
        status = F.coalesce("settled_as", "approval_status")
        return (
            registered.join(decisions, "package_id", "left")
            .withColumn("approval_status", status)
            .drop("settled_as")
        )

    def settle(self, decisions: DataFrame) -> None:
        """Record the first approval decision for each pending version. Recorded decisions are final."""
        pending = self.versions().filter(F.col("approval_status") == PENDING)
        decided = join_first_decision(
            pending, "created_at", decisions, VERSION_SUBJECT
        ).dropna(subset="approved")
        status = (
            F.when(F.col("approved"), APPROVED).otherwise(REJECTED).alias("settled_as")
        )
        status_updates = decided.select(
            "package_id", status, "decision_id", "decided_at"
        )
        append_new(status_updates, f"{self.folder}/settlements", ["package_id"])

    def adopt(self, data_dir: str) -> "ModelRegistry":
        """Import the versions in the `model_versions` table without copying their models."""
        versions = read_table(self._spark, data_dir, "model_versions").drop(
            *MODEL_COLUMNS
        )
        self._append(
            versions.withColumn(
                "model_location", F.lit(table_path(data_dir, "model_versions"))
            )
        )
        return self

    def new_training_folder(self) -> str:
        """Return a folder, not referenced by any registered version, for a training run's models and report."""
        return ManagedFolder(self._spark, self.folder, "training").path

    def unanswered(self, triggers: DataFrame) -> DataFrame:
        """Return the (market_id, trigger) rows that have no registered version yet."""
        return triggers.join(self.versions(), TRIGGER_KEY, "left_anti")

    def next_versions(self, entries: DataFrame, status: str = PENDING) -> DataFrame:
        """Build version rows for `entries`, numbered in creation order after each market's latest version."""
        latest_versions = (
            self.versions()
            .groupBy("market_id")
            .agg(F.max("version_no").alias("version_no"))
        )
        version_offset = F.row_number().over(
            Window.partitionBy("market_id").orderBy("created_at", "trigger")
        )
        new_versions = entries.join(latest_versions, "market_id", "left").withColumns(
            {
                "package_id": package_id(),
                "version_no": F.coalesce("version_no", F.lit(0)) + version_offset,
                "approval_status": F.lit(status),
            }
        )
        return self._shaped(new_versions)

    def register(self, entries: DataFrame, status: str = PENDING) -> None:
        """Register entries as their markets' next versions, pending approval by default."""
        self._append(self.next_versions(entries, status))

    def with_models(self, versions: DataFrame, *columns: str) -> DataFrame:
        """Join versions to their saved models, keeping the given version `columns` (all by default).

        Each training run has one model location. Shared models, if any, get a `shared_location` instead of trees.
        """
        model_refs = (
            versions.select("model_location", "shared_model").distinct().collect()
        )
        locations = [
            location for location, shared_model in model_refs if shared_model is None
        ]
        schema = f"package_id bigint, {MODEL_SCHEMA}"
        columns = columns or versions.columns
        trees = (
            self._spark.read.schema(schema).parquet(*locations)
            if locations
            else empty_dataset(self._spark, schema)
        )
        per_market = versions.join(trees, "package_id").select(*columns, *MODEL_COLUMNS)
        if len(locations) == len(model_refs):
            return per_market
        shared = versions.dropna(subset="shared_model").select(
            *columns, F.col("model_location").alias(SHARED_LOCATION_COLUMN)
        )
        return per_market.unionByName(shared, allowMissingColumns=True)

    def _shaped(self, df: DataFrame) -> DataFrame:
        return empty_dataset(self._spark, VERSION_SCHEMA).unionByName(
            df, allowMissingColumns=True
        )

    def _append(self, df: DataFrame) -> None:
        append_new(self._shaped(df), f"{self.folder}/versions", ["package_id"])
