"""Read a stored feature table."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.errors import DataError
from harvestcast.functions.values import finite_or_null, parse_date
from harvestcast.operators.layout import with_target_columns
from harvestcast.session import apply_defaults
from harvestcast.sources.raw_zone import SINGLE_MARKET_ID


def read_features(
    spark: SparkSession, path: str, targets: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet feature table with all its series, dropping rows with invalid dates.

    Dates may be stored as strings and missing values as NaN. A table without `market_id` is treated
    as a single market. The requested `targets` are returned as flat columns however they are stored.
    """
    try:
        df = apply_defaults(spark).read.parquet(path)
    except AnalysisException as error:
        raise DataError(f"There are no features at {path}.") from error
    if "date" not in df.columns:
        raise DataError(f"The features at {path} have no date column.")
    casts = {
        name: finite_or_null(name)
        for name, dtype in df.dtypes
        if dtype in ("float", "double")
    }
    casts["date"] = parse_date(F.col("date").cast("string"))
    market_id = (
        F.col("market_id") if "market_id" in df.columns else F.lit(SINGLE_MARKET_ID)
    )
    return with_target_columns(
        df.withColumns(casts | {"market_id": market_id.cast("bigint")}).dropna(
            subset="date"
        ),
        targets,
    )
