"""Impute missing model inputs using statistics from training rows only."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestcast.functions.values import to_double_array

# Accuracy for `percentile_approx`: the relative rank error is at most 1/4000.
MEDIAN_ACCURACY = 4_000


def impute_medians(split_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the exact median of the same market's 'train' rows.

    A column with no training values is unusable and is set to null in all of that market's rows.
    """
    medians = {
        f"{name}_median": F.expr(
            f"median(if(role = 'train', `{name}`, NULL)) OVER (PARTITION BY market_id)"
        )
        for name in columns
    }
    imputed_columns = {
        name: F.expr(
            f"if(`{name}_median` IS NULL, NULL, coalesce(`{name}`, `{name}_median`))"
        )
        for name in columns
    }
    return split_df.withColumns(medians).withColumns(imputed_columns).drop(*medians)


def pooled_medians(train: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Compute exact value and null counts and an approximate median per input across all markets.

    The result has one row per input, even if `train` is empty.
    """
    stats = (
        train.select(F.posexplode(to_double_array(inputs)).alias("place", "value"))
        .groupBy("place")
        .agg(
            F.count("value").alias("value_count"),
            F.count_if(F.isnull("value")).alias("null_count"),
            F.percentile_approx("value", 0.5, MEDIAN_ACCURACY).alias("median_value"),
        )
    )
    input_names = train.sparkSession.tvf.posexplode(F.lit(list(inputs))).toDF(
        "place", "input_name"
    )
    # Use a sort-merge join: a broadcast would hide the shuffles upstream of `train` from a caller that cleans them up.
    named_stats = input_names.join(stats.hint("merge"), "place", "left")
    return named_stats.drop("place").fillna(0, ["value_count", "null_count"])


def fill_missing_sql(name: str, fill_value: float) -> str:
    """Return SQL that casts an input to double and replaces null or non-finite values with `fill_value`."""
    return f"if(abs(double(`{name}`)) < double('inf'), double(`{name}`), double('{fill_value!r}'))"


def build_imputed_array(fill_values: Mapping[str, float]) -> Column:
    """Impute the inputs named in `fill_values` and return them as one array of doubles."""
    return F.expr(
        f"array({', '.join(fill_missing_sql(name, value) for name, value in fill_values.items())})"
    )
