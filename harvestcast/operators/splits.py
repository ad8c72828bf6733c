"""Chronological holdout splits and walk-forward folds over labelled rows.

Labelled rows carry `row_no` and their market's `labelled_rows` count. Every split is computed from
these two columns, so no join or additional shuffle is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from harvestcast.columns import DAY_KEY, OTHER_INPUTS, OTHER_TARGETS, TARGET_PREFIX
from harvestcast.config import SplitConfig
from harvestcast.errors import DataError

NON_INPUT_COLUMNS = (*DAY_KEY, "row_no", "labelled_rows", OTHER_INPUTS)


def resolve_targets(features: DataFrame, requested: Sequence[str] = ()) -> list[str]:
    """Validate and return the requested targets, defaulting to all flat (tracked) target columns."""
    if missing := sorted(set(requested) - set(features.columns)):
        raise DataError(f"The features lack these targets: {', '.join(missing)}.")
    flat_targets = [
        name
        for name in features.columns
        if name.startswith(TARGET_PREFIX) and name != OTHER_TARGETS
    ]
    targets = list(dict.fromkeys(requested)) or flat_targets
    if not targets:
        raise DataError("The features have no target column.")
    return targets


def resolve_inputs(features: DataFrame, targets: Sequence[str]) -> list[str]:
    """Return the flat input columns, which must be numeric or boolean. Excludes all targets, requested or not."""
    excluded = {*NON_INPUT_COLUMNS, *targets}
    fields = [
        f
        for f in features.schema
        if f.name not in excluded and not f.name.startswith(TARGET_PREFIX)
    ]
    if non_numeric := [
        f.name for f in fields if not isinstance(f.dataType, NumericType | BooleanType)
    ]:
        raise DataError(f"These inputs are not numeric: {', '.join(non_numeric)}.")
    return [field.name for field in fields]


def _is_labelled(targets: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"`{target}` IS NOT NULL" for target in targets))


def labelled_rows(features: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return the rows where all targets are non-null, numbered per market from 0 in date order."""
    date_window = Window.partitionBy("market_id").orderBy("date")
    market_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return features.filter(_is_labelled(targets)).withColumns(
        {
            "row_no": F.row_number().over(date_window).cast("bigint") - 1,
            "labelled_rows": F.count("*").over(market_window),
        }
    )


def _validation_size(config: SplitConfig) -> Column:
    return F.greatest(
        F.lit(config.min_validation_rows),
        F.ceil(F.col("labelled_rows") * config.validation_share),
    )


def can_train(config: SplitConfig) -> Column:
    """Check whether the market has enough labelled rows for a holdout split."""
    return F.col("labelled_rows") >= config.min_rows


def holdout_sizes(config: SplitConfig) -> Column:
    """Return a (train_rows, validation_rows) struct for the market's holdout split."""
    row_count = F.col("labelled_rows")
    validation_size = F.least(
        _validation_size(config), row_count - config.min_training_rows
    )
    return F.struct(
        (row_count - validation_size).alias("train_rows"),
        validation_size.alias("validation_rows"),
    )


def fold_sizes(config: SplitConfig) -> Column:
    """Return an array of (train_rows, validation_rows) structs for the market's folds, earliest first."""
    validation_size = _validation_size(config)
    candidates = F.transform(
        F.sequence(F.lit(config.folds), F.lit(1)),
        lambda offset: F.struct(
            (F.col("labelled_rows") - offset * validation_size).alias("train_rows"),
            validation_size.alias("validation_rows"),
        ),
    )
    return F.filter(
        candidates, lambda fold: fold["train_rows"] >= config.min_training_rows
    )


def assign_split_roles(df: DataFrame) -> DataFrame:
    """Assign each row a train or validation `role` from its split sizes, dropping rows after the split."""
    split_rows = df.filter("row_no < train_rows + validation_rows")
    return split_rows.withColumn(
        "role", F.expr("if(row_no < train_rows, 'train', 'validation')")
    )


def holdout_split(
    labelled: DataFrame, config: SplitConfig = SplitConfig()
) -> DataFrame:
    """Add `train_rows`, `validation_rows` and `role`, keeping only markets with enough rows to train."""
    with_sizes = labelled.filter(can_train(config)).withColumn(
        "sizes", holdout_sizes(config)
    )
    return assign_split_roles(with_sizes.select("*", "sizes.*").drop("sizes"))


def walk_forward_splits(
    labelled: DataFrame, config: SplitConfig = SplitConfig()
) -> DataFrame:
    """Emit each row once per expanding-window `fold` that contains it, with that fold's sizes and `role`."""
    folds = labelled.select(
        "*", F.posexplode(fold_sizes(config)).alias("fold", "sizes")
    )
    return assign_split_roles(
        folds.withColumn("fold", F.col("fold") + 1).select("*", "sizes.*").drop("sizes")
    )


def count_labelled_rows(features: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Count `labelled_rows` per market, including markets with none."""
    return features.groupBy("market_id").agg(
        F.count_if(_is_labelled(targets)).alias("labelled_rows")
    )


def markets_too_short(
    features: DataFrame, targets: Sequence[str], config: SplitConfig
) -> DataFrame:
    """Return the markets that have too few labelled rows for a holdout split."""
    ineligible_markets = count_labelled_rows(features, targets).filter(
        ~can_train(config)
    )
    return ineligible_markets.withColumn("required_rows", F.lit(config.min_rows))


def find_markets_without_folds(
    features: DataFrame, targets: Sequence[str], config: SplitConfig
) -> DataFrame:
    """Return the markets for which no fold has enough training rows."""
    return count_labelled_rows(features, targets).filter(
        F.size(fold_sizes(config)) == 0
    )


def assess_training_readiness(
    features: DataFrame, targets: Sequence[str], config: SplitConfig
) -> DataFrame:
    """Report each market's labelled row count, its sparsest target, and whether it has enough rows to train."""
    labelled_date = F.when(_is_labelled(targets), F.col("date"))
    target_counts = [
        F.struct(F.count(t).alias("scarcest_rows"), F.lit(t).alias("scarcest_target"))
        for t in targets
    ]
    market_stats = features.groupBy("market_id").agg(
        F.count("*").alias("calendar_days"),
        F.count(labelled_date).alias("labelled_rows"),
        F.min(labelled_date).alias("first_labelled"),
        F.max(labelled_date).alias("last_labelled"),
        F.array_min(F.array(*target_counts)).alias("scarcest"),
    )
    return market_stats.select(
        "*",
        "scarcest.scarcest_target",
        "scarcest.scarcest_rows",
        can_train(config).alias("can_train"),
        F.size(fold_sizes(config)).alias("fold_count"),
    ).drop("scarcest")


def get_split_date_ranges(
    labelled: DataFrame, config: SplitConfig = SplitConfig()
) -> DataFrame:
    """Return row counts and date ranges for the final training set, the holdout split and every fold."""
    final_sizes = F.struct(
        F.col("labelled_rows").alias("train_rows"), F.lit(0).alias("validation_rows")
    )
    named_splits = F.concat(
        F.array(
            final_sizes.withField("split_name", F.lit("final")),
            holdout_sizes(config).withField("split_name", F.lit("holdout")),
        ),
        F.transform(
            fold_sizes(config),
            lambda sizes, i: sizes.withField(
                "split_name", F.concat(F.lit("fold_"), i + 1)
            ),
        ),
    )
    split_rows = assign_split_roles(
        labelled.filter(can_train(config)).select(
            *DAY_KEY, "row_no", F.inline(named_splits)
        )
    )
    return split_rows.groupBy("market_id", "split_name", "role").agg(
        F.count("*").alias("row_count"),
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        (F.datediff(F.max("date"), F.min("date")) + 1).alias("calendar_days"),
    )
