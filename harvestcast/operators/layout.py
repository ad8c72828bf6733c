"""Wide feature layout for a data-dependent set of series.

All markets share one stored table. Weather and tracked products are flat columns, so the schema
depends only on the configuration. Any number of other series per market are stored in two map columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestcast.columns import (
    CALENDAR_COLUMNS,
    DAY_KEY,
    WEATHER_COLUMNS,
    OTHER_INPUTS,
    OTHER_TARGETS,
    OWN_LABELS,
    PRICE_PREFIX,
    SERIES_DAY_KEY,
    SERIES_KEY,
    TARGET_PREFIX,
)
from harvestcast.config import FeatureConfig
from harvestcast.functions.series import calendar_parts
from harvestcast.functions.values import to_double_array

COLUMN_ROLES = (
    "key",
    "weather",
    "price",
    "missing_indicator",
    "lag",
    "rolling",
    "calendar",
    "target",
)
TARGET_FIELD = "target_next_day"


def _get_affixes(field: str) -> tuple[str, str]:
    """Return the prefix and suffix that turn a series name into the wide column name for a long-table field."""
    return {"filled_value": ("", ""), TARGET_FIELD: (TARGET_PREFIX, "")}.get(
        field, ("", f"_{field}")
    )


def _wide_column_name(series: str, field: str) -> str:
    return series.join(_get_affixes(field))


def _wide_column_name_expr(series: Column, field: str) -> Column:
    prefix, suffix = _get_affixes(field)
    return F.concat(F.lit(prefix), series, F.lit(suffix))


def to_wide(long_df: DataFrame, config: FeatureConfig) -> DataFrame:
    """Pivot the long table to one row per market and day.

    If a market lacks a tracked series, all of that series' columns are null, including the missing indicator.
    """
    flat_series = config.base_columns
    entry = F.struct("series", F.struct(*config.series_fields))
    # Partial aggregation wouldn't reduce the shuffle, since a day's series are in different partitions.
    by_day = long_df.repartition(*DAY_KEY).groupBy(*DAY_KEY)
    days = by_day.agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("by_series")
    )
    others = F.map_filter("by_series", lambda series, _: ~series.isin(flat_series))
    pivoted = days.select(
        *DAY_KEY,
        *(F.expr(f"by_series['{s}'] AS {s}") for s in flat_series),
        others.alias("others"),
    )
    field_paths = {
        _wide_column_name(s, field): f"{s}.{field}"
        for s in flat_series
        for field in config.series_fields
    }
    extra_columns = calendar_parts() | {
        OTHER_INPUTS: F.transform_values(
            "others", lambda _, record: record.dropFields(TARGET_FIELD)
        ),
        OTHER_TARGETS: F.transform_values(
            "others", lambda _, record: record[TARGET_FIELD]
        ),
    }
    flat_columns = (
        f"{field_paths.get(name, name)} AS {name}"
        for name in (*config.inputs, *config.targets)
    )
    return pivoted.withColumns(extra_columns).selectExpr(
        *DAY_KEY, *flat_columns, OTHER_INPUTS, OTHER_TARGETS
    )


def has_nested_series(features: DataFrame) -> bool:
    """Return whether the table has series map columns rather than only flat columns."""
    return OTHER_INPUTS in features.columns


def _get_input_fields(wide_df: DataFrame) -> list[str]:
    return wide_df.schema[OTHER_INPUTS].dataType.valueType.names


def _build_series_structs(wide_df: DataFrame) -> Column:
    """Build an array of long-format structs from a row's flat and nested series. Missing targets are null.

    Avoids higher-order functions, since Spark evaluates them and all their subexpressions without codegen.
    """
    fields = _get_input_fields(wide_df)
    existing_columns = set(wide_df.columns)

    def build_struct_sql(series: str) -> str:
        names = {
            field: _wide_column_name(series, field) for field in (*fields, TARGET_FIELD)
        }
        values = (
            f"{name if name in existing_columns else 'double(NULL)'} AS {field}"
            for field, name in names.items()
        )
        return f"struct('{series}' AS series, {', '.join(values)})"

    flat_series = [
        name.removesuffix("_was_missing")
        for name in wide_df.columns
        if name.endswith("_was_missing")
    ]
    targets = (
        F.map_values(OTHER_TARGETS)
        if OTHER_TARGETS in existing_columns
        else F.array().cast("array<double>")
    )
    nested_structs = F.arrays_zip(
        F.map_keys(OTHER_INPUTS).alias("series"),
        *(F.map_values(OTHER_INPUTS)[field].alias(field) for field in fields),
        targets.alias(TARGET_FIELD),
    )
    return F.concat(
        F.expr(f"array({', '.join(map(build_struct_sql, flat_series))})"),
        nested_structs,
    )


def _cells(wide_df: DataFrame) -> Column:
    """Return the structs for the series that exist in the row's market."""
    return F.filter(
        _build_series_structs(wide_df), lambda record: record["was_missing"].isNotNull()
    )


def to_long(wide_df: DataFrame) -> DataFrame:
    """Unpivot the wide table to one row per market, series and day. This is the inverse of `to_wide`."""
    df = wide_df.select(*DAY_KEY, _build_series_structs(wide_df).alias("cells")).select(
        *DAY_KEY, F.inline_outer("cells")
    )
    return df.filter("was_missing IS NOT NULL").select(
        *SERIES_DAY_KEY, *_get_input_fields(wide_df), TARGET_FIELD
    )


def market_inputs(wide_df: DataFrame) -> Column:
    """Return the inputs for the row's market as (rank, name, value, is_whole) structs in schema order."""

    def build_entry(
        role: str, offset: Column | int, name: Column, value: Column
    ) -> Column:
        return F.struct(
            (COLUMN_ROLES.index(role) * len(CALENDAR_COLUMNS) + F.lit(offset))
            .cast("int")
            .alias("rank"),
            name.alias("name"),
            value.cast("double").alias("value"),
            F.lit(role in ("missing_indicator", "calendar")).alias("is_whole"),
        )

    def build_series_entries(record: Column) -> Column:
        series = record["series"]
        value = record["filled_value"]
        weather_pos = F.array_position(F.lit(list(WEATHER_COLUMNS)), series)
        base = F.when(
            weather_pos > 0, build_entry("weather", weather_pos, series, value)
        ).otherwise(build_entry("price", 0, series, value))
        roles = {"was": "missing_indicator", "lag": "lag", "rolling": "rolling"}
        derived = (
            build_entry(
                roles[f.partition("_")[0]],
                0,
                _wide_column_name_expr(series, f),
                record[f],
            )
            for f in _get_input_fields(wide_df)[1:]
        )
        return F.array(base, *derived)

    calendar = (
        build_entry("calendar", i, F.lit(name), F.col(name))
        for i, name in enumerate(CALENDAR_COLUMNS)
    )
    return F.concat(
        F.sort_array(F.flatten(F.transform(_cells(wide_df), build_series_entries))),
        F.array(*calendar),
    )


def market_targets(wide_df: DataFrame) -> Column:
    """Return the targets for the row's market as (target, actual) structs sorted by name."""
    prices = F.filter(
        _cells(wide_df), lambda record: record["series"].startswith(PRICE_PREFIX)
    )

    def build_target(record: Column) -> Column:
        return F.struct(
            _wide_column_name_expr(record["series"], TARGET_FIELD).alias("target"),
            record[TARGET_FIELD].alias("actual"),
        )

    return F.sort_array(F.transform(prices, build_target))


def named_inputs(df: DataFrame, inputs: Sequence[str]) -> Column:
    """Return model inputs as (name, value) structs: the market's inputs if `df` has nested series, else `inputs`."""
    if has_nested_series(df):
        return F.transform(
            market_inputs(df), lambda entry: entry.dropFields("rank", "is_whole")
        )
    return F.arrays_zip(
        F.lit(list(inputs)).cast("array<string>").alias("name"),
        to_double_array(inputs).alias("value"),
    )


def named_labels(targets: Sequence[str]) -> Column:
    """Return labels as (target, actual) structs: the `OWN_LABELS` column if listed, else the given columns."""
    if OWN_LABELS in targets:
        return F.col(OWN_LABELS)
    names = F.lit(list(targets)).cast("array<string>")
    return F.arrays_zip(names.alias("target"), to_double_array(targets).alias("actual"))


def with_target_columns(features: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Add a flat column for each requested target found in any market's `OTHER_TARGETS` map."""
    if OTHER_TARGETS not in features.columns:
        return features
    missing = [
        name.removeprefix(TARGET_PREFIX)
        for name in targets
        if name not in features.columns
    ]
    matches = features.select(
        F.explode(F.map_keys(OTHER_TARGETS)).alias("series")
    ).filter(F.col("series").isin(missing))
    found = [row.series for row in matches.distinct().collect()] if missing else []
    return features.withColumns(
        {TARGET_PREFIX + series: F.col(OTHER_TARGETS)[series] for series in found}
    )


def count_nulls(long_df: DataFrame) -> DataFrame:
    """Return the `null_count` of every column in each market's wide table, with the market's `row_count`."""
    fields = [name for name in long_df.columns if name not in SERIES_DAY_KEY]
    series = F.col("series")
    per_series = long_df.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(F.isnull(field)).alias(field) for field in fields),
    )

    def build_entry(name: Column, null_count: Column) -> Column:
        return F.struct(
            name.alias("column_name"), null_count.cast("bigint").alias("null_count")
        )

    counts = {
        field: build_entry(_wide_column_name_expr(series, field), F.col(field))
        for field in fields
    }
    counts[TARGET_FIELD] = F.when(series.startswith(PRICE_PREFIX), counts[TARGET_FIELD])
    common = (
        F.when(series == WEATHER_COLUMNS[0], build_entry(F.lit(name), F.lit(0)))
        for name in ("date", *CALENDAR_COLUMNS)
    )
    columns = per_series.select(
        "market_id",
        "row_count",
        F.inline(F.array_compact(F.array(*counts.values(), *common))),
    )
    return columns.groupBy("market_id", "column_name").agg(
        F.sum("null_count").alias("null_count"), F.max("row_count").alias("row_count")
    )


def feature_schema(
    expected_series: DataFrame, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """List every column in each market's wide table with its role and position."""

    def build_spec(name: Column, role: str, base: Column, offset: int = 0) -> Column:
        rank = F.lit(COLUMN_ROLES.index(role) * len(CALENDAR_COLUMNS) + offset)
        return F.struct(
            rank.alias("rank"),
            name.alias("column_name"),
            F.lit(role).alias("role"),
            base.alias("base_series"),
        )

    def build_derived_specs(base: Column) -> list[Column]:
        role_by_suffix = {"was_missing": "missing_indicator"}
        role_by_suffix |= {
            field: field.partition("_")[0] for field in config.history_fields
        }
        return [
            build_spec(F.concat(base, F.lit(f"_{suffix}")), role, base)
            for suffix, role in role_by_suffix.items()
        ]

    series = F.col("series")
    null_string = F.lit(None).cast("string")
    common_specs = [build_spec(F.lit("date"), "key", null_string)]
    common_specs += [
        build_spec(F.lit(name), "calendar", null_string, i)
        for i, name in enumerate(CALENDAR_COLUMNS)
    ]
    for i, measure in enumerate(map(F.lit, WEATHER_COLUMNS)):
        common_specs += [
            build_spec(measure, "weather", measure, i),
            *build_derived_specs(measure),
        ]
    target_spec = build_spec(F.concat(F.lit(TARGET_PREFIX), series), "target", series)
    series_specs = F.array(
        build_spec(series, "price", series), *build_derived_specs(series), target_spec
    )
    # Emit the shared columns once per market, with its first series.
    specs = F.when(
        F.col("position") == 1, F.concat(series_specs, F.array(*common_specs))
    ).otherwise(series_specs)
    position = F.row_number().over(
        Window.partitionBy("market_id").orderBy("rank", "column_name")
    )
    return expected_series.select("market_id", F.inline(specs)).select(
        "market_id", position.alias("position"), "column_name", "role", "base_series"
    )


def with_settings(schema: DataFrame, config: FeatureConfig) -> DataFrame:
    """Add the feature settings that produced the columns to the schema rows for publishing."""
    return schema.withColumns(
        {
            "lags": F.lit(list(config.lags)).cast("array<int>"),
            "rolling_windows": F.lit(list(config.windows)).cast("array<int>"),
            "forward_fill_limit": F.lit(config.fill_limit),
            "target_horizon_days": F.lit(config.horizon),
        }
    )
