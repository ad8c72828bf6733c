"""Job configuration. Config classes are immutable and validate their values on construction."""

import re
from dataclasses import dataclass

from harvestcast.columns import (
    CALENDAR_COLUMNS,
    TRACKED_PRODUCT_KEYS,
    base_columns,
    target_column,
)

MAPE_THRESHOLD = 12.0
MISSING_DATA_TREATMENTS = ("ignore", "not_breaching", "breaching", "missing")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class ProviderConfig:
    """Source metadata recorded in ingested envelopes."""

    project: str = "produce-watch"
    environment: str = "dev"
    price_url: str = "https://prices.example.invalid/quotes"
    weather_url: str = "https://weather.example.invalid/daily"


@dataclass(frozen=True)
class FeatureConfig:
    """Feature table configuration. Lags, windows, fill limit and horizon are in calendar days."""

    lags: tuple[int, ...] = (1, 7, 14, 28)
    windows: tuple[int, ...] = (3, 7, 14)
    fill_limit: int = 7
    horizon: int = 1
    tracked_keys: tuple[str, ...] = TRACKED_PRODUCT_KEYS

    def __post_init__(self) -> None:
        for name in ("lags", "windows", "tracked_keys"):
            object.__setattr__(self, name, tuple(sorted(set(getattr(self, name)))))
        _require(
            all(n > 0 for n in self.lags + self.windows),
            "lags and windows must be positive",
        )
        _require(self.fill_limit >= 0, "fill_limit must not be negative")
        _require(self.horizon > 0, "horizon must be positive")
        _require(bool(self.tracked_keys), "at least one product key must be tracked")
        _require(
            all(re.fullmatch("[a-z0-9_]+", key) for key in self.tracked_keys),
            "tracked keys may hold only lower-case ASCII letters, digits and underscores",
        )

    @property
    def base_columns(self) -> list[str]:
        return base_columns(self.tracked_keys)

    @property
    def flag_columns(self) -> list[str]:
        return [f"{base}_was_missing" for base in self.base_columns]

    @property
    def lag_columns(self) -> list[str]:
        return [f"{base}_lag_{n}" for base in self.base_columns for n in self.lags]

    @property
    def rolling_columns(self) -> list[str]:
        return [
            f"{base}_rolling_mean_{n}"
            for base in self.base_columns
            for n in self.windows
        ]

    @property
    def inputs(self) -> list[str]:
        """Model input columns of the wide feature table, in schema order."""
        derived_columns = self.flag_columns + self.lag_columns + self.rolling_columns
        return [*self.base_columns, *derived_columns, *CALENDAR_COLUMNS]

    @property
    def targets(self) -> list[str]:
        return [target_column(key) for key in self.tracked_keys]

    @property
    def history_fields(self) -> list[str]:
        """Lag and rolling-mean columns of the long feature table."""
        return [f"lag_{n}" for n in self.lags] + [
            f"rolling_mean_{n}" for n in self.windows
        ]

    @property
    def series_fields(self) -> list[str]:
        """All value columns of the long feature table."""
        return ["filled_value", "was_missing", *self.history_fields, "target_next_day"]

    @property
    def memory_days(self) -> int:
        """Maximum lookback in days: how long an observation can affect later feature rows."""
        return self.fill_limit + max([0, *self.lags, *(n - 1 for n in self.windows)])


@dataclass(frozen=True)
class SplitConfig:
    """Configuration for chronological splits of a market's labelled days. Sizes and seasonal period are in rows."""

    validation_share: float = 0.2
    min_validation_rows: int = 14
    min_training_rows: int = 30
    folds: int = 3
    season: int = 7

    def __post_init__(self) -> None:
        _require(
            0 < self.validation_share < 1, "validation_share must lie between 0 and 1"
        )
        sizes = (
            self.min_validation_rows,
            self.min_training_rows,
            self.folds,
            self.season,
        )
        _require(min(sizes) > 0, "split sizes, folds and season must be positive")

    @property
    def min_rows(self) -> int:
        return self.min_training_rows + self.min_validation_rows


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient-boosted trees with squared-error loss.

    `row_share` and `input_share` are the per-tree row and feature subsampling rates. Each feature is split
    into at most `bins` quantile bins, regardless of the feature count. A lower `targets_per_task` reduces
    latency for a few fits, while a higher one reduces total work; it does not affect predictions.
    """

    trees: int = 300
    depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.9
    input_share: float = 0.9
    l2: float = 1.0
    bins: int = 32
    seed: int = 42
    targets_per_task: int = 8

    def __post_init__(self) -> None:
        _require(
            min(self.trees, self.depth, self.bins - 1) > 0,
            "trees and depth must be positive, and bins at least 2",
        )
        rates = (self.learning_rate, self.row_share, self.input_share)
        _require(
            all(0 < rate <= 1 for rate in rates), "rate and shares must lie in (0, 1]"
        )
        _require(self.l2 >= 0, "l2 must not be negative")
        _require(self.targets_per_task > 0, "targets_per_task must be positive")


@dataclass(frozen=True)
class AlarmRule:
    """Trigger an alarm when `breaches` of the last `periods` period means exceed `threshold`.

    `missing` controls how periods without data points are treated: 'ignore' skips them, 'not_breaching' and
    'breaching' count them as such, and 'missing' counts them as not breaching but sets the state to
    INSUFFICIENT_DATA once all of the last `periods` are empty.
    """

    period_seconds: int = 300
    threshold: float = MAPE_THRESHOLD
    breaches: int = 1
    periods: int = 1
    missing: str = "ignore"
    metric_name: str = "OverallMAPE"

    def __post_init__(self) -> None:
        _require(self.period_seconds > 0, "period_seconds must be positive")
        _require(
            0 < self.breaches <= self.periods, "breaches must lie between 1 and periods"
        )
        _require(
            self.missing in MISSING_DATA_TREATMENTS,
            f"missing must be one of {MISSING_DATA_TREATMENTS}",
        )


TWO_DAY_ALARM_RULE = AlarmRule(
    period_seconds=86_400, breaches=2, periods=2, missing="not_breaching"
)
