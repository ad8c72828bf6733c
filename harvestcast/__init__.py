"""Next-day produce price forecasting for many markets, on Apache Spark."""

import sys

from pyspark import cloudpickle

from harvestcast.config import (
    AlarmRule,
    BoostingConfig,
    FeatureConfig,
    ProviderConfig,
    SplitConfig,
)
from harvestcast.errors import DataError, ValidationError
from harvestcast.session import build_session

# Tasks run little Python code, so pickle it by value to avoid installing the package on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"

__all__ = [
    "AlarmRule",
    "BoostingConfig",
    "DataError",
    "FeatureConfig",
    "ProviderConfig",
    "SplitConfig",
    "ValidationError",
    "build_session",
]
