"""Tests for the daily transform on nested input directories, its quality gate and its storage layout."""

from dataclasses import replace
from datetime import date
from itertools import count

import pytest

from harvestcast import FeatureConfig
from harvestcast.operators import layout
from harvestcast.plans import cleaning
from tests.awkward import (
    BASIL,
    BOM,
    CABBAGE,
    GREENS,
    MANGO,
    PER_KILO,
    RETAIL,
    make_price_envelope,
    make_weather_envelope,
)

SHORT_WINDOW_CONFIG = FeatureConfig(lags=(1, 2), windows=(2,))
DAYS = ["2026-04-01", "2026-04-02", "2026-04-03"]


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    """Synthetic files for one market: a corrected price, a date gap, an unobserved product and a truncated file."""
    root = tmp_path_factory.mktemp("a b+c")
    header = "thai_name,english_name\n"
    files = {
        "raw/first.json": make_price_envelope(
            "A", [(DAYS[0], 10, 12)], "2026-04-02T00:00:00", product_name=BASIL
        ),
        "raw/more/a+b 100%.json": BOM
        + make_price_envelope(
            "A", [(DAYS[0], 12, 14)], "2026-04-02T01:00:00", product_name=BASIL
        ),
        "raw/more/third.json": make_price_envelope(
            "A", [(DAYS[2], 14, 16)], product_name=BASIL
        ),
        "raw/more/deeper/other.json": make_price_envelope(
            "B", [(DAYS[0], 20, 24)], product_name=CABBAGE
        ),
        "raw/weather.json": make_weather_envelope(
            DAYS, [30, 31, 32], [0, 1, 0], [80, None, 82]
        ),
        "raw/market=2/cut.json": '{"source": "price"',
        "raw/market=2/left empty+.json": "",
        "raw/notes.txt": "not an envelope",
        "names/products.csv": f"{header}{BASIL},Basil\n{CABBAGE},Cabbage\n{MANGO},Mango\n",
        "names/category.csv": f"{header}{RETAIL},retail\n",
        "names/group.csv": f"{header}{GREENS},greens\n",
        "names/unit.csv": f"{header}{PER_KILO},per_kilo\n",
    }
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text, "utf-8")
    return {"raw_dir": str(root / "raw"), "mapping_dir": str(root / "names")}


def test_name_dictionary_falls_back_to_defaults_without_mapping_files(
    spark, awkward, tmp_path
):
    for mapping_dir in (tmp_path, tmp_path / "absent"):
        entries = cleaning.name_dictionary(spark, awkward, str(mapping_dir)).collect()
        assert {row.english_name for row in entries} == {"Herb", "Ginger", "greens"}
