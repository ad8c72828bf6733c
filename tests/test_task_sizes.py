"""Tests that the data volume per task stays bounded as the history grows."""

from harvestcast import FeatureConfig, session
from harvestcast.plans import features, quality
from harvestcast.sources.tables import read_table


def write_placeholder_history(data_dir, size_mb):
    """Write a zero-filled file of the given size, which is all Spark needs to plan the scan."""
    data_dir.mkdir()
    with (data_dir / "price_history.parquet").open("wb") as file:
        file.truncate(size_mb * 2**20)
    return str(data_dir)


def test_scan_and_shuffle_partitions_scale_with_history_size(spark, tmp_path):
    new_session = spark.newSession()
    for size_mb in (320, 1600):
        history_df = read_table(
            new_session,
            write_placeholder_history(tmp_path / str(size_mb), size_mb),
            "price_history",
        )
        assert history_df.rdd.getNumPartitions() >= size_mb / 16
        assert int(new_session.conf.get(session.INITIAL_PARTITIONS_KEY)) == size_mb / 4
    read_table(
        new_session, write_placeholder_history(tmp_path / "small", 64), "price_history"
    )
    assert new_session.conf.get(session.INITIAL_PARTITIONS_KEY) == "400"
    assert (
        new_session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
    )


def test_validation_calendar_uses_initial_partition_count(spark, awkward, monkeypatch):
    new_session = spark.newSession()
    new_session.conf.set(session.INITIAL_PARTITIONS_KEY, 11)
    monkeypatch.setattr(
        quality.quality,
        "validation_report",
        lambda _markets, _prices, _weather, calendar_df, *_: calendar_df,
    )
    calendar_df = quality._build_validation_report(
        awkward, *features.load_current_history(new_session, awkward), FeatureConfig()
    )
    assert calendar_df.rdd.getNumPartitions() == 11
