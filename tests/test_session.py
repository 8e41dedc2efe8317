"""Session helpers: scale settings and the checkpoint folder."""

from __future__ import annotations

from tributary.session import apply_unset, checkpoint_root, scale_settings, work_path


def test_scale_settings_size_partitions_from_the_shuffle():
    ten_terabytes = 10 * 1024**4
    settings = scale_settings(ten_terabytes)
    assert settings["spark.sql.shuffle.partitions"] == "40960"
    assert settings["spark.sql.files.maxPartitionBytes"] == str(256 * 1024**2)
    assert scale_settings(1, executors_cores=4000)["spark.sql.shuffle.partitions"] == "4000"


def test_apply_unset_keeps_explicit_settings(spark):
    settings = scale_settings(10 * 1024**3)
    applied = apply_unset(spark, settings)
    try:
        assert "spark.sql.shuffle.partitions" not in applied
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == settings["spark.sql.files.maxPartitionBytes"]
    finally:
        for key in applied:
            spark.conf.unset(key)


def test_work_paths_are_fresh_folders_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = work_path(spark, "t"), work_path(spark, "t")
    assert first.startswith(root.rstrip("/")) and first != second
