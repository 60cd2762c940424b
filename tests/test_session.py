"""Session helpers: partition settings sized to the input."""

import os

from circulation.session import input_bytes, scale_settings


def test_scale_settings_grow_with_input():
    small = scale_settings(10 << 20)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = scale_settings(100 << 40)
    assert int(big["spark.sql.shuffle.partitions"]) == 409_600
    mid = scale_settings(1 << 40)
    assert int(mid["spark.sql.shuffle.partitions"]) == 4096
    assert mid["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_input_bytes_measures_a_folder(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    expected = sum(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder))
    assert input_bytes(spark, folder) == expected
