"""Settings for large inputs scale the shuffle with the input."""

from storepulse.session import large_data_settings


def test_partitions_grow_with_input():
    small = large_data_settings(10 * 1024**3)
    big = large_data_settings(100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
