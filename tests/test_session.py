"""Session helpers: scale-sized settings and the shared working folder."""

from blotter.session import new_output_dir, scale_settings, work_dir


def test_scale_settings_size_partitions_from_input():
    big = scale_settings(100 * 2**40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 << 20)
    assert big["spark.sql.adaptive.enabled"] == "true"
    small = scale_settings(10**6, 8)
    assert small["spark.sql.shuffle.partitions"] == "8"


def test_work_dir_comes_from_the_session(spark):
    base = work_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_output_dir(spark, "job"), new_output_dir(spark, "job")
    assert a != b and a.startswith(base)
