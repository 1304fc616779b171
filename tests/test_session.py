import pytest

from starmart.session import SKEW_JOIN_SETTINGS, temporary_setting, configure_skew_join


def test_configure_skew_join_only_sets_unset_keys(spark, configure):
    explicit_key, unset_key = list(SKEW_JOIN_SETTINGS)[-2:]
    configure({explicit_key: "7m", unset_key: "7m"})
    spark.conf.unset(unset_key)
    configure_skew_join(spark)
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
        "7m",
        SKEW_JOIN_SETTINGS[unset_key],
    )


def test_temporary_setting_restores_original_value_on_error(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with pytest.raises(OSError), temporary_setting(spark, key, "3"):
        assert spark.conf.get(key) == "3"
        raise OSError("stopped")
    assert spark.conf.get(key) == original_value
