"""Session settings the jobs are designed for."""

from __future__ import annotations

from firmlake.session import RECOMMENDED_CONF, shuffle_partitions_for


def test_shuffle_partitions_follow_the_largest_shuffle():
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(10 * 2**40) == 40_960            # 10 TiB in 256 MiB partitions
    assert shuffle_partitions_for(100 * 10**12) == 100_000         # capped
    assert shuffle_partitions_for(1 << 30, target_bytes=1 << 20, minimum=1) == 1024


def test_recommended_settings_enable_skew_handling():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.speculation"] == "false"
