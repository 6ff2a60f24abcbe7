"""Results of the range-partitioned jobs do not depend on the partition count."""

import pytest

from fleetindex import jobs

NAMES = ["recording_sessions", "assign_bundles", "merge_timeline", "trip_distance", "trip_log_gaps", "imu_spike_events"]


def _rounded(row):
    # Sums of doubles may differ in the last bits with the summation order.
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


def rows_with(spark, job, data_dir, partitions):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return sorted(_rounded(r) for r in job(spark, data_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


@pytest.mark.parametrize("name", NAMES)
def test_same_rows_under_different_partition_counts(spark, sf001, name):
    job = getattr(jobs, name)
    assert rows_with(spark, job, sf001, 3) == rows_with(spark, job, sf001, 11)
