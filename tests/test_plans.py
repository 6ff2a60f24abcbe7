"""Physical plans keep the properties the jobs rely on at scale."""

import pytest

from fleetindex import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")
PAIR_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "build_log_index", "coverage_report", "select_trips", "coverage_by_device", "match_trip_logs",
        "trip_metadata", "restore_manifest", "assign_bundles", "recording_sessions", "merge_timeline",
        "trip_distance", "route_deviation",
    ],
)
def test_headline_queries_stay_in_the_jvm(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_coverage_reads_only_the_key_column(spark, sf001):
    df = jobs.coverage_report(spark, sf001)
    scans = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<key:string>" in line for line in scans)


@pytest.mark.parametrize("name", ["match_trip_logs", "trip_overlaps"])
def test_interval_joins_are_binned_equi_joins(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    assert not [n for n in PAIR_JOINS if n in plan]
    # Every interval in the test tables fits the first bin level: one join.
    joins = [line for line in plan.splitlines() if "HashJoin" in line or "SortMergeJoin" in line]
    assert len(joins) == 1
    assert "_lbin" in joins[0] and "_rbin" in joins[0]


def count_nodes(df, name: str) -> int:
    """Nodes of a kind in the plan, those of shared exchanges once."""
    return sum(line.lstrip(" :+-").startswith(name) for line in plan_text(df).splitlines())


@pytest.mark.parametrize(
    "name,scans,exchanges",
    [
        # One shuffle by key, one by group; distinct devices take one more.
        ("coverage_by_month", 1, 3),
        ("log_type_breakdown", 1, 2),
        ("approx_object_size_quantiles", 1, 2),
        ("late_uploads", 1, 1),
        # Trip versions by trip, then both sides of the join by device and bin.
        ("match_trip_logs", 2, 3),
    ],
)
def test_tables_are_read_and_shuffled_once(spark, sf001, name, scans, exchanges):
    df = getattr(jobs, name)(spark, sf001)
    assert count_nodes(df, "FileScan parquet") == scans
    assert count_nodes(df, "Exchange") <= exchanges


def test_matching_parses_each_key_once(spark, sf001):
    plan = jobs.match_trip_logs(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # Two shapes of the stamp, and the device.
    assert plan.count("regexp_extract(key") == 3


def test_timelines_read_telemetry_twice(spark, sf001):
    """Once for the rows, once for the trips' first times and endpoints."""
    timeline = jobs.merge_timeline(spark, sf001)
    timeline.collect()  # shared shuffles show in the plan that ran
    ran = plan_text(timeline).split("== Initial Plan ==")[0]
    scans = [line for line in ran.splitlines() if "FileScan parquet" in line]
    read = lambda table: sum(f"{table}.parquet" in line for line in scans)
    assert [read(t) for t in ("telemetry", "routes", "map_issues")] == [2, 2, 1]
