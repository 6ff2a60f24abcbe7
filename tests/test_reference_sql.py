"""Each data product equals its DuckDB reference SQL over the same tables."""

import pytest

from fleetindex import jobs
from fleetindex.plans import inventory as inv
from fleetindex.plans import log_index as li
from tests.helpers import assert_same_rows

CASES = {
    "build_log_index": (jobs.build_log_index, li.BUILD_LOG_INDEX_SQL),
    "coverage_report": (jobs.coverage_report, li.COVERAGE_REPORT_SQL),
    "coverage_by_device": (jobs.coverage_by_device, li.COVERAGE_BY_DEVICE_SQL),
    "top_devices_by_hours": (jobs.top_devices_by_hours, li.TOP_DEVICES_BY_HOURS_SQL),
    "coverage_by_month": (jobs.coverage_by_month, li.COVERAGE_BY_MONTH_SQL),
    "log_type_breakdown": (jobs.log_type_breakdown, li.LOG_TYPE_BREAKDOWN_SQL),
    "unparsed_keys": (jobs.unparsed_keys, li.UNPARSED_KEYS_SQL),
    "sized_inventory": (jobs.sized_inventory, inv.SIZED_INVENTORY_SQL),
    "duplicate_objects": (jobs.duplicate_objects, inv.DUPLICATE_OBJECTS_SQL),
    "storage_class_breakdown": (jobs.storage_class_breakdown, inv.STORAGE_CLASS_BREAKDOWN_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), sql, data_dir)


