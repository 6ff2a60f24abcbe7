"""Batch entry points: read a folder of source tables, run one data product.

Each function takes a session and the folder holding the fleet's Parquet
tables (``bucket_objects.parquet``, ``pilot_trips.parquet``, ...) and returns
the product as a DataFrame. Jobs whose product includes written files write
them to a new folder per run and return what they wrote, read back. The folder lies
in ``out_dir``, where ``run_folders.latest_run`` finds it, or else below the session's
shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetindex.functions.keys import percent_encode
from fleetindex.plans import archive_progress as ap
from fleetindex.plans import bundles as bd
from fleetindex.plans import catalog as ct
from fleetindex.plans import delivery as dl
from fleetindex.plans import device_sketches as ds
from fleetindex.plans import event_review as er
from fleetindex.plans import imu_model as imu
from fleetindex.plans import incidents as inc
from fleetindex.plans import inventory as inv
from fleetindex.plans import listing_report as lr
from fleetindex.plans import log_index as li
from fleetindex.plans import matching as mt
from fleetindex.plans import pipelines as pl
from fleetindex.plans import recording_calendar as rc
from fleetindex.plans import telemetry as tm
from fleetindex.plans import trips as tr
from fleetindex.session import configure, job_dir
from fleetindex.sources import csv_export, parquet_io, sql_file
from fleetindex.sources.kept_tables import append_new, merge_rows
from fleetindex.sources.run_folders import latest_run, run_folder
from fleetindex.sources.tables import read_table

# Clock for settled-trip selection: the time the archive snapshot was taken.
SNAPSHOT_AS_OF = "2025-12-16 00:00:00"
# Bucket name written into restore manifests.
ARCHIVE_BUCKET = "fleet-log-archive"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, name)


# --- log index and hour reports -------------------------------------------------


def log_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return li.build_log_index(_t(spark, data_dir, "bucket_objects"))


def sized(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.sized_inventory(_t(spark, data_dir, "bucket_objects"))


def indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    return li.indexed_objects(sized(spark, data_dir))


def build_log_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Index the inventory, save it as Parquet and return the saved index."""
    with run_folder(spark, "log_index", out_dir) as out:
        parquet_io.write_log_index(log_index(spark, data_dir), out)
        return parquet_io.read_log_index(spark, out)


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return li.coverage_report(log_index(spark, data_dir))


def coverage_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return li.coverage_by_device(log_index(spark, data_dir))


def top_devices_by_hours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return li.top_devices_by_hours(coverage_by_device(spark, data_dir), k)


def coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return li.coverage_by_month(indexed(spark, data_dir))


def log_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return li.log_type_breakdown(indexed(spark, data_dir))


def unparsed_keys(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine dropped keys with their reason; saved beside the index."""
    with run_folder(spark, "unparsed_keys", out_dir) as out:
        parquet_io.write_table(li.unparsed_keys(_t(spark, data_dir, "bucket_objects")), out)
        return spark.read.parquet(out)


def approx_distinct_devices_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return li.approx_distinct_devices_by_month(log_index(spark, data_dir))


def coverage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, hours and devices by device, month and type, with all subtotals."""
    return li.coverage_cube(log_index(spark, data_dir))


def active_devices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Devices seen in the week, month or year before each day, from sketches kept in ``out_dir``."""
    return ds.active_devices(ds.keep_sketches(spark, log_index(spark, data_dir), out_dir))


# --- inventory reports -----------------------------------------------------------


def sized_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return sized(spark, data_dir)


def duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.duplicate_objects(_t(spark, data_dir, "bucket_objects"))


def storage_class_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.storage_class_breakdown(sized(spark, data_dir))


def late_uploads(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    return inv.late_uploads(indexed(spark, data_dir), days)


def approx_top_devices(spark: SparkSession, data_dir: str, share: float = 0.02) -> DataFrame:
    return inv.approx_top_devices(_t(spark, data_dir, "bucket_objects"), share)


def approx_object_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.approx_object_size_quantiles(indexed(spark, data_dir))


def write_inventory(
    spark: SparkSession, data_dir: str, rows_per_file: int = parquet_io.DEFAULT_ROWS_PER_FILE, out_dir: str | None = None
) -> DataFrame:
    """Save the inventory as capped Parquet parts and return it read back."""
    with run_folder(spark, "inventory", out_dir) as out:
        parquet_io.write_inventory(_t(spark, data_dir, "bucket_objects"), out, rows_per_file)
        return parquet_io.read_inventory(spark, out)


# --- trips -------------------------------------------------------------------------


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.current_trips(_t(spark, data_dir, "pilot_trips"))


def current_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the folder's trip versions into the trips table kept in ``out_dir``; the table."""
    return merge_rows(
        spark, "current_trips", _t(spark, data_dir, "pilot_trips").select(tr.TRIP_COLUMNS), tr.current_trips, out_dir
    )


def settled_long_trips(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    return tr.settled_long_trips(trips(spark, data_dir), as_of)


def select_trips(
    spark: SparkSession,
    data_dir: str,
    as_of: str = SNAPSHOT_AS_OF,
    offset: int = tr.PAGE_OFFSET,
    limit: int = tr.PAGE_LIMIT,
    out_dir: str | None = None,
) -> DataFrame:
    """The export page of settled trips; also written as a single CSV file."""
    with run_folder(spark, "trip_page", out_dir) as out:
        parquet_io.write_table(tr.select_trips(trips(spark, data_dir), as_of, offset, limit), f"{out}/table")
        page = spark.read.parquet(f"{out}/table")
        csv_export.export_csv(page, f"{out}/csv", single_file=True)
        return page


def trip_quarantine(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Trips unusable for matching, with reasons; saved as a quarantine table."""
    with run_folder(spark, "trip_quarantine", out_dir) as out:
        parquet_io.write_table(tr.trip_quarantine(trips(spark, data_dir), as_of), out)
        return spark.read.parquet(out)


def pilot_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.pilot_hours(settled_long_trips(spark, data_dir))


def device_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.device_daily_trips(trips(spark, data_dir))


def trip_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.trip_overlaps(trips(spark, data_dir))


def concurrent_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serials that several robots share: most trips at once, and hours shared."""
    return tr.concurrent_robots(trips(spark, data_dir))


def approx_trip_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.approx_trip_length_quantiles(settled_long_trips(spark, data_dir))


# --- matching ------------------------------------------------------------------------


def match_trip_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.match_trip_logs(settled_long_trips(spark, data_dir), log_index(spark, data_dir))


def trip_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.trip_metadata(match_trip_logs(spark, data_dir), sized(spark, data_dir))


def unified_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Settled trips with their metadata; saved as the trip catalog.

    With ``out_dir`` the whole first stage is saved there, so that the catalog belongs to
    the kept trips and the manifest beside it, and ``refresh_catalog`` goes on from it.
    """
    if out_dir:
        index_to_manifest(spark, data_dir, out_dir=out_dir)
        return spark.read.parquet(f"{latest_run(spark, ct.STATES, out_dir)}/trip_catalog")
    with run_folder(spark, "trip_catalog") as out:
        parquet_io.write_table(
            mt.unified_trips(settled_long_trips(spark, data_dir), trip_metadata(spark, data_dir)), out
        )
        return spark.read.parquet(out)


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    unified = mt.unified_trips(settled_long_trips(spark, data_dir), trip_metadata(spark, data_dir))
    return mt.drop_incident_trips(unified, _t(spark, data_dir, "incidents"))


def drop_incident_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(spark, data_dir)


def restore_manifest(spark: SparkSession, data_dir: str, bucket: str = ARCHIVE_BUCKET, out_dir: str | None = None) -> DataFrame:
    """Manifest rows of the files to restore; also written as headerless CSV."""
    with run_folder(spark, "manifest", out_dir) as out:
        parquet_io.write_table(mt.restore_manifest(match_trip_logs(spark, data_dir), _kept(spark, data_dir), bucket), f"{out}/table")
        manifest = spark.read.parquet(f"{out}/table")
        csv_export.write_manifest(manifest, f"{out}/csv")
        return manifest


def trip_work_units(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-trip work units; the payloads are also written as JSON lines."""
    with run_folder(spark, "work_units", out_dir) as out:
        units = mt.trip_work_units(match_trip_logs(spark, data_dir), _kept(spark, data_dir), sized(spark, data_dir))
        parquet_io.write_table(units, f"{out}/table")
        units = spark.read.parquet(f"{out}/table")
        units.select("payload").write.text(f"{out}/queue")
        return units


def shared_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.shared_files(match_trip_logs(spark, data_dir), _t(spark, data_dir, "incidents"))


def shared_file_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.shared_file_trip_groups(match_trip_logs(spark, data_dir))


def resolve_shared_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The robot behind each trip of a shared serial, and the files that belong to others."""
    return mt.resolve_shared_serials(match_trip_logs(spark, data_dir), sized(spark, data_dir))


def unmatched_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.unmatched_logs(log_index(spark, data_dir), match_trip_logs(spark, data_dir))


def trips_without_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.trips_without_logs(settled_long_trips(spark, data_dir), match_trip_logs(spark, data_dir))


def trip_video_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.trip_video_coverage(settled_long_trips(spark, data_dir), match_trip_logs(spark, data_dir))


def trip_log_gaps(spark: SparkSession, data_dir: str, min_gap_seconds: float = 0.0) -> DataFrame:
    """Stretches of settled trips with no bag, for re-recording requests."""
    return mt.trip_log_gaps(settled_long_trips(spark, data_dir), match_trip_logs(spark, data_dir), min_gap_seconds)


def device_recording_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded bag and video hours beside trip hours per device and day."""
    return rc.device_recording_calendar(log_index(spark, data_dir), settled_long_trips(spark, data_dir))


def device_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.device_first_last_seen(log_index(spark, data_dir), trips(spark, data_dir))


# --- incidents and listing journal -------------------------------------------------


def incident_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.incident_summary(_t(spark, data_dir, "incidents"))


def pilot_incident_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.pilot_incident_rate(settled_long_trips(spark, data_dir), _t(spark, data_dir, "incidents"))


def listing_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lr.listing_progress_report(_t(spark, data_dir, "listing_progress"))


# --- telemetry ---------------------------------------------------------------------


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.enrich_trips(
        _t(spark, data_dir, "telemetry"), _t(spark, data_dir, "routes"), _t(spark, data_dir, "map_issues")
    )


def telemetry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.telemetry_dedup(_t(spark, data_dir, "telemetry"))


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir)


def redact_endpoints(spark: SparkSession, data_dir: str, radius_m: float = tm.REDACT_RADIUS_M) -> DataFrame:
    tables = [_t(spark, data_dir, t) for t in ("telemetry", "routes", "map_issues")]
    return tm.redacted_trips(*tables, radius_m)


def redaction_audit(spark: SparkSession, data_dir: str, radius_m: float = tm.REDACT_RADIUS_M, out_dir: str | None = None) -> DataFrame:
    """Audit the redaction per trip and fail when any position is left near an endpoint."""
    enriched = _enriched(spark, data_dir)
    audit = tm.redaction_audit(enriched, redact_endpoints(spark, data_dir, radius_m), radius_m)
    with run_folder(spark, "redaction_audit", out_dir) as out:
        parquet_io.write_table(audit, out)
        audit = spark.read.parquet(out)
        bad = audit.filter("n_violations > 0").limit(5).collect()
        if bad:
            raise RuntimeError(f"redaction left positions near trip endpoints: {bad}")
        return audit


def chunk_messages(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    return tm.chunk_messages(_t(spark, data_dir, "telemetry"), seconds)


def merge_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.merge_timeline(redact_endpoints(spark, data_dir))


def _saved_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Timelines and metadata of the kept trips, saved and read back."""
    kept = _kept(spark, data_dir)
    rows = tm.kept_timeline(merge_timeline(spark, data_dir), kept)
    with run_folder(spark, "trips", out_dir) as out:
        tm.write_trips(rows, kept, f"{out}/timeline", f"{out}/trip_metadata")
        return pl.read_timeline(spark, [f"{out}/timeline"]), spark.read.schema(kept.schema).parquet(f"{out}/trip_metadata")


def write_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save kept trips' timelines by trip date, with metadata beside; return them read back."""
    return _saved_trips(spark, data_dir, out_dir)[0]


def deliver_archives(
    spark: SparkSession, data_dir: str, target_bytes: int = bd.TARGET_BYTES, outbox: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Save the kept trips and put those not yet delivered into archives in ``outbox``; all delivered trips."""
    rows, kept = _saved_trips(spark, data_dir, out_dir)
    return dl.deliver_archives(rows, kept, outbox or job_dir(spark, "outbox"), target_bytes)


def withdraw_trips(spark: SparkSession, data_dir: str, outbox: str) -> DataFrame:
    """Take trips with incident reports out of the archives delivered to ``outbox``; all withdrawn trips."""
    return dl.withdraw_trips(_t(spark, data_dir, "incidents"), outbox)


def trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.trip_distance(_t(spark, data_dir, "telemetry"))


def trip_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.trip_bounding_box(_t(spark, data_dir, "telemetry"))


def route_deviation(spark: SparkSession, data_dir: str, far_m: float = 50.0) -> DataFrame:
    return tm.route_deviation(_t(spark, data_dir, "telemetry"), _t(spark, data_dir, "routes"), far_m)


def map_issues_near_route(spark: SparkSession, data_dir: str, radius_m: float = 25.0) -> DataFrame:
    return tm.map_issues_near_route(_t(spark, data_dir, "map_issues"), _t(spark, data_dir, "routes"), radius_m)


def imu_spike_events(spark: SparkSession, data_dir: str, limit_ms2: float = tm.IMU_LIMIT_MS2) -> DataFrame:
    return tm.imu_spike_events(_t(spark, data_dir, "telemetry"), limit_ms2)


def spike_locations(spark: SparkSession, data_dir: str, limit_ms2: float = tm.IMU_LIMIT_MS2) -> DataFrame:
    """Where each acceleration spike happened."""
    return tm.spike_locations(_t(spark, data_dir, "telemetry"), limit_ms2)


def drop_imu_outliers(spark: SparkSession, data_dir: str, limit_ms2: float = tm.IMU_LIMIT_MS2) -> DataFrame:
    return tm.drop_imu_outliers(_kept(spark, data_dir), _t(spark, data_dir, "telemetry"), limit_ms2)


def imu_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return imu.imu_anomaly_model(_t(spark, data_dir, "telemetry"))


# --- bundles, costs and uploads ------------------------------------------------------


def assign_bundles(spark: SparkSession, data_dir: str, target_bytes: int = bd.TARGET_BYTES) -> DataFrame:
    return bd.assign_bundles(_kept(spark, data_dir), target_bytes)


def bundle_summary(spark: SparkSession, data_dir: str, target_bytes: int = bd.TARGET_BYTES) -> DataFrame:
    return bd.bundle_summary(assign_bundles(spark, data_dir, target_bytes), target_bytes)


def _manifest(spark: SparkSession, data_dir: str, bucket: str = ARCHIVE_BUCKET) -> DataFrame:
    return mt.restore_manifest(match_trip_logs(spark, data_dir), _kept(spark, data_dir), bucket)


def estimate_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    matches, kept = _matches_and_kept(spark, data_dir)
    manifest = mt.restore_manifest(matches, kept, ARCHIVE_BUCKET)
    return bd.estimate_costs(manifest, sized(spark, data_dir), bd.assign_bundles(kept))


def upload_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the folder's receipts to the ledger kept in ``out_dir``; the status of every key in it.

    The status is saved beside the ledger, where ``uploaded`` tags the keys that are done.
    """
    ledger = append_new(spark, "upload_receipts", _t(spark, data_dir, "upload_receipts"), out_dir)
    with run_folder(spark, "upload_status", out_dir) as out:
        parquet_io.write_table(bd.upload_status(ledger), out)
        return spark.read.parquet(out)


def pending_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.pending_uploads(
        _manifest(spark, data_dir), bd.upload_status(_t(spark, data_dir, "upload_receipts")), sized(spark, data_dir)
    )


# --- progress towards the archive ------------------------------------------------------


def _state(
    spark: SparkSession, objects: DataFrame, versions: DataFrame, incidents: DataFrame, as_of: str
) -> tuple[DataFrame, DataFrame]:
    """Matches, saved once, and the kept trips derived from them."""
    settled = tr.settled_long_trips(tr.current_trips(versions), as_of)
    path = f"{job_dir(spark, 'matches')}/table"
    parquet_io.write_table(mt.match_trip_logs(settled, li.build_log_index(objects)), path)
    matches = spark.read.parquet(path)
    unified = mt.unified_trips(settled, mt.trip_metadata(matches, inv.sized_inventory(objects)))
    return matches, mt.drop_incident_trips(unified, incidents)


def _matches_and_kept(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    tables = [_t(spark, data_dir, t) for t in ("bucket_objects", "pilot_trips", "incidents")]
    return _state(spark, *tables, SNAPSHOT_AS_OF)


def bundle_contents(spark: SparkSession, data_dir: str, target_bytes: int = bd.TARGET_BYTES) -> DataFrame:
    """``bundle_id`` and ``key`` of every file that a planned bundle needs."""
    matches, kept = _matches_and_kept(spark, data_dir)
    bundles = bd.assign_bundles(kept, target_bytes).select("trip_id", "bundle_id")
    return matches.select("trip_id", "key").join(bundles, "trip_id").select("bundle_id", "key").distinct()


def bundled_files(spark: SparkSession, data_dir: str, target_bytes: int = bd.TARGET_BYTES) -> DataFrame:
    """``key`` and ``bundle_id`` of every file that a planned bundle needs, in the first of them only."""
    matches, kept = _matches_and_kept(spark, data_dir)
    return bd.bundle_files(matches, bd.assign_bundles(kept, target_bytes))


def bundle_restore_plan(
    spark: SparkSession, data_dir: str, target_bytes: int = bd.TARGET_BYTES, bucket: str = ARCHIVE_BUCKET, out_dir: str | None = None
) -> DataFrame:
    """What each planned bundle needs restored; its archived keys are written as its own manifest."""
    matches, kept = _matches_and_kept(spark, data_dir)
    with run_folder(spark, "restore_plan", out_dir) as out:
        parquet_io.write_table(bd.assign_bundles(kept, target_bytes), f"{out}/bundles")
        bundles = spark.read.parquet(f"{out}/bundles")
        parquet_io.write_table(ap.files_of_bundles(bundles, matches, sized(spark, data_dir)), f"{out}/files")
        files = spark.read.parquet(f"{out}/files")
        csv_export.write_bundle_manifests(files.filter("archived"), bucket, f"{out}/manifests")
        return ap.bundle_restore_plan(bundles, files)


def recall_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    matches, kept = _matches_and_kept(spark, data_dir)
    manifest = mt.restore_manifest(matches, kept, ARCHIVE_BUCKET)
    return ap.recall_uploads(_t(spark, data_dir, "upload_receipts"), manifest, matches, sized(spark, data_dir))


def archive_finished_logs(
    spark: SparkSession, data_dir: str, rates: dict[str, float] = bd.RATES, bucket: str = ARCHIVE_BUCKET, out_dir: str | None = None
) -> DataFrame:
    """Logs in standard storage that no upload waits for; a manifest of them is written as CSV."""
    matches, kept = _matches_and_kept(spark, data_dir)
    status = bd.upload_status(_t(spark, data_dir, "upload_receipts"))
    with run_folder(spark, "finished_logs", out_dir) as out:
        manifest = mt.restore_manifest(matches, kept, bucket)
        parquet_io.write_table(ap.finished_logs(indexed(spark, data_dir), manifest, status, rates), f"{out}/table")
        logs = spark.read.parquet(f"{out}/table")
        csv_export.write_manifest(logs.select(F.lit(bucket).alias("bucket"), percent_encode("key").alias("encoded_key")), f"{out}/csv")
        return logs


def review_imu_events(
    spark: SparkSession, data_dir: str, limit_ms2: float = tm.IMU_LIMIT_MS2, bucket: str = ARCHIVE_BUCKET, out_dir: str | None = None
) -> DataFrame:
    """Acceleration spikes of kept trips with the files that show them; a manifest of those to restore is written as CSV."""
    matches, kept = _matches_and_kept(spark, data_dir)
    sizes = sized(spark, data_dir)
    spikes = spike_locations(spark, data_dir, limit_ms2).join(kept.select("trip_id"), "trip_id", "left_semi")
    files = er.own_files(matches, mt.resolve_shared_serials(matches, sizes))
    with run_folder(spark, "imu_review", out_dir) as out:
        parquet_io.write_table(er.recordings_of_spikes(spikes, files, sizes), f"{out}/table")
        events = spark.read.parquet(f"{out}/table")
        keys = events.select(F.explode("archived").alias("key")).distinct()
        csv_export.write_manifest(keys.select(F.lit(bucket).alias("bucket"), percent_encode("key").alias("encoded_key")), f"{out}/csv")
        n = F.size("archived").cast("bigint").alias("n_archived")
        return events.select("trip_id", "seq", "ts", "accel", "lat", "lon", "files", n, "archived_bytes")


def trip_archive_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stage of every current trip; saved as a table with one row per trip."""
    current = trips(spark, data_dir)
    status = ap.trip_archive_status(
        current,
        tr.trip_quarantine(current, SNAPSHOT_AS_OF),
        _t(spark, data_dir, "incidents"),
        match_trip_logs(spark, data_dir),
        bd.upload_status(_t(spark, data_dir, "upload_receipts")),
        sized(spark, data_dir),
    )
    with run_folder(spark, "trip_archive_status", out_dir) as out:
        parquet_io.write_table(status, out)
        return spark.read.parquet(out)


def refresh_catalog(
    spark: SparkSession, data_dir: str, since: str = "2025-11-01 00:00:00", bucket: str = ARCHIVE_BUCKET, out_dir: str | None = None
) -> DataFrame:
    """Bring the catalog kept in ``out_dir`` up to date; the trips that changed after ``since``.

    It starts from the last state that ``index_to_manifest`` or an earlier refresh left
    there at or before ``since``, or else builds the state of that time. The new state also
    has a manifest of the files that were not needed before, ``added_csv``.
    """
    tables = [_t(spark, data_dir, t) for t in ("bucket_objects", "pilot_trips", "incidents")]
    store = out_dir or job_dir(spark, "catalog")
    old, exact = ct.state_before(spark, store, since)
    if not exact:
        base = old
        with run_folder(spark, ct.STATES, store) as old:
            if base:
                ct.update_state(base, *tables, old, bucket, since, upto=since)
            else:
                then, clocks = F.lit(since).cast("timestamp_ntz"), ("last_modified", "updated_at", "reported_at")
                ct.build_state(*[df.filter(F.col(c) <= then) for df, c in zip(tables, clocks)], old, bucket, since)
    with run_folder(spark, ct.STATES, store) as new:
        manifest = ct.update_state(old, *tables, new, bucket, SNAPSHOT_AS_OF)
        csv_export.write_manifest(manifest.join(spark.read.parquet(f"{old}/manifest"), "key", "left_anti"), f"{new}/added_csv")
        return ct.save(ct.catalog_changes(*[spark.read.parquet(f"{s}/kept_trips") for s in (old, new)]), f"{new}/changes")


# --- whole stages ----------------------------------------------------------------------


def index_to_manifest(spark: SparkSession, data_dir: str, bucket: str = ARCHIVE_BUCKET, out_dir: str | None = None) -> DataFrame:
    """Log index, trip catalog, kept trips and restore manifest, each saved; the manifest."""
    tables = [_t(spark, data_dir, t) for t in ("bucket_objects", "pilot_trips", "incidents")]
    with run_folder(spark, ct.STATES, out_dir) as out:
        return ct.build_state(*tables, out, bucket, SNAPSHOT_AS_OF)


def trip_worker_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Timelines of kept trips; a run with the ``out_dir`` of an earlier one goes on from there."""
    return pl.trip_worker_job(
        spark,
        _t(spark, data_dir, "telemetry"),
        _t(spark, data_dir, "routes"),
        _t(spark, data_dir, "map_issues"),
        _kept(spark, data_dir),
        out_dir or job_dir(spark, "trip_worker"),
    )


def recording_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 5) -> DataFrame:
    return li.recording_sessions(log_index(spark, data_dir), gap_minutes)


def merged_recording_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return li.merged_recording_hours(log_index(spark, data_dir))


def bag_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return li.bag_gaps(log_index(spark, data_dir))


# --- SQL files ----------------------------------------------------------------------

TRIP_PAGE_SQL_FILE = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql", "settled_trip_page.sql")


def run_sql_file(
    spark: SparkSession,
    data_dir: str,
    path: str = TRIP_PAGE_SQL_FILE,
    as_of: str = SNAPSHOT_AS_OF,
    single_file: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Run a SQL file over every table of the folder and ``current_trips``; save the result as CSV.

    The CSV is written as parts in parallel; ``single_file`` makes it one file, for
    results known to be small, such as a page of trips.
    """
    from fleetindex import schemas

    tables = {name: _t(spark, data_dir, name) for name in schemas.TABLES}
    tables["current_trips"] = trips(spark, data_dir)
    result = sql_file.run_sql_file(spark, path, tables, {"as_of": as_of})
    with run_folder(spark, "sql_result", out_dir) as out:
        parquet_io.write_table(result, f"{out}/table")
        saved = spark.read.parquet(f"{out}/table")
        csv_export.export_csv(saved, f"{out}/csv", single_file=single_file)
        return saved
