"""How far trips have come towards the archive, and what must be restored, recalled or renewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetindex.plans.bundles import BUNDLES_CTE, BYTES_PER_GB, RATES, UPLOAD_STATUS_CTE, normalise_status
from fleetindex.plans.inventory import ARCHIVE_CLASSES
from fleetindex.plans.matching import MATCHES_CTE
from fleetindex.plans.trips import TRIP_QUARANTINE_SQL


def archived() -> Column:
    """Whether a file must be restored before it can be read."""
    return F.coalesce(F.col("storage_class").isin(*ARCHIVE_CLASSES), F.lit(False))


def files_of_bundles(bundles: DataFrame, matches: DataFrame, sized: DataFrame) -> DataFrame:
    """Each file that a bundle's trips need, once per bundle, and whether it is archived."""
    pairs = matches.select("trip_id", "key").join(bundles.select("trip_id", "bundle_id"), "trip_id")
    files = pairs.select("bundle_id", "key").distinct().join(sized.select("key", "size_bytes", "storage_class"), "key", "left")
    return files.select("bundle_id", "key", "size_bytes", archived().alias("archived"))


def bundle_restore_plan(bundles: DataFrame, files: DataFrame) -> DataFrame:
    """Per planned bundle: files and bytes to restore first, and those ready to read."""

    def count(of):
        return F.count(F.when(of, F.lit(1)))

    def size(of):
        return F.coalesce(F.sum(F.when(of, F.col("size_bytes"))), F.lit(0)).cast("bigint")

    stored = F.col("archived")
    per = files.groupBy("bundle_id").agg(
        count(stored).alias("n_archived"), size(stored).alias("archived_bytes"),
        count(~stored).alias("n_ready"), size(~stored).alias("ready_bytes"),
    )
    return bundles.select("bundle_id").distinct().join(per, "bundle_id", "left").na.fill(0)


def recall_uploads(receipts: DataFrame, manifest: DataFrame, matches: DataFrame, sized: DataFrame) -> DataFrame:
    """Uploaded files that no kept trip needs, per bundle they were sent in.

    ``reason`` is 'incident' for files of trips that were dropped for an incident and
    'no_trip' for the rest. A failure after an upload doesn't undo the upload.
    """
    uploaded = normalise_status(receipts).filter("status = 'uploaded'")
    sent = uploaded.groupBy("bundle_id", "key").agg(F.min("recorded_at").alias("first_uploaded"))
    trips = matches.groupBy("key").agg(F.count(F.lit(1)).alias("n_trips"))
    unneeded = sent.join(manifest.select("key"), "key", "left_anti")
    return unneeded.join(trips, "key", "left").join(sized.select("key", "size_bytes"), "key", "left").select(
        "bundle_id", "key", F.when(F.col("n_trips").isNull(), "no_trip").otherwise("incident").alias("reason"),
        F.coalesce("n_trips", F.lit(0)).alias("n_trips"), "first_uploaded", "size_bytes",
    )


def trip_archive_status(
    current: DataFrame, quarantine: DataFrame, incidents: DataFrame, matches: DataFrame, status: DataFrame, sized: DataFrame
) -> DataFrame:
    """The stage that every current trip has reached, with its files sent and still archived."""
    files = (
        matches.select("trip_id", "key")
        .join(status.filter("uploaded").select("key", "uploaded"), "key", "left")
        .join(sized.select("key", "storage_class"), "key", "left")
    )
    per = files.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count("uploaded").alias("n_uploaded"),
        F.count(F.when(F.col("uploaded").isNull() & archived(), F.lit(1))).alias("n_archived"),
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_files", "n_uploaded", "n_archived")]
    bad = quarantine.select("trip_id").distinct().withColumn("_bad", F.lit(True))
    reported = incidents.select("trip_id").distinct().withColumn("_reported", F.lit(True))
    trips = current.select("trip_id").join(bad, "trip_id", "left").join(reported, "trip_id", "left").join(per, "trip_id", "left")
    stage = (
        F.when(F.col("_bad"), "quarantined")
        .when(F.col("_reported"), "incident")
        .when(F.col("n_files") == 0, "no_files")
        .when(F.col("n_uploaded") == F.col("n_files"), "uploaded")
        .when(F.col("n_archived") > 0, "to_restore")
        .otherwise("to_upload")
    )
    return trips.select("trip_id", "_bad", "_reported", *counts).select(
        "trip_id", stage.alias("stage"), "n_files", "n_uploaded", "n_archived"
    )


def finished_logs(indexed: DataFrame, manifest: DataFrame, status: DataFrame, rates: dict[str, float] = RATES) -> DataFrame:
    """Logs in standard storage that no upload waits for, with what archiving them saves a month.

    ``reason`` is 'uploaded' for files of kept trips that have been delivered, and
    'not_needed' for those that no kept trip needs.
    """
    sent = F.coalesce(F.col("uploaded"), F.lit(False)).alias("sent")
    needed = manifest.select("key").join(status.select("key", "uploaded"), "key", "left").select("key", sent)
    logs = indexed.filter("storage_class = 'STANDARD'").select("key", "size_bytes").join(needed, "key", "left")
    saved = rates["standard_storage_per_gb_month"] - rates["archive_storage_per_gb_month"]
    return logs.filter("sent IS NULL OR sent").select(
        "key", F.when(F.col("sent"), "uploaded").otherwise("not_needed").alias("reason"), "size_bytes",
        (F.col("size_bytes") / F.lit(BYTES_PER_GB) * F.lit(saved)).alias("saving_usd_month"),
    )


# Reference SQL (DuckDB dialect).

CLASSES_CTE = """,
classes AS (SELECT key, coalesce(storage_class IN ('GLACIER', 'DEEP_ARCHIVE'), false) AS archived FROM sized)
"""

BUNDLE_RESTORE_PLAN_SQL = "WITH " + BUNDLES_CTE + CLASSES_CTE + """,
bundled AS (SELECT DISTINCT bytes_before // 100000000000 AS bundle_id, key FROM bundles JOIN matches USING (trip_id))
SELECT CAST(bundle_id AS BIGINT) AS bundle_id,
       CAST(count(*) FILTER (WHERE archived) AS BIGINT) AS n_archived,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE archived), 0) AS BIGINT) AS archived_bytes,
       CAST(count(*) FILTER (WHERE NOT archived) AS BIGINT) AS n_ready,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE NOT archived), 0) AS BIGINT) AS ready_bytes
FROM bundled JOIN sized USING (key) JOIN classes USING (key) GROUP BY bundle_id
"""

RECALL_UPLOADS_SQL = "WITH " + MATCHES_CTE + """
SELECT r.bundle_id, r.key,
       CASE WHEN r.key IN (SELECT key FROM matches) THEN 'incident' ELSE 'no_trip' END AS reason,
       (SELECT count(*) FROM matches m WHERE m.key = r.key) AS n_trips,
       min(r.recorded_at) AS first_uploaded, any_value(z.size_bytes) AS size_bytes
FROM upload_receipts r LEFT JOIN sized z USING (key)
WHERE lower(trim(r.status)) = 'uploaded' AND r.key NOT IN (SELECT key FROM manifest)
GROUP BY r.bundle_id, r.key
"""

TRIP_ARCHIVE_STATUS_SQL = "WITH " + MATCHES_CTE + "," + UPLOAD_STATUS_CTE + CLASSES_CTE + """,
quarantine AS (""" + TRIP_QUARANTINE_SQL + """),
trip_files AS (
  SELECT trip_id, coalesce(uploaded, false) AS sent, archived
  FROM matches JOIN classes USING (key) LEFT JOIN status USING (key)),
counts AS (
  SELECT t.trip_id, count(sent) AS n_files, count(*) FILTER (WHERE sent) AS n_uploaded,
         count(*) FILTER (WHERE NOT sent AND archived) AS n_archived
  FROM (SELECT DISTINCT trip_id FROM pilot_trips) t LEFT JOIN trip_files USING (trip_id) GROUP BY t.trip_id)
SELECT trip_id,
       CASE WHEN trip_id IN (SELECT trip_id FROM quarantine) THEN 'quarantined'
            WHEN trip_id IN (SELECT trip_id FROM incidents WHERE trip_id IS NOT NULL) THEN 'incident'
            WHEN n_files = 0 THEN 'no_files' WHEN n_uploaded = n_files THEN 'uploaded'
            WHEN n_archived > 0 THEN 'to_restore' ELSE 'to_upload' END AS stage,
       n_files, n_uploaded, n_archived
FROM counts
"""

FINISHED_LOGS_SQL = "WITH " + MATCHES_CTE + "," + UPLOAD_STATUS_CTE + """
SELECT key, CASE WHEN key IN (SELECT key FROM manifest) THEN 'uploaded' ELSE 'not_needed' END AS reason,
       size_bytes, size_bytes / 1e9 * (0.021 - 0.00099) AS saving_usd_month
FROM sized
WHERE storage_class = 'STANDARD' AND key IN (SELECT key FROM logs)
  AND (key NOT IN (SELECT key FROM manifest) OR key IN (SELECT key FROM status WHERE uploaded))
"""
