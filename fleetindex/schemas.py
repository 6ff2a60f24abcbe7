"""Fixed schemas of the tables the jobs read and produce.

A fixed schema per table keeps empty inputs working and stops type drift
between Parquet parts.
"""

from pyspark.sql import types as T

BUCKET_OBJECTS = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampNTZType()),
        T.StructField("storage_class", T.StringType()),
        T.StructField("etag", T.StringType()),
    ]
)

LISTING_PROGRESS = T.StructType(
    [
        T.StructField("prefix", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("noted_at", T.TimestampNTZType()),
    ]
)

PILOT_TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("robot_serial", T.StringType()),
        T.StructField("pilot_name", T.StringType()),
        T.StructField("trip_started_at", T.TimestampNTZType()),
        T.StructField("trip_ended_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

INCIDENTS = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("severity", T.IntegerType()),
        T.StructField("reported_at", T.TimestampNTZType()),
        T.StructField("note", T.StringType()),
    ]
)

TELEMETRY = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("accel", T.DoubleType()),
    ]
)

ROUTES = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

MAP_ISSUES = T.StructType(
    [
        T.StructField("issue_id", T.LongType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("kind", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

UPLOAD_RECEIPTS = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("bundle_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

LOG_INDEX = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("log_type", T.StringType()),
        T.StructField("log_duration_min", T.IntegerType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
    ]
)

INVENTORY_LISTING = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

TABLES = {
    "bucket_objects": BUCKET_OBJECTS,
    "listing_progress": LISTING_PROGRESS,
    "pilot_trips": PILOT_TRIPS,
    "incidents": INCIDENTS,
    "telemetry": TELEMETRY,
    "routes": ROUTES,
    "map_issues": MAP_ISSUES,
    "upload_receipts": UPLOAD_RECEIPTS,
}
