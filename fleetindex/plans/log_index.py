"""From object keys to a typed log index, and the hour reports built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetindex.functions import keys as K
from fleetindex.functions.timecols import month_start, seconds_between
from fleetindex.operators.intervals import merge_intervals

INDEX_COLUMNS = ["device_id", "key", "log_type", "log_duration_min", "start_ts", "end_ts"]


def parse_keys(objects: DataFrame) -> DataFrame:
    """Every inventory row with the parsed fields added (nothing dropped).

    ``_stamp`` is the chosen stamp text ('' when the key has none).
    """
    parsed = (
        objects.withColumn("_stamp", K.stamp_text("key"))
        .withColumn("start_ts", K.stamp_to_timestamp("_stamp"))
        .withColumn("device_id", K.log_device("key"))
        .withColumn("log_type", K.log_type("key"))
        .withColumn("log_duration_min", K.log_duration("log_type"))
        .withColumn("end_ts", K.log_end("start_ts", "log_duration_min"))
    )
    # Spark moves filters below a projection, where they would parse the keys again, but not below a generator.
    added = F.struct("_stamp", "start_ts", "device_id", "log_type", "log_duration_min", "end_ts")
    return parsed.select(*objects.columns, F.inline(F.array(added)))


def in_range(start, lo: str = K.INDEX_FROM, hi: str = K.INDEX_TO):
    """Start between lo and hi, both inclusive, compared as zone-less times.

    Written with a single reference to ``start`` (offset from ``lo`` divided
    by the range length, rounded down, is 0 exactly inside the range), so
    that a filter pushed below the parsing projection does not repeat the
    parsing expressions. NULL starts give NULL, which a filter drops.
    """
    lo_ts = F.lit(lo).cast("timestamp_ntz")
    span = F.timestamp_diff("MICROSECOND", lo_ts, F.lit(hi).cast("timestamp_ntz")) + F.lit(1)
    offset = F.timestamp_diff("MICROSECOND", lo_ts, start)
    return F.floor(offset / span) == 0


def build_log_index(
    objects: DataFrame,
    lo: str = K.INDEX_FROM,
    hi: str = K.INDEX_TO,
    require_device: bool = False,
) -> DataFrame:
    """One index row per inventory row whose key holds a valid in-range start.

    Repeated keys stay repeated. A key without a device serial is kept with
    an empty ``device_id`` unless ``require_device`` is set. The plan is a
    single projection and filter over the scan: no shuffle.
    """
    parsed = parse_keys(objects.select("key"))
    kept = parsed.filter(in_range(F.col("start_ts"), lo, hi))
    if require_device:
        kept = kept.filter(F.col("device_id") != "")
    return kept.select(*INDEX_COLUMNS)


def _hours(type_label: str):
    minutes = F.when(F.col("log_type") == type_label, F.col("log_duration_min")).otherwise(0)
    return F.sum(minutes).cast("double") / F.lit(60.0)


def _ratio(num: str, den: str):
    return F.when(F.col(den) != 0, F.col(num) / F.col(den))


def coverage_report(logs: DataFrame) -> DataFrame:
    """Hours of bags and of video over the whole index, and video per bag hour.

    Plain sums: overlapping or repeated files count each time. An empty index
    gives one row of NULLs; the ratio is NULL when there are no bag hours.
    """
    totals = logs.agg(
        _hours("bag").alias("bag_duration"), _hours("video").alias("video_duration")
    )
    return totals.withColumn("video_bag_ratio", _ratio("video_duration", "bag_duration"))


def coverage_by_device(logs: DataFrame) -> DataFrame:
    """Rows, bag hours and video hours per device (the empty device included)."""
    per = logs.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_logs"),
        F.coalesce(_hours("bag"), F.lit(0.0)).alias("bag_hours"),
        F.coalesce(_hours("video"), F.lit(0.0)).alias("video_hours"),
    )
    return per.withColumn("video_bag_ratio", _ratio("video_hours", "bag_hours"))


def top_devices_by_hours(by_device: DataFrame, k: int = 10) -> DataFrame:
    """The k devices with most bag hours (ties by device id), ranked 1..k."""
    top = (
        by_device.filter(F.col("device_id") != "")
        .orderBy(F.desc("bag_hours"), F.asc("device_id"))
        .limit(k)
    )
    # At most k rows remain, so a global window over them is cheap.
    rank = F.row_number().over(Window.orderBy(F.desc("bag_hours"), F.asc("device_id")))
    return top.select(
        rank.cast("int").alias("rank"), "device_id", "bag_hours", "video_hours"
    )


def indexed_objects(sizes: DataFrame, lo: str = K.INDEX_FROM, hi: str = K.INDEX_TO) -> DataFrame:
    """The sized inventory's rows whose key belongs to the index, with its parsed fields.

    ``n_listed`` says how many index rows the key has, so reports on both index rows and
    stored objects need no join.
    """
    return parse_keys(sizes).filter(in_range(F.col("start_ts"), lo, hi))


def sized_log_index(indexed: DataFrame) -> DataFrame:
    """The rows of ``build_log_index`` from ``indexed_objects``, so that each key is parsed once.

    ``size_bytes`` is the current size of the key's object and ``listing`` numbers its
    rows, so that those with 1 hold each key once.
    """
    listing = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n_listed")))
    return indexed.select(*INDEX_COLUMNS, "size_bytes", listing.alias("listing"))


def _listed_minutes(type_label: str | None = None) -> Column:
    minutes = F.col("log_duration_min") * F.col("n_listed")
    return F.sum(minutes if type_label is None else F.when(F.col("log_type") == type_label, minutes)).cast("bigint")


def coverage_by_month(indexed: DataFrame) -> DataFrame:
    """Recorded hours, devices and stored terabytes per month of log start.

    Hours count every listing of a key (see ``indexed_objects``), stored bytes each key once.
    """

    def hours(t: str) -> Column:
        return F.coalesce(_listed_minutes(t), F.lit(0)).cast("double") / F.lit(60.0)

    return indexed.groupBy(month_start("start_ts").alias("month")).agg(
        hours("bag").alias("bag_hours"),
        hours("video").alias("video_hours"),
        F.count_distinct(F.when(F.col("device_id") != "", F.col("device_id"))).alias("n_devices"),
        (F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("double") / F.lit(1e12)).alias("stored_tb"),
    )


def log_type_breakdown(indexed: DataFrame) -> DataFrame:
    """Rows, distinct keys, bytes of distinct keys and nominal minutes per type."""
    return indexed.groupBy("log_type").agg(
        F.sum("n_listed").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        _listed_minutes().alias("minutes"),
    )


UNPARSED_REASONS = ("folder_marker", "no_stamp", "bad_stamp", "out_of_range")


def unparsed_keys(
    objects: DataFrame, lo: str = K.INDEX_FROM, hi: str = K.INDEX_TO
) -> DataFrame:
    """Distinct keys the index drops, each with the first reason that holds."""
    parsed = parse_keys(objects.select("key"))
    dropped = ~F.coalesce(in_range(F.col("start_ts"), lo, hi), F.lit(False))
    why = (
        F.when(F.col("key").endswith("/"), F.lit("folder_marker"))
        .when(F.col("_stamp") == "", F.lit("no_stamp"))
        .when(F.col("start_ts").isNull(), F.lit("bad_stamp"))
        .otherwise(F.lit("out_of_range"))
    )
    reason = F.when(dropped, why)
    return (
        parsed.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy("key", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def approx_distinct_devices_by_month(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month of log start: estimated distinct devices (HyperLogLog++) and rows."""
    return (
        logs.filter(F.col("device_id") != "")
        .groupBy(month_start("start_ts").alias("month"))
        .agg(
            F.approx_count_distinct("device_id", rsd).alias("n_devices"),
            F.count(F.lit(1)).alias("n_logs"),
        )
    )


def coverage_cube(logs: DataFrame) -> DataFrame:
    """Files, hours and devices by device, month and log type, with every subtotal.

    A dimension that a row sums over is NULL there, and its bit is set in ``summed_over``
    (4 device, 2 month, 1 type). Files without a device count for hours but are no device.
    The index is folded to one row per combination first, so that only those are repeated
    for the subtotals.
    """
    cells = logs.groupBy("device_id", month_start("start_ts").alias("month"), "log_type").agg(
        F.count(F.lit(1)).alias("_files"), F.sum(F.coalesce("log_duration_min", F.lit(0))).alias("_minutes")
    )
    named = F.when(F.col("device") != "", F.col("device"))
    return (
        cells.withColumn("device", F.col("device_id"))
        .cube("device_id", "month", "log_type")
        .agg(
            F.grouping_id().cast("int").alias("summed_over"),
            F.sum("_files").alias("n_files"),
            (F.sum("_minutes") / F.lit(60.0)).alias("hours"),
            F.count_distinct(named).alias("n_devices"),
        )
    )


def _recordings(logs: DataFrame) -> DataFrame:
    """Distinct bag and video files with a device and an end time."""
    return logs.filter(
        F.col("log_type").isin("bag", "video") & (F.col("device_id") != "") & F.col("end_ts").isNotNull()
    ).dropDuplicates(["key"])


def recording_sessions(logs: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Continuous recording sessions per device from its bag and video files.

    A file opens a new session when it starts more than ``gap_minutes``
    after the latest end of all earlier files of its device.
    """
    files = _recordings(logs).select(
        "device_id", "start_ts", "end_ts",
        (F.col("log_type") == "bag").cast("bigint").alias("n_bag"),
        (F.col("log_type") == "video").cast("bigint").alias("n_video"),
    )
    merged = merge_intervals(
        files, ["device_id"], "start_ts", "end_ts", gap_seconds=int(gap_minutes) * 60,
        sum_cols=["n_bag", "n_video"],
    )
    return merged.select(
        "device_id", F.col("start_ts").alias("session_start"), F.col("end_ts").alias("session_end"),
        F.col("n").alias("n_logs"), "n_bag", "n_video",
    )


def merged_recording_hours(logs: DataFrame) -> DataFrame:
    """Bag and video hours per device with overlaps and repeats counted once,
    beside the plain bag-hour sum."""
    rows = logs.filter((F.col("device_id") != "") & F.col("end_ts").isNotNull())
    naive = rows.groupBy("device_id").agg(
        F.coalesce(_hours("bag"), F.lit(0.0)).alias("naive_bag_hours")
    )
    spans = rows.filter(F.col("log_type").isin("bag", "video")).select(
        "device_id", "log_type", "start_ts", "end_ts"
    ).distinct()
    merged = merge_intervals(spans, ["device_id", "log_type"], "start_ts", "end_ts")
    hours = seconds_between("start_ts", "end_ts") / F.lit(3600.0)
    per = merged.groupBy("device_id").agg(
        F.coalesce(F.sum(F.when(F.col("log_type") == "bag", hours)), F.lit(0.0)).alias("bag_hours"),
        F.coalesce(F.sum(F.when(F.col("log_type") == "video", hours)), F.lit(0.0)).alias("video_hours"),
    )
    return naive.join(per, "device_id", "left").select(
        "device_id",
        F.coalesce("bag_hours", F.lit(0.0)).alias("bag_hours"),
        F.coalesce("video_hours", F.lit(0.0)).alias("video_hours"),
        "naive_bag_hours",
    )


def bag_gaps(logs: DataFrame) -> DataFrame:
    """Uncovered stretches between a device's bags.

    For each bag starting after the latest end of all earlier bags, the gap
    runs from that end to its start. Bags are merged into covered stretches
    numbered in time order per device; each gap lies between stretch k - 1
    and stretch k, found with an equi-join on (device, number), so no
    device's timeline is handled by one task.
    """
    bags = logs.filter(
        (F.col("log_type") == "bag") & (F.col("device_id") != "") & F.col("end_ts").isNotNull()
    ).select("device_id", "start_ts", "end_ts").distinct()
    covered = merge_intervals(bags, ["device_id"], "start_ts", "end_ts")
    before = covered.select(
        "device_id", (F.col("chain") + 1).alias("chain"), F.col("end_ts").alias("gap_start")
    )
    gaps = covered.join(before, ["device_id", "chain"]).select(
        "device_id", "gap_start", F.col("start_ts").alias("gap_end"),
        F.floor(seconds_between("gap_start", "start_ts")).cast("bigint").alias("gap_seconds"),
    )
    return gaps.filter(F.col("gap_seconds") > 0)


# Reference SQL (DuckDB dialect) stating what the index and its reports
# return, used to test the plans above over the same tables.

# The rules stand in two small tables, each row with its rank; of the rules that
# fit a key, the first one counts.
def _values(rows) -> str:
    """Rows of an SQL ``VALUES`` list."""
    literal = lambda x: "NULL" if x is None else repr(x)
    return ", ".join(f"({', '.join(map(literal, r))})" for r in rows)


_STAMPS = enumerate((K.UNDERSCORED_STAMP, K.DASHED_STAMP))
_KINDS = enumerate((*K.LOG_TYPE_RULES, ("%", K.UNKNOWN_TYPE)))

LOG_INDEX_CTE = f"""
stamp_shapes(rank, shape) AS (VALUES {", ".join(f"({i}, '{shape}')" for i, shape in _STAMPS)}),
log_kinds(rank, pattern, log_type, minutes) AS (VALUES {_values((i, p, t, K.LOG_MINUTES.get(t)) for i, (p, t) in _KINDS)}),
object_keys AS (SELECT DISTINCT key FROM bucket_objects),
key_starts AS (
  SELECT key, try_strptime(replace(arg_min(regexp_extract(key, shape), rank), '_', '-'), '%Y-%m-%d-%H-%M-%S') AS start_ts
  FROM object_keys JOIN stamp_shapes ON regexp_matches(key, shape) GROUP BY key
),
key_kinds AS (
  SELECT key, min({{'rank': rank, 'log_type': log_type, 'minutes': minutes}}) AS kind
  FROM object_keys JOIN log_kinds ON key LIKE pattern GROUP BY key
),
logs AS (
  SELECT regexp_extract(key, '{K.DEVICE_SERIAL}') AS device_id, key, kind.log_type AS log_type,
         kind.minutes::INTEGER AS log_duration_min, start_ts, start_ts + to_minutes(kind.minutes::INTEGER) AS end_ts
  FROM bucket_objects JOIN key_starts USING (key) JOIN key_kinds USING (key)
  WHERE start_ts BETWEEN '{K.INDEX_FROM}'::TIMESTAMP AND '{K.INDEX_TO}'::TIMESTAMP
)
"""

BUILD_LOG_INDEX_SQL = "WITH " + LOG_INDEX_CTE + "SELECT * FROM logs"

COVERAGE_REPORT_SQL = "WITH " + LOG_INDEX_CTE + """,
h AS (
  SELECT CAST(sum(CASE WHEN log_type = 'bag' THEN log_duration_min ELSE 0 END) AS DOUBLE) / 60 AS bag_duration,
         CAST(sum(CASE WHEN log_type = 'video' THEN log_duration_min ELSE 0 END) AS DOUBLE) / 60 AS video_duration
  FROM logs
)
SELECT bag_duration, video_duration, video_duration / nullif(bag_duration, 0) AS video_bag_ratio FROM h
"""

SIZED_INVENTORY_CTE = """
sized AS (
  SELECT key, size_bytes, last_modified, storage_class, etag, n_listed FROM (
    SELECT *, count(*) OVER (PARTITION BY key) AS n_listed,
           row_number() OVER (PARTITION BY key ORDER BY last_modified DESC NULLS LAST,
                              size_bytes DESC NULLS LAST, etag DESC NULLS LAST,
                              storage_class DESC NULLS LAST) AS rn
    FROM bucket_objects) WHERE rn = 1
)
"""

COVERAGE_BY_DEVICE_SQL = "WITH " + LOG_INDEX_CTE + """,
d AS (
  SELECT device_id, count(*) AS n_logs,
         CAST(sum(CASE WHEN log_type = 'bag' THEN log_duration_min ELSE 0 END) AS DOUBLE) / 60 AS bag_hours,
         CAST(sum(CASE WHEN log_type = 'video' THEN log_duration_min ELSE 0 END) AS DOUBLE) / 60 AS video_hours
  FROM logs GROUP BY device_id
)
SELECT device_id, CAST(n_logs AS BIGINT) AS n_logs, bag_hours, video_hours,
       video_hours / nullif(bag_hours, 0) AS video_bag_ratio
FROM d
"""

TOP_DEVICES_BY_HOURS_SQL = "WITH " + LOG_INDEX_CTE + """,
d AS (
  SELECT device_id,
         CAST(sum(CASE WHEN log_type = 'bag' THEN log_duration_min ELSE 0 END) AS DOUBLE) / 60 AS bag_hours,
         CAST(sum(CASE WHEN log_type = 'video' THEN log_duration_min ELSE 0 END) AS DOUBLE) / 60 AS video_hours
  FROM logs WHERE device_id <> '' GROUP BY device_id
)
SELECT CAST(rank AS INTEGER) AS rank, device_id, bag_hours, video_hours FROM (
  SELECT *, row_number() OVER (ORDER BY bag_hours DESC, device_id ASC) AS rank FROM d)
WHERE rank <= 10
"""

COVERAGE_BY_MONTH_SQL = "WITH " + LOG_INDEX_CTE + "," + SIZED_INVENTORY_CTE + """,
m AS (SELECT *, CAST(date_trunc('month', start_ts) AS DATE) AS month FROM logs),
h AS (
  SELECT month,
         CAST(sum(CASE WHEN log_type = 'bag' THEN log_duration_min ELSE 0 END) AS DOUBLE) / 60 AS bag_hours,
         CAST(sum(CASE WHEN log_type = 'video' THEN log_duration_min ELSE 0 END) AS DOUBLE) / 60 AS video_hours,
         CAST(count(DISTINCT CASE WHEN device_id <> '' THEN device_id END) AS BIGINT) AS n_devices
  FROM m GROUP BY month
),
s AS (
  SELECT k.month, CAST(coalesce(sum(z.size_bytes), 0) AS DOUBLE) / 1e12 AS stored_tb
  FROM (SELECT DISTINCT month, key FROM m) k LEFT JOIN sized z USING (key) GROUP BY k.month
)
SELECT h.month, bag_hours, video_hours, n_devices, stored_tb FROM h JOIN s USING (month)
"""

LOG_TYPE_BREAKDOWN_SQL = "WITH " + LOG_INDEX_CTE + "," + SIZED_INVENTORY_CTE + """,
r AS (SELECT log_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(log_duration_min) AS BIGINT) AS minutes
      FROM logs GROUP BY log_type),
k AS (SELECT d.log_type, CAST(count(*) AS BIGINT) AS n_keys, CAST(coalesce(sum(z.size_bytes), 0) AS BIGINT) AS total_bytes
      FROM (SELECT DISTINCT log_type, key FROM logs) d LEFT JOIN sized z USING (key) GROUP BY d.log_type)
SELECT log_type, n_rows, n_keys, total_bytes, minutes FROM r JOIN k USING (log_type)
"""

UNPARSED_KEYS_SQL = "WITH " + LOG_INDEX_CTE + """
SELECT key,
       CASE WHEN ends_with(key, '/') THEN 'folder_marker'
            WHEN key NOT IN (SELECT key FROM key_starts) THEN 'no_stamp'
            WHEN any_value(start_ts) IS NULL THEN 'bad_stamp'
            ELSE 'out_of_range' END AS reason,
       count(*) AS n_rows
FROM bucket_objects LEFT JOIN key_starts USING (key)
WHERE key NOT IN (SELECT key FROM logs)
GROUP BY key
"""

RECORDINGS_CTE = LOG_INDEX_CTE + """,
rec AS (
  SELECT DISTINCT device_id, key, log_type, start_ts, end_ts FROM logs
  WHERE log_type IN ('bag', 'video') AND device_id <> '' AND end_ts IS NOT NULL
),
rec_prev AS (
  SELECT *, max(end_ts) OVER (PARTITION BY device_id ORDER BY start_ts, end_ts
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM rec
),
rec_sess AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR start_ts > prev_end + INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY device_id ORDER BY start_ts, end_ts, CASE WHEN prev_end IS NULL OR start_ts > prev_end + INTERVAL 5 MINUTE THEN 1 ELSE 0 END DESC ROWS UNBOUNDED PRECEDING) AS sid
  FROM rec_prev
)
"""

RECORDING_SESSIONS_SQL = "WITH " + RECORDINGS_CTE + """
SELECT device_id, min(start_ts) AS session_start, max(end_ts) AS session_end,
       CAST(count(*) AS BIGINT) AS n_logs,
       CAST(count(*) FILTER (WHERE log_type = 'bag') AS BIGINT) AS n_bag,
       CAST(count(*) FILTER (WHERE log_type = 'video') AS BIGINT) AS n_video
FROM rec_sess GROUP BY device_id, sid
"""

MERGED_RECORDING_HOURS_SQL = "WITH " + LOG_INDEX_CTE + """,
rows_ AS (SELECT * FROM logs WHERE device_id <> '' AND end_ts IS NOT NULL),
spans AS (SELECT DISTINCT device_id, log_type, start_ts, end_ts FROM rows_ WHERE log_type IN ('bag', 'video')),
p AS (SELECT *, max(end_ts) OVER (PARTITION BY device_id, log_type ORDER BY start_ts, end_ts
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM spans),
s AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR start_ts > prev_end THEN 1 ELSE 0 END)
                  OVER (PARTITION BY device_id, log_type ORDER BY start_ts, end_ts, CASE WHEN prev_end IS NULL OR start_ts > prev_end THEN 1 ELSE 0 END DESC ROWS UNBOUNDED PRECEDING) AS sid
      FROM p),
isl AS (SELECT device_id, log_type, (epoch_us(max(end_ts)) - epoch_us(min(start_ts))) / 3.6e9 AS h
        FROM s GROUP BY device_id, log_type, sid),
merged AS (SELECT device_id, sum(h) FILTER (WHERE log_type = 'bag') AS bag_hours,
                  sum(h) FILTER (WHERE log_type = 'video') AS video_hours FROM isl GROUP BY device_id),
naive AS (SELECT device_id, CAST(sum(CASE WHEN log_type = 'bag' THEN log_duration_min ELSE 0 END) AS DOUBLE) / 60
                 AS naive_bag_hours FROM rows_ GROUP BY device_id)
SELECT n.device_id, coalesce(bag_hours, 0.0) AS bag_hours, coalesce(video_hours, 0.0) AS video_hours, naive_bag_hours
FROM naive n LEFT JOIN merged m USING (device_id)
"""

BAG_GAPS_SQL = "WITH " + LOG_INDEX_CTE + """,
b AS (SELECT DISTINCT device_id, start_ts, end_ts FROM logs
      WHERE log_type = 'bag' AND device_id <> '' AND end_ts IS NOT NULL),
p AS (SELECT *, max(end_ts) OVER (PARTITION BY device_id ORDER BY start_ts, end_ts
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM b)
SELECT device_id, prev_end AS gap_start, start_ts AS gap_end,
       CAST((epoch_us(start_ts) - epoch_us(prev_end)) // 1000000 AS BIGINT) AS gap_seconds
FROM p WHERE prev_end IS NOT NULL AND start_ts > prev_end
"""

COVERAGE_CUBE_SQL = "WITH " + LOG_INDEX_CTE + """
SELECT device_id, CAST(date_trunc('month', start_ts) AS DATE) AS month, log_type,
       CAST(grouping(device_id, CAST(date_trunc('month', start_ts) AS DATE), log_type) AS INTEGER) AS summed_over,
       count(*) AS n_files, coalesce(sum(log_duration_min), 0) / 60 AS hours,
       count(DISTINCT nullif(device_id, '')) AS n_devices
FROM logs GROUP BY CUBE (device_id, CAST(date_trunc('month', start_ts) AS DATE), log_type)
"""
