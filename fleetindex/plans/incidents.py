"""Incident reports: monthly summary and per-pilot incident rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetindex.functions.texts import stripped
from fleetindex.functions.timecols import month_start
from fleetindex.plans.trips import SETTLED_CTE, normalise_pilot


def incident_summary(incidents: DataFrame) -> DataFrame:
    """Reports, trips and severity per normalised kind and month (repeats once)."""
    once = incidents.dropDuplicates(["incident_id"])
    return once.groupBy(
        F.lower(stripped("kind")).alias("kind"), month_start("reported_at").alias("month")
    ).agg(
        F.count_distinct("incident_id").alias("n_incidents"),
        F.count_distinct("trip_id").alias("n_trips"),
        F.avg("severity").alias("mean_severity"),
        F.max("severity").alias("max_severity"),
    )


def pilot_incident_rate(settled: DataFrame, incidents: DataFrame) -> DataFrame:
    """Share of each pilot's settled trips that had any incident report."""
    flagged = incidents.filter(F.col("trip_id").isNotNull()).select("trip_id").distinct().withColumn(
        "_inc", F.lit(1)
    )
    t = settled.join(flagged, "trip_id", "left")
    per = t.groupBy(normalise_pilot("pilot_name").alias("pilot")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count("_inc").alias("n_incident_trips"),
    )
    return per.withColumn("rate", F.col("n_incident_trips") / F.col("n_trips"))


# Reference SQL (DuckDB dialect).

INCIDENT_SUMMARY_SQL = """
SELECT lower(trim(kind)) AS kind, CAST(date_trunc('month', reported_at) AS DATE) AS month,
       CAST(count(DISTINCT incident_id) AS BIGINT) AS n_incidents,
       CAST(count(DISTINCT trip_id) AS BIGINT) AS n_trips,
       avg(severity) AS mean_severity, max(severity) AS max_severity
FROM (SELECT DISTINCT * FROM incidents) GROUP BY 1, 2
"""


PILOT_INCIDENT_RATE_SQL = "WITH " + SETTLED_CTE + """
SELECT lower(trim(pilot_name)) AS pilot, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(count(*) FILTER (WHERE trip_id IN (SELECT trip_id FROM incidents WHERE trip_id IS NOT NULL)) AS BIGINT)
         AS n_incident_trips,
       count(*) FILTER (WHERE trip_id IN (SELECT trip_id FROM incidents WHERE trip_id IS NOT NULL)) / count(*) AS rate
FROM settled GROUP BY 1
"""
