"""Spark-native cataloguing of robot-fleet log archives.

The package lists an object store into an inventory, turns object keys into a
typed log index, reports recorded hours, selects settled trips, matches trips to
the log files that cover them, and prepares restore manifests, work units,
telemetry timelines and upload bundles. Every step is a DataFrame transformation
so that Catalyst plans it and the cluster runs it.

Modules:

* ``functions`` -- column expressions (key parsing, time arithmetic, geodesy).
* ``operators`` -- reusable DataFrame operators Spark lacks natively (interval
  join, interval merging, global running sums, connected components).
* ``sources``   -- readers and writers (Parquet tables, CSV, JDBC, object listing).
* ``plans``     -- the data products, as functions from DataFrames to DataFrames.
* ``streaming`` -- incremental versions of the index, coverage and upserts.
* ``jobs``      -- batch entry points that read a folder of tables and run a plan.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
