"""The kept trip catalog: built once from all rows, then brought up to date from changes.

A state of the catalog is a folder with the tables of the first stage (log index, settled
trips, matches, trip catalog, kept trips, manifest) and its ``clock``, the time up to which
it is sure to hold everything. States are kept as runs, so readers see the last whole one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetindex.plans import log_index as li
from fleetindex.plans import matching as mt
from fleetindex.plans import trips as tr
from fleetindex.plans.inventory import sized_inventory
from fleetindex.sources import csv_export, parquet_io
from fleetindex.sources.run_folders import runs_of

#: The job under which states are kept in an output folder.
STATES = "first_stage"


def save(df: DataFrame, path: str) -> DataFrame:
    parquet_io.write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_index(objects: DataFrame, out: str) -> DataFrame:
    """Save the sized inventory and the log index made from it; returns each indexed key once."""
    sized = save(sized_inventory(objects), f"{out}/sized_inventory")
    return save(li.sized_log_index(li.indexed_objects(sized)), f"{out}/log_index").filter("listing = 1")


def save_state(
    out: str, matches: DataFrame, unified: DataFrame, incidents: DataFrame, bucket: str, as_of=None
) -> DataFrame:
    """Save what follows from the matches and the catalog; returns the manifest."""
    kept = save(mt.drop_incident_trips(unified, incidents), f"{out}/kept_trips")
    manifest = save(mt.restore_manifest(matches, kept, bucket), f"{out}/manifest")
    csv_export.write_manifest(manifest, f"{out}/manifest_csv")
    save(matches.sparkSession.range(1).select(tr.as_of_value(as_of).alias("clock")), f"{out}/clock")
    return manifest


def build_state(objects: DataFrame, versions: DataFrame, incidents: DataFrame, out: str, bucket: str, as_of=None) -> DataFrame:
    """Inventory and trip versions to log index, trip catalog, kept trips and manifest.

    Each table is saved in ``out``, a new folder, and read back, which cuts lineage and
    keeps executor loss from recomputing the whole stage. Returns the manifest.
    """
    files = save_index(objects, out)
    settled = save(tr.settled_long_trips(tr.current_trips(versions), as_of), f"{out}/settled_trips")
    matches = save(mt.match_trip_logs(settled, files, sized_files=True), f"{out}/matches")
    unified = save(mt.unified_trips(settled, mt.metadata_of_sized(matches)), f"{out}/trip_catalog")
    return save_state(out, matches, unified, incidents, bucket, as_of)


def update_state(
    base: str, objects: DataFrame, versions: DataFrame, incidents: DataFrame, out: str, bucket: str, as_of=None, upto=None
) -> DataFrame:
    """The same tables as ``build_state``, from the state in ``base`` and what changed since.

    A trip is matched again if its own row changed or a new or overwritten object overlaps
    it; all others keep their matches and their catalog row. Their logs are looked up on
    their devices only. ``rematched`` lists these trips. With ``upto``, rows changed later
    are left out. The first three arguments after ``base`` are whole tables.
    """
    spark = objects.sparkSession
    clock = spark.read.parquet(f"{base}/clock").first()["clock"]
    changed = objects.filter(F.col("last_modified") > F.lit(clock)).select("key").distinct()
    if upto is not None:
        objects, versions, incidents = (
            df.filter(F.col(c) <= F.lit(upto).cast("timestamp_ntz"))
            for df, c in ((objects, "last_modified"), (versions, "updated_at"), (incidents, "reported_at"))
        )
    files = save_index(objects, out)
    settled = save(tr.settled_long_trips(tr.current_trips(versions), as_of), f"{out}/settled_trips")
    before = spark.read.schema(settled.schema).parquet(f"{base}/settled_trips")
    near_changes = mt.match_trip_logs(settled, li.build_log_index(changed)).select("trip_id")
    rematched = save(settled.subtract(before).select("trip_id").union(near_changes).distinct(), f"{out}/rematched")

    again = settled.join(rematched, "trip_id", "left_semi")
    same = settled.join(rematched, "trip_id", "left_anti").select("trip_id")
    of_devices = files.join(again.select("device_id").distinct(), "device_id", "left_semi").select(files.columns)
    new = save(mt.match_trip_logs(again, of_devices, sized_files=True), f"{out}/new_matches")

    def unchanged(table: str, like: DataFrame) -> DataFrame:
        old = spark.read.schema(like.schema).parquet(f"{base}/{table}")
        return old.join(same, "trip_id", "left_semi").select(like.columns)

    matches = save(unchanged("matches", new).union(new), f"{out}/matches")
    renewed = mt.unified_trips(again, mt.metadata_of_sized(new))
    unified = save(unchanged("trip_catalog", renewed).union(renewed), f"{out}/trip_catalog")
    return save_state(out, matches, unified, incidents, bucket, as_of)


def state_before(spark: SparkSession, store: str, time: str) -> tuple[str | None, bool]:
    """The last kept state whose clock is at or before ``time``, and whether it is that time."""
    at = F.lit(time).cast("timestamp_ntz")
    for folder in reversed(runs_of(spark, STATES, store)):
        early, exact = spark.read.parquet(f"{folder}/clock").select(F.col("clock") <= at, F.col("clock") == at).first()
        if early:
            return folder, exact
    return None, False


def catalog_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Trips added to, removed from or changed between two states of the kept trips."""
    before = old.select("trip_id", F.struct(*old.columns).alias("o"))
    after = new.select("trip_id", F.struct(*old.columns).alias("n"))
    change = F.when(F.col("o").isNull(), "added").when(F.col("n").isNull(), "removed").otherwise("changed")
    return before.join(after, "trip_id", "full_outer").filter(~F.col("o").eqNullSafe(F.col("n"))).select(
        "trip_id", change.alias("change"),
        F.col("o.n_files").alias("old_files"), F.col("n.n_files").alias("new_files"),
        F.col("o.total_bytes").alias("old_bytes"), F.col("n.total_bytes").alias("new_bytes"),
    )
