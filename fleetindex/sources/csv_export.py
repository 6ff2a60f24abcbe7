"""CSV export in the dialect spreadsheet and pandas users expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetindex.functions.keys import percent_encode
from fleetindex.functions.timecols import epoch_micros


def timestamp_text(col: str):
    """``yyyy-MM-dd HH:mm:ss``, with six fraction digits only when non-zero."""
    c = F.col(col)
    whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    frac = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.when(F.pmod(epoch_micros(c), F.lit(1_000_000)) == 0, whole).otherwise(frac)


def export_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    single_file: bool = False,
) -> None:
    """Write ``df`` as CSV: header, no index column, quotes doubled, spaces kept.

    The folder ``path`` must not exist yet.

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss``, with fractions of a
    second when a value has them. ``single_file`` coalesces to one part and
    is meant only for bounded results such as a trip page.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(timestamp_text(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = df.select(*cols)
    if single_file:
        out = out.coalesce(1)
    (
        out.write.option("header", header)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Headerless two-column ``bucket,encoded_key`` CSV, as batch restore tools read it."""
    export_csv(manifest.select("bucket", "encoded_key"), path, header=False)


def write_bundle_manifests(files: DataFrame, bucket: str, path: str) -> None:
    """One headerless manifest folder per bundle: ``bundle_id=N`` with bucket and encoded key."""
    rows = files.select("bundle_id", F.lit(bucket).alias("bucket"), percent_encode("key").alias("key"))
    rows.repartitionByRange("bundle_id", "key").write.partitionBy("bundle_id").csv(path, header=False)
