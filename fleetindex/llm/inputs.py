"""What the text operators share: column selection and bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetindex.session import configure, job_dir

#: Bytes of one Arrow batch sent to Python, so that long texts cannot pile up.
BATCH_BYTES = 8 * 1024 * 1024


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` only; a NULL text becomes the empty text."""
    return docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


def for_python(spark: SparkSession) -> SparkSession:
    """Prepare the session for operators that run Python on executors.

    Ships the package and bounds Arrow batches by bytes, not only by rows.
    """
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``, which may be a file or a folder of parts."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again.

    Like a checkpoint, but its columns are compressed, for results with many rows.
    """
    path = f"{job_dir(df.sparkSession, 'rows')}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it.

    Spark evaluates what a lambda function names for every element again.
    """
    return F.get(F.transform(F.array(value), use), 0)
