"""Running the SQL statement stored in a file over registered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text(spark: SparkSession, path: str) -> str:
    """Whole text of a small file, from a local path or any Hadoop URI."""
    if "://" in path and not path.startswith("file://"):
        row = spark.read.text(path, wholetext=True).first()
        return row[0] if row else ""
    with open(path.removeprefix("file://"), encoding="utf-8") as f:
        return f.read()


def run_sql_file(
    spark: SparkSession,
    path: str,
    tables: dict[str, DataFrame],
    params: dict | None = None,
) -> DataFrame:
    """Register ``tables`` as views and run the one statement in ``path``.

    A blank file is rejected. ``params`` fills named markers such as
    ``:as_of``. Spark's parser rejects a file holding several statements.
    """
    statement = read_text(spark, path).strip()
    while statement.endswith(";"):
        statement = statement[:-1].rstrip()
    if not statement:
        raise ValueError(f"SQL file is blank: {path}")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=params or {})
