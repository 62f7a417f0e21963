"""Exchanging slices of a table with a relational database over JDBC.

A supply model keeps its inputs and results in database tables keyed by a
parameter name and a year. Reading a slice pushes the filter into the
database query; writing appends rows in batches (``batchsize`` rows per round
trip) with the JDBC writer. No query of this library runs these against a
live database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows per insert round trip.
INSERT_BATCH = 1000


def read_slice(spark: SparkSession, url: str, table: str, parameter: str, year: int,
               properties: dict | None = None) -> DataFrame:
    """Rows of ``table`` for one parameter and year; the predicates are sent
    to the database with the query."""
    df = spark.read.jdbc(url, table, properties=properties or {})
    return df.where((F.col("parameter") == parameter) & (F.col("year") == year))


def write_rows(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch: int = INSERT_BATCH) -> None:
    """Append rows to ``table`` in batches of ``batch`` rows."""
    props = dict(properties or {})
    props["batchsize"] = str(batch)
    df.write.mode("append").jdbc(url, table, properties=props)
