"""Helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from infrascope.session import job_dir

# Byte tables: A-Z to lower case, and every ASCII byte that is no letter or
# digit to a space. Bytes of non-ASCII characters stay.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
LOWER_ALNUM = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


# Rows that Spark hands to Python at once. Texts are long, and each task holds
# several such batches, in Python and in the JVM.
BATCH_ROWS = 1000


def _bound_batches(spark: SparkSession) -> None:
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) > BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of ``root``. Also bounds the session's Arrow batches to BATCH_ROWS rows."""
    _bound_batches(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps read the files, so nothing is computed twice and a lost
    executor costs only the tasks it was running. Also bounds the session's
    Arrow batches to BATCH_ROWS rows.
    """
    spark = df.sparkSession
    _bound_batches(spark)
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null becomes empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def digest_of(items: Column, separator: str = ",") -> Column:
    """Lower-case hex SHA-256 of an array of strings joined by ``separator``."""
    return F.sha2(F.concat_ws(separator, items), 256)
