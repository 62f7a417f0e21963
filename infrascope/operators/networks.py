"""Connected parts of networks that are too many or too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infrascope.session import shared_dir


def islands(places: DataFrame, lines: DataFrame, by: list[str]) -> DataFrame:
    """Each place with the first place, in byte order, that lines connect it with.

    ``places`` has the columns ``by`` and ``place``; ``lines`` has ``by``,
    ``a`` and ``b``, whose ends are among the places. Networks with different
    ``by`` are separate. In every round a place takes the first label among
    itself and its neighbours, and then the label of that place, so labels
    travel twice as far each time. Returns ``by``, ``place`` and ``island``.
    """
    shared_dir(places.sparkSession)
    ends = lines.select(*by, "a", "b").union(lines.select(*by, "b", "a")).distinct().checkpoint()
    labels = places.select(*by, "place").distinct().withColumn("island", F.col("place")).checkpoint()
    while True:
        near = (ends.join(labels.withColumnRenamed("place", "b"), [*by, "b"]).groupBy(*by, F.col("a").alias("place"))
                .agg(F.min("island").alias("near")))
        nearest = labels.join(near, [*by, "place"], "left").select(
            *by, "place", F.least("island", "near").alias("via"), F.col("island").alias("before")).checkpoint()
        onward = nearest.select(*by, F.col("place").alias("via"), F.col("via").alias("island"))
        moved = nearest.join(onward, [*by, "via"]).select(*by, "place", "island", "before").checkpoint()
        labels = moved.drop("before")
        if moved.where("island != before").isEmpty():
            return labels
