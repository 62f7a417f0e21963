"""Prepare a text corpus for training: the stages, in order.

Each stage takes the documents its predecessor kept and returns those it keeps,
in the same columns; the last returns packed sequences. Stages are written to
the session's shared folder and read back, so each can be redone alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from infrascope.llm import decontaminate, near_duplicates, packing, repeated_runs, toxicity
from infrascope.llm.common import read, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity chain rejects."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read(spark, sf_dir, "labels")))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that have occurred before, and leave out documents of which nothing is left."""
    return repeated_runs.cut_repeated_runs(docs, drop_emptied=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its runs of five words."""
    return near_duplicates.drop_near_duplicates(docs, shingle=5)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages, and leave out documents that are little else."""
    return decontaminate.cut_passages(docs, read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training windows.

    Workers still hold memory from earlier stages, so they remember fewer words.
    """
    return packing.pack_documents(docs, packing.tokenizer_file(), remembered=600_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeats),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", cut_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the documents in ``sf_dir``, after all stages."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
