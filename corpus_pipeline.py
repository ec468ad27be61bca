"""Cleans the documents of a data folder and packs them into training sequences.

Every stage takes the session, the documents its predecessor kept and the data folder, and
returns the documents it keeps; the last one returns the packed sequences.  Between stages the
rows are written as Parquet below the shared folder of the session, so a lost executor never
costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm.decontamination import drop_contaminated
from encore.llm.exact_dedup import drop_exact_duplicates
from encore.llm.packing import pack_documents
from encore.llm.simhash_dedup import drop_near_duplicates
from encore.llm.toxicity import drop_toxic
from encore.session import new_run_dir
from encore.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on this data folder, accepts."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with fingerprints a few bits apart."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not hold a notable share of benchmark passages."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The word ranges of the documents that make up each training sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed sequences."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
