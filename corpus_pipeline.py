"""From raw documents to packed training sequences.

Toxic documents go, then exact copies, then near copies; the rest is mixed to
source weights and packed. Every stage takes the documents that its
predecessor kept, and is written before the next one reads it, so a lost
executor or a restart never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.exact_dedup import drop_exact_duplicates
from auditlens.llm.jobs import packed_sequences
from auditlens.llm.mixture import repeat_by_mix
from auditlens.llm.simhash import drop_near_duplicates
from auditlens.llm.tables import saved
from auditlens.llm.toxicity import fit_toxicity, toxicity_score
from auditlens.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the table's labels, does not call toxic."""
    weights = fit_toxicity(docs.select("doc_id", "text"), read_table(spark, tables_dir, "labels"))
    return docs.filter(toxicity_score(F.col("text"), weights) < 0.5)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeat_by_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their places in the packed sequences."""
    return packed_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_exact_copies),
    ("near duplicates", remove_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
