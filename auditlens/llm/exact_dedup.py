"""Exact duplicate removal that stays even when one text fills much of the table.

Equal texts meet in three steps, and each step compares whole contents:

1. every input partition combines its own copies;
2. the partitions' winners meet under (digest, salt), so a text with very
   many copies is spread over ``salts`` tasks;
3. the salt winners of a digest, at most ``salts`` rows a text, meet globally.

Texts travel as compressed bytes: compression is lossless and deterministic,
so equal bytes are equal contents.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from auditlens.llm.text import one_space


@F.pandas_udf(BinaryType())
def _packed(text: pd.Series) -> pd.Series:
    pack = zstandard.ZstdCompressor(level=1).compress
    return text.map(lambda t: pack(t.encode("utf-8", "surrogatepass")))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int = 32,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, digest``.

    Texts are equal when they are identical after each run of white space
    became one space; NULL equals the empty text. The row with the smallest id
    stays. Rows without an id stay only in groups where no row has one. Rows
    that repeat an id within a group share their fate (``drop_exact_duplicates``
    leaves one of them). An empty table gives an empty result; other columns
    are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), one_space(F.col(text_col)).alias("norm"))
    texts = texts.withColumn("digest", digest(F.col("norm")))
    salted = (
        texts.select("doc_id", "digest", _packed("norm").alias("content"), (F.spark_partition_id() % salts).alias("salt"))
        .groupBy("digest", "salt", "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    )
    winners = (
        salted.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    )
    by_digest = (
        winners.groupBy("digest")
        .agg(F.min("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"), F.count(F.lit(1)).alias("contents"))
        .checkpoint()
    )
    narrow = texts.select("doc_id", "digest")
    found = narrow.join(by_digest.filter("contents = 1").drop("contents"), "digest")
    shared = by_digest.filter("contents > 1").select("digest")
    if shared.take(1):  # different texts under one digest: the content decides
        contested = texts.join(shared, "digest", "left_semi")
        groups = contested.groupBy("digest", "norm").agg(
            F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        )
        found = found.unionByName(contested.join(groups, ["digest", "norm"]).drop("norm"))
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row left of each group of equal texts, all columns kept."""
    kept = (
        mark_exact_duplicates(docs, id_col, text_col)
        .filter("kept")
        .groupBy(F.col("doc_id").alias("_keep_id"), F.col("digest").alias("_keep_digest"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .checkpoint()
    )
    own = "_digest"
    while own in map(str.lower, docs.columns):
        own += "_"
    rows = docs.withColumn(own, sha256(one_space(F.col(text_col))))
    same = rows[id_col].eqNullSafe(kept["_keep_id"]) & (rows[own] == kept["_keep_digest"])
    left = rows.join(kept.filter("_rows = 1"), same, "left_semi")
    if kept.filter("_rows > 1").take(1):  # an id that repeats within its group
        repeated = rows.join(kept.filter("_rows > 1"), same, "left_semi")
        left = left.unionByName(repeated.dropDuplicates([id_col, own]))
    return left.drop(own)
