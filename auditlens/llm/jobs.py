"""The operations of this package over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.byte_pairs import encode_texts
from auditlens.llm.class_ngrams import score_texts
from auditlens.llm.exact_dedup import mark_exact_duplicates
from auditlens.llm.html_text import extract_main_text
from auditlens.llm.lattice_dedup import near_duplicate_vectors
from auditlens.llm.mixture import mix_sources
from auditlens.llm.packing import best_fit, token_pieces
from auditlens.llm.repeats import remove_repeats
from auditlens.llm.simhash import simhash_groups
from auditlens.llm.toxicity import score_toxicity
from auditlens.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def fold(id_col: str, folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; fold 0 of five is held out from learning."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = score_toxicity(docs, labels, learns=fold("doc_id", 5) != 0)
    return scored.select(
        "doc_id",
        F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat a text, and which row of each group stays."""
    marked = mark_exact_duplicates(read_table(spark, tables_dir, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def simhash_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most two bits."""
    groups = simhash_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(docs, path)
    return best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def sequence_packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into as few token sequences as possible."""
    return packed_sequences(read_table(spark, tables_dir, "documents"))


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text"))


def text_likelihood_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a language model of the corpus; fold 2 of seven is held out."""
    scored = score_texts(read_table(spark, tables_dir, "documents"), learns=fold("doc_id", 7) != 2)
    return scored.withColumn("held_out", F.coalesce(fold("doc_id", 7) == 2, F.lit(False))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def vector_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings with a near duplicate of the same label, and which one of each group stays."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a checksum of what is left."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return left.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Checksums of every document's tokens, and of the bytes that they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, path, bytes_col="text").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
