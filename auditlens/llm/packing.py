"""Packing documents into fixed-length token sequences, best fit first.

Documents of equal length are interchangeable, and so are sequences with equal
gaps, so both are kept as runs: a length or gap and how many there are. There
are never more lengths than tokens in a sequence, however large the corpus.
The packing goes in synchronous steps over these runs, longest documents
first. In each step every document of a length sweeps the sorted gaps for the
smallest one that holds it. Where several want the same gaps, the document
with rank r takes the gap with rank r and the rest go on to the next larger
gap. Then the gaps shrink, and the step repeats until the length is placed.
The steps give ranges of ranks; each document finds its place by its own rank,
which is counted over all tasks.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, insort
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CAPACITY = 1024
END_ID = 2

_TEXTS_AT_ONCE = 64


# Texts of these characters alone split into the same pieces in both libraries.
_LATIN = re.compile(r"[\t\n\r -~\u00a1-\u00ac\u00ae-\u024f]*")

_BYTE_LEVEL_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_of_character() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes, in
    order, for the characters from 256 on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def _encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    """Token ids of texts by a tokenizer file of the ``tokenizers`` library.

    For plain byte-level files, texts in Latin letters go through ``tiktoken``
    with the same vocabulary, which gives the same ids several times faster.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    import tiktoken
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    splitter = spec["pre_tokenizer"] or {}
    byte_level = splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not splitter.get("add_prefix_space")
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    fast = None
    if byte_level and not spec["normalizer"] and spec["model"]["type"] == "BPE":
        byte = _byte_of_character()
        ranks = {bytes(byte[c] for c in token): k for token, k in spec["model"]["vocab"].items() if token not in added}
        fast = tiktoken.Encoding("vocabulary", pat_str=_BYTE_LEVEL_PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(texts: list[str]) -> list[list[int]]:
        quick = [fast is not None and _LATIN.fullmatch(t) is not None and not any(a in t for a in added) for t in texts]
        rest = iter(exact.encode_batch_fast([t for t, q in zip(texts, quick) if not q], add_special_tokens=False))
        return [fast(t) if q else next(rest).ids for t, q in zip(texts, quick)]

    return encode


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, piece, start, length, ids``: every document's tokens and an end token.

    Documents longer than a sequence are cut from the end, so that only the
    first piece can be shorter than ``capacity``. ``ids`` holds little-endian
    unsigned 32-bit numbers. NULL and empty texts are the end token alone.
    """

    def pieces(batches):
        encode = _encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.iloc[at : at + _TEXTS_AT_ONCE]
                out = []
                for doc_id, tokens in zip(part["doc_id"], encode(part["text"].tolist())):
                    ids = np.array([*tokens, end_id], "<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    out += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": batch["doc_id"].dtype})

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(pieces, f"doc_id {kind}, piece int, start long, length long, ids binary")


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows ``length, rank, count, sequence, offset``, sorted by length and rank.

    ``counts`` is the number of documents of each length. A row sends
    ``count`` documents of a length, from ``rank`` on, to as many consecutive
    sequences, at the same offset.
    """
    plan = []
    gaps: list[tuple[int, int, int]] = []  # gap, first sequence, number of sequences; sorted
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length,))
            if at == len(gaps):  # no gap is large enough: open sequences for all that are left
                new = -(-left // (capacity // length))
                gaps.append((capacity, opened, new))
                opened += new
            taken = []
            while left and at < len(gaps):
                gap, sequence, n = gaps.pop(at)
                fit = min(left, n)
                plan.append((length, rank, fit, sequence, capacity - gap))
                taken.append((gap - length, sequence, fit))
                if fit < n:
                    insort(gaps, (gap, sequence + fit, n - fit))
                rank, left = rank + fit, left - fit
                if gap - length >= length:
                    break  # the shrunken gap is the best fit for the next documents
            for run in taken:
                if run[0]:
                    insort(gaps, run)
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def best_fit(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, packed without gaps.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; all others
    are kept. Repeated rows are packed as often as they occur; an empty table
    gives an empty result.
    """
    rows = pieces.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    sums = rows.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}  # one row per length
    plan = best_fit_plan(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        found = np.empty(len(ranks), np.int64)
        for one in np.unique(lengths):
            a, b = np.searchsorted(plan[:, 0], [one, one + 1])
            mine = lengths == one
            found[mine] = a + np.searchsorted(plan[a:b, 1], ranks[mine], side="right") - 1
        row = plan[found]
        return pd.DataFrame({"sequence_id": row[:, 3] + ranks - row[:, 1], "offset": row[:, 4]})

    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1 + F.col("_before")
    ranked = rows.join(sums, ["length", "_part"]).withColumn("_place", place("length", rank))
    return ranked.select(*pieces.columns, "_place.sequence_id", "_place.offset")
