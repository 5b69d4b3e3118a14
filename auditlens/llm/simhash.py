"""Near-duplicate documents by SimHash, found with Golay-code keys.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most two. To find such pairs without comparing all, the fingerprint is cut
into three segments. Two differing bits leave at least one segment unchanged,
and put at most two errors into the next one. That next segment is decoded
with the perfect (23,12) Golay code to the indices of all codewords within
distance 4, which are one or six; any two segments at most two bits apart have
an index in common. Segment and index together are a key: linked fingerprints
share at least one, and others hardly ever do.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.operators.components import connected_components

HASH_SEED = 42
MAX_BITS = 2
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width

# Keys held by more fingerprints than this are linked through midpoints.
KEY_LIMIT = 256

_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_BLOCK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text as a signed 64-bit number.

    A bit is set when it is set in more than half of the hashes of the text's
    shingles, repeats included. A text with fewer words than a shingle is one
    shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), "<u8", len(words) - last)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        block = hashes[at : at + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words divided by the code's generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (_GENERATOR << (bit - 11)), rest)
    return rest


def _error_table() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the error patterns of up to 4 bits, and their number."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    syndromes = _syndrome(patterns)
    table, found = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for pattern, syndrome in zip(patterns.tolist(), syndromes.tolist()):
        table[syndrome, found[syndrome]] = pattern
        found[syndrome] += 1
    return table, found


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys: each fingerprint has 3 to 18 keys."""
    table, found = _error_table()
    bits = fingerprints.astype(np.int64).view(np.uint64)
    segments = [(bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    rows, keys = [], []
    for i, same in enumerate(segments):
        near = segments[(i + 1) % len(segments)]
        syndrome = _syndrome(near)
        for k in range(table.shape[1]):
            row = np.flatnonzero(found[syndrome] > k)
            index = (near[row] ^ table[syndrome[row], k]) >> 11
            rows.append(row)
            keys.append((i << 34) | (same[row] << 12) | index)
    return np.concatenate(rows), np.concatenate(keys)


def simhash_fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` of every row."""

    @F.pandas_udf("long")
    def of(text: pd.Series) -> pd.Series:
        return text.map(lambda t: fingerprint(t, shingle)).astype("int64")

    return docs.select(F.col(id_col).alias("doc_id"), of(F.coalesce(F.col(text_col), F.lit(""))).alias("fingerprint"))


def fingerprint_links(fingerprints: DataFrame, key_limit: int = KEY_LIMIT) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at most two bits apart.

    Fingerprints that share a key are compared pair by pair. Where a key is
    held by more than ``key_limit`` of them, their pairs would grow with the
    square, so each of those fingerprints instead meets the others at all
    points one bit away: two fingerprints share such a point exactly when they
    are at most two bits apart, and no point is shared by more than 65.
    """

    def keyed(batches):
        for batch in batches:
            rows, keys = golay_keys(batch["fingerprint"].to_numpy())
            yield pd.DataFrame({"key": keys, "fingerprint": batch["fingerprint"].to_numpy()[rows]})

    keys = fingerprints.mapInPandas(keyed, "key long, fingerprint long").checkpoint()
    held = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    few = keys.join(held.filter(F.col("n") <= key_limit).select("key"), "key")
    apart = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint")))
    pairs = (
        few.alias("x")
        .join(few.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.fingerprint") < F.col("y.fingerprint")) & (apart <= MAX_BITS))
        .select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))
    )
    crowded = keys.join(held.filter(F.col("n") > key_limit).select("key"), "key", "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)))
    meeting = crowded.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point")
    )
    met = meeting.groupBy("point").agg(F.collect_list("fingerprint").alias("all")).filter("size(all) > 1")
    stars = met.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).filter("a != b")
    return pairs.unionByName(stars)


def simhash_groups(
    docs: DataFrame,
    shingle: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    key_limit: int = KEY_LIMIT,
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest id reachable over links. Equal
    fingerprints are linked, so texts without words, NULL included, form one
    group. Rows without an id are grouped but never name a group that has an
    id; repeated rows get equal results; an empty table gives an empty result.
    """
    prints = simhash_fingerprints(docs, shingle, id_col, text_col).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(first.select("fingerprint"), key_limit))
    joined = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    named = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = joined.join(named, "root").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one left of each group, the one with the smallest id; all columns are kept.

    Rows that share an id share its fate.
    """
    groups = simhash_groups(docs, shingle, id_col, text_col)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, F.col(id_col).eqNullSafe(F.col("_kept")), "left_semi")
