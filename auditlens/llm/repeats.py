"""Removing byte strings that occur earlier in the corpus.

A byte goes when it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller id, or earlier in the same one.

Sorting every suffix of a large corpus is out of reach, so suffixes are sorted
only where the order can matter. Each window of ``length`` bytes is named by
its anchor, the short piece in it with the smallest hash; equal windows have
equal anchors. Neighbouring windows with one anchor form a run. Runs with equal
bytes are told apart by order alone, and runs whose anchor occurs nowhere else
cannot repeat. What is left are runs that share an anchor but not all bytes,
at the edges of repeated passages. Runs count as equal when two hashes of
different kinds agree.

There, a suffix sort finds how far the runs agree on both sides of the anchor.
Prefix polynomial hashes and binary search give the common extension of two
suffixes in a logarithmic number of steps, so a comparison in the mergesort
never reads the suffixes. The extensions of neighbours are checked against the
bytes; if a hash ever collided, the sort is repeated with another base.

A very common passage has edges in very many documents. The runs of such a
crowded anchor never meet in one place: they are taken apart into single
windows, which are spread by their hashes and settled like runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm.tables import saved, whole_groups

LENGTH = 100
ANCHOR = 32
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)

_CHUNK_BYTES = 1 << 18
_SETTLED_AT_ONCE = 200_000
_SORTED_AT_ONCE = 20_000
_PLACE_BITS = 39  # of a place, for the byte; the rest tells rows with equal ids apart

_CROWD = 50  # different runs of one anchor among those that a task settles at once

# What is known of a run: it repeats an earlier one, it must meet the others of its anchor,
# or it must be taken apart. A notice tells an anchor that it is crowded.
_REPEAT, _OPEN, _CROWDED, _NOTICE = range(4)

_PRIME = (1 << 31) - 1
_PRIME_BASE = 1_000_003


@lru_cache(maxsize=8)
def _powers(size: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    up = np.full(size, base, np.uint64)
    down = np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=8)
def _prime_powers(size: int, base: int) -> np.ndarray:
    """Powers of a base modulo the prime."""
    out, known = np.ones(size, np.uint64), 1
    while known < size:
        more = out[known : 2 * known]
        more[:] = out[: len(more)] * np.uint64(pow(base, known, _PRIME)) % np.uint64(_PRIME)
        known *= 2
    return out


def prime_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of substrings modulo a prime, to check those modulo 2**64. For up to 2**25 bytes."""
    size = 1 << int(len(data) + 1).bit_length()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _prime_powers(size, _PRIME_BASE)[: len(data)], out=sums[1:])
    down = _prime_powers(size, pow(_PRIME_BASE, -1, _PRIME))
    prime = np.uint64(_PRIME)
    return ((sums[end] - sums[start]) % prime * down[start] % prime).astype(np.int32)


class PrefixHashes:
    """Hashes of all substrings of a byte array, each in constant time."""

    def __init__(self, data: np.ndarray, base: int = BASES[0]) -> None:
        up, self.down = _powers(1 << int(len(data) + 1).bit_length(), base)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Length of the common extension of the suffixes at ``a`` and ``b``, up to ``most``, below 256."""
        same = np.zeros(len(a), np.int64)
        for step in (128, 64, 32, 16, 8, 4, 2, 1):
            fits = same + step <= most
            x, y, n = a + same, b + same, np.where(fits, step, 0)
            same += n * (self.of(x, x + n) == self.of(y, y + n))
        return same


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def _leftmost_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the smallest value in each window of ``width`` values."""
    at, size = np.arange(len(values)), 1
    while size < width:
        shift = min(size, width - size)
        left, right = at[:-shift], at[shift:]
        at = np.where(values[right] < values[left], right, left)
        size += shift
    return at


def anchored_runs(texts: list[bytes], length: int = LENGTH, anchor: int = ANCHOR) -> pd.DataFrame:
    """Runs of windows with one anchor: ``text, start, windows, lead, anchor, whole, check``.

    ``start`` is the first window's first byte and ``lead`` the distance from
    there to the anchor; ``anchor`` is a hash of the anchor, ``whole`` and
    ``check`` are two of all bytes of the run. Texts shorter than a window have
    no runs.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("text", "start", "windows", "lead", "anchor", "whole", "check")})
    hashes, ends = PrefixHashes(data), np.cumsum(sizes)
    pieces = np.arange(len(data) - anchor + 1)
    small = _mixed(hashes.of(pieces, pieces + anchor))
    at = _leftmost_smallest(small, length - anchor + 1)
    text = np.repeat(np.arange(len(texts)), sizes)[: len(at)]
    inside = np.flatnonzero(np.arange(len(at)) + length <= ends[text])
    at, text = at[inside], text[inside]
    new = np.flatnonzero(np.diff(at, prepend=-1) | np.diff(text, prepend=-1))
    first, last = inside[new], inside[np.append(new[1:], len(inside)) - 1] if len(new) else inside
    lead = at[new] - first
    whole = _mixed(hashes.of(first, last + length) + (lead * length + last - first).astype(np.uint64))
    return pd.DataFrame(
        {
            "text": text[new], "start": first - (ends - sizes)[text[new]], "windows": last - first + 1, "lead": lead,
            "anchor": small[at[new]].view(np.int64), "whole": whole.view(np.int64), "check": prime_hashes(data, first, last + length),
        }
    )


def sort_suffixes(hashes: PrefixHashes, data: np.ndarray, group: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Order of the suffixes by group, then by their first ``size`` bytes: a bottom-up mergesort.

    All pairs of neighbouring sorted runs are merged at once. Each suffix
    finds by binary search how many of the other run's go before it.
    """

    def before(a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        most = np.minimum(size[a], size[b])
        same = hashes.common(start[a], start[b], np.where(group[a] == group[b], most, 0))
        ended = same == most
        x = data[np.where(ended, 0, start[a] + same)]
        y = data[np.where(ended, 0, start[b] + same)]
        less = np.where(ended, (size[a] < size[b]) | (size[a] == size[b]) & ties, x < y)
        return np.where(group[a] == group[b], less, group[a] < group[b])

    n, order, width = len(start), np.arange(len(start)), 1
    place = np.arange(n)
    while width < n:
        own = place // width
        other = np.where(own % 2 == 0, own + 1, own - 1) * width
        low, high = np.zeros(n, np.int64), np.clip(n - other, 0, width)
        while (searching := np.flatnonzero(low < high)).size:
            middle = (low[searching] + high[searching]) // 2
            goes = before(order[other[searching] + middle], order[searching], own[searching] % 2 == 1)
            low[searching] = np.where(goes, middle + 1, low[searching])
            high[searching] = np.where(goes, high[searching], middle)
        merged = np.empty_like(order)
        merged[own // 2 * 2 * width + place % width + low] = order
        order, width = merged, 2 * width
    return order


def _extensions(data: np.ndarray, group: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of suffixes, and how many bytes each shares with the one before it (-1: another group)."""
    columns = np.arange(int(size.max(initial=0)))
    padded = np.append(data, np.zeros(len(columns) + 1, np.uint8))
    for base in BASES:
        hashes = PrefixHashes(data, base)
        order = sort_suffixes(hashes, padded, group, start, size)
        a, b = order[:-1], order[1:]
        most = np.minimum(size[a], size[b])
        shared = hashes.common(start[a], start[b], most)
        equal = padded[start[a][:, None] + columns] == padded[start[b][:, None] + columns]
        true = np.where(equal | (columns >= most[:, None]), False, True)
        true = np.where(true.any(axis=1), true.argmax(axis=1), most) if len(columns) else most
        if (shared == true).all():
            break
    return order, np.concatenate(([-1], np.where(group[a] == group[b], true, -1)))


def _classes(order: np.ndarray, shared: np.ndarray, depth: int) -> np.ndarray:
    """Number of each suffix's class of equal first ``depth`` bytes."""
    found = np.empty(len(order), np.int64)
    found[order] = np.cumsum(shared < depth)
    return found


def repeated_windows(runs: pd.DataFrame, length: int = LENGTH) -> pd.DataFrame:
    """Windows of open runs that also start earlier: ``doc, place, windows``.

    ``runs`` has ``anchor, doc, place, windows, lead, bytes`` and holds all runs
    of its anchors. A window at distance d before the anchor repeats another
    when d bytes before the anchor and ``length`` - d bytes after it agree.
    """
    runs = runs.sort_values(["doc", "place"], kind="stable", ignore_index=True)
    data = np.frombuffer(b"".join(runs["bytes"]), np.uint8)
    sizes = runs["bytes"].map(len).to_numpy(np.int64)
    lead, windows = runs["lead"].to_numpy(np.int64), runs["windows"].to_numpy(np.int64)
    middle = np.cumsum(sizes) - sizes + lead
    group = np.unique(runs["anchor"].to_numpy(), return_inverse=True)[1]
    after = _extensions(data, group, middle, sizes - lead)
    before = _extensions(data[::-1], group, len(data) - middle, lead)
    doc, place = runs["doc"].to_numpy(), runs["place"].to_numpy() + lead
    repeated = np.zeros((len(runs), int(windows.max(initial=0)) + 1), np.int8)
    for distance in range(int(lead.max(initial=-1)) + 1):
        have = np.flatnonzero((distance <= lead) & (lead - distance < windows))
        kind = _classes(*after, length - distance)[have] * len(runs) + _classes(*before, distance)[have]
        _, first, which = np.unique(kind, return_index=True, return_inverse=True)
        first = have[first[which]]
        late = (doc[have] > doc[first]) | (place[have] > place[first])
        repeated[have[late], (lead - distance)[have[late]]] = 1
    edge = np.diff(repeated, axis=1, prepend=0)
    row, begin = np.nonzero(edge == 1)
    end = np.nonzero(edge == -1)[1]
    return pd.DataFrame({"doc": doc[row], "place": (place - lead)[row] + begin, "windows": end - begin})


_RUN = "doc long, place long, windows int, lead int, anchor long, whole long, check int, kind int"
_RUN_COLUMNS = [c.split()[0] for c in _RUN.split(", ")]


def _bytes_and_tag(text: str) -> tuple[bytes, int]:
    """A text's bytes, and a hash that tells texts with one id apart."""
    data = text.encode("utf-8", "surrogatepass")
    return data, xxhash.xxh32_intdigest(data) & ((1 << (63 - _PLACE_BITS)) - 1)


def _find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of all texts; copies found by one task are settled at once, so few copies travel.

    Long texts are cut into parts that overlap by less than a window. That may
    split a run, which is then compared in the suffix sort.
    """
    parts: list[tuple[int, int, bytes]] = []  # document, place of the part's first byte, bytes
    found: list[pd.DataFrame] = []

    def runs() -> pd.DataFrame:
        new = anchored_runs([part for _, _, part in parts])
        ids = np.array([p[:2] for p in parts], np.int64)[new["text"]]
        return new.assign(doc=ids[:, 0], place=ids[:, 1] + new["start"])

    size = 0
    for batch in batches:
        for doc, text in zip(batch["doc"], batch["text"]):
            data, tag = _bytes_and_tag(text)
            for at in range(0, len(data) - LENGTH + 1, _CHUNK_BYTES):
                parts.append((doc, (tag << _PLACE_BITS) + at, data[at : at + _CHUNK_BYTES + LENGTH - 1]))
                size += len(parts[-1][2])
                if size >= _CHUNK_BYTES:
                    found.append(runs())
                    parts.clear()
                    size = 0
                    if sum(map(len, found)) >= _SETTLED_AT_ONCE:
                        yield order_copies(pd.concat(found, ignore_index=True))
                        found.clear()
    if parts:
        found.append(runs())
    if found:
        yield order_copies(pd.concat(found, ignore_index=True))


def order_copies(runs: pd.DataFrame) -> pd.DataFrame:
    """The runs with what is known of them after a look at these alone, as ``kind``.

    Runs that need not meet others at their anchor get a number of their own in
    its place, so that common passages spread over all tasks.
    """
    runs = runs.sort_values(["anchor", "whole", "check", "doc", "place"], ignore_index=True)
    changes = lambda *names: np.logical_or.reduce([np.diff(runs[n].to_numpy(), prepend=0) != 0 for n in names]) | (runs.index == 0)
    runs = runs[changes("anchor", "whole", "check", "doc", "place")].reset_index(drop=True)  # rows that repeat an id and its text
    new, anchors = changes("anchor", "whole", "check"), changes("anchor")
    group = np.cumsum(anchors) - 1
    crowded = np.bincount(group, weights=new)[group] > _CROWD
    notices = runs[anchors & crowded].assign(kind=_NOTICE)
    runs["kind"] = np.where(~new, _REPEAT, np.where(crowded, _CROWDED, _OPEN))
    known = (runs["kind"] != _OPEN).to_numpy()
    own = _mixed(runs["place"].to_numpy(np.uint64) * np.uint64(BASES[0]) + runs["doc"].to_numpy(np.int64).view(np.uint64))
    runs["anchor"] = np.where(known, own.view(np.int64), runs["anchor"])
    runs.loc[known, ["whole", "check"]] = 0
    return pd.concat([runs, notices])[_RUN_COLUMNS]


def _settled(runs: DataFrame) -> DataFrame:
    """Repeats, crowded runs, and open ones: first copies whose anchor also stands among other bytes.

    Spark sorts the runs of an anchor and spills them, so no group has to fit in memory.
    """
    copies, group = Window.partitionBy("anchor", "whole", "check").orderBy("doc", "place"), Window.partitionBy("anchor")
    differ = lambda name: F.min(name).over(group) != F.max(name).over(group)
    is_open = F.col("kind") == _OPEN
    crowded = (F.max("kind").over(group) == _NOTICE) | (F.count(F.lit(1)).over(group) > _SORTED_AT_ONCE)
    found = (
        runs.repartition("anchor")
        .withColumn("later", F.rank().over(copies) > 1)
        .withColumns({"several": differ("whole") | differ("check"), "crowded": crowded})
        .withColumn("kind", F.when(is_open & F.col("later"), _REPEAT).when(is_open & F.col("several") & F.col("crowded"), _CROWDED).otherwise(F.col("kind")))
    )
    return found.filter((F.col("kind") != _NOTICE) & (~is_open | F.col("several"))).select(_RUN_COLUMNS)


def _cut_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of open and crowded runs, from their documents."""
    for batch in batches:
        out = []
        for doc, packed, runs in zip(batch["doc"], batch["packed"], batch["runs"]):
            text = zstandard.decompress(packed)
            for r in runs:
                at = r["place"] & ((1 << _PLACE_BITS) - 1)
                out.append((r["kind"], r["anchor"], doc, r["place"], r["windows"], r["lead"], text[at : at + r["windows"] + LENGTH - 1]))
        yield pd.DataFrame(out, columns=["kind", "anchor", "doc", "place", "windows", "lead", "bytes"])


def _single_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The windows of crowded runs, each as a run whose anchor is the whole window."""
    for runs in batches:
        data = np.frombuffer(b"".join(runs["bytes"]), np.uint8)
        windows = runs["windows"].to_numpy(np.int64)
        row = np.repeat(np.arange(len(runs)), windows)
        nth = np.arange(len(row)) - (np.cumsum(windows) - windows)[row]
        start = (np.cumsum(windows + LENGTH - 1) - windows - LENGTH + 1)[row] + nth
        whole = _mixed(PrefixHashes(data).of(start, start + LENGTH)).view(np.int64)
        yield order_copies(
            pd.DataFrame(
                {
                    "doc": runs["doc"].to_numpy()[row], "place": runs["place"].to_numpy()[row] + nth, "windows": 1, "lead": 0,
                    "anchor": whole, "whole": 0, "check": prime_hashes(data, start, start + LENGTH),
                }
            )
        )


def _compare_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for runs in whole_groups(batches, "anchor", _SORTED_AT_ONCE):
        yield repeated_windows(runs)


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, packed, places, windows in zip(batch["doc_id"].astype(object), batch["packed"], batch["places"], batch["counts"]):
            text, spans = zstandard.decompress(packed), []
            if places is not None:
                starts = np.asarray(places, np.int64) & ((1 << _PLACE_BITS) - 1)
                ends = starts + np.asarray(windows, np.int64) + LENGTH - 1
                order = np.argsort(starts, kind="stable")
                starts, ends = starts[order], np.maximum.accumulate(ends[order])
                new = np.append(True, starts[1:] > ends[:-1])
                spans = list(zip(starts[new].tolist(), ends[np.append(np.flatnonzero(new)[1:], len(ends)) - 1].tolist()))
            kept = b"".join(text[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(text)]))
            out.append((None if pd.isna(doc_id) else doc_id, len(text), [{"start": a, "end": b} for a, b in spans], kept))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "spans", "kept"])


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        packed = [(tag, pack(data)) for data, tag in map(_bytes_and_tag, batch["text"])]
        yield batch[["doc_id", "doc"]].assign(tag=[t for t, _ in packed], packed=[p for _, p in packed])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, spans, kept``: each document's removed byte ranges and remaining bytes.

    What repeats is judged on the texts as they are, not on what is left of
    them. NULL is the empty text. Ids are whole numbers; NULL comes first. Rows
    that repeat an id and its text stand for one document and get equal
    results; different texts under one id are ordered by a hash. An empty
    table gives an empty result.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    texts = rows.mapInPandas(_packed, "doc_id long, doc long, tag long, packed binary")
    tag = F.shiftright("place", _PLACE_BITS).alias("tag")

    runs = rows.select("doc", "text").mapInPandas(_find_runs, _RUN)
    settled = saved(_settled(runs), "repeat-runs")
    wanted = (
        settled.filter(F.col("kind") != _REPEAT)
        .groupBy("doc", tag).agg(F.collect_set(F.struct("kind", "anchor", "place", "windows", "lead")).alias("runs"))
    )
    cut = texts.dropDuplicates(["doc", "tag"]) if _ids_repeat(docs, id_col) else texts
    cut = saved(
        cut.select("doc", "tag", "packed").join(wanted, ["doc", "tag"]).select("doc", "packed", "runs").mapInPandas(
            _cut_runs, "kind int, anchor long, doc long, place long, windows int, lead int, bytes binary"
        ),
        "repeat-edges",
    )
    edges = cut.filter(F.col("kind") == _OPEN).drop("kind").repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        _compare_runs, "doc long, place long, windows int"
    )
    single = _settled(cut.filter(F.col("kind") == _CROWDED).mapInPandas(_single_windows, _RUN))
    repeats = (
        settled.unionByName(single).filter(F.col("kind") == _REPEAT).select("doc", "place", "windows").unionByName(edges)
        .groupBy("doc", tag).agg(F.collect_list("place").alias("places"), F.collect_list("windows").alias("counts"))
    )
    return texts.join(repeats, ["doc", "tag"], "left").select("doc_id", "packed", "places", "counts").mapInPandas(
        _remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )


def _ids_repeat(docs: DataFrame, id_col: str) -> bool:
    return bool(docs.groupBy(id_col).count().filter("count > 1").take(1))
