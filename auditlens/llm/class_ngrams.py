"""Language-model scores from a class-based bigram model.

Every word belongs to one class. The probability of a word after another is
that of its class after the other's class, times that of the word within its
class. Exchange clustering finds the classes: words move, one at a time, to
the class that raises the likelihood of the class bigrams most. The most
frequent words are clustered together until none moves; every other word then
makes one such move, given the classes of its neighbours.

Texts are kept in blocks of bounded size. A block asks for the counts and
classes of its own words only, so neither the vocabulary nor the corpus ever
has to fit one task, and each word crosses the network once a block instead of
once an occurrence.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import compress, repeat

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.tables import saved

CLASSES = 16
FREQUENT = 512  # words whose classes are found jointly
BLOCK_BYTES = 3_000_000

END = CLASSES  # the end of a text is a class of its own
UNKNOWN = CLASSES + 1
STATES = CLASSES + 2

# Buckets of words grow in number with the corpus, so that none has to hold more.
BLOCKS_PER_BUCKET = 4

_WORDS_AT_ONCE = 100_000
_UNIT = 1 << 20  # log probabilities are summed as whole numbers of this part, so that no order of adding shows

_BLOCK_FIELDS = "doc_ids array<{id}>, learn array<boolean>, lengths array<int>, words binary"


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts as lower-case words, packed into blocks.

    ``docs`` has ``doc_id, text, learn``.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0

        def packed() -> pd.DataFrame:
            doc_ids, learn, lengths, texts = zip(*rows)
            joined = zstandard.compress(b" ".join(t for t in texts if t), 1)
            return pd.DataFrame({"doc_ids": [doc_ids], "learn": [learn], "lengths": [lengths], "words": [joined]})

        for batch in batches:
            for doc_id, text, learn in zip(batch["doc_id"].astype(object), batch["text"], batch["learn"]):
                words = text.encode("utf-8", "surrogatepass").lower().split()
                rows.append((None if pd.isna(doc_id) else doc_id, learn, len(words), b" ".join(words)))
                size += len(rows[-1][-1])
                if size >= BLOCK_BYTES:
                    yield packed()
                    rows.clear()
                    size = 0
        if rows:
            yield packed()

    kind = docs.schema["doc_id"].dataType.simpleString()
    made = docs.mapInPandas(blocks, _BLOCK_FIELDS.format(id=kind))
    return saved(made.withColumn("block", F.monotonically_increasing_id()), "text-blocks")


def _with_ends(ids: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
    """One row of numbers for all texts of a block, each text followed by ``end``."""
    return np.insert(ids, np.cumsum(lengths), end)


def _learned(block: pd.Series) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Words of a block, text lengths, and which words and ends are learned from."""
    lengths = np.asarray(block["lengths"], np.int64)
    return zstandard.decompress(block["words"]).split(), lengths, np.repeat(np.asarray(block["learn"], bool), lengths + 1)


def _places(words: list[bytes]) -> tuple[np.ndarray, dict[bytes, int]]:
    """Each word's rank by first occurrence, and the ranks of all distinct words."""
    ranks: dict[bytes, int] = {}
    return np.fromiter((ranks.setdefault(w, len(ranks)) for w in words), np.int64, len(words)), ranks


def exchange_classes(bigrams: np.ndarray, classes: int, sweeps: int = 15) -> np.ndarray:
    """Class of each word, from counts of word pairs; the last word is a class of its own.

    Words start in turn, by frequency, in each class. The likelihood of class
    bigrams changes with n*log(n) of class pair counts and class totals, which
    is evaluated for all classes a word could move to.
    """
    size = len(bigrams) - 1
    of = np.append(np.arange(size) % classes, classes)
    member = np.eye(classes + 1)[of]
    logs = lambda n: n * np.log(np.maximum(n, 1))
    pairs = member.T @ bigrams @ member
    for _ in range(sweeps):
        moved = 0
        for word in range(size):
            after, before, own = bigrams[word] @ member, bigrams[:, word] @ member, bigrams[word, word]
            old = of[word]
            after[old] -= own
            before[old] -= own
            pairs[old] -= after
            pairs[:, old] -= before
            pairs[old, old] -= own
            member[word, old] = 0
            gains = np.empty(classes)
            rows, columns = pairs.sum(axis=1) + before, pairs.sum(axis=0) + after
            for new in range(classes):
                out, into = pairs[new] + after, pairs[:, new] + before
                both = pairs[new, new] + after[new] + before[new] + own
                gain = logs(out).sum() - logs(pairs[new]).sum() + logs(into).sum() - logs(pairs[:, new]).sum()
                gain += logs(both) + logs(pairs[new, new]) - logs(out[new]) - logs(into[new])
                gain -= logs(rows[new] + after.sum() + own) - logs(rows[new]) + logs(columns[new] + before.sum() + own) - logs(columns[new])
                gains[new] = gain
            best = int(gains.argmax()) if gains.max() > gains[old] + 1e-9 else old
            moved += best != old
            of[word] = best
            member[word, best] = 1
            pairs[best] += after
            pairs[:, best] += before
            pairs[best, best] += own
        if not moved:
            break
    return of


def _frequent_classes(blocks: DataFrame) -> tuple[dict[bytes, int], np.ndarray]:
    """Classes of the most frequent words, and log probabilities of classes after classes."""

    def occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for _, block in batch.iterrows():
                learn = np.repeat(np.asarray(block["learn"], bool), np.asarray(block["lengths"], np.int64))
                seen.update(compress(zstandard.decompress(block["words"]).split(), learn.tolist()))
                if len(seen) >= _WORDS_AT_ONCE:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    counted = blocks.select("learn", "lengths", "words").mapInPandas(occurrences, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    place = {bytes(r["word"]): k for k, r in enumerate(top)}
    end, other = len(place), len(place) + 1

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((other + 1) ** 2, np.int64)
        for batch in batches:
            for _, block in batch.iterrows():
                words, lengths, learn = _learned(block)
                ids = _with_ends(np.fromiter(map(place.get, words, repeat(other)), np.int64, len(words)), lengths, end)[learn]
                if len(ids):
                    seen += np.bincount(np.append(end, ids[:-1]) * (other + 1) + ids, minlength=len(seen))
        code = np.flatnonzero(seen)
        yield pd.DataFrame({"code": code, "n": seen[code]})

    counts = blocks.select("learn", "lengths", "words").mapInPandas(pairs, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    matrix = np.zeros((other + 1) ** 2)
    for code, n in counts.collect():  # at most the square of the number of frequent words
        matrix[code] = n
    matrix = matrix.reshape(other + 1, other + 1)[:other, :other]
    of = exchange_classes(matrix, CLASSES)
    of[end] = END
    member = np.eye(CLASSES + 1)[of]
    between = member.T @ matrix @ member + 0.1
    return dict(zip(place, of.tolist())), np.log(between / between.sum(axis=1, keepdims=True))


def _dealt(index: dict[bytes, int], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of a block in order of their bucket, and where each bucket ends."""
    bucket = np.fromiter((zlib.crc32(word) % buckets for word in index), np.int64, len(index))
    return np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket, minlength=buckets))


def _packed(numbers: np.ndarray, kind: str = "<i8") -> bytes:
    return zstandard.compress(numbers.astype(kind).tobytes(), 1)


def _unpacked(packed: pd.Series, kind: str = "<i8") -> np.ndarray:
    return np.frombuffer(b"".join(map(zstandard.decompress, packed)), kind)


def _word_classes(blocks: DataFrame, buckets: int, known: dict[bytes, int], after: np.ndarray) -> DataFrame:
    """Counts and classes of the words of each block: ``block, bucket, n, class, totals, types``.

    Words are dealt to buckets by their hash. A block sends each bucket one row
    with all its words there, their learned occurrences and the classes of their
    neighbours. The bucket adds these up over all blocks, so a word's class is the
    one most likely between its neighbours in the whole corpus, and sends each
    block one row back. ``n`` and ``class`` hold a number per word, in the order
    of ``_dealt``. ``totals`` and ``types`` hold each class's occurrences and
    distinct words of the bucket, in one row of each bucket.
    """
    weights = np.rint(after * _UNIT).astype(np.int64)

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """``near`` has a byte for each neighbour of known class: the class, plus ``STATES`` for one on the right."""
        for batch in batches:
            for _, block in batch.iterrows():
                words, lengths, learn = _learned(block)
                ranks, index = _places(words)
                order, stops = _dealt(index, buckets)
                place = np.empty(len(index) + 1, np.int64)
                place[order], place[-1] = np.arange(len(index)), len(index)
                distinct = list(index)
                distinct = [distinct[k] for k in order]
                ids = place[_with_ends(ranks, lengths, len(index))][learn]
                fixed = np.fromiter(map(known.get, distinct, repeat(UNKNOWN)), np.int64, len(index))
                states = np.append(fixed, END)[ids]
                near = np.concatenate([np.append(END, states[:-1])[: len(ids)], np.append(states[1:], UNKNOWN)[: len(ids)] + STATES])
                told = np.flatnonzero((np.tile(states, 2) == UNKNOWN) & (near % STATES != UNKNOWN))
                whose = np.tile(ids, 2)[told]
                heard = near[told][np.argsort(whose, kind="stable")]
                sizes = np.bincount(whose, minlength=len(index))
                own = np.bincount(ids, minlength=len(index) + 1)[:-1]
                ends = np.append(0, np.cumsum(sizes))
                yield pd.DataFrame(
                    [
                        (
                            block["block"], bucket, zstandard.compress(b" ".join(distinct[a:b]), 1),
                            _packed(own[a:b]), _packed(sizes[a:b]), _packed(heard[ends[a] : ends[b]], "u1"),
                        )
                        for bucket, (a, b) in enumerate(zip([0, *stops], stops))
                        if a < b
                    ],
                    columns=["block", "bucket", "words", "own", "sizes", "near"],
                )

    def classes(rows: pd.DataFrame) -> pd.DataFrame:
        words = [zstandard.decompress(w).split() for w in rows["words"]]
        word, index = _places([w for of_block in words for w in of_block])
        cells = np.repeat(word, _unpacked(rows["sizes"])) * 2 * STATES + _unpacked(rows["near"], "u1")
        near = np.bincount(cells, minlength=len(index) * 2 * STATES).reshape(-1, 2, STATES)[:, :, :UNKNOWN]
        likeliest = (near[:, 0] @ weights[:, :CLASSES] + near[:, 1] @ weights[:CLASSES].T).argmax(axis=1)
        found = np.fromiter(map(known.get, index, likeliest.tolist()), np.int64, len(index))
        n = np.bincount(word, _unpacked(rows["own"]), len(index)).astype(np.int64)
        stops = np.cumsum([len(w) for w in words])
        spans = list(zip([0, *stops], stops))
        nothing = [[0] * CLASSES] * (len(rows) - 1)
        return rows[["block", "bucket"]].assign(
            n=[_packed(n[word[a:b]]) for a, b in spans],
            **{"class": [_packed(found[word[a:b]], "u1") for a, b in spans]},
            totals=[np.bincount(found, n, CLASSES).astype(np.int64).tolist(), *nothing],
            types=[np.bincount(found[n > 0], minlength=CLASSES).tolist(), *nothing],
        )

    sent = blocks.select("block", "learn", "lengths", "words").mapInPandas(
        neighbours, "block long, bucket int, words binary, own binary, sizes binary, near binary"
    )
    return saved(
        sent.groupBy("bucket").applyInPandas(
            classes, "block long, bucket int, n binary, class binary, totals array<long>, types array<long>"
        ),
        "block-words",
    )


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the texts where ``learns`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. A
    text's tokens are its words, A-Z in lower case, and one end. ``base_score``
    is that of single words with add-one smoothing. Under the class model a word
    that was never learned has the same probability as there, and class
    transitions are smoothed by the classes' own frequencies. NULL and empty
    texts are an end alone; repeated rows get equal scores; an empty table
    gives an empty result.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(learns, F.lit(False)).alias("learn")
    )
    blocks = _blocks(texts)
    buckets = max(1, blocks.count() // BLOCKS_PER_BUCKET)
    words = _word_classes(blocks, buckets, *_frequent_classes(blocks))
    per_class = words.select(F.posexplode(F.arrays_zip("totals", "types")).alias("class", "of")).groupBy("class")
    sizes = {r["class"]: r for r in per_class.agg(F.sum("of.totals").alias("n"), F.sum("of.types").alias("words")).collect()}
    ends = blocks.select(F.sum(F.size(F.filter("learn", lambda x: x))).alias("n")).first()["n"] or 0
    tokens = sum(r["n"] for r in sizes.values()) + ends
    types = sum(r["words"] for r in sizes.values()) + (ends > 0)
    unseen = 1 / (tokens + types + 1)
    totals = np.array([sizes[k]["n"] if k in sizes else 0 for k in range(CLASSES)] + [ends, 0], float)

    kind = docs.schema[id_col].dataType.simpleString()

    def look_up(blocks_of: pd.DataFrame, slice_of: pd.DataFrame) -> pd.DataFrame:
        """Per text: token counts, sums of word log probabilities, and its class transitions."""
        slice_of = slice_of.sort_values("bucket")
        in_order = _unpacked(slice_of["n"]), _unpacked(slice_of["class"], "u1")
        count, state = np.zeros(len(in_order[0]) + 1), np.full(len(in_order[0]) + 1, UNKNOWN)
        count[-1], state[-1] = ends, END
        out = []
        for _, block in blocks_of.iterrows():  # one row
            words, lengths = zstandard.decompress(block["words"]).split(), np.asarray(block["lengths"], np.int64)
            ranks, index = _places(words)
            order, _ = _dealt(index, buckets)
            count[order], state[order] = in_order
            state[count == 0] = UNKNOWN
            base = np.log10((count + 1) * unseen)
            inside = np.log10(np.where(count > 0, count, 1) / np.where(count > 0, totals[state], 1))
            ids = _with_ends(ranks, lengths, len(index))
            stops = np.cumsum(lengths + 1)
            for doc_id, learn, a, b in zip(block["doc_ids"], block["learn"], stops - lengths - 1, stops):
                own = ids[a:b]
                classes = state[own]
                codes, n = np.unique(np.append(END, classes[:-1]) * STATES + classes, return_counts=True)
                known = int((count[own] > 0).sum())
                out.append((doc_id, learn, b - a, known, base[own].sum(), inside[own].sum(), codes.astype("<u2").tobytes(), n.astype("<u4").tobytes()))
        return pd.DataFrame(out, columns=["doc_id", "learn", "n_tokens", "n_known", "base_score", "inside", "moves", "times"])

    looked = saved(
        blocks.select("block", "doc_ids", "learn", "lengths", "words").groupBy("block").cogroup(words.select("block", "bucket", "n", "class").groupBy("block")).applyInPandas(
            look_up,
            f"doc_id {kind}, learn boolean, n_tokens long, n_known long, base_score double, inside double, moves binary, times binary",
        ),
        "text-sums",
    )

    def moves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(STATES * STATES, np.int64)
        for batch in batches:
            for codes, n in zip(batch["moves"], batch["times"]):
                seen[np.frombuffer(codes, "<u2")] += np.frombuffer(n, "<u4")
        yield pd.DataFrame({"code": np.arange(len(seen)), "n": seen})

    between = np.zeros(STATES * STATES)
    for code, n in looked.filter("learn").select("moves", "times").mapInPandas(moves, "code int, n long").groupBy("code").agg(F.sum("n")).collect():
        between[code] = n
    after = _transitions(between.reshape(STATES, STATES), totals, unseen)

    @F.pandas_udf("double")
    def between_classes(moves: pd.Series, times: pd.Series) -> pd.Series:
        return pd.Series([float(after[np.frombuffer(c, "<u2")] @ np.frombuffer(n, "<u4")) for c, n in zip(moves, times)], dtype=float)

    return looked.select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score",
        (F.col("inside") + between_classes("moves", "times")).alias("score"),
    )


def _transitions(between: np.ndarray, totals: np.ndarray, unseen: float) -> np.ndarray:
    """Log10 probability of each class after each class, flattened.

    Counts are smoothed with one observation dealt out by class frequency; an
    unknown word has probability ``unseen`` after any class, and leaves the
    next class to class frequency alone.
    """
    share = totals / max(1.0, totals.sum())
    known = between.copy()
    known[:, UNKNOWN] = 0
    chances = (known + share) / (known.sum(axis=1, keepdims=True) + 1) * (1 - unseen)
    chances[:, UNKNOWN] = unseen
    return np.log10(np.maximum(chances, 1e-300)).ravel()
