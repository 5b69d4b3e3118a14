"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

A byte string has exactly one encoding, and so has each of its prefixes. The
encoding of a prefix ends in one token, and what stands before that token is
the encoding of a shorter prefix. One last token per prefix therefore holds the
encodings of all prefixes at once. A token can follow another only if merging
the bytes of both by rank gives the same two tokens again, and among the tokens
that end at a place, exactly one can follow what stands before it.

Adding bytes at the end leaves all earlier entries as they are. After an edit,
entries are worked out from the edit on, until they agree with the old ones over
the length of the longest token; from there on the old ones hold again.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How this family of vocabularies cuts text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces, prefixes and pairs of tokens remembered by a task; beyond that it starts to remember anew.
_REMEMBERED = 1 << 18
_PAIRS_REMEMBERED = 1 << 20
_LONGEST_REMEMBERED = 64
_ROWS_AT_ONCE = 64


class Vocabulary:
    """Tokens by rank, and which of them can follow each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = dict(zip(ranks.values(), ranks))
        self.longest = max(map(len, ranks), default=0)
        # Lengths of the longer tokens by their last three bytes, the longest first.
        lengths: dict[bytes, set[int]] = {}
        for token in ranks:
            if len(token) > 2:
                lengths.setdefault(token[-3:], set()).add(len(token))
        self._lengths = {end: (*sorted(found, reverse=True), 2, 1) for end, found in lengths.items()}
        self._follows: dict[int, bool] = {}

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """A file of lines with a token in base 64 and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merged(self, data: bytes) -> list[int]:
        """The encoding by its definition: join the neighbours of lowest rank, leftmost first."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            pairs = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            low = min(pairs)
            if low == len(self.ranks):
                break
            at = pairs.index(low)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def follows(self, before: int, token: int) -> bool:
        """Whether ``token`` stays apart from ``before`` when both are merged by rank."""
        pair = before << 32 | token
        known = self._follows.get(pair)
        if known is None:
            if len(self._follows) >= _PAIRS_REMEMBERED:
                self._follows.clear()
            known = self._follows[pair] = self.merged(self.token[before] + self.token[token]) == [before, token]
        return known

    def endings(self, data: bytes, end: int | None = None) -> Iterator[tuple[int, int]]:
        """Tokens that ``data[:end]`` ends in, the longest first, with their lengths."""
        end = len(data) if end is None else end
        for length in self._lengths.get(data[max(end - 3, 0) : end], (2, 1)):
            if length <= end:
                token = self.ranks.get(data[end - length : end])
                if token is not None:
                    yield token, length


class PrefixEncoding:
    """The encoding of a byte string, kept for all its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last = [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; nothing before them is worked out again."""
        self.data += more
        for end in range(len(self.last), len(self.data) + 1):
            self.last.append(self._last_token(end))

    def _last_token(self, end: int) -> int:
        """The last token of the first ``end`` bytes, given those of all shorter prefixes."""
        for token, length in self.vocabulary.endings(self.data, end):
            if length == end or self.vocabulary.follows(self.last[end - length], token):
                return token
        raise ValueError(f"the vocabulary has no token for byte {self.data[end - 1]}")

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of the bytes from ``start`` to ``stop``; returns how many entries were worked out."""
        old, shift = self.last, len(new) - (stop - start)
        self.data = self.data[:start] + new + self.data[stop:]
        self.last = old[: start + 1]
        agreeing = 0
        for end in range(start + 1, len(self.data) + 1):
            token = self._last_token(end)
            self.last.append(token)
            # Tokens that end here and reach back into the edit read changed bytes.
            clear = end - self.vocabulary.longest >= start + len(new)
            agreeing = agreeing + 1 if clear and token == old[end - shift] else 0
            if agreeing >= self.vocabulary.longest:
                self.last += old[end - shift + 1 :]
                return end - start
        return len(self.data) - start

    def ids(self, end: int | None = None) -> list[int]:
        """The tokens of the first ``end`` bytes, of all by default."""
        at = len(self.data) if end is None else end
        out = []
        while at:
            out.append(self.last[at])
            at -= len(self.vocabulary.token[self.last[at]])
        return out[::-1]


class PieceEncoder(dict):
    """Piece of text -> its ids as bytes.

    The entries of short pieces are worked out from the end, so that only the
    prefixes that matter are, and are shared: words have many beginnings in common.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self._packed = {token: token.to_bytes(4, "little") for token in vocabulary.token}
        self._prefixes: dict[bytes, tuple[bytes, int]] = {b"": (b"", -1)}

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        if len(data) > _LONGEST_REMEMBERED:
            return np.array(PrefixEncoding(self.vocabulary, data).ids(), "<i4").tobytes()
        if len(self) >= _REMEMBERED:
            self.clear()
        if len(self._prefixes) >= _REMEMBERED:
            self._prefixes = {b"": (b"", -1)}
        found = self[piece] = self._prefix(data)[0]
        return found

    def _prefix(self, data: bytes) -> tuple[bytes, int]:
        """Ids and last token of a short byte string."""
        known = self._prefixes.get(data)
        if known is not None:
            return known
        for token, length in self.vocabulary.endings(data):
            ids, last = self._prefix(data[:-length])
            if last < 0 or self.vocabulary.follows(last, token):
                found = self._prefixes[data] = ids + self._packed[token], token
                return found
        raise ValueError(f"the vocabulary has no token for byte {data[-1]}")


@lru_cache(maxsize=2)
def _piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(Vocabulary.read(path))


def _decoded(ids: pa.Array, token: dict[int, bytes]) -> pa.Array:
    rows = (row.values.to_numpy(zero_copy_only=False).tolist() for row in ids)
    return pa.array([b"".join(map(token.__getitem__, row)) for row in rows], pa.binary())


def encode_texts(
    docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "token_ids", bytes_col: str | None = None
) -> DataFrame:
    """The rows with the token ids of their whole text in ``ids_col``, without special tokens.

    ``ranks_path`` is a file that every executor can read. With ``bytes_col``,
    the ids are also decoded again in the same pass. NULL and empty texts give
    no tokens, repeated rows are encoded alike, and an empty table stays empty.
    A column that already has one of the new names is replaced.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        pieces, ids_of = regex.compile(SPLIT_PATTERN), _piece_encoder(ranks_path)
        for batch in _small(batches):
            texts = batch.column(batch.num_columns - 1).to_pylist()
            packed = [b"".join(map(ids_of.__getitem__, pieces.findall(text))) for text in texts]
            offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype="<i4")
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), "<i4")))
            found = [ids, _decoded(ids, ids_of.vocabulary.token)] if bytes_col else [ids]
            yield _with_last(batch, dict(zip(new, found)))

    new = {ids_col: T.ArrayType(T.IntegerType())} | ({bytes_col: T.BinaryType()} if bytes_col else {})
    return _map_last(docs, encode, F.coalesce(F.col(text_col), F.lit("")), new)


def decode_ids(docs: DataFrame, ranks_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """The rows with the bytes of their token ids in ``bytes_col``; NULL ids give no bytes.

    Bytes, not text: a list of ids may end within a character. An id that the
    vocabulary lacks fails the job.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _piece_encoder(ranks_path).vocabulary.token
        for batch in _small(batches):
            yield _with_last(batch, {bytes_col: _decoded(batch.column(batch.num_columns - 1), token)})

    return _map_last(docs, decode, F.coalesce(F.col(ids_col), F.array().cast("array<int>")), {bytes_col: T.BinaryType()})


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few rows, since texts can be very long."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
            yield batch.slice(at, _ROWS_AT_ONCE)


def _with_last(batch: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], *new.values()], names=[*batch.schema.names[:-1], *new])


def _map_last(docs: DataFrame, function: Callable, value: Column, new: dict[str, T.DataType]) -> DataFrame:
    """Adds the columns ``new``, made from ``value`` by a function over Arrow batches that hold it last."""
    kept = docs.drop(*new)
    given = docs.select(*[F.col(f"`{c}`") for c in kept.columns], value.alias("_value"))
    return given.mapInArrow(function, T.StructType([*kept.schema.fields, *(T.StructField(n, kind) for n, kind in new.items())]))
