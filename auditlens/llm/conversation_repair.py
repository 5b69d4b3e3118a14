"""Repairs the order of speakers in conversations at the lowest cost.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn. Turns can be kept, given another role or
deleted, and empty turns can be inserted, each at its price.

Conversations can be longer than memory, so none is ever held. All turns of a
conversation go to one task, sorted, and stream through it twice in Arrow
batches. The first pass runs from the last turn to the first. It carries what
the rest of the conversation costs from each of four states, and writes the best
move from each state beside the turn, as one small number. The second pass runs
forward and follows these moves. Between the passes Spark sorts the rows, and
spills what does not fit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
PRICES = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_PRICE = 3

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {
    (_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER,
    (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER,
}
_SPEAKER = {_USER: "user", _ASSISTANT: "assistant"}
# The turn that may be given or inserted in each state; there is never a choice.
_WANTED = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
# Edits up to and with the next turn. Inserting more than once before a turn, or
# before a deleted turn, is never cheaper and never earlier in the alphabet.
_MOVES = (DELETE, KEEP, REROLE, INSERT + KEEP, INSERT + REROLE)
# What is still to be inserted after the last turn.
_ENDINGS = {_START: "", _SYSTEM: INSERT * 2, _USER: INSERT, _ASSISTANT: ""}

FAULTS = ("blank", "duplicate", "truncated")
_WHITE_SPACE = " \t\n\v\f\r"


def turn_faults(turns: DataFrame) -> DataFrame:
    """``turns`` with the first ``fault`` of each turn, or NULL.

    blank: no character but white space. duplicate: the same role and text
    occurred earlier in the conversation. truncated: the last character that is
    not white space does not end a sentence. ``copy`` counts equal turns.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    bare = F.rtrim(F.col("text"), F.lit(_WHITE_SPACE))
    return turns.withColumn("copy", F.row_number().over(same)).withColumn(
        "fault",
        F.when(bare == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(bare, F.lit(1)).isin(*".!?"), "truncated"),
    )


def _move(state: int, move: str, initial: str) -> int | None:
    """The state after a move over a turn with this role initial; None if it is not allowed."""
    if move == DELETE:
        return state
    if move[0] == INSERT:
        state = _WANTED[state]
    return _NEXT.get((state, initial)) if move[-1] == KEEP else _WANTED[state]


def _best_moves(rest: list[tuple[int, int]], initial: str, fault: str | None) -> tuple[list[tuple[int, int]], int]:
    """One step back over a turn: cost and rank of the cheapest edits from each state, and the moves.

    ``rest`` holds them for the turns after it. Ranks order the edits of equal
    cost by alphabet: two strings of edits that begin with the same move compare
    as what follows it does.
    """
    found = []
    for state in range(4):
        options = []
        for k, move in enumerate(_MOVES):
            after = _move(state, move, initial)
            if after is None or move != DELETE and fault in ("blank", "duplicate"):
                continue
            price = sum(PRICES[edit] for edit in move) + (TRUNCATED_PRICE if fault == "truncated" and move != DELETE else 0)
            options.append((price + rest[after][0], move, rest[after][1], k))
        found.append(min(options))
    order = sorted({(move, rank) for _, move, rank, _ in found})
    code = sum(k << 3 * state for state, (_, _, _, k) in enumerate(found))
    return [(cost, order.index((move, rank))) for cost, move, rank, _ in found], code


def _at_the_end() -> list[tuple[int, int]]:
    order = sorted(set(_ENDINGS.values()))
    return [(len(e) * PRICES[INSERT], order.index(e)) for e in (_ENDINGS[s] for s in range(4))]


def _plan_backward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From the last turn to the first: the best move from each state, and the place from the end."""
    conversation, rest, place = None, _at_the_end(), 0
    for batch in batches:
        moves, places = [], []
        for conv_id, role, fault in zip(batch["conv_id"], batch["role"], batch["fault"]):
            if conv_id != conversation:
                conversation, rest, place = conv_id, _at_the_end(), 0
            rest, code = _best_moves(rest, role[:1], fault)
            place += 1
            moves.append(code)
            places.append(place)
        yield batch.assign(moves=pd.array(moves, "int32"), to_end=pd.array(places, "int64"))


def _edit_forward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From the first turn to the last: follows the planned moves and writes the edits."""
    conversation, state = None, _START
    for batch in batches:
        out = []
        for conv_id, turn, role, text, fault, code, to_end in batch[
            ["conv_id", "turn", "role", "text", "fault", "moves", "to_end"]
        ].itertuples(index=False, name=None):
            if conv_id != conversation:
                conversation, state = conv_id, _START
            move = _MOVES[code >> 3 * state & 7]
            if move[0] == INSERT:
                state = _WANTED[state]
                out.append((conv_id, None, INSERT, None, None, _SPEAKER[state], ""))
            before, state = state, _move(state, move[-1], role[:1])
            turned = _SPEAKER[_WANTED[before]] if move[-1] == REROLE else role
            kept = (None, None) if move[-1] == DELETE else (turned, text)
            out.append((conv_id, turn, move[-1], fault, role, *kept))
            if to_end == 1:
                for _ in _ENDINGS[state]:
                    state = _WANTED[state]
                    out.append((conv_id, None, INSERT, None, None, _SPEAKER[state], ""))
        edits = pd.DataFrame(out, columns=["conv_id", "turn", "edit", "fault", "old_role", "role", "text"])
        yield edits.astype({"conv_id": batch["conv_id"].dtype})


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that make every conversation well-formed at the lowest total price.

    ``turns`` has ``conv_id, turn, role, text``; other columns are left out.
    Returns one row per turn and inserted turn, those of a conversation in one
    task and in order: ``conv_id, turn, edit, fault, old_role, role, text``. ``edit``
    is K (keep), R (new role), D (delete) or I (insert); a deleted turn has no
    ``role`` and ``text``, an inserted one no ``turn`` and ``old_role``. Blank and
    repeated turns are always deleted. Among repairs of equal price, the edits
    that come first by alphabet win.

    Turns go by ``turn``, NULL first, then by role and text. A NULL role or text
    counts as empty. Rows without a ``conv_id`` belong to no conversation and are
    left out; an empty table gives an empty result.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    given = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    marked = turn_faults(given.repartition("conv_id"))
    backward = marked.sortWithinPartitions(
        "conv_id", F.col("turn").desc_nulls_last(), F.desc("role"), F.desc("text"), F.desc("copy")
    ).drop("copy")
    columns = f"conv_id {kind}, turn string, role string, text string, fault string"
    backward = backward.withColumn("turn", F.col("turn").cast("string"))  # pandas has no whole numbers with NULL
    planned = backward.mapInPandas(_plan_backward, f"{columns}, moves int, to_end long")
    forward = planned.sortWithinPartitions("conv_id", F.desc("to_end"))
    edits = forward.mapInPandas(
        _edit_forward,
        f"conv_id {kind}, turn string, edit string, fault string, old_role string, role string, text string",
    )
    return edits.withColumn("turn", F.col("turn").cast("long"))


_COUNTS = ("gaps", *FAULTS, "illegal", "cost")
_LEGAL_PAIRS = ("su", "ua", "au")


class _Summary:
    """Running figures of one conversation."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.count = dict.fromkeys(_COUNTS, 0)
        self.audit: list[str] = []
        self.digest, self.first_turn, self.last_turn, self.last_role = hashlib.sha256(), None, None, None
        self.any_kept = False

    def add(self, turn, edit: str, fault: str | None, old_role: str | None, role: str | None, text: str | None) -> None:
        count = self.count
        self.audit.append(edit)
        count["cost"] += PRICES[edit] + (TRUNCATED_PRICE if fault == "truncated" and edit != DELETE else 0)
        if fault:
            count[fault] += 1
        if edit != INSERT:
            if self.last_role is not None and self.last_role[:1] + old_role[:1] not in _LEGAL_PAIRS:
                count["illegal"] += 1
            self.last_role = old_role
            if turn is not None:  # turns come in order, so a gap shows between neighbours
                if self.last_turn is not None and turn > self.last_turn:
                    count["gaps"] += turn - self.last_turn - 1
                self.last_turn = turn
        if role is not None:
            self.digest.update(f"{'\n' if self.any_kept else ''}{role}:{text}".encode())
            self.any_kept = True

    def row(self) -> tuple:
        return (self.conv_id, *self.count.values(), "".join(self.audit), self.digest.hexdigest())


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["conv_id", *_COUNTS, "audit", "repaired_sha256"]
    now = None
    for batch in batches:
        done = []
        turns = [None if t is None else int(t) for t in batch["turn"]]
        for conv_id, turn, *rest in zip(batch["conv_id"], turns, *(batch[c] for c in ("edit", "fault", "old_role", "role", "text"))):
            if now is None or conv_id != now.conv_id:
                if now is not None:
                    done.append(now.row())
                now = _Summary(conv_id)
            now.add(turn, *rest)
        yield pd.DataFrame(done, columns=columns)
    if now is not None:
        yield pd.DataFrame([now.row()], columns=columns)


def repair_summary(edits: DataFrame) -> DataFrame:
    """One row per conversation from the rows of ``repair_conversations``, in the order it gives them.

    Missing turn numbers (``gaps``), faults by kind, neighbouring roles that may
    not follow each other (``illegal``), the price, the edits as one string
    (``audit``) and the SHA-256 of the repaired turns as lines ``role:text``.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    edits = edits.withColumn("turn", F.col("turn").cast("string"))
    return edits.mapInPandas(_summarise, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string")
