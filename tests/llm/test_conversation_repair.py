"""All conversations here are made up for the tests."""

import hashlib
import itertools
import random

import pytest

from auditlens.llm.conversation_repair import repair_conversations, repair_summary

TURN = "conv_id long, turn long, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def well_formed(initials):
    rest = initials[1:] if initials[:1] == "s" and len(initials) > 1 else initials
    return rest == "ua" * (len(rest) // 2)


def every_repair(turns):
    """Tries all edits with at most two insertions before each turn and at the end."""
    seen, choices = set(), []
    inserts = [("", []), *[("I" * n, [(r, "") for r in roles]) for n in (1, 2) for roles in itertools.product(("user", "assistant"), repeat=n)]]
    for role, text in turns:
        bare = text.rstrip(" \t\n\v\f\r")
        must_go, cut_off = not bare or (role, text) in seen, bare and bare[-1] not in ".!?"
        seen.add((role, text))
        edits = [("D", 4, [])]
        if not must_go:
            extra = 3 if cut_off else 0
            edits += [("K", extra, [(role, text)])] + [("R", 3 + extra, [(r, text)]) for r in ("user", "assistant")]
        choices += [[(i, 3 * len(i), new) for i, new in inserts], edits]
    choices.append([(i, 3 * len(i), new) for i, new in inserts])
    best = None
    for path in itertools.product(*choices):
        repaired = [turn for _, _, new in path for turn in new]
        if well_formed("".join(role[:1] or "?" for role, _ in repaired)):
            found = (sum(p[1] for p in path), "".join(p[0] for p in path), "\n".join(f"{r}:{t}" for r, t in repaired))
            best = min(best, found) if best else found
    return best


@pytest.fixture(scope="module")
def cases():
    dice = random.Random(7)
    texts = ["Yes.", "No!", "And then", " \n", "", "Why?\n", "Ok."]
    return {
        c: [(dice.choice(["user", "assistant", "system", "tool", ""]), dice.choice(texts)) for _ in range(dice.randint(1, 3))]
        for c in range(150)
    }


def test_equals_trying_every_edit(spark, cases):
    rows = [(c, t, *turn) for c, turns in cases.items() for t, turn in enumerate(turns)]
    found = repair_summary(repair_conversations(spark.createDataFrame(rows, TURN))).collect()
    assert len(found) == len(cases)
    for row in found:
        cost, audit, repaired = every_repair(cases[row["conv_id"]])
        assert (row["cost"], row["audit"], row["repaired_sha256"]) == (cost, audit, sha(repaired)), cases[row["conv_id"]]


def test_faults_gaps_and_edits(spark):
    rows = [
        (1, None, "system", "Be brief."), (1, 3, "user", "Hello?"), (1, 4, "user", "Hello?"), (1, 9, "assistant", "Well, I"),
        (None, 1, "user", "Nobody's."), (2, None, None, None),
    ]
    edits = repair_conversations(spark.createDataFrame(rows, TURN))
    assert [(r["turn"], r["edit"], r["fault"], r["role"]) for r in edits.filter("conv_id = 1").collect()] == [
        (None, "K", None, "system"), (3, "K", None, "user"), (4, "D", "duplicate", None), (9, "K", "truncated", "assistant"),
    ]
    one, two = sorted(repair_summary(edits).collect())
    assert one.asDict() == {
        "conv_id": 1, "gaps": 4, "blank": 0, "duplicate": 1, "truncated": 1, "illegal": 1, "cost": 7, "audit": "KKDK",
        "repaired_sha256": sha("system:Be brief.\nuser:Hello?\nassistant:Well, I"),
    }
    assert tuple(two) == (2, 0, 1, 0, 0, 0, 4, "D", sha(""))
    assert repair_summary(repair_conversations(edits.filter("false").select("conv_id", "turn", "role", "text"))).count() == 0


def test_a_conversation_over_many_batches(spark):
    """Only users speak, so where the first insertion goes is decided by the last turn."""
    n = 5001
    rows = [(1, t, "user", f"Line {t}.") for t in range(n)] + [(2, 0, "user", "Hi."), (2, 1, "assistant", "Hi.")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        found = {r["conv_id"]: r for r in repair_summary(repair_conversations(spark.createDataFrame(rows, TURN))).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (found[2]["cost"], found[2]["audit"]) == (0, "KK")
    assert found[1]["cost"] == 3 * (n // 2) + 3
    assert found[1]["audit"].startswith("IR") or found[1]["audit"].startswith("KI")
