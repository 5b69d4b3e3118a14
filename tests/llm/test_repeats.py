"""Repeated passages against a search of all windows."""

import random

import numpy as np

from auditlens.llm.repeats import LENGTH, PrefixHashes, anchored_runs, order_copies, remove_repeats, sort_suffixes


def removed_by_search(texts):
    seen, spans = set(), {}
    for doc, text in sorted(texts.items()):
        gone = np.zeros(len(text) + 1, int)
        for at in range(len(text) - LENGTH + 1):
            window = text[at : at + LENGTH]
            if window in seen:
                gone[at] += 1
                gone[at + LENGTH] -= 1
            seen.add(window)
        edges = np.diff(np.concatenate(([0], np.cumsum(gone)[:-1] > 0, [0])).astype(int))
        spans[doc] = list(zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()))
    return spans


def test_suffixes_are_sorted():
    pick = random.Random(2)
    text = "".join(pick.choice("ab") for _ in range(300)).encode()
    data, start = np.frombuffer(text, np.uint8), np.arange(300)
    size = np.minimum(80, 300 - start)
    order = sort_suffixes(PrefixHashes(data), data, start % 2, start, size)
    assert order.tolist() == sorted(range(300), key=lambda k: (k % 2, text[k : k + size[k]], k))


def test_removed_bytes_are_those_that_start_earlier_elsewhere(documents):
    pick = random.Random(3)
    noise = lambda n: "".join(pick.choice("abcdefgh é") for _ in range(n))
    shared = [noise(pick.randrange(90, 260)) for _ in range(4)]
    texts = {k: noise(pick.randrange(150)) + pick.choice(shared)[pick.randrange(40) :] + noise(60) + pick.choice(shared) for k in range(60)}
    texts |= {100: None, 101: "", 102: "ab" * 300, 103: "a" * 99, 104: "a" * 99, 105: shared[0] * 3, 106: noise(99_000)}
    left = {r["doc_id"]: r for r in remove_repeats(documents(*texts.items()).repartition(4)).collect()}
    raw = {k: (t or "").encode() for k, t in texts.items()}
    for doc, spans in removed_by_search(raw).items():
        assert [(s["start"], s["end"]) for s in left[doc]["spans"]] == spans, doc
        edges = [0, *(e for span in spans for e in span), len(raw[doc])]
        assert left[doc]["kept"] == b"".join(raw[doc][a:b] for a, b in zip(edges[::2], edges[1::2]))
    assert remove_repeats(documents()).count() == 0


def test_a_passage_in_very_many_documents(documents):
    pick = random.Random(5)
    noise = lambda n: "".join(pick.choice("abcdefgh é") for _ in range(n))
    shared = noise(230)
    texts = {k: noise(pick.randrange(40, 90)) + shared[pick.randrange(30) : 230 - pick.randrange(30)] + noise(70) for k in range(400)}
    left = {r["doc_id"]: r["spans"] for r in remove_repeats(documents(*texts.items()).repartition(3)).collect()}
    for doc, spans in removed_by_search({k: t.encode() for k, t in texts.items()}).items():
        assert [(s["start"], s["end"]) for s in left[doc]] == spans, doc


def test_runs_with_colliding_hashes_are_no_copies():
    pick = random.Random(6)
    texts = ["".join(pick.choice("abcdef") for _ in range(160)).encode() for _ in range(30)]
    runs = anchored_runs([*texts, texts[0]]).rename(columns={"text": "doc", "start": "place"})
    repeats = lambda found: sorted(found.loc[found["kind"] == 0, ["doc", "place"]].itertuples(index=False, name=None))
    copies = sorted(runs.loc[runs["doc"] == 30, ["doc", "place"]].itertuples(index=False, name=None))
    assert repeats(order_copies(runs)) == copies
    assert repeats(order_copies(runs.assign(anchor=1, whole=1))) == copies


def test_rows_with_one_id(documents):
    one, other = "x%d " * 60 % tuple(range(60)), "y%d " * 60 % tuple(range(60))
    rows = remove_repeats(documents((1, one), (1, one), (1, other), (2, one), (None, other))).collect()
    gone = sorted((r["doc_id"] or 0, r["n_bytes"] - len(r["kept"])) for r in rows)
    assert gone == [(0, 0), (1, 0), (1, 0), (1, len(other)), (2, len(one))]
