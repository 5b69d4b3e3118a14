"""All conversations here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from auditlens.llm import conversation_trie
from auditlens.llm.conversation_trie import ZFastTrie, prefix_trie

TURN = "conv_id long, place long, role string, text string, node string"


def by_all_prefixes(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])

    def below(node):
        return [node] + [n for child in children[node] for n in below(child)]

    out = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        under = below(node)
        out.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
            sum(not children[n] for n in under), sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def conversations():
    dice = random.Random(3)
    made = {c: tuple((dice.choice("ua"), "x" * dice.randint(0, 2)) for _ in range(dice.choice([0, 1, 2, 3, 9]))) for c in range(300)}
    long = tuple(("user", str(k)) for k in range(40))
    return made | {1000 + k: long[: 40 - k % 23] + (("user", "end"),) * (k % 2) for k in range(60)}


def table(spark, conversations):
    rows = [(c, k, *turn, "x") for c, turns in conversations.items() for k, turn in enumerate(turns)]
    return spark.createDataFrame(rows + [(c, None, None, None, "x") for c, turns in conversations.items() if not turns], TURN)


@pytest.mark.parametrize("turns_at_once", [1 << 20, 50])
def test_equals_counting_every_prefix(spark, conversations, monkeypatch, turns_at_once):
    monkeypatch.setattr(conversation_trie, "_TURNS_AT_ONCE", turns_at_once)
    found = prefix_trie(table(spark, conversations)).collect()
    assert sorted(map(tuple, found), key=str) == by_all_prefixes(conversations)


def test_nulls_repeated_rows_and_empty_table(spark):
    rows = [(1, 0, None, None, ""), (2, 0, "", "", ""), (2, 0, "", "", ""), (None, 0, "user", "?", "")]
    df = spark.createDataFrame(rows, TURN)
    assert sorted(map(tuple, prefix_trie(df).collect()), key=str) == by_all_prefixes({1: (("", ""),), 2: (("", ""), ("", ""))})
    assert prefix_trie(df.filter("false")).count() == 0


def test_exit_nodes_equal_a_walk_over_all_edges():
    """Random strings over two letters, each step named by a digest of the whole beginning."""
    dice = random.Random(5)

    def path(word):
        return b"".join(hashlib.blake2b(word[:k].encode(), digest_size=16).digest() for k in range(1, len(word) + 1))

    words = ["".join(dice.choice("ab") for _ in range(dice.randint(0, 30))) for _ in range(400)]
    words += [w + "c" * dice.randint(0, 70) for w in words[:100]]
    trie = ZFastTrie(1)
    for k, word in enumerate(words):
        trie.insert(path(word), np.ones(len(word), np.int64), k, [1], 1)
        probe = path(words[dice.randrange(len(words))])
        length = len(probe) // 16
        walked = trie.root
        while length > walked.end and (below := trie.by_first_turn.get(probe[16 * walked.end : 16 * walked.end + 16])):
            walked = below
            if length < walked.end or probe[16 * (walked.end - 1) : 16 * walked.end] != walked.path[16 * (walked.end - 1) : 16 * walked.end]:
                break
        assert trie.exit_node(probe, length) is walked
    prefixes = {w[:k] for w in words for k in range(len(w) + 1)}
    assert len(list(trie.rows())) == len(prefixes)
