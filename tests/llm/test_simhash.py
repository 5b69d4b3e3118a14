"""SimHash groups against a comparison of all fingerprints."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditlens.operators.components import connected_components
from auditlens.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_links, golay_keys, simhash_groups


def roots_by_comparing_all(values, bits=2):
    values = np.unique(np.array(values, np.int64))
    root = list(range(len(values)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(values)):
        for b in np.flatnonzero(np.bitwise_count((values ^ values[a]).view(np.uint64)) <= bits):
            x, y = sorted((find(a), find(int(b))))
            root[y] = x
    return {int(v): int(values[find(k)]) for k, v in enumerate(values)}


def test_fingerprint_bits_are_majorities():
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("One  TWO") == fingerprint("one\ttwo")
    assert fingerprint("a b c a b c") == fingerprint("a b c a b c", 3) != fingerprint("a b c")


def test_fingerprints_two_bits_apart_share_a_key():
    random_bits = np.random.default_rng(4)
    one = random_bits.integers(-(1 << 63), (1 << 63) - 1, 3000)
    flips = [(1 << b) if b < 63 else -(1 << 63) for b in range(64)]
    other = np.array([int(v) ^ random.choice(flips) ^ random.choice(flips) for v in one.tolist()], np.int64)
    keys = [{} for _ in range(2)]
    for found, values in zip(keys, (one, other)):
        for row, key in zip(*golay_keys(values)):
            found.setdefault(int(row), set()).add(int(key))
    assert all(keys[0][k] & keys[1][k] for k in range(len(one)))
    assert max(map(len, keys[0].values())) <= 18


@pytest.mark.parametrize("key_limit", [256, 2])
def test_links_connect_what_a_full_comparison_connects(spark, key_limit):
    pick = random.Random(6)
    values = {pick.getrandbits(63) for _ in range(30)}
    for _ in range(200):  # chains and clusters, one bit at a time
        values.add(pick.choice(sorted(values)) ^ (1 << pick.randrange(63)))
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), key_limit)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert {v: roots.get(v, v) for v in values} == roots_by_comparing_all(sorted(values))


def test_groups_and_what_stays_of_them(documents):
    words = " ".join(f"word{k}" for k in range(400))
    docs = documents((4, words), (2, words.upper()), (9, "something else altogether here"), (6, None), (5, ""), (None, words))
    groups = {(r["doc_id"], r["component_id"]) for r in simhash_groups(docs).collect()}
    assert groups == {(4, 2), (2, 2), (9, 9), (6, 5), (5, 5), (None, 2)}
    left = drop_near_duplicates(docs.withColumn("fingerprint", F.lit("clash")))
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 5, 9] and left.columns[-1] == "fingerprint"
