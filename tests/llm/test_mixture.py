"""Source mixing: targets worked by hand, whole documents, repeatable results."""

import pytest

from auditlens.llm.mixture import mix_sources, repeat_by_mix, source_targets


def test_targets_share_out_what_small_sources_cannot_use(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 100), (None, 1000), ("c", 800)], "source string, source_size long")
    # Budget 3000 at weights 3, 1, 2, 3: a and b stop at 200, the other 2600 go 2 to 3,
    # but c, with 1040 wanted, stays below its 1600 and NULL, with 1560, below 2000.
    found = {r["source"]: r["target"] for r in source_targets(sources, (3, 1, 2), 1.5, 2).collect()}
    assert found == {"a": 200, "b": 200, "c": pytest.approx(1040), None: pytest.approx(1560)}


def test_each_source_ends_within_a_document_of_its_target(documents):
    rows = [(k, "w " * (1 + k * 7 % 40), ["big", "small", "mid"][(k % 7 > 3) + (k % 7 > 5)]) for k in range(900)]
    rows += [(1000, None, "big"), (1001, " \n", None), (1002, "long " * 500, None), (5, "twice the id", "mid")]
    docs = documents(*rows)
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows) and all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in mixed)
    by_target = {}
    for r in mixed:
        by_target.setdefault(r["target"], []).append(r)
    for target, group in by_target.items():
        assert abs(sum(r["taken"] for r in group) - target) <= max(r["size"] for r in group)
    assert sorted(map(tuple, mix_sources(docs.repartition(5)).collect())) == sorted(map(tuple, mixed))


def test_rows_repeat_as_often_as_they_are_taken(documents):
    docs = documents((1, "a b c d", "x"), (2, "a b", "y"), (3, "", "x"))
    taken = {r["doc_id"]: r["taken"] // max(1, r["size"]) for r in mix_sources(docs).collect()}
    left = repeat_by_mix(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(k for k, n in taken.items() for _ in range(n))
    assert repeat_by_mix(documents()).count() == 0
