"""Exact duplicates: groups, odd rows, and digests that collide."""

from pyspark.sql import functions as F

from auditlens.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates

ROWS = [(5, "a b"), (3, "a \t\n b"), (9, "a b "), (4, None), (7, ""), (8, "x" * 200_000), (2, "x" * 200_000), (2, "x" * 200_000), (None, "lone")]
GROUPS = {(5, 3, 2, False), (3, 3, 2, True), (9, 9, 1, True), (4, 4, 2, True), (7, 4, 2, False), (8, 2, 3, False), (2, 2, 3, True), (None, None, 1, True)}


def test_equal_texts_keep_their_smallest_id(documents):
    marked = mark_exact_duplicates(documents(*ROWS)).collect()
    assert len(marked) == len(ROWS)
    assert {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in marked} == GROUPS


def test_contents_decide_where_digests_collide(documents):
    marked = mark_exact_duplicates(documents(*ROWS), digest=lambda text: F.lit(b"same")).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in marked} == GROUPS


def test_one_whole_row_stays_of_each_group(documents):
    left = drop_exact_duplicates(documents(*ROWS).withColumn("digest", F.lit("clash")).withColumn("kept", F.lit(0)).withColumn("_digest", F.lit(1)).withColumn("_keep_id", F.lit(2)))
    assert left.columns[-4:] == ["digest", "kept", "_digest", "_keep_id"]
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 2, 3, 4, 9]


def test_an_empty_table_gives_an_empty_result(documents):
    assert mark_exact_duplicates(documents()).count() == 0
