"""Row places: in order, contiguous, and split even when every row ties."""

from pyspark.sql import functions as F

from auditlens.operators.numbering import exclusive_running, with_places


def test_places_follow_the_order_columns(spark):
    df = spark.createDataFrame([(i % 7, (i * 13) % 101, i) for i in range(2000)], "b long, t long, s long")
    out = with_places(df, ["b", "t", "s"]).collect()
    keys = [(r["b"], r["t"], r["s"]) for r in sorted(out, key=lambda r: (r["part"], r["place"]))]
    assert keys == sorted(keys)
    for part in {r["part"] for r in out}:
        places = sorted(r["place"] for r in out if r["part"] == part)
        assert places == list(range(len(places)))


def test_one_huge_group_of_copies_is_spread_over_tasks(spark):
    # A third of the rows are identical copies: ranges still split them.
    df = spark.createDataFrame([(1, 1, 1)] * 3000 + [(2, i, i) for i in range(6000)], "b long, t long, s long")
    sizes = with_places(df.repartition(8), ["b", "t", "s"], num_partitions=8).groupBy("part").count().collect()
    assert max(r["count"] for r in sizes) < 3000


def test_exclusive_running_values_over_sparse_keys(spark):
    # Keys like timestamps, far apart.
    df = spark.createDataFrame([(i * 10**9, i % 5) for i in range(1, 501)], "b long, v long")
    sums = {r["b"]: r["s"] for r in exclusive_running(df, "b", "v", "s").collect()}
    tops = {r["b"]: r["m"] for r in exclusive_running(df, "b", "v", "m", "max").collect()}
    total, top = 0, None
    for i in range(1, 501):
        assert (sums[i * 10**9], tops[i * 10**9]) == (total, top)
        total, top = total + i % 5, max(i % 5, top or 0)
