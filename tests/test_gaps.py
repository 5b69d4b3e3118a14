import random

from auditlens.operators.gaps import collection_gaps, missing_runs
from tests.rows import trace_df, trace_row, ts


def test_equals_a_plain_loop(spark):
    dice = random.Random(2)
    present = {kind: {dice.randint(-50, 400) for _ in range(150)} for kind in ("a", "b")} | {"c": {7}}
    expected = []
    for kind, numbers in present.items():
        run = None
        for n in range(min(numbers), max(numbers) + 1):
            if n in numbers:
                if run:
                    expected.append((kind, *run))
                run = None
            else:
                run = (run[0] if run else n, n)
    rows = [(kind, n) for kind, numbers in present.items() for n in numbers]
    found = missing_runs(spark.createDataFrame(rows, "kind string, number long")).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_hours_and_files(spark):
    rows = [
        trace_row(start="1969-12-31 22:10:00", trace_file="/t/a_3.trc"),
        trace_row(start="1970-01-01 01:59:59", trace_file="/t/a_9.trc", event_class=10),
        trace_row(start=None, trace_file="/t/a_5.trc"),
        trace_row(start="1970-01-01 02:00:00", trace_file="/t/no number"),
    ]
    found = collection_gaps(trace_df(spark, rows + rows))
    assert {tuple(r) for r in found.collect()} == {
        ("hours", ts("1969-12-31 23:00:00"), ts("1970-01-01 00:00:00"), None, None, 2),
        ("files", None, None, 4, 4, 1),
        ("files", None, None, 6, 8, 3),
    }
    assert collection_gaps(trace_df(spark, rows[:1])).count() == 0
