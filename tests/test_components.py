import random

from auditlens.operators.components import connected_components


def test_long_chains_rings_and_loops(spark):
    dice = random.Random(1)
    order = [f"h{k:03}" for k in range(120)]
    dice.shuffle(order)
    links = list(zip(order[:80], order[1:80])) + [(order[90], order[91]), (order[91], order[90]), (order[95], order[95])]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a string, b string")).collect())
    assert found == {h: min(order[:80]) for h in order[:80]} | {h: min(order[90:92]) for h in order[90:92]}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
