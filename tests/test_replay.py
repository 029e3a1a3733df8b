import pytest
from shelfline.plans import replay_sql as sql


def test_closed_form_equals_sequential_upserts(spark):
    """Applying made-up deliveries one at a time equals the one-pass form."""
    from functools import reduce

    from shelfline.operators.keys import upsert
    from shelfline.operators.latest import apply_in_order
    target = spark.createDataFrame([(1, "t1"), (2, "t2"), (None, "tn"), (4, "t4"), (4, "t4b")], "k int, v string")
    rows = [(1, "a", 1), (1, "a2", 1), (2, "b", 1), (None, "n1", 1),
            (1, "c", 2), (3, "d", 2), (3, "d", 2),
            (2, "e", 3), (None, "n3", 3)]
    deliveries = spark.createDataFrame(rows, "k int, v string, seq int")
    one_pass = apply_in_order(target, deliveries, ["k"], ["seq"], ["k", "v"])
    steps = [deliveries.where(f"seq = {i}").select("k", "v") for i in (1, 2, 3)]
    sequential = reduce(lambda acc, d: upsert(acc, d, ["k"]), steps, target)
    assert sorted(map(tuple, one_pass.collect()), key=str) == sorted(map(tuple, sequential.collect()), key=str)


def test_delivery_with_unknown_order_is_not_lost(spark):
    """A key held only by a delivery whose order value is NULL keeps its rows."""
    from shelfline.operators.latest import apply_in_order
    target = spark.createDataFrame([(1, "t1")], "k int, v string")
    deliveries = spark.createDataFrame([(5, "x", None), (5, "y", None), (1, "a", None), (1, "b", 2)],
                                       "k int, v string, seq int")
    got = sorted(map(tuple, apply_in_order(target, deliveries, ["k"], ["seq"], ["k", "v"]).collect()))
    assert got == [(1, "b"), (5, "x"), (5, "y")]


def test_salted_ordered_upsert_equals_plain(spark):
    """Made-up deliveries where one key holds most rows: salting keeps the result."""
    from shelfline.operators.latest import apply_in_order
    target = spark.createDataFrame([(1, "t1"), (1, "t1b"), (2, "t2"), (None, "tn")], "k int, v string")
    rows = [(1, f"a{i}", i % 3) for i in range(200)] + [(2, "b", 1), (None, "n", 2), (3, "c", None)]
    deliveries = spark.createDataFrame(rows, "k int, v string, seq int")
    plain = apply_in_order(target, deliveries, ["k"], ["seq"], ["k", "v"])
    salted = apply_in_order(target, deliveries, ["k"], ["seq"], ["k", "v"], hot=[1], target_hot=[1])
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, salted.collect()), key=str)
