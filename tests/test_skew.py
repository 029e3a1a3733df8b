"""The salted paths give the same results."""

import pytest

from shelfline.operators.keys import keep_referenced


@pytest.mark.parametrize("hot", [None, ["a"]])
def test_referenced_keys_are_dealt_to_tasks(spark, hot):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "isbn string, n int")
    books = spark.createDataFrame([("a",), ("a",), ("c",)], "isbn string")
    kept = keep_referenced(rows, books, ["isbn"], hot)
    assert [tuple(r) for r in kept.collect()] == [("a", 1)] * 2
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan
