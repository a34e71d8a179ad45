"""Classification and ranking measures against values worked out by hand."""

import pytest

from ridgeline.operators.evaluate import classification_report


def test_report_of_three_classes(spark):
    counts = {("a", "a"): 5, ("a", "b"): 1, ("b", "b"): 3, ("b", "a"): 2, ("c", "a"): 1}
    rows = [pair for pair, n in counts.items() for _ in range(n)]
    got = classification_report(spark.createDataFrame(rows, "label string, prediction string"))
    assert got["n"] == 12 and got["accuracy"] == pytest.approx(8 / 12)
    a, b, c = (got["per_class"][k] for k in "abc")
    assert [a[k] for k in ("precision", "recall", "f1", "false_positive_rate")] == pytest.approx([5 / 8, 5 / 6, 5 / 7, 3 / 6])
    assert [b[k] for k in ("precision", "recall", "f1", "false_positive_rate")] == pytest.approx([3 / 4, 3 / 5, 2 / 3, 1 / 7])
    assert c == {"precision": None, "recall": 0.0, "f1": None, "false_positive_rate": 0.0}
    by_chance = (6 * 8 + 5 * 4) / 144
    assert got["kappa"] == pytest.approx((8 / 12 - by_chance) / (1 - by_chance))


def test_report_of_no_rows(spark):
    got = classification_report(spark.createDataFrame([], "label string, prediction string"))
    assert got["n"] == 0 and got["accuracy"] is None and got["kappa"] is None and got["per_class"] == {}
