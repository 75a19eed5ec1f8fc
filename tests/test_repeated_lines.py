"""Repeated lines are found by a short hash first."""

from __future__ import annotations

from salesvault.operators.extract_reports import repeated_lines
from salesvault.sources.extracts import FIELDS, LINES_SCHEMA


def test_only_lines_that_can_have_copies_are_compared_whole(spark):
    line = lambda n, **values: (1, "f", n, *(values.get(f) for f in FIELDS))
    lines = spark.createDataFrame(
        # The short hash passes over nulls, so lines 3 and 4 share it without being copies.
        [line(1, customer_id="a"), line(2, customer_id="a"), line(3, email="b"), line(4, phone="b"), line(5, email="c")], LINES_SCHEMA)
    found = repeated_lines(lines)
    assert [tuple(r) for r in found.collect()] == [(1, 1, None, 2)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
