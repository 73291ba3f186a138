"""Exact quartiles against sorted values."""

from __future__ import annotations

import numpy as np
import pytest

from wattweather.operators.quantiles import distribution


def expected(values):
    known = sorted(v for v in values if v is not None)
    if not known:
        return (0, len(values), None, None, None, None, None)
    return (len(known), len(values) - len(known), known[0], *np.quantile(known, [0.25, 0.5, 0.75]), known[-1])


@pytest.mark.parametrize("rows", [
    [],
    [("D", None)],
    [("D", 5.0)],
    [("D", 1.0), ("D", 2.0), ("D", 3.0), ("D", 10.0), (None, 4.0), (None, None), ("d", -0.0), ("", 7.0), ("all", 1.0)],
    # A hot value, many distinct ones and a group of equal values.
    [("D", float(v)) for v in np.random.default_rng(1).normal(size=3001)] + [("D", 0.25)] * 2000 + [(None, 3.0)] * 500,
])
def test_distribution_equals_sorted_values(spark, rows):
    got = distribution(spark.createDataFrame(rows, "type string, value double"), "type").collect()
    groups = {("all", None): [v for _, v in rows]}
    for kind, value in rows:
        groups.setdefault(("type", kind), []).append(value)
    assert len(got) == len(groups)
    for row in got:
        assert tuple(row)[2:] == pytest.approx(expected(groups[(row.scope, row.type)]))
