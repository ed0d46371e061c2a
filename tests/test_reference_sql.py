"""Every report with reference SQL equals DuckDB's answer on the same tables."""

from __future__ import annotations

import pytest
from conftest import data_dir
from frames import assert_same, expected_frame, spark_frame

from orderlens.plans import catalog
from orderlens.plans.reference_sql import model_reference_sql, reference_sql

# Reports whose row order is part of the result.
ORDERED = {"category_score_gap"}

NAMES = sorted(reference_sql() | model_reference_sql())


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, table_set):
    root = data_dir(table_set)
    actual = spark_frame(getattr(catalog, name)(spark, root))
    expected = expected_frame(spark, name, root)
    assert_same(actual, expected, ordered=name in ORDERED)
