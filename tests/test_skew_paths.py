"""Reports give the same rows when joins are forced onto the skew-splitting path.

The test tables hold one seller with a large share of all item lines. With
broadcasts disabled and tiny skew thresholds, adaptive execution splits the
hot seller's join partition into several tasks; the answers must not change.
"""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from conftest import data_dir

from orderlens.plans import catalog

FORCED = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, values):
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["delivery_distance_delay", "delivery_lane_delay", "seller_delivery_performance"])
def test_same_rows_on_skew_split_path(spark, name):
    root = data_dir("sf0.01")
    fn = getattr(catalog, name)
    expected = sorted(fn(spark, root).collect(), key=repr)
    with settings(spark, FORCED):
        got = sorted(fn(spark, root).collect(), key=repr)
    assert got == expected


def test_hot_seller_join_is_split(spark, capsys):
    with settings(spark, FORCED):
        df = catalog.delivery_distance_delay(spark, data_dir("sf0.01"))
        df.collect()
        capsys.readouterr()
        df.explain()  # after an action, explain shows the final adaptive plan
        plan = capsys.readouterr().out
    assert "isFinalPlan=true" in plan
    assert "SortMergeJoin(skew=true)" in plan
