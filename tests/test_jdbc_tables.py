"""Round trips through a database table, using the embedded in-memory Derby database."""

from __future__ import annotations

import os
import uuid

import pytest
from shelfcast.plans import planning
from shelfcast.sources import jdbc_tables as J

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


@pytest.fixture()
def url() -> str:
    return f"jdbc:derby:memory:shelfcast_{uuid.uuid4().hex[:8]};create=true"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_report_round_trip_with_partitioned_read(spark, data_root, url, sf):
    report = planning.restock_report(spark, os.path.join(data_root, sf))
    assert J.replace_jdbc_table(report, url, "restock_recommendations", DERBY) == report.count()
    # days_sold is NULL for unsold stock: those rows come back through the first range query.
    back = J.read_jdbc_table(spark, url, "restock_recommendations", DERBY,
                             partition_column="days_sold", partitions=3)
    assert back.rdd.getNumPartitions() in (1, 3)
    assert back.columns == report.columns
    assert _rows(back) == _rows(report)


def test_replace_append_and_idempotent_append(spark, data_root, url):
    report = planning.cheapest_offer(spark, os.path.join(data_root, "sf0.001"))
    n = report.count()
    J.replace_jdbc_table(report, url, "cheapest", DERBY)
    J.replace_jdbc_table(report, url, "cheapest", DERBY)
    assert J.read_jdbc_table(spark, url, "cheapest", DERBY).count() == n
    J.append_jdbc_table(report, url, "cheapest", DERBY)
    assert J.read_jdbc_table(spark, url, "cheapest", DERBY).count() == 2 * n
    stored = J.read_jdbc_table(spark, url, "cheapest", DERBY)
    assert J.append_jdbc_table(J.without_keys(report, stored, ["sku"]), url, "cheapest",
                               DERBY) == 0


def test_read_with_one_distinct_bound(spark, url):
    # Made-up rows for the test: every row has the same partition value.
    df = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    J.replace_jdbc_table(df, url, "same_key", DERBY)
    back = J.read_jdbc_table(spark, url, "same_key", DERBY, partition_column="k")
    assert sorted(r.v for r in back.collect()) == ["a", "b"]
