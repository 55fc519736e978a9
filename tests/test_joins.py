"""Broadcast only behind a checked size: row count and measured bytes."""

from __future__ import annotations

from thermopile.operators.joins import broadcast_if_small, measured_bytes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_measured_bytes_counts_json_text(spark):
    df = spark.createDataFrame([("ab", 1.5), (None, None)], "k STRING, v DOUBLE")
    assert measured_bytes(df) == len('{"k":"ab","v":1.5}') + len("{}")


def test_broadcast_only_within_both_limits(spark):
    auto = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).selectExpr("id % 10 AS k", "id")
        dim = spark.range(10).selectExpr("id AS k", "concat('name-', id) AS name")
        assert "BroadcastHashJoin" in _plan(facts.join(broadcast_if_small(dim), "k"))
        assert "BroadcastHashJoin" not in _plan(facts.join(broadcast_if_small(dim, max_rows=5), "k"))
        assert "BroadcastHashJoin" not in _plan(facts.join(broadcast_if_small(dim, max_bytes=50), "k"))
        assert facts.join(broadcast_if_small(dim, max_bytes=50), "k").count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", auto)
