"""The update log under replays and many batches, and the state kept for seen lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from thermopile.streaming import jobs, update_log

SCHEMA = "key STRING, n BIGINT"


def _sum_by_key(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize("batches", [0, 3, 9])
def test_log_holds_each_batch_once(spark, tmp_path, monkeypatch, batches):
    monkeypatch.setattr(update_log, "EVERY", 2)
    write = update_log.batch_writer(str(tmp_path), _sum_by_key, SCHEMA)
    for batch_id in range(batches):
        rows = spark.createDataFrame([("all", 1 << batch_id), (str(batch_id), 1), (None, 1)], SCHEMA).coalesce(1)
        write(rows, batch_id)
        if batch_id % 2 == 0:
            write(rows, batch_id)
    got = {tuple(r) for r in update_log.read_merged(spark, str(tmp_path), _sum_by_key, SCHEMA).collect()}
    expected = {("all", (1 << batches) - 1), (None, batches)} | {(str(b), 1) for b in range(batches)}
    assert got == (expected if batches else set())
    assert len(list(tmp_path.iterdir())) <= 2 * update_log.EVERY + 2


def test_crash_between_summary_and_batch_loses_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(update_log, "EVERY", 2)
    write = update_log.batch_writer(str(tmp_path), _sum_by_key, SCHEMA)
    one = spark.createDataFrame([("all", 1)], SCHEMA).coalesce(1)
    for batch_id in range(6):
        write(one, batch_id)
    update_log._summarize(spark, str(tmp_path), _sum_by_key, SCHEMA, 6)
    read = lambda: update_log.read_merged(spark, str(tmp_path), _sum_by_key, SCHEMA).first()["n"]
    assert read() == 6
    write(one, 6)
    assert read() == 7


def test_seen_lines_take_one_state_row_per_range(spark, tmp_path):
    """Copies in the same file, a later file and a restarted run count once; far lines have a range of their own."""
    source, checkpoint, output = (f"{tmp_path}/{name}" for name in ("source", "checkpoint", "output"))
    schema = "file_name STRING, line_no BIGINT, line STRING, file_time TIMESTAMP_NTZ"
    at = dt.datetime(2026, 1, 1, 5, 30)
    far = 3 << 16

    def deliver(*numbers):
        rows = [("a.txt", number, f"Oslo;{number % 7}", at) for number in numbers]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)

    def run():
        query = jobs.start_lines_city_summary(spark, source, checkpoint, output)
        query.awaitTermination()
        return query

    deliver(1, 2, 2, far)
    deliver(2, 3, far)
    run()
    deliver(3, 4, far + 1, 1)
    state = run().lastProgress.stateOperators[0]
    assert state.numRowsTotal == 2
    row = jobs.read_lines_city_summary(spark, output).first()
    values = [number % 7 for number in (1, 2, 3, 4, far, far + 1)]
    assert (row["n"], row["n_valid"], row["high"], row["low"]) == (6, 6, max(values), min(values))
    assert row["avg"] == pytest.approx(sum(values) / 6)
