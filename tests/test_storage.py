"""Storage jobs: CSV round trip, chunk files, restartable rebuild, bucketed layout."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from tests.oracle import assert_same_rows
from thermopile.operators import keyed_table
from thermopile.operators.rebuild import current_build, rebuild_by_chunk
from thermopile.operators.round_trip import compare_modes
from thermopile.plans import storage as P
from thermopile.plans.partials import upsert_partial_summaries
from thermopile.sources import text_files


def _rows(data_dir, table):
    path = os.path.join(data_dir, f"{table}.parquet")
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{path}')").fetchall()


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_station_csv_round_trip(spark, data_dir):
    got = [tuple(r) for r in P.station_csv_round_trip(spark, data_dir).collect()]
    expected = [(r[0].strip(" \t\r\n"), r[1].strip(" \t\r\n"), *r[2:])
                for r in _rows(data_dir, "station_climate")]
    assert_same_rows(got, expected, rel=0)


def test_round_trip_check_modes(spark, data_dir):
    got = {r.mode: (r.matches, r.unmatched_rows) for r in P.station_round_trip_check(spark, data_dir).collect()}
    stations = _rows(data_dir, "station_climate")
    changed = sum(1 for r in stations if r[0] != r[0].strip(" \t\r\n") or r[1] != r[1].strip(" \t\r\n"))
    for mode in ("identical", "equal", "equivalent"):
        assert got[mode] == (changed == 0, 2 * changed)


def test_compare_modes_fixture(spark):
    base = spark.createDataFrame([("Alpha", 10.0, 1.0, 4.0), ("Beta", -0.5, -5.5, -3.0)],
                                 "city STRING, high DOUBLE, low DOUBLE, avg DOUBLE")
    reordered = base.orderBy("city", ascending=False)
    nudged = spark.createDataFrame([("Alpha", 10.0, 1.0, 4.0 + 1e-12), ("Beta", -0.5, -5.5, -3.0)],
                                   base.schema)
    renamed = base.withColumnRenamed("avg", "mean")
    summed = spark.createDataFrame([("Alpha", 10.0, 1.0, 16.0), ("Beta", -0.5, -5.5, -6.0)], base.schema)
    fewer = base.where("city = 'Alpha'")

    def modes(b):
        return {m: ok for m, ok, _ in compare_modes(base, b)}

    assert modes(reordered) == {"identical": True, "equal": True, "equivalent": True}
    assert modes(nudged) == {"identical": False, "equal": True, "equivalent": True}
    assert modes(renamed) == {"identical": False, "equal": False, "equivalent": True}
    assert modes(summed) == {"identical": False, "equal": False, "equivalent": False}
    assert modes(fewer) == {"identical": False, "equal": False, "equivalent": False}


def test_write_measurement_chunks(spark, data_dir, scratch_dir):
    path = os.path.join(scratch_dir, "chunks-" + os.path.basename(data_dir))
    got = P.write_measurement_chunks(spark, data_dir, chunk_size=1000, path=path)
    expected = []
    for _, city, temp in _rows(data_dir, "observations"):
        if city is None or city.strip(" \t\r\n") == "" or ";" in city or '"' in city:
            continue
        t = None if temp is None or math.isnan(temp) else temp
        expected.append((city.strip(" \t\r\n"), t))
    assert Counter(_key(tuple(r)) for r in got.collect()) == Counter(_key(r) for r in expected)
    for name in os.listdir(path):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as f:
                assert sum(1 for _ in f) <= 1000


def test_inferred_read_of_chunk_files(spark, data_dir, scratch_dir):
    path = os.path.join(scratch_dir, "inferred-" + os.path.basename(data_dir))
    declared = P.write_measurement_chunks(spark, data_dir, chunk_size=1000, path=path)
    inferred = text_files.read_delimited_inferred(spark, path)
    assert dict(inferred.dtypes) == {"city": "string", "temp": "double"}
    assert (Counter(_key(tuple(r)) for r in inferred.collect())
            == Counter(_key(tuple(r)) for r in declared.collect()))


def test_temp_text_is_plain_decimal(spark):
    df = spark.createDataFrame([(0.0001,), (12.0,), (-3.5,), (None,), (float("nan"),), (12345678.9,)],
                               "temp DOUBLE")
    got = [r.t for r in df.select(text_files.temp_text(df.temp).alias("t")).collect()]
    assert got == ["0.0001", "12.0", "-3.5", "NA", "NA", "12345678.9"]


def test_append_chunks_restarts_without_duplicates(spark, data_dir, scratch_dir):
    path = os.path.join(scratch_dir, "rebuild-" + os.path.basename(data_dir))
    os.makedirs(os.path.join(path, "slot=a", "chunk=999999"), exist_ok=True)
    with open(os.path.join(path, "slot=a", "chunk=999999", "stale.txt"), "w") as f:
        f.write("left over from an earlier dataset\n")
    P.append_chunks_idempotent(spark, data_dir, path=path, stop_after=2)
    P.append_chunks_idempotent(spark, data_dir, path=path, stop_after=1)
    got = P.append_chunks_idempotent(spark, data_dir, path=path).collect()
    expected = _rows(data_dir, "observations")
    assert Counter(_key(tuple(r)) for r in got) == Counter(_key(r) for r in expected)


def test_bucketed_layout_keeps_rows_and_avoids_exchange(spark, data_dir):
    table = P.bucketed_city_layout(spark, data_dir, buckets=8)
    got = table.collect()
    assert Counter(_key(tuple(r)) for r in got) == Counter(_key(r) for r in _rows(data_dir, "observations"))
    plan = table.groupBy("city").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_tolerant_pairing_never_pairs_a_row_twice(spark):
    # One row of A lies within tolerance of two distinct rows of B; it can pair only once.
    a = spark.createDataFrame([("x", 1.0)], "k STRING, v DOUBLE")
    b = spark.createDataFrame([("x", 1.0), ("x", 1.0 + 1e-12)], "k STRING, v DOUBLE")
    got = {m: (ok, n) for m, ok, n in compare_modes(a, b)}
    assert got["equal"] == (False, 1)
    assert got["equivalent"] == (False, 1)
    # Three copies in A against two near-equal rows in B: two pairs, one row left.
    a3 = spark.createDataFrame([("x", 1.0)] * 3, "k STRING, v DOUBLE")
    got = {m: (ok, n) for m, ok, n in compare_modes(a3, b)}
    assert got["equal"] == (False, 1)


def test_rebuild_and_upsert_take_changed_input(spark, scratch_dir):
    data, target = os.path.join(scratch_dir, "growing"), os.path.join(scratch_dir, "growing-target")
    partial = "(1, 'Oslo', 2.0, 1.0, 1.5, 2, 2, timestamp_ntz'2026-03-01 00:00:00')"
    names = "chunk, city, high, low, avg, n, n_valid, computed_at"
    for rows in (0, 1, 3):
        (spark.range(rows).selectExpr("id AS chunk", "'Oslo' AS city", "1.5D AS temp")
         .write.mode("overwrite").parquet(f"{data}/observations.parquet"))
        assert P.append_chunks_idempotent(spark, data, path=target).count() == rows
        values = ", ".join(partial.replace("(1", f"({k}") for k in range(rows + 1))
        (spark.sql(f"SELECT * FROM VALUES {values} AS t({names})")
         .selectExpr("CAST(chunk AS BIGINT)", "city", "CAST(high AS DOUBLE)", "CAST(low AS DOUBLE)", "CAST(avg AS DOUBLE)",
                     "CAST(n AS BIGINT)", "CAST(n_valid AS BIGINT)", "computed_at")
         .write.mode("overwrite").parquet(f"{data}/partial_summaries.parquet"))
        assert upsert_partial_summaries(spark, data, table_path=target + "-partials").count() == rows + 1


def test_odd_names_and_values_survive_chunk_files(spark, scratch_dir):
    rows = [("New\nYork", 1.0), ("Paris\r", 2.0), ("Oslo", 1e21), ("Rome", 1.5e-7), ("Bern", -1e300)]
    path = os.path.join(scratch_dir, "odd-chunks")
    text_files.write_chunk_files(spark.createDataFrame(rows, "city STRING, temp DOUBLE"), path, 10)
    got = {(r.city, r.temp) for r in text_files.read_chunk_files(spark, path).collect()}
    assert got == {("Paris", 2.0), ("Oslo", 1e21), ("Rome", 1.5e-7), ("Bern", -1e300)}


def _data_files(path):
    """Data files below ``path`` with when they were written."""
    return {os.path.relpath(os.path.join(folder, name), path): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_target_holds_one_build(spark, scratch_dir):
    target = os.path.join(scratch_dir, "one-build")
    made = lambda n: spark.range(n).selectExpr("id % 3 AS chunk", "'Oslo' AS city", "id * 0.5D AS temp")
    schema = "chunk BIGINT, city STRING, temp DOUBLE"
    for rows in (30, 50, 30, 0, 40):
        rebuild_by_chunk(made(rows), target, "chunk", stop_after=1)
        before = current_build(spark, target, schema)
        assert before is None or before.count() != rows or rows == 0
        rebuild_by_chunk(made(rows), target, "chunk")
        assert current_build(spark, target, schema).select("temp").distinct().count() == rows
        assert sum(spark.read.parquet(f"{target}/{name}").count() for name in _data_files(target)) == rows


def test_batch_rewrites_only_the_parts_it_touches(spark, scratch_dir):
    path = os.path.join(scratch_dir, "parts")
    rows = lambda first, last, version: spark.range(first, last).selectExpr("id AS k", f"{version} AS v")
    keyed_table.apply_batch(spark, rows(0, 1000, 1), path, ["k"], "v")
    before = _data_files(f"{path}/data")
    assert keyed_table.apply_batch(spark, rows(7, 8, 2), path, ["k"], "v")
    after = _data_files(f"{path}/data")
    assert len(after) == len(before) == keyed_table.PARTS and len(set(after.items()) - set(before.items())) == 1
    assert not keyed_table.apply_batch(spark, rows(7, 8, 2), path, ["k"], "v")
    schema = rows(0, 1, 1).schema
    assert {(r.k, r.v) for r in keyed_table.read_current(spark, path, schema).collect()} == {(k, 1 + (k == 7)) for k in range(1000)}


def test_stopped_replacement_is_repeated(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "stopped")
    rows = spark.range(100).selectExpr("id AS k", "1 AS v")
    with monkeypatch.context() as patch:
        patch.setattr(keyed_table, "_replace_parts", lambda *_: None)
        keyed_table.apply_batch(spark, rows, path, ["k"], "v")
    assert not os.path.exists(f"{path}/data")
    assert keyed_table.read_current(spark, path, rows.schema).count() == 100
    assert not keyed_table.apply_batch(spark, rows, path, ["k"], "v")


def test_files_of_buckets_do_not_grow_with_tasks(spark, scratch_dir):
    data, path = os.path.join(scratch_dir, "wide"), os.path.join(scratch_dir, "wide-buckets")
    # Made up: half of all readings are of one city.
    (spark.range(0, 20_000, 1, 40).selectExpr("id AS chunk", "if(id % 2 = 0, 'hot', concat('c', id % 500)) AS city", "1.5D AS temp")
     .write.parquet(f"{data}/observations.parquet"))
    table = P.bucketed_city_layout(spark, data, buckets=8, path=path)
    assert table.count() == table.select("chunk").distinct().count() == 20_000
    sizes = [spark.read.parquet(f"{path}/{name}").count() for name in _data_files(path)]
    assert len(sizes) <= 3 * 8 and max(sizes) < 20_000 / 3
