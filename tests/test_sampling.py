"""Generation, resampling, sketches and clustering: exact sizes, bounds and laws."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import numpy as np
from pyspark.sql import functions as F

from thermopile.operators import generate, sketches
from thermopile.operators.ranges import look_up_before, number_rows
from thermopile.plans import sampling as P
from thermopile.plans.pages import clean_station_pages
from thermopile.sources.tables import MONTHS, read_table


def _obs(data_dir):
    path = os.path.join(data_dir, "observations.parquet")
    return duckdb.connect().execute(f"SELECT chunk, city, temp FROM read_parquet('{path}')").fetchall()


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_generate_is_exact_reproducible_and_distributed(spark, data_dir):
    stations = read_table(spark, data_dir, "station_climate")
    n, sd = 20000, 10.0
    a = generate.generate_from_dimension(spark, stations, n, sd, 123, partitions=3).collect()
    b = generate.generate_from_dimension(spark, stations, n, sd, 123, partitions=7).collect()
    c = generate.generate_from_dimension(spark, stations, n, sd, 124, partitions=3).collect()
    assert len(a) == n
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    assert Counter(map(tuple, a)) != Counter(map(tuple, c))
    assert all(round(r.temp, 1) == r.temp for r in a)
    st = stations.select("City", "Year").collect()
    per_city = Counter(r.City for r in st)
    years = {}
    for r in st:
        years.setdefault(r.City, []).append(r.Year)
    got = Counter(r.city for r in a)
    for city, k in per_city.items():
        p = k / len(st)
        se = math.sqrt(p * (1 - p) / n)
        assert abs(got[city] / n - p) <= 5 * se + 1e-12
    temps = {}
    for r in a:
        temps.setdefault(r.city, []).append(r.temp)
    for city, vals in temps.items():
        if len(vals) > 1 and len(set(years[city])) == 1:
            se = sd / math.sqrt(len(vals))
            assert abs(np.mean(vals) - years[city][0]) <= 5 * se
    unique = [r for r in a if len(set(years[r.city])) == 1]
    resid = np.array([r.temp - years[r.city][0] for r in unique])
    assert abs(resid.std(ddof=1) - sd) <= 0.02 * sd


def test_resample_is_exact_reproducible_and_uniform(spark, data_dir):
    obs = read_table(spark, data_dir, "observations")
    n = 30000
    a = generate.resample_rows(spark, obs, n, 5, ["chunk", "city", "temp"], partitions=3).collect()
    b = generate.resample_rows(spark, obs, n, 5, ["chunk", "city", "temp"], partitions=5).collect()
    assert len(a) == n
    assert Counter(_key(r) for r in a) == Counter(_key(r) for r in b)
    source = _obs(data_dir)
    present = set(_key(r) for r in source)
    assert all(_key(r) in present for r in a)
    src_share = Counter(r[1] for r in source)
    got = Counter(r.city for r in a)
    total = len(source)
    for city, k in src_share.items():
        p = k / total
        se = math.sqrt(p * (1 - p) / n)
        assert abs(got[city] / n - p) <= 5 * se + 1e-12


def test_repeat_to_target_size(spark, data_dir):
    src = Counter(_key(r) for r in _obs(data_dir))
    total = sum(src.values())
    got = P.repeat_to_target_size(spark, data_dir, target=3 * total + 1).collect()
    assert Counter(_key(r) for r in got) == Counter({k: 3 * v for k, v in src.items()})
    assert P.repeat_to_target_size(spark, data_dir, target=total - 1).count() == 0


def _clean_groups(data_dir):
    groups = {}
    for _, city, temp in _obs(data_dir):
        if temp is not None and not math.isnan(temp):
            groups.setdefault(city, []).append(temp)
    return groups


def test_approx_quantiles_rank_error(spark, data_dir):
    groups = _clean_groups(data_dir)
    got = {r.city: r for r in P.approx_city_quantiles(spark, data_dir).collect()}
    for city, vals in groups.items():
        vals = sorted(vals)
        m = len(vals)
        r = got[city]
        assert r.n_valid == m
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks, (city, q)
            tol = math.ceil(0.01 * m)
            assert min(abs(k - p * m) for k in ranks) <= tol + 1


def test_approx_distinct_within_five_percent(spark, data_dir):
    exact = {}
    rows = Counter()
    for chunk, city, _ in _obs(data_dir):
        rows[chunk] += 1
        if city is not None:
            exact.setdefault(chunk, set()).add(city)
    for r in P.approx_distinct_city_spellings(spark, data_dir).collect():
        assert r.rows == rows[r.chunk]
        e = len(exact.get(r.chunk, ()))
        assert abs(r.approx_cities - e) <= 0.05 * e


def test_heavy_hitters_bounds(spark, data_dir):
    obs = _obs(data_dir)
    total = len(obs)
    counts = Counter(r[1] for r in obs if r[1] is not None)
    got = {r.city: r.approx_n for r in P.heavy_hitter_cities(spark, data_dir).collect()}
    for city, k in counts.items():
        if k >= 0.05 * total:
            assert city in got
        if k < 0.04 * total:
            assert city not in got
    for city, approx in got.items():
        assert abs(approx - counts[city]) <= 0.001 * total


def test_heavy_hitters_leave_out_the_null_key(spark):
    rows = [("hot",)] * 500 + [(f"c{i}",) for i in range(500)] + [(None,)] * 900
    df = spark.createDataFrame(rows, "city STRING").repartition(4)
    got = {r.city: r.approx_n for r in sketches.heavy_hitters(df, share=0.2).collect()}
    assert got == {"hot": 500}


def test_bootstrap_interval_bounds(spark, data_dir):
    groups = _clean_groups(data_dir)
    got = {r.city: r for r in P.bootstrap_city_mean_interval(spark, data_dir).collect()}
    expected = {c for c, v in groups.items() if len(v) >= 30}
    assert set(got) == expected
    for city in expected:
        vals = np.array(groups[city])
        r = got[city]
        se = vals.std(ddof=1) / math.sqrt(len(vals))
        assert r.n_valid == len(vals)
        assert abs(r.avg - vals.mean()) <= 1e-9 * max(1.0, abs(vals.mean()))
        assert abs(r.lower - (r.avg - 1.96 * se)) <= 0.2 * se + 1e-12
        assert abs(r.upper - (r.avg + 1.96 * se)) <= 0.2 * se + 1e-12


def test_station_clusters_assign_nearest_centre(spark, data_dir):
    got = P.station_climate_clusters(spark, data_dir, k=4).collect()
    stations = read_table(spark, data_dir, "station_climate").collect()
    assert len(got) == len(stations)
    assert {r.cluster for r in got} <= set(range(4))
    again = P.station_climate_clusters(spark, data_dir, k=4).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    # Brute force: each station's centre is the nearest of all centres.
    members = {}
    for r, s in zip(sorted(got, key=lambda r: (r.Country, r.City, r.Year)),
                    sorted(stations, key=lambda s: (s.Country, s.City, s.Year))):
        vec = np.array([s[m] if s[m] is not None else s.Year for m in MONTHS])
        members.setdefault(r.cluster, []).append((vec, r.center_distance))
    centres = {c: np.mean([v for v, _ in rows], axis=0) for c, rows in members.items()}
    for c, rows in members.items():
        for vec, dist in rows:
            nearest = min(np.linalg.norm(vec - centre) for centre in centres.values())
            assert abs(np.linalg.norm(vec - centres[c]) - dist) < 1e-6
            assert dist <= nearest + 1e-6


def test_simulation_covers_all_readings_and_stations(spark, data_dir):
    n, sd = 20_000, 5.0
    clean = clean_station_pages(spark, data_dir).select("City", "Year").collect()
    years = {}
    for r in clean:
        if not set(r.City) & set(';"\n\r'):
            years.setdefault(r.City, []).append(r.Year)
    stations = sum(map(len, years.values()))
    got = P.simulated_readings_end_to_end(spark, data_dir, n=n, files=7, sd=sd).collect()
    assert sum(r.n for r in got) == (n if stations else 0)
    for r in got:
        share = len(years[r.city]) / stations
        assert abs(r.n - share * n) <= 5 * math.sqrt(n * share * (1 - share)) + 1e-9
        spread = math.hypot(sd, np.std(years[r.city]))
        assert abs(r.avg - np.mean(years[r.city])) <= 5 * spread / math.sqrt(r.n) + 0.05


def test_numbers_and_totals_over_ranges(spark):
    rows = spark.range(0, 5000, 1, 7).selectExpr("(id * 7919) % 5000 AS k", "id % 5 AS amount")
    found = number_rows(rows, [F.col("k").desc()], "amount").orderBy("position").collect()
    assert [r.k for r in found] == list(range(4999, -1, -1)) and [r.position for r in found] == list(range(5000))
    assert [r.before for r in found] == [sum(r.amount for r in found[:k]) for k in range(5000)]
    assert number_rows(rows.limit(0), [F.col("k")], "amount").count() == 0


def test_look_up_before_with_wide_gaps(spark):
    marks = [0.0, 1.0, 2.0, 1e12]
    places = [0.0, 0.5, 1.0, *(2.0 + k for k in range(3000)), 1e12, 2e12]
    found = look_up_before(spark.createDataFrame([(m, (m,)) for m in marks], "at double, row struct<m: double>"),
                           spark.createDataFrame([(p,) for p in places], "at double").repartition(5))
    assert Counter(r.m for r in found.collect()) == Counter(max(m for m in marks if m <= p) for p in places)
