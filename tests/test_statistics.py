"""Statistical and spatial operators against brute-force versions.

All series, values and coordinates here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from airtrail.operators.graph import connected_components, neighbour_links
from airtrail.operators.stats import pairwise_correlation, sigma_clipped_means
from airtrail.plans.store_audit import stratified_sample
from airtrail.plans.summaries import hourly_change_spikes

T0 = dt.datetime(2011, 5, 1)


def test_pairwise_correlation_matches_numpy(spark):
    rng = random.Random(7)
    members = ["1", "18", "8", "1001", "flat"]
    rows = []
    for h in range(300):
        base = rng.gauss(40, 10)
        for m in members:
            if rng.random() < 0.2:
                continue
            v = 5.0 if m == "flat" else base * (1 + members.index(m) / 3) + rng.gauss(0, 5)
            rows.append((m, T0 + dt.timedelta(hours=h), v))
    df = spark.createDataFrame(rows, "site string, hour_ts timestamp_ntz, mean double")
    got = {(r.site_a, r.site_b): (r.n_common, r.r) for r in
           pairwise_correlation(df, "site", members, min_common=10).collect()}
    series = {m: {h: v for s, h, v in rows if s == m} for m in members}
    ordered = sorted(members, key=lambda s: s.encode())
    want = {}
    for i, a in enumerate(ordered):
        for b in ordered[i + 1:]:
            common = sorted(set(series[a]) & set(series[b]))
            x = np.array([series[a][h] for h in common])
            y = np.array([series[b][h] for h in common])
            r = None if x.var() == 0 or y.var() == 0 else float(np.corrcoef(x, y)[0, 1])
            want[(a, b)] = (len(common), r)
    assert got.keys() == want.keys()
    for k, (n, r) in want.items():
        assert got[k][0] == n
        assert (got[k][1] is None) == (r is None)
        if r is not None:
            assert got[k][1] == pytest.approx(r, abs=1e-9)


def _clip(values, k=3.0, min_n=3):
    kept, rounds = list(values), 0
    while len(kept) >= min_n:
        m = sum(kept) / len(kept)
        s = math.sqrt(sum((v - m) ** 2 for v in kept) / len(kept))
        nxt = [v for v in kept if abs(v - m) <= k * s]
        if len(nxt) == len(kept):
            break
        kept, rounds = nxt, rounds + 1
    return sum(kept) / len(kept), len(kept), len(values) - len(kept), rounds


def test_sigma_clipping_matches_brute_force(spark):
    rng = random.Random(3)
    groups = {}
    for g in range(40):
        n = rng.choice([1, 2, 3, 5, 20, 60])
        vals = [rng.gauss(30, 2) for _ in range(n)]
        if n > 5:
            vals += [300.0, 120.0, 60.0][: g % 4]
        groups[g] = vals
    rows = [(str(g), T0, v) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "site string, hour_ts timestamp_ntz, value double")
    got = {r.site: (r.mean, r.n_kept, r.n_removed, r.rounds)
           for r in sigma_clipped_means(df, ["site", "hour_ts"]).collect()}
    assert set(got) == {str(g) for g in groups}
    for g, vals in groups.items():
        m, kept, removed, rounds = _clip(vals)
        assert got[str(g)][1:] == (kept, removed, rounds)
        assert got[str(g)][0] == pytest.approx(m)


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl = math.radians(b[1] - a[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_neighbour_links_and_components_match_brute_force(spark):
    rng = random.Random(11)
    pts = {f"s{i}": (29.5 + rng.random() * 0.8, -95.6 + rng.random() * 0.9) for i in range(80)}
    pts["pole"] = (89.99, 10.0)
    pts["pole2"] = (89.95, -170.0)
    pts["dateline"] = (10.0, 179.99)
    pts["dateline2"] = (10.0, -179.99)
    df = spark.createDataFrame([(k, v[0], v[1]) for k, v in pts.items()],
                               "site string, latitude double, longitude double")
    links = {(r.a, r.b) for r in neighbour_links(df, 15.0).collect()}
    want = {(a, b) for a in pts for b in pts if a != b and _haversine(pts[a], pts[b]) <= 15.0}
    assert links == want
    assert ("pole", "pole2") in links and ("dateline", "dateline2") in links
    comp = {r.site: r.component for r in connected_components(df, neighbour_links(df, 15.0)).collect()}
    parent = {k: k for k in pts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in want:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for k in pts:
        groups.setdefault(find(k), []).append(k)
    expected = {k: min(members, key=str.encode) for members in groups.values() for k in members}
    assert comp == expected


def test_hourly_change_spikes(spark):
    means = [10.0, 12.0, 60.0, 15.0, None, 90.0, 91.0]
    rows = [("8", T0 + dt.timedelta(hours=i), m) for i, m in enumerate(means) if m is not None]
    df = spark.createDataFrame(rows, "site string, hour_ts timestamp_ntz, mean double")
    got = sorted((r.hour_ts.hour, r.delta) for r in hourly_change_spikes(df, 40.0).collect())
    assert got == [(2, 48.0), (3, -45.0)]


def test_stratified_sample_is_reproducible_and_proportional(spark):
    rows = [(f"k{i}", None if i % 50 == 0 else str(i % 7), "1", '"o3"', "2011", "2", "3", "9", "0",
             "1.0", '""') for i in range(40000)]
    cols = "row_key string, site string, param_id string, param_name string, year string, " \
           "month string, day string, hour string, minute string, value string, flag string"
    wide = spark.createDataFrame(rows, cols).repartition(5)
    a = stratified_sample(wide, 0.1, seed=1)
    b = stratified_sample(wide.repartition(3), 0.1, seed=1)
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {r.site: r["count"] for r in a.groupBy("site").count().collect()}
    sizes = {r.site: r["count"] for r in wide.groupBy("site").count().collect()}
    for site, n in sizes.items():
        bound = 4 * math.sqrt(n * 0.1 * 0.9) + 1
        assert abs(counts.get(site, 0) - n * 0.1) <= bound
    assert sorted(stratified_sample(wide, 0.1, seed=2).collect()) != sorted(a.collect())


def test_sigma_clipped_hourly_means_on_store(spark, sf001):
    from airtrail.plans import queries as Q
    from airtrail.plans.reference_sql import _hourly
    from tests.frames import duck
    sql = "WITH" + _hourly() + "\nSELECT site, hour_ts, v FROM acc"
    groups = {}
    for site, hour, v in duck(sf001).execute(sql).fetchall():
        groups.setdefault((site, hour), []).append(v)
    got = {(r.site, r.hour_ts): r for r in Q.sigma_clipped_hourly_means(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    for k, vals in groups.items():
        m, kept, removed, rounds = _clip(vals)
        assert (got[k].n_kept, got[k].n_removed, got[k].rounds) == (kept, removed, rounds)
        assert got[k].mean == pytest.approx(m)


@pytest.mark.parametrize("value", [0.1, 20.4, 33.3])
@pytest.mark.parametrize("copies", [3, 6, 12])
def test_equal_readings_are_never_clipped(spark, value, copies):
    rows = spark.createDataFrame([("8", value)] * copies, "site string, value double")
    got = sigma_clipped_means(rows, ["site"], k=0.0).collect()
    assert [(r["n_kept"], r["n_removed"]) for r in got] == [(copies, 0)]
