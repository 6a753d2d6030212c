import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.plans import customers, segments


@pytest.fixture(scope="module")
def z(spark, sf_small):
    return customers.impute_scale(spark, sf_small)


def test_pca_matches_numpy(spark, z):
    pdf = z.toPandas()
    x = pdf[segments.Z_COLUMNS].to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    got = segments.pca_project_of(z).toPandas().set_index("customer_id").loc[pdf["customer_id"]]
    for n in range(3):
        v = vecs[:, order[n]]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        assert np.allclose(got[f"pc{n + 1}"].to_numpy(), x @ v, atol=1e-8)
        assert got[f"explained{n + 1}"].iloc[0] == pytest.approx(vals[order[n]] / vals.sum())
    c = np.corrcoef(got[["pc1", "pc2", "pc3"]].to_numpy(), rowvar=False)
    assert np.allclose(c, np.eye(3), atol=1e-6)


def test_kmeans_nearest_centre(spark, z):
    seg, centres = segments.kmeans_segments_of(z)
    cen = {r.segment_id: np.array([r[c] for c in segments.Z_COLUMNS]) for r in centres.collect()}
    rows = seg.join(z, "customer_id").collect()
    assert {r.segment_id for r in rows} == set(range(4))
    for r in rows:
        x = np.array([r[c] for c in segments.Z_COLUMNS])
        d = [np.linalg.norm(x - cen[k]) for k in range(4)]
        assert r.segment_id == int(np.argmin(d))
        assert r.distance == pytest.approx(d[r.segment_id])


def test_assignment_agrees_with_centres(spark, sf_small):
    holders = customers.current_holders(spark, sf_small)
    zz = customers.impute_scale_of(holders)
    seg, _ = segments.kmeans_segments_of(zz)
    got = segments.assign_segments_of(holders, zz, seg)
    agree = got.join(seg, "customer_id").select(
        F.avg((F.col("predicted_segment") == F.col("segment_id")).cast("double"))).first()[0]
    assert agree > 0.8


def _brute_dbscan(pts, eps, min_pts):
    ids = sorted(pts)
    nb = {p: [q for q in ids if sum((a - b) ** 2 for a, b in zip(pts[p], pts[q])) <= eps * eps] for p in ids}
    core = {p for p in ids if len(nb[p]) >= min_pts}
    label = {}
    for p in sorted(core):
        if p in label:
            continue
        stack, comp = [p], set()
        while stack:
            x = stack.pop()
            if x in comp:
                continue
            comp.add(x)
            stack.extend(q for q in nb[x] if q in core and q not in comp)
        for x in comp:
            label[x] = min(comp)
    out = {}
    for p in ids:
        if p in core:
            out[p] = (label[p], True)
        else:
            cl = [label[q] for q in nb[p] if q in core]
            out[p] = (min(cl) if cl else None, False)
    return out


def test_dbscan_equals_brute_force(spark):
    rng = random.Random(5)
    pts = {}
    i = 1
    for cx, cy, cz, n in [(0, 0, 0, 60), (2, 2, 0, 40), (0.45, 0, 0, 15)]:
        for _ in range(n):
            pts[i] = (cx + rng.gauss(0, 0.12), cy + rng.gauss(0, 0.12), cz + rng.gauss(0, 0.12))
            i += 1
    for _ in range(30):
        pts[i] = (rng.uniform(-3, 3), rng.uniform(-3, 3), rng.uniform(-3, 3))
        i += 1
    df = spark.createDataFrame([(k, *v) for k, v in pts.items()], "customer_id bigint, pc1 double, pc2 double, pc3 double")
    got = {r.customer_id: (r.cluster_id, r.is_core) for r in segments.dbscan_of(df).collect()}
    assert got == _brute_dbscan(pts, 0.3, 10)


def test_dbscan_dense_regions_equal_brute_force(spark):
    rng = random.Random(11)
    pts = {}
    i = 1
    # A dense blob (many points per cell), a second blob just over eps away,
    # a thin chain of points and scattered strays.
    for cx, cy, cz, sd, n in [(0, 0, 0, 0.15, 700), (0.9, 0, 0, 0.05, 120)]:
        for _ in range(n):
            pts[i] = (cx + rng.gauss(0, sd), cy + rng.gauss(0, sd), cz + rng.gauss(0, sd))
            i += 1
    for k in range(40):
        pts[i] = (-1.5 + 0.05 * k, 1.0, 0.0)
        i += 1
    for _ in range(60):
        pts[i] = (rng.uniform(-2, 2), rng.uniform(-2, 2), rng.uniform(-2, 2))
        i += 1
    rows = [(k, *v) for k, v in pts.items()] + [(i, None, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "customer_id bigint, pc1 double, pc2 double, pc3 double")
    got = {r.customer_id: (r.cluster_id, r.is_core) for r in segments.dbscan_of(df, eps=0.2, min_pts=8).collect()}
    want = _brute_dbscan(pts, 0.2, 8)
    want[i] = (None, False)
    assert got == want


def test_dbscan_two_dimensions_equal_brute_force(spark):
    rng = random.Random(3)
    pts = {k: (rng.gauss(0, 0.4), rng.gauss(0, 0.4)) for k in range(1, 400)}
    df = spark.createDataFrame([(k, *v) for k, v in pts.items()], "customer_id bigint, pc1 double, pc2 double")
    got = {r.customer_id: (r.cluster_id, r.is_core)
           for r in segments.dbscan_of(df, eps=0.1, min_pts=6, cols=("pc1", "pc2")).collect()}
    assert got == _brute_dbscan(pts, 0.1, 6)
