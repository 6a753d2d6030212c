"""Distributed operators against brute-force versions on small built rows."""

import random

from tallyframe.operators.ordered import trailing_count


def test_trailing_count_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        key = rng.choice([1, 1, 1, 2, 3])  # key 1 is hot
        t = rng.choice([0, 5, 10, 10, 99, 100, 101, 200, 250, 399]) + 100 * rng.randint(0, 5)
        rows.append((i, key, t))
    rows += [(1000, 9, -150), (1001, 9, -50), (1002, 9, 50)]  # negative times, odd key
    df = spark.createDataFrame(rows, "id long, k long, t long")
    width = 100
    got = {r.id: r.n for r in trailing_count(df, ["k"], df.t, width, "n").collect()}
    for i, k, t in rows:
        want = sum(1 for _, k2, t2 in rows if k2 == k and t - width < t2 <= t)
        assert got[i] == want, (i, k, t)
    assert len(got) == len(rows)


def test_trailing_count_keeps_columns(spark):
    df = spark.createDataFrame([(1, 1, 0, "a"), (2, 1, 0, "b")], "id long, k long, t long, s string")
    out = trailing_count(df, ["k"], df.t, 10, "n")
    assert out.columns == ["id", "k", "t", "s", "n"]
    assert sorted(r.n for r in out.collect()) == [2, 2]


def test_bucket_lookup_matches_linear_count(spark):
    from pyspark.sql import functions as F

    from tallyframe.operators.ordered import STRIDE, _bucket_expr
    boundaries = [(v, v % 3) for v in range(0, 3 * STRIDE * 2 + 5, 2)]
    keys = [(v, r) for v in range(-3, 3 * STRIDE * 2 + 9) for r in (0, 1, 2)]
    df = spark.createDataFrame(keys, "a long, b long").withColumn("key", F.struct("a", "b"))
    key = _bucket_expr(F.col("key"), boundaries, df.schema["key"].dataType)
    got = {(r.a, r.b): r.bucket for r in df.select("a", "b", key.alias("bucket")).collect()}
    for k in keys:
        assert got[k] == sum(1 for b in boundaries if b <= k), k


def test_ordered_position_over_many_buckets(spark):
    from pyspark.sql import functions as F

    from tallyframe.operators.ordered import ordered_position
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), F.col("id"))
    out = ordered_position(df, [F.col("v"), F.col("id")], buckets=125)
    rows = sorted((r.v, r.id, r.position) for r in out.collect())
    assert [p for _, _, p in rows] == list(range(5000))


def test_group_position_over_many_buckets(spark):
    from pyspark.sql import functions as F

    from tallyframe.operators.ordered import group_position
    rows = [(i % 3 if i % 10 else 0, (i * 37 % 101) / 7.0, i) for i in range(1500)]  # group 0 is hot
    df = spark.createDataFrame(rows, "g long, score double, id long")
    out = group_position(df, [F.col("g")], [-F.col("score"), F.col("id")], buckets=30)
    got = {r.id: r.position for r in out.collect()}
    for g in (0, 1, 2):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        assert [got[r[2]] for r in members] == list(range(len(members)))
