"""Distinct values in a sliding window and nearest scores against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.asof import nearest_by_score, values_in_window
from tallyframe.plans import rejects


@pytest.mark.parametrize("chunk", [1, 6, 500])
def test_values_in_window_equal_brute_force(spark, chunk):
    rng = random.Random(chunk)
    uses = [(rng.choice("hhhab"), rng.choice(["x", "y", "z", None]), rng.randrange(60)) for _ in range(120)]
    asked = [(k, rng.choice("hhac"), rng.randrange(-3, 75)) for k in range(200)]
    got = values_in_window(spark.createDataFrame(uses, "who string, what string, t long"), spark.createDataFrame(asked, "id int, who string, t long"),
                           ["who"], "what", "t", 7, "n", chunk=chunk)
    want = {k: len({v for w, v, t in uses if w == who and v and at - 7 <= t < at}) for k, who, at in asked}
    assert {r.id: r.n for r in got.collect()} == want and got.count() == len(asked)


def test_nearest_scores_equal_brute_force(spark):
    rng = random.Random(9)
    score = lambda: rng.choice([0.5, 0.5, rng.randrange(20) / 16, rng.random()])
    donors = [(k, score()) for k in range(300)] + [(999, None)]
    rows = [(k, score()) for k in range(1000, 1400)] + [(2000, None), (2001, -5.0), (2002, 9.0)]
    table = lambda data: spark.createDataFrame(data, "id long, s double")
    got = {r.id: (r.donor_id, r.distance) for r in nearest_by_score(table(rows), table(donors), "id", "s").collect()}
    want = {k: (None, None) if s is None else min((abs(d - s), i) for i, d in donors if d is not None)[::-1] for k, s in rows}
    assert got == want
    assert {r.donor_id for r in nearest_by_score(table(rows), table(donors).limit(0), "id", "s").collect()} == {None}


def test_every_reject_finds_the_likeliest_donor(spark, sf_small):
    got = rejects.approval_match(spark, sf_small).toPandas()
    approved, rejected = rejects._population(spark, sf_small)
    assert len(got) == rejected.count() and got["distance"].median() < 0.01 and got["bad"].notna().all()
    assert set(got["donor_id"]) <= {r.app_id for r in approved.select("app_id").collect()}
