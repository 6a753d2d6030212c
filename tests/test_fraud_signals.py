"""Device, account and location signals against SQL, and shared devices without pairs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.asof import members_so_far


@pytest.mark.parametrize("chunk", [1, 7, 1000])
def test_members_so_far_equal_brute_force(spark, chunk):
    rng = random.Random(chunk)
    seen = [(rng.choice(["hub", "a", "b", None]), rng.randrange(12), rng.randrange(40)) for _ in range(150)]
    asked = [(k, rng.choice(["hub", "hub", "a", "new", None]), rng.randrange(-2, 45)) for k in range(200)]
    got = members_so_far(spark.createDataFrame(seen, "device string, customer int, t long"),
                         spark.createDataFrame(asked, "id int, device string, at long"),
                         "device", "customer", F.col("t"), F.col("at"), "n", chunk_micros=chunk)
    want = {k: None if key is None else len({c for d, c, t in seen if d == key and t <= at}) for k, key, at in asked}
    assert {r.id: r.n for r in got.collect()} == want and got.count() == len(asked)
