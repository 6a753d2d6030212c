from pyspark.sql import functions as F

from tallyframe.operators.ordered import carry_last, running_totals
from tallyframe.plans import navigation
from tests.oracle import assert_same, duck


def test_winners_match_sql(spark, sf_small):
    assert_same(navigation.section_winners(spark, sf_small), duck(sf_small),
                navigation.SECTION_WINNERS_SQL)


def test_active_matches_sql(spark, sf_small):
    assert_same(navigation.active_section(spark, sf_small), duck(sf_small),
                navigation.ACTIVE_SECTION_SQL)


def test_active_on_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(navigation.active_section(spark, odd), duck(odd), navigation.ACTIVE_SECTION_SQL)


def _events(spark, rows):
    schema = ("obs_id bigint, session_id bigint, batch_seq bigint, target_id string, "
              "is_intersecting boolean, ratio double, observed_ts timestamp")
    return spark.createDataFrame(rows, schema)


def test_carry_keeps_state_when_no_winner(spark):
    rows = [
        (1, 7, 1, "x", False, 0.0, None),
        (2, 7, 2, "x", True, 0.5, None),
        (3, 7, 3, "", True, 0.9, None),
        (4, 7, 4, "y", True, None, None),
    ]
    got = [(r.active, r.changed) for r in
           navigation.active_section_of(_events(spark, rows)).orderBy("batch_seq").collect()]
    assert got == [("home", False), ("x", True), ("x", False), ("y", True)]


def test_ties_go_to_lowest_obs(spark):
    rows = [(5, 1, 1, "b", True, 1.0, None), (4, 1, 1, "a", True, 1.0, None),
            (3, 1, 1, "c", True, None, None)]
    got = navigation.section_winners_of(_events(spark, rows)).collect()
    assert [(r.winner_id, r.ratio) for r in got] == [("a", 1.0)]


def test_chunked_scans_equal_plain_scans(spark):
    df = spark.range(0, 500).select(
        (F.col("id") % 3).alias("p"), F.col("id").alias("o"),
        F.when(F.col("id") % 7 == 0, F.col("id").cast("string")).alias("v"),
        (F.col("id") % 5).alias("x"))
    fine = running_totals(df, ["p"], "o", ["x"], F.floor(F.col("o") / 10))
    coarse = running_totals(df, ["p"], "o", ["x"], F.lit(0))
    assert sorted(fine.collect()) == sorted(coarse.collect())
    fine = carry_last(df, ["p"], "o", "v", F.floor(F.col("o") / 10), "a", "b")
    coarse = carry_last(df, ["p"], "o", "v", F.lit(0), "a", "b")
    assert sorted(fine.collect()) == sorted(coarse.collect())
