import pytest
from pyspark.sql import functions as F

from tallyframe.plans import customers, transfers
from tallyframe.sources.tables import read_table
from tests.oracle import assert_same, duck

CASES = [
    ("current_account_holders", customers.current_account_holders, customers.CURRENT_HOLDERS_SQL),
    ("column_profile", customers.column_profile, customers.COLUMN_PROFILE_SQL),
    ("segment_profiles", customers.segment_profiles, customers.SEGMENT_PROFILES_SQL),
    ("campaign_lift", customers.campaign_lift, customers.CAMPAIGN_LIFT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customers_match_sql(spark, data_root, folder, name, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def test_history_intervals(spark, sf_small):
    got = customers.account_holder_history(spark, sf_small).select(
        "customer_id", "valid_from", "valid_to", "is_current")
    assert_same(got, duck(sf_small), customers.HOLDER_HISTORY_SQL)


def test_history_extends_incrementally(spark, sf_small):
    versions = read_table(spark, sf_small, "account_holders")
    cut = "2023-01-01"
    whole = customers.extend_history(None, versions)
    early = customers.extend_history(None, versions.where(F.col("updated_ts") < cut))
    staged = customers.extend_history(early, versions.where(F.col("updated_ts") >= cut))
    assert sorted(whole.collect()) == sorted(staged.collect())


def test_master_merge_prefix_then_rest(spark, sf_small):
    versions = read_table(spark, sf_small, "account_holders")
    whole = customers.merge_holders(None, versions)
    first = customers.merge_holders(None, versions.where(F.col("updated_ts") < "2022-06-01"))
    staged = customers.merge_holders(first, versions.where(F.col("updated_ts") >= "2022-06-01"))
    assert sorted(whole.collect()) == sorted(staged.collect())


def test_impute_scale_means_zero(spark, sf_small):
    z = customers.impute_scale(spark, sf_small)
    means = z.agg(*[F.avg(c).alias(c) for c in z.columns if c.endswith("_z")]).first()
    assert all(abs(v) < 1e-9 for v in means)
    assert z.count() == z.select("customer_id").distinct().count()


def test_ingest_matches_sql(spark, sf_small):
    assert_same(transfers.clean_transfers(spark, sf_small), duck(sf_small),
                transfers.CLEAN_TRANSFERS_SQL)


def test_ingest_writes_partitioned_table_and_quarantine(spark, sf_small, scratch):
    first = sorted(transfers.ingest_transfers(spark, sf_small).collect())
    again = sorted(transfers.ingest_transfers(spark, sf_small).collect())
    assert first == again
    raw = read_table(spark, sf_small, "transfers")
    bad = transfers.quarantine_of(raw)
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert raw.count() == bad.count() + sum(r.n_deliveries for r in first)


def test_customer_360_counts(spark, sf_small):
    wide = customers.customer_360(spark, sf_small)
    holders = customers.current_holders(spark, sf_small)
    assert wide.count() == holders.count()
    clean = transfers.clean_transfers(spark, sf_small)
    known = clean.join(holders.select("customer_id"), "customer_id", "left_semi").count()
    assert wide.agg(F.sum("n_transfers")).first()[0] == known
