"""Batches merged into stored tables: any split gives one table, repeats change nothing, failures stay unseen."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyframe.plans import activity, catalog, credit, customers
from tallyframe.sources.tables import SchemaMismatch, read_table
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_activity_matches_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(activity.refresh_activity(spark, base), duck(base), activity.ACTIVITY_SQL)


def _half(spark, base, table, scratch, condition):
    folder = os.path.join(scratch, f"half-{table}-{abs(hash(condition))}")
    read_table(spark, base, table).where(condition).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("job, table, late", [
    (customers.current_account_holders, "account_holders", "updated_ts >= '2022-06-01'"),
    (customers.account_holder_history, "account_holders", "updated_ts >= '2022-06-01'"),
    (credit.current_loan_status, "loan_status", "reported_ts >= '2023-03-10'")])
def test_two_merges_equal_one_run(spark, sf_small, scratch, job, table, late):
    store = os.path.join(scratch, f"store-{job.__name__}")
    early, rest = _half(spark, sf_small, table, scratch, f"not {late}"), _half(spark, sf_small, table, scratch, late)
    first = job(spark, early, store_dir=store).count()
    staged = job(spark, rest, store_dir=store)
    whole = sorted(job(spark, sf_small).collect(), key=str)
    assert 0 < first < len(whole) and sorted(staged.collect(), key=str) == whole
    assert sorted(job(spark, rest, store_dir=store).collect(), key=str) == whole


def test_every_part_file_needs_the_declared_schema(spark, sf_small, scratch):
    folder = os.path.join(scratch, "entries", "site_entries.parquet")
    os.makedirs(folder)
    rows = pq.read_table(os.path.join(sf_small, "site_entries.parquet"))
    pq.write_table(rows, os.path.join(folder, "part-0.parquet"))
    base = os.path.dirname(folder)
    assert catalog.ingest_site_entries(spark, base).count() == rows.num_rows
    pq.write_table(pa.table({c: rows[c] for c in rows.column_names if c != "slug"}), os.path.join(folder, "part-1.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column slug"):
        catalog.ingest_site_entries(spark, base)
