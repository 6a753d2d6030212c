"""Fraud reports that arrive long after the scores, or before them, in any split."""

import os

import pyarrow.parquet as pq
import pytest
from tallyframe.streaming import feedback
from tests.oracle import assert_same, duck


def _deliver(source, folder, table, order, part, parts):
    data = pq.read_table(os.path.join(source, f"{table}.parquet")).sort_by(order)
    step = -(-data.num_rows // parts)
    pq.write_table(data.slice(part * step, step), os.path.join(folder, f"{table}-{part}.parquet"))


def test_feedback_matches_sql(spark, data_root):
    base = f"{data_root}/odd"
    assert_same(feedback.stream_fraud_feedback(spark, base), duck(base), feedback.FRAUD_FEEDBACK_SQL)
