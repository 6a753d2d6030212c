"""Vector codes against a plain search over all entries."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, code string, label int"


def _plain(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    whole = np.floor(256 * vectors.astype(float)).astype(int).reshape(len(vectors), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()

    def assign():
        distance = ((whole[:, :, None] - books[None]) ** 2).sum(-1)
        return distance.argmin(-1), distance.min(-1).sum(-1)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for e in range(books.shape[1]):
                own = whole[codes[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(0) // len(own)
    return *assign(), books


@pytest.mark.parametrize("entries, spread", [(16, 1.0), (64, 0.02)])
def test_codes_equal_a_plain_search(spark, entries, spread):
    # The small spread makes many parts equal, so distances tie and entries stay unused.
    vectors = np.random.default_rng(8).normal(0, spread, (700, 24)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), "x", i % 3) for i, v in enumerate(vectors)], SCHEMA)
    coded, books = vector_codes.compress_vectors(table.orderBy(F.desc("vec_id")), parts=6, entries=entries)
    got = coded.orderBy("vec_id").toPandas()
    codes, errors, plain = _plain(vectors, 6, entries, 2)
    assert (books.entries == plain).all()
    assert (np.array(got["codes"].tolist()) == codes).all() and (got["error"] == errors).all()
    assert coded.columns == ["vec_id", "code", "label", "codes", "error"]


def test_odd_vectors_take_no_part(spark):
    rows = [(k, [float(k)] * 16, None, None) for k in (5, 3, 3)]
    rows += [(1, None, None, 1), (2, [], None, 1), (4, [float("nan")] + [0.0] * 15, None, 1), (6, [None] + [0.0] * 15, None, 1),
             (7, [float("inf")] * 16, None, 1), (8, [1.0] * 3, None, 1), (None, [0.0] * 16, None, 2)]
    table = spark.createDataFrame(rows, SCHEMA)
    coded, _ = vector_codes.compress_vectors(table)
    assert sorted((r.vec_id or 0, r.error) for r in coded.collect()) == [(0, 0), (3, 0), (3, 0), (5, 0)]
    for none in (table.limit(0), table.where("vec_id = 1")):
        coded, books = vector_codes.compress_vectors(none)
        assert coded.count() == 0 and books is None and coded.columns == ["vec_id", "code", "label", "codes", "error"]


def test_report_of_stored_vectors(spark, sf_tiny):
    got = vector_codes.code_report(spark, sf_tiny).toPandas()
    assert len(got) == spark.read.parquet(f"{sf_tiny}/embeddings.parquet").count()
    assert got["code"].str.fullmatch("[0-3][0-9a-f]" * 16).all() and got["codebooks_sha256"].nunique() == 1
    assert got.drop_duplicates("label_error")["label_error"].sum() == got["error"].sum()
