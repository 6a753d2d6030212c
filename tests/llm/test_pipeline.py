"""Each stage of the corpus pipeline on built documents, and the whole run on a stored table."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

from .conftest import documents, prose

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def benchmark_dir(spark, scratch):
    folder = os.path.join(scratch, "pipeline")
    items = [("q1", prose(900, 60)), ("q2", None), ("q3", "")]
    spark.createDataFrame(items, "item_id string, text string").write.mode("overwrite").parquet(f"{folder}/benchmark.parquet")
    return folder


def _docs(spark, rows):
    return documents(spark, rows).withColumn("lang", F.lit("en")).withColumn("n_chars", F.char_length("text").cast("long"))


def _ids(table):
    return sorted((r.doc_id for r in table.collect()), key=lambda i: (i is None, i))


def test_each_stage_takes_away_what_it_should(spark, benchmark_dir):
    first, shared, question = prose(1, 200), prose(2, 70), prose(900, 60)
    near = " ".join(w if k != 100 else "changed" for k, w in enumerate(first.split()))
    rows = [(1, first), (2, near), (3, first), (4, prose(4, 100) + " " + shared), (5, shared + " " + prose(5, 100)),
            (6, prose(6, 100) + " " + question), (7, prose(7, 90)), (8, "123 456 ---")]
    docs = _docs(spark, rows)
    assert _ids(STAGES["language_id"](spark, docs, benchmark_dir)) == [1, 2, 3, 4, 5, 6, 7]
    assert _ids(STAGES["near_duplicates"](spark, docs, benchmark_dir)) == [1, 4, 5, 6, 7, 8]
    cut = {r.doc_id: r for r in STAGES["repeated_passages"](spark, docs.where("doc_id in (4, 5, 7)"), benchmark_dir).collect()}
    assert cut[4].text == rows[3][1] and cut[5].text == prose(5, 100) and cut[5].n_chars == len(prose(5, 100))
    assert _ids(STAGES["decontamination"](spark, docs, benchmark_dir)) == [1, 2, 3, 4, 5, 7, 8]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, odd_rows, benchmark_dir, name):
    docs = _docs(spark, odd_rows)
    kept = STAGES[name](spark, docs, benchmark_dir)
    assert kept.where("doc_id = 5").count() == 1
    if name != "byte_pairs":
        assert kept.columns == docs.columns
    assert STAGES[name](spark, docs.limit(0), benchmark_dir).count() == 0


def test_the_whole_run_keeps_clean_documents(spark, benchmark_dir):
    rows = [(k, prose(k, 120)) for k in range(30)] + [(100, prose(3, 120)), (101, prose(900, 60)), (102, None)]
    _docs(spark, rows).write.mode("overwrite").parquet(f"{benchmark_dir}/documents.parquet")
    got = corpus_pipeline.run(spark, benchmark_dir)
    assert _ids(got) == list(range(30)) and got.where("n_tokens < 120").count() == 0
