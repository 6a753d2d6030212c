"""Trained operators by held-out accuracy, vector search by recall, page texts by built pages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import language_id, main_text, nearest_vectors, toxicity

from .conftest import documents, prose


def test_language_accuracy_on_held_out_documents(spark, sf_small):
    found = language_id.language_report(spark, sf_small).where("held_out")
    known = spark.read.parquet(f"{sf_small}/documents.parquet").where("lang is not null and text is not null").select("doc_id", "lang")
    assert found.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark, odd_rows):
    docs = documents(spark, odd_rows).withColumn("lang", F.lit("xx"))
    filters = language_id.train_filters(docs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, filters).collect()}
    assert [got[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3 and {got[i][0] for i in (4, 5, 6, 7, 8, 9, None)} == {"xx"}
    kept = language_id.with_language(docs, filters)
    assert kept.columns == docs.columns and kept.count() == len(odd_rows) - 3
    nothing = language_id.train_filters(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_language_stage_drops_texts_in_unlearned_languages(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    filters = language_id.train_filters(docs.where(~language_id.held_out()))
    clean = docs.where(language_id.held_out() & F.col("text").rlike("[A-Za-z]"))
    assert language_id.with_language(clean, filters).count() == clean.count()
    short = clean.withColumn("text", F.substring("text", 1, 40)).where(F.col("text").rlike("[A-Za-z]"))
    assert language_id.with_language(short, filters).count() == short.count()
    # Made-up texts: random letters, and a script that no labelled document uses.
    rng = random.Random(6)
    made_up = ["".join(rng.choice(letters) for _ in range(3000)) for letters in ("bcdfghjklmnpqrstvwxz  ", "абвгдежзик  ")]
    foreign = clean.limit(1).select(*[F.explode(F.array(*map(F.lit, made_up))).alias(c) if c == "text" else c for c in clean.columns])
    assert foreign.count() == 2 and language_id.with_language(foreign, filters).count() == 0


def test_language_stage_keeps_unlabelled_tables(spark, odd_rows):
    docs = documents(spark, odd_rows)
    filters = language_id.train_filters(docs.withColumn("lang", F.lit(None).cast("string")))
    kept = [r.doc_id for r in language_id.with_language(docs, filters).select("doc_id").collect()]
    assert len(kept) == len(odd_rows) - 3 and not {1, 2, 3} & set(kept)


def test_signs_of_one_language_are_no_letters(spark):
    # Made-up texts: only those of one language hold the sign.
    rows = [(k, f"{prose(k, 30)} all good things 😀😀😀😀" if k % 2 else "und alle guten Dinge") for k in range(40)]
    docs = documents(spark, rows).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "en").otherwise("de"))
    signs = documents(spark, [(1, "😀😀😀😀 😀😀😀😀")])
    found = language_id.identify(signs, language_id.train_filters(docs)).first()
    assert (found.lang_pred, found.score) == ("und", 0.0)


def test_toxicity_finds_held_out_documents(spark, odd_rows):
    # The insults are made up for the test; half of them appear with endings.
    rng, rows, labels = random.Random(2), [], []
    for i in range(100, 700):
        words, toxic = prose(i, 80, 900).split(), i % 5 == 0
        for _ in range(4 * toxic):
            words.insert(rng.randrange(80), rng.choice(["blorgo", "zaffik", "grumpel" + rng.choice("aeiou") + "n"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = documents(spark, rows + odd_rows)
    truth = spark.createDataFrame(labels + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, truth.where(~toxicity.held_out()))
    found = toxicity.find_toxicity(docs, model)
    got = {r.doc_id: r for r in found.collect()}
    assert found.count() == docs.count() and got[1].score < 0.3 and got[5].score < 0.3
    assert np.mean([(got[i].score >= 0.3) == bool(y) for i, y in labels]) > 0.98
    no_labels = toxicity.train_toxicity(docs, truth.limit(0))
    assert {r.score for r in toxicity.find_toxicity(docs, no_labels).collect()} == {0.0}


@pytest.mark.parametrize("copies", [1, 5, 16])
def test_more_labels_do_not_hide_toxic_documents(spark, data_root, copies):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "toxic")
    # The training rows are repeated under ids of their own.
    labelled = docs.join(labels, "doc_id")
    more = labelled.where(~toxicity.held_out()).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).select(
        (F.col("doc_id") + F.col("copy") * 10_000_000).alias("doc_id"), "text", "toxic")
    model = toxicity.train_toxicity(more, more.select("doc_id", "toxic"))
    scored = toxicity.find_toxicity(labelled.where(toxicity.held_out()), model).join(labels, "doc_id").toPandas()
    clean = scored[scored["toxic"] == 0]["score"].quantile(0.9)
    assert (scored[scored["toxic"] == 1]["score"] > clean).mean() > 0.9


def test_maximal_segments_match_the_recursive_definition():
    def plain(scores, low, high):
        """The best run of scores, then those left and right of it."""
        best = max(((sum(scores[a:b]), a - b, a, b) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, a, b = best
        while True:  # the shortest of the best runs
            shorter = [(x, y) for x in range(a, b) for y in range(x + 1, b + 1)
                       if y - x < b - a and abs(sum(scores[x:y]) - best[0]) < 1e-9]
            if not shorter:
                break
            a, b = shorter[0]
        return plain(scores, low, a) + [(a, b, best[0])] + plain(scores, b, high)

    rng = random.Random(4)
    for _ in range(150):
        scores = [rng.choice([-1.3, -1.3, -1.3, 1.0, 2.7, 4.1]) for _ in range(rng.randrange(1, 16))]
        places = np.array([i for i, s in enumerate(scores) if s > 0], int)
        got = toxicity.maximal_segments(places, np.array([scores[i] for i in places]), 1.3)
        want = plain(scores, 0, len(scores))
        assert [x[:2] for x in got] == [x[:2] for x in want] and np.allclose([x[2] for x in got], [x[2] for x in want])


@pytest.mark.parametrize("bucket, block", [(30_000, 60_000), (200, 100)])
def test_vector_search_recall_ties_and_odd_vectors(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(nearest_vectors, "BUCKET", bucket)
    monkeypatch.setattr(nearest_vectors, "BLOCK", block)
    random_vectors = np.random.default_rng(3).normal(size=(3000, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(random_vectors)]
    rows += [(5000 + k, [9.0] * 24) for k in range(50)]  # a frequent vector: ties go to smaller ids
    rows += [(9000, None), (9020, [0.0] * 24), (9040, [float("nan")] * 24), (9060, [1.0, None] * 12), (9080, [1.0] * 3)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, bucket string")
    got = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    ids = np.array([i for i, _ in rows[:3050]])
    matrix, hits = np.array([v for _, v in rows[:3050]]), []
    assert set(got["query_id"]) == {i for i in ids if i % 20 == 0}
    for query, found in got.sort_values("rank").groupby("query_id"):
        score = (matrix * matrix[ids == query]).sum(1)
        score[ids == query] = -np.inf
        best = ids[np.lexsort((ids, -score))[:10]]
        hits.append(len(set(best) & set(found["vec_id"])) / 10)
        if query == 5000:
            assert found["vec_id"].tolist() == list(range(5001, 5011)) and found["rank"].tolist() == list(range(1, 11))
    assert np.mean(hits) >= 0.9
    assert nearest_vectors.nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_page_text_without_surroundings(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body class='has-sidebar'><header>Site</header><nav><ul><li>Menu</ul></nav>"
            "<div class=\"ad-box\">Buy</div><article><header><h1>Head&amp;line</h1></header><p>One <b>two\n three<br>four"
            "<p>Five &lt;p&gt;</p><aside>See also</aside><form>Mail</form><script>var t = '</p>';</script><!-- x --><ul><li>A<li>B</ul>"
            "<div id=comments><p>Nice!</p></div></article><footer>&copy;</footer>")
    template = "<body><div>Our shop</div><div>Call us</div><div>{}</div><div>More {}</div><div>All rights</div></body>"
    rows = [(1, "http://a.example/x/1", page), (2, "http://a.example/x/2", page), (3, None, None), (4, "b", ""),
            (5, "http://b.example/news/1", template.format("First", 1)), (6, "http://b.example/news/2?p=1", template.format("Second", 2)),
            (7, "http://c.example/", "<p>Alone"), (None, "http://c.example/z", "a < b <"), (8, "c", "<" * 50_000 + "<a b='" * 9000)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in main_text.extract_text(table).collect()}
    assert got[1] == got[2] == "Head&line\nOne two three four\nFive <p>\nA\nB"
    assert (got[3], got[4], got[5], got[6], got[7], got[None]) == ("", "", "First\nMore 1", "Second\nMore 2", "Alone", "a < b <")
    assert main_text.extract_text(table.limit(0)).count() == 0


def test_pages_at_range_edges_meet_their_neighbours(spark):
    # Two pages for each host, over so many ranges that some pairs are torn apart.
    html = "<body><div>Our shop {0}</div><div>Text {0} {1}</div><div>All rights {0}</div></body>"
    rows = [(2 * k + j, f"http://h{k:02}.example/{j}", html.format(k, j)) for k in range(20) for j in range(2)]
    settings = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        got = {r.page_id: r.text for r in main_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == {2 * k + j: f"Text {k} {j}" for k in range(20) for j in range(2)}


def test_common_lines_are_a_longest_common_subsequence():
    def length(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0, *_next(row, x, b)]
        return row[-1]

    def _next(row, x, b):
        out, left = [], 0
        for j, y in enumerate(b):
            left = row[j] + 1 if x == y else max(left, row[j + 1])
            out.append(left)
        return out

    rng = random.Random(5)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(12))] for _ in range(2))
        found = sorted(main_text.common_lines(a, b))
        rest = iter(b)
        assert len(found) == length(a, b) and all(a[i] in rest for i in found)


def test_repeated_lines_are_aligned_quickly():
    # Comparing every pair of equal lines would take minutes.
    same = [7] * 20_000
    assert len(main_text.common_lines(same, [1, *same[:-1]])) == 19_999
    mixed = [k % 3 for k in range(6000)]
    assert len(main_text.common_lines(mixed, mixed[1:])) == 5999
