"""Operators on documents against plain versions over small built rows."""

import collections
import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.llm import (byte_pairs, components, decontamination, language_id, near_duplicates, pseudo_likelihood,
                            repeated_passages, sharding, toxicity)
from tallyframe.llm.words import LETTERS_DIGITS, split

from .conftest import CLASHING, documents, prose


def edited(text, *places):
    words = text.split()
    for place in places:
        words[place] = "changed"
    return " ".join(words)


def test_tokens_equal_those_of_the_library(spark, odd_rows):
    rows = odd_rows + [(10, "a  b \n c<|endoftext|>d"), (11, "don't it's\r\n  "), (12, " 1234 !!?"), (13, "aaaa" * 500)]
    got = byte_pairs.encode_texts(documents(spark, rows), byte_pairs.read_definition()).collect()
    import os
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY_FILE))
    want = collections.Counter()
    for i, text in rows:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()
        want[i, len(ids) // 4, ids, hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert collections.Counter((r.doc_id, r.n_tokens, bytes(r.token_ids), r.decoded_sha256) for r in got) == want


def plain_repeats(rows, size):
    """Kept words of each document when every run is compared with every other."""
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows if i is not None}
    first = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - size + 1):
            first.setdefault(tuple(texts[i][k:k + size]), i)
    out = {}
    for i, words in texts.items():
        gone = set()
        for k in range(len(words) - size + 1):
            if first[tuple(words[k:k + size])] < i:
                gone.update(range(k, k + size))
        out[i] = [w for k, w in enumerate(words) if k not in gone]
    return out


@pytest.mark.parametrize("size", [50, 12, 3])
def test_repeated_passages_match_plain_comparison(spark, odd_rows, size):
    passage = prose(99, 64)
    rows = odd_rows + [(20 + k, f"{prose(k, 9 * k)} {passage} {prose(k + 50, 7)}") for k in range(8)]
    rows += [(40, prose(99, 49)), (41, prose(99, 50)), (42, " ".join(passage.split()[10:60])), (43, passage + " " + passage)]
    docs = documents(spark, rows)
    got = repeated_passages.remove_repeats(docs, size).collect()
    want = plain_repeats(rows, size)
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.n_removed == 0
        else:
            assert (r.kept_text or "").split() == want[r.doc_id] and r.n_words - r.n_removed == len(want[r.doc_id])
    kept = repeated_passages.without_repeats(docs, size)
    assert kept.columns == docs.columns
    assert all(r[c] == f"{c}{r.doc_id}" for r in kept.collect() for c in CLASHING)


def test_near_duplicates_match_plain_comparison(spark, odd_rows):
    base = prose(3, 120)
    rows = odd_rows + [(100 + k, edited(base, *range(5, 5 + 3 * k, 3))) for k in range(12)]
    rows += [(200 + k, edited(base, 2 * k)) for k in range(40)] + [(300, base), (301, base.upper()), (302, "Word"), (303, "other word")]
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept)
           for r in near_duplicates.near_duplicates(documents(spark, rows), shingle_words=2).collect()}
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = set(zip(words, words[1:])) or {tuple(words)} - {()}
    group = {i: i for i in sets if i is not None}
    for _ in range(len(group)):  # spread the smallest id along the links until nothing changes
        before = dict(group)
        for a in group:
            for b in group:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    assert got == {(i, len(sets[i]), group[i], group[i] == i) for i in group} | {(None, len(sets[7]), None, True)}


def test_components_of_chains_stars_and_rings(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, 100 + k) for k in range(1, 20)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {k: 0 for k in range(1, 31)} | {100 + k: 100 for k in range(1, 20)} | {201: 200, 202: 200}


def test_contamination_matches_plain_search(spark, odd_rows):
    items = [(1, prose(500, 30)), (2, "Short item, three"), (3, None), (4, "--"), (5, prose(500, 30)), (6, prose(501, 13)), (7, "word")]
    rows = odd_rows + [(50, prose(8, 40) + " " + prose(500, 30)), (51, prose(500, 12)), (52, "a SHORT item three b"),
                       (53, prose(501, 13) + " " + prose(501, 13) + prose(4, 900))]
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontamination.find_contamination(
        documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()}
    words = lambda t: re.findall(r"[a-z0-9\x80-\U0010FFFF]+", (t or "").lower())
    windows = collections.defaultdict(set)
    for i, text in items:
        w, size = words(text), min(13, len(words(text)))
        for k in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[k:k + size])].add(str(i))
    for i, text in rows:
        if i is None:
            continue
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(w[k:k + size])]
        assert got[i] == (len(w), len(hit), sorted(found), 20 * len(hit) >= len(w) and bool(hit)), i


def test_shards_are_even_and_move_little(spark, odd_rows):
    rows = odd_rows + [(1000 + k, "t") for k in range(3000)]
    docs = documents(spark, rows)
    placed = sharding.assign_shards(docs, 7).collect()
    slots = collections.defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert len(placed) == len(rows) and {len(s) for s in slots.values()} <= {len(rows) // 7, len(rows) // 7 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 7
    before = {r.doc_id: r.shard for r in placed}
    after = {r.doc_id: r.shard for r in sharding.assign_shards(docs, 8).collect()}
    # An eighth has to move into the new shard; a fresh hash would move seven eighths.
    assert sum(before[i] != after[i] for i in before) < 0.45 * len(before)


def test_report_sizes_and_checksums(spark, sf_tiny):
    rows = sharding.document_shards(spark, sf_tiny).collect()
    texts = dict(spark.read.parquet(f"{sf_tiny}/documents.parquet").select("doc_id", "text").collect())
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "rows", None)


def test_likelihood_is_a_distribution_and_learns_from_both_sides(spark, odd_rows):
    # In this made-up corpus, the middle word follows from the words around it.
    rows = odd_rows + [(100 + k, " ".join(f"l{i} m{i} r{i}" for i in np.random.default_rng(k).integers(0, 40, 60))) for k in range(1500)]
    docs = documents(spark, rows)
    vocabulary = pseudo_likelihood.build_vocabulary(docs)
    share = np.bincount(vocabulary.token_class, np.exp(vocabulary.log_share), pseudo_likelihood.CLASSES)
    assert np.allclose(share[share > 0], 1)
    start, trained = pseudo_likelihood.first_weights(vocabulary), pseudo_likelihood.train_network(docs, vocabulary)
    around = np.random.default_rng(0).integers(0, pseudo_likelihood.FREQUENT, (50, 2 * pseudo_likelihood.SIDE))
    assert np.allclose(np.exp(pseudo_likelihood.forward(trained, around)[2]).sum(1), 1, atol=1e-4)
    texts = docs.where("doc_id >= 100").toArrow()["text"].combine_chunks()
    score = lambda weights: pseudo_likelihood.log_likelihoods(vocabulary, weights, texts)[1].sum()
    assert score(trained) > score(start) + 0.1 * abs(score(start))
    got = {r.doc_id: r for r in pseudo_likelihood.score_texts(docs).collect()}
    assert (got[1].n_tokens, got[1].log_prob, got[1].perplexity) == (0, 0.0, None) and got[5].n_tokens == 60_000


def test_likelihood_counts_each_rare_word_by_itself(spark):
    # Both words are rarer than those with a token of their own, and share a hashed token.
    names = [f"rare{k}" for k in range(2000)]
    token = split(pa.array(names), LETTERS_DIGITS).hash % np.uint64(pseudo_likelihood.HASHED)
    one, other = next((names[i], names[j]) for i in range(2000) for j in range(i) if token[i] == token[j])
    common = " ".join(f"w{k}" for k in range(pseudo_likelihood.FREQUENT))
    rows = [(k, common) for k in range(9)] + [(10 + k, one) for k in range(6)] + [(20, other), (21, other)]
    got = {r.doc_id: r.log_prob for r in pseudo_likelihood.score_texts(documents(spark, rows)).collect()}
    assert len(got) == len(rows) and got[10] - got[20] == pytest.approx(np.log(6 / 2))


def test_likelihood_tells_words_of_one_class_apart(spark):
    # In this made-up corpus, the middle word follows from the words around it, and all words are equally frequent.
    names = [f"{side}{i}" for i in range(200) for side in "lmr"]
    rows = [(k, " ".join(names[3 * i + j] for i in np.random.default_rng(k).permutation(200) for j in range(3))) for k in range(400)]
    docs = documents(spark, rows).coalesce(1)
    vocabulary = pseudo_likelihood.build_vocabulary(docs)
    trained = pseudo_likelihood.train_network(docs, vocabulary)
    token = dict(zip(names, vocabulary.tokens(split(pa.array(names), LETTERS_DIGITS).hash)))
    kind = {i: vocabulary.token_class[token[f"m{i}"]] for i in range(200)}
    pairs = [(i, j) for i in kind for j in kind if i != j and kind[i] == kind[j]]
    # Only the middle word's own term counts; the words around it stay.
    outside = pseudo_likelihood.FREQUENT + pseudo_likelihood.HASHED
    around = np.array([[outside, token[f"l{i}"], token[f"r{i}"], outside] for i, _ in pairs])
    right, wrong = (pseudo_likelihood.token_log_p(vocabulary, trained, around, np.array([token[f"m{p[k]}"] for p in pairs])) for k in range(2))
    assert np.mean(right > wrong + 0.5) > 0.9


def test_training_step_follows_the_gradient(spark):
    vocabulary = pseudo_likelihood.build_vocabulary(documents(spark, [(1, " ".join(f"g{k % 9 * (k % 4)} h{k % 31}" for k in range(900)))]))
    random = np.random.default_rng(3)
    start = {k: v + random.normal(0, 0.1, v.shape) for k, v in pseudo_likelihood.first_weights(vocabulary).items()}
    tokens = random.integers(0, 30, 200)
    around = random.integers(0, 30, (200, 2 * pseudo_likelihood.SIDE))
    loss = lambda weights: -pseudo_likelihood.token_log_p(vocabulary, weights, around, tokens).mean()
    stepped, squares = {k: v.copy() for k, v in start.items()}, {k: np.zeros_like(v) for k, v in start.items()}
    with np.errstate(invalid="ignore"):
        pseudo_likelihood.train_step(vocabulary, stepped, squares, around, tokens)
    for name, square in squares.items():
        at = np.unravel_index(np.argmax(square), square.shape)
        moved = [{k: v.copy() for k, v in start.items()} for _ in range(2)]
        moved[0][name][at] += 1e-4
        moved[1][name][at] -= 1e-4
        slope = (loss(moved[0]) - loss(moved[1])) / 2e-4
        assert abs(slope) == pytest.approx(np.sqrt(square[at]), rel=1e-3), name
        assert np.sign(start[name][at] - stepped[name][at]) == np.sign(slope), name


def test_likelihood_trains_on_every_place(spark, odd_rows):
    docs = documents(spark, odd_rows)
    vocabulary = pseudo_likelihood.build_vocabulary(docs)
    shared = spark.sparkContext.broadcast((vocabulary, pseudo_likelihood.first_weights(vocabulary)))
    trained = docs.select("text").mapInArrow(pseudo_likelihood._train(shared), "task long, places long, total binary")
    words = split(docs.toArrow()["text"].combine_chunks(), LETTERS_DIGITS)
    assert trained.agg(F.sum("places")).first()[0] == len(words.hash)


@pytest.mark.parametrize("job", [
    lambda d: byte_pairs.encode_texts(d, byte_pairs.read_definition()), repeated_passages.remove_repeats,
    repeated_passages.without_repeats, near_duplicates.near_duplicates, lambda d: sharding.assign_shards(d, 3),
    lambda d: decontamination.find_contamination(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    pseudo_likelihood.score_texts,
    lambda d: language_id.identify(d, language_id.train_filters(d.withColumn("lang", F.lit("en")))),
    lambda d: toxicity.find_toxicity(d, toxicity.train_toxicity(d, d.select("doc_id", F.lit(1).alias("toxic"))))])
def test_empty_tables_give_empty_results(spark, job):
    assert job(documents(spark, [])).count() == 0
