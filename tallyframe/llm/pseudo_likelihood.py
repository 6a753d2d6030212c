"""Document scores by masked pseudo-likelihood.

A small network sees the words on both sides of a masked place and predicts the
word there. A document's score is the sum of the log-probabilities of all its
words, each masked in turn.

Word counts come from the whole corpus. The most frequent words are tokens of
their own; the network sees all others as shared hashed tokens. A token's
probability is that of its class times that among the tokens of its class, and the
network predicts both from the same hidden values; classes hold tokens of similar
frequency. A word of a hashed token has the token's probability times its own share
of the token's count, which is looked up in the table of all word counts.

Training masks every place of every document. Each task trains a copy of the
network on its documents, and the copies are averaged by the number of places
they saw.

Defined results: a null or wordless text has no tokens, a log-probability of 0
and no perplexity; rows that repeat an id are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import tables
from tallyframe.llm.words import LETTERS_DIGITS, in_slices, mix, split
from tallyframe.session import cut_lineage

#: Words with a token of their own, and hashed tokens that all other words share.
FREQUENT, HASHED = 4096, 1024
#: Words seen on either side, values per word, hidden values, and classes of tokens.
SIDE, WIDTH, HIDDEN, CLASSES = 2, 16, 32, 64
#: Step size, and places in a step: held-out text is predicted as well as with half as many, at two thirds of the time.
STEP, PLACES = 0.05, 4096
#: Partial sums of the trained copies that reach the driver.
SUMS = 16
SHAPES = {"words": (FREQUENT + HASHED + 1, WIDTH), "inner": (2 * SIDE * WIDTH, HIDDEN), "inner_bias": (1, HIDDEN),
          "outer": (HIDDEN, CLASSES), "outer_bias": (1, CLASSES),
          "members": (FREQUENT + HASHED, HIDDEN), "members_bias": (1, FREQUENT + HASHED)}


@dataclass
class Vocabulary:
    """Hashes of the frequent words (sorted), each token's class and log share of its class, and log counts of the hashed tokens.

    ``rank`` is each token's place when the tokens are sorted by class; those of class c are ``first[c]:first[c + 1]``.
    """

    hashes: np.ndarray
    token_class: np.ndarray
    log_share: np.ndarray
    class_share: np.ndarray
    log_hashed: np.ndarray
    rank: np.ndarray
    first: np.ndarray

    def tokens(self, hashes: np.ndarray) -> np.ndarray:
        rare = FREQUENT + (hashes % np.uint64(HASHED)).astype(np.int64)
        if not len(self.hashes):
            return rare
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, rare)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (s for b in batches for s in in_slices(b, "text")):
        word, n = np.unique(split(part["text"], LETTERS_DIGITS, lower=True).hash, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """Hash ``word`` and count ``n`` of every word of the corpus, as a stored table."""
    return cut_lineage(texts.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))


def build_vocabulary(texts: DataFrame, counts: DataFrame | None = None) -> Vocabulary:
    """Tokens and classes by the word counts of the corpus; FREQUENT + HASHED counts reach the driver."""
    counts = count_words(texts) if counts is None else counts
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas().sort_values("word", key=lambda w: w.to_numpy().view(np.uint64))
    # The remainder of the unsigned hash, as in Vocabulary.tokens: HASHED is a power of two.
    bucket = F.col("word").bitwiseAND(HASHED - 1).alias("bucket")
    n = np.ones(FREQUENT + HASHED)
    n[:len(top)] += top["n"].to_numpy(float)
    for row in counts.groupBy(bucket).agg(F.sum("n").alias("n")).collect():
        n[FREQUENT + row["bucket"]] += row["n"]
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    np.subtract.at(n, FREQUENT + (hashes % np.uint64(HASHED)).astype(np.int64), top["n"].to_numpy(float))
    log_hashed = np.log(np.maximum(n[FREQUENT:] - 1, 1))
    order = np.argsort(-n, kind="stable")
    token_class = np.empty(len(n), np.int64)
    token_class[order] = np.minimum(CLASSES - 1, np.cumsum(n[order]) / n.sum() * CLASSES).astype(np.int64)
    mass = np.bincount(token_class, n, CLASSES)
    return Vocabulary(hashes, token_class, np.log(n / mass[token_class]), np.maximum(mass, 1e-3) / n.sum(), log_hashed,
                      np.argsort(order), np.searchsorted(token_class[order], np.arange(CLASSES + 1)))


def first_weights(vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Weights that predict each class and token by its share of the corpus, with small random values inside."""
    random = np.random.default_rng(15)
    weights = {name: random.normal(0, 0.1, shape).astype(np.float32) for name, shape in SHAPES.items()}
    weights["outer"] *= 0
    weights["inner_bias"] *= 0
    weights["outer_bias"][0] = np.log(vocabulary.class_share)
    weights["members"] *= 0
    weights["members_bias"][0, vocabulary.rank] = vocabulary.log_share
    return weights


def _around(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Tokens on both sides of every place; the last token stands for what lies outside the text."""
    begin, end = np.repeat(first[:-1], np.diff(first)), np.repeat(first[1:], np.diff(first))
    place, out = np.arange(len(tokens)), np.full((len(tokens), 2 * SIDE), FREQUENT + HASHED)
    for k, step in enumerate([*range(-SIDE, 0), *range(1, SIDE + 1)]):
        inside = (place + step >= begin) & (place + step < end)
        out[inside, k] = tokens[place[inside] + step]
    return out


def _log_softmax(raw: np.ndarray) -> np.ndarray:
    """Log-probabilities down each column, in place; numpy reduces down long rows much faster than across short ones."""
    raw -= raw.max(0)
    raw -= np.log(np.exp(raw).sum(0))
    return raw


def _softmax(raw: np.ndarray) -> np.ndarray:
    """Probabilities down each column, in place."""
    raw -= raw.max(0)
    np.exp(raw, out=raw)
    raw /= raw.sum(0)
    return raw


def _class_scores(weights: dict[str, np.ndarray], around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs and hidden values at each place, and the scores of the classes (rows) there (columns)."""
    seen = weights["words"].take(around, 0).reshape(len(around), -1)
    hidden = seen @ weights["inner"]
    hidden += weights["inner_bias"]
    np.tanh(hidden, out=hidden)
    raw = weights["outer"].T @ hidden.T
    raw += weights["outer_bias"].T
    return seen, hidden, raw


def forward(weights: dict[str, np.ndarray], around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, hidden values and log-probabilities of the classes at each place."""
    seen, hidden, raw = _class_scores(weights, around)
    return seen, hidden, _log_softmax(raw).T


def _by_class(vocabulary: Vocabulary, tokens: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """An order of the places by class and, for each class with a choice of tokens, its places in that order and the ranks of its tokens."""
    classes = vocabulary.token_class[tokens]
    cuts, first = np.concatenate([[0], np.cumsum(np.bincount(classes, minlength=CLASSES))]).tolist(), vocabulary.first.tolist()
    return np.argsort(classes.astype(np.uint8), kind="stable"), [
        (slice(cuts[c], cuts[c + 1]), slice(first[c], first[c + 1])) for c in range(CLASSES) if cuts[c] < cuts[c + 1] and first[c] + 1 < first[c + 1]]


def _member_scores(weights: dict, hidden: np.ndarray, members: slice) -> np.ndarray:
    """Scores of the tokens of one class (rows) at places of that class (columns)."""
    raw = weights["members"][members] @ hidden.T
    raw += weights["members_bias"][0, members, None]
    return raw


def token_log_p(vocabulary: Vocabulary, weights: dict, around: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Log-probability of the token at each place, given those around it."""
    order, parts = _by_class(vocabulary, tokens)
    tokens, place = tokens[order], np.arange(len(tokens))
    _, hidden, log_p = forward(weights, around[order])
    rank, found = vocabulary.rank[tokens], log_p[place, vocabulary.token_class[tokens]].astype(float)
    for at, members in parts:
        found[at] += _log_softmax(_member_scores(weights, hidden[at], members))[rank[at] - members.start, place[: at.stop - at.start]]
    out = np.empty(len(tokens))
    out[order] = found
    return out


def train_step(vocabulary: Vocabulary, weights: dict, squares: dict, around: np.ndarray, tokens: np.ndarray) -> None:
    """One Adagrad step on the mean cross-entropy of class and token at the given places."""
    order, parts = _by_class(vocabulary, tokens)
    around, tokens, place = around[order], tokens[order], np.arange(len(tokens))
    seen, hidden, raw = _class_scores(weights, around)
    rank, error = vocabulary.rank[tokens], _softmax(raw)
    error[vocabulary.token_class[tokens], place] -= 1
    to_hidden = error.T @ weights["outer"].T
    to_members, to_bias = np.zeros_like(weights["members"]), np.zeros_like(weights["members_bias"])
    for at, members in parts:
        wrong = _softmax(_member_scores(weights, hidden[at], members))
        wrong[rank[at] - members.start, place[: at.stop - at.start]] -= 1
        to_hidden[at] += wrong.T @ weights["members"][members]
        np.matmul(wrong, hidden[at], out=to_members[members])
        wrong.sum(1, out=to_bias[0, members])
    inner_error = to_hidden * (1 - hidden ** 2)
    # Summed by bincount for one value of all words at a time, which is much faster than np.add.at over rows.
    to_seen = (weights["inner"] @ inner_error.T).reshape(2 * SIDE, WIDTH, -1)
    at, to_words = around.T.reshape(-1), np.empty_like(weights["words"])
    for k in range(WIDTH):
        to_words[:, k] = np.bincount(at, to_seen[:, k].reshape(-1), len(to_words))
    for name, gradient in (("words", to_words), ("inner", seen.T @ inner_error), ("inner_bias", inner_error.sum(0, keepdims=True)),
                           ("outer", hidden.T @ error.T), ("outer_bias", error.sum(1)[None]), ("members", to_members), ("members_bias", to_bias)):
        gradient /= len(tokens)
        squares[name] += gradient ** 2
        gradient *= STEP
        gradient /= np.sqrt(squares[name])
        weights[name] -= gradient


def _flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[name].reshape(-1) for name in SHAPES])


def _shaped(flat: np.ndarray) -> dict[str, np.ndarray]:
    sizes = [int(np.prod(shape)) for shape in SHAPES.values()]
    return {name: part.reshape(shape).astype(np.float32)
            for (name, shape), part in zip(SHAPES.items(), np.split(flat, np.cumsum(sizes)[:-1]))}


def _train(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, start = shared.value
        weights, seen = {k: v.copy() for k, v in start.items()}, 0
        squares = {k: np.full_like(v, 1e-6) for k, v in weights.items()}
        for part in (s for b in batches for s in in_slices(b, "text")):
            words = split(part["text"], LETTERS_DIGITS, lower=True)
            tokens = vocabulary.tokens(words.hash)
            around = _around(tokens, words.first)
            for low in range(0, len(tokens), PLACES):
                train_step(vocabulary, weights, squares, around[low: low + PLACES], tokens[low: low + PLACES])
            seen += len(tokens)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()]), pa.array([seen]),
                 pa.array([(_flat(weights).astype(np.float64) * seen).tobytes()], pa.binary())], ["task", "places", "total"])

    return run


def _add_up(copies: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(t.as_buffer()) for t in copies["total"])
    return pa.table({"task": copies["task"][:1], "places": [sum(copies["places"].to_pylist())],
                     "total": pa.array([total.tobytes()], pa.binary())})


def train_network(texts: DataFrame, vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Average of the networks that the tasks train; executors add the copies up to SUMS sums first."""
    start = first_weights(vocabulary)
    schema = "task long, places long, total binary"
    copies = texts.select("text").mapInArrow(_train(texts.sparkSession.sparkContext.broadcast((vocabulary, start))), schema)
    sums = copies.groupBy(F.col("task") % SUMS).applyInArrow(lambda _, t: _add_up(t), schema).collect()
    return _shaped(sum(np.frombuffer(s["total"]) for s in sums) / sum(s["places"] for s in sums)) if sums else start


def log_likelihoods(vocabulary: Vocabulary, weights: dict[str, np.ndarray], texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Number of words of each text, and the summed log-probability of each word given those around it.

    The log counts of words without a token of their own are still to be added:
    the text, hash and number of these words follow.
    """
    words = split(texts, LETTERS_DIGITS, lower=True)
    tokens = vocabulary.tokens(words.hash)
    around, log_p = _around(tokens, words.first), np.zeros(len(tokens))
    for low in range(0, len(tokens), 8192):
        log_p[low: low + 8192] = token_log_p(vocabulary, weights, around[low: low + 8192], tokens[low: low + 8192])
    rare = np.flatnonzero(tokens >= FREQUENT)
    log_p[rare] -= vocabulary.log_hashed[tokens[rare] - FREQUENT]
    text, word = words.text_of_word()[rare], words.hash[rare]
    _, at, times = np.unique(mix(word + mix(text.astype(np.uint64))), return_index=True, return_counts=True)
    return np.diff(words.first), np.diff(np.concatenate([[0.0], np.cumsum(log_p)])[words.first]), text[at], word[at], times


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on all texts and score each: the id column, ``n_tokens``, ``log_prob`` (natural, summed) and ``perplexity``."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = count_words(texts)
    vocabulary = build_vocabulary(texts, counts)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, train_network(texts, vocabulary)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and one for each of its words whose count is to be looked up."""
        for part in (s for b in batches for s in in_slices(b, "text")):
            n, log_p, text, word, times = log_likelihoods(*shared.value, part["text"])
            row, none = part["row"].to_numpy(), np.zeros(len(word), np.int64)
            # A text's own row looks up a hash of its number, so that these rows spread evenly.
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([row, row[text]])), pa.concat_arrays([part["id"], pa.nulls(len(word), part["id"].type)]),
                 pa.array(np.concatenate([n, none])), pa.array(np.concatenate([log_p, none])),
                 pa.array(np.concatenate([mix(row.astype(np.uint64)), word]).view(np.int64)),
                 pa.array(np.concatenate([np.zeros(len(row), np.int64), times]))],
                ["row", "id", "n_tokens", "log_prob", "word", "times"])

    kind = texts.schema["id"].dataType.simpleString()
    found = texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        run, f"row long, id {kind}, n_tokens long, log_prob double, word long, times long")
    return found.join(counts, "word", "left").groupBy("row").agg(
        F.first("id", ignorenulls=True).alias(id_col), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("log_prob") + F.col("times") * F.log(F.coalesce("n", F.lit(1)))).alias("log_prob")).select(
        id_col, "n_tokens", "log_prob",
        F.when(F.col("n_tokens") > 0, F.exp(-F.col("log_prob") / F.col("n_tokens"))).alias("perplexity"))


def likelihood_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on all of them."""
    return score_texts(tables.read(spark, base_dir, "documents"))
