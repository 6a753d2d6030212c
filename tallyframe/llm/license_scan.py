"""Licence notices in texts, found through a positional index of rare words.

A notice is a text with key phrases, all of which must stand in a document at
about their relative positions. The documents first tell how rare each word of
the notices is. Then each phrase is looked up by its rarest word: every place of
that word suggests a start of the phrase, and the postings of the next rarest
words are intersected with it by relative position until the phrase is complete.
Common words are therefore never looked up where the rare ones are missing.

Defined results: a null text has no words; overlapping places count one by one;
rows that repeat an id are scanned one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import tables
from tallyframe.llm.words import LETTERS_DIGITS, in_slices, split

#: Words by which a later key phrase may stand off its place in the notice, for names and numbers filled in.
DRIFT = 12


@dataclass(frozen=True)
class Notice:
    """A licence notice; its key phrases stand in square brackets."""

    label: str
    text: str
    words: np.ndarray = field(init=False, repr=False, compare=False)
    phrases: list[tuple[int, np.ndarray]] = field(init=False, repr=False, compare=False)

    def __post_init__(self):
        pieces = re.split(r"[\[\]]", self.text)
        hashes = [split(pa.array([piece]), LETTERS_DIGITS, lower=True).hash for piece in pieces]
        starts = np.cumsum([0, *map(len, hashes)])
        object.__setattr__(self, "words", np.concatenate(hashes))
        object.__setattr__(self, "phrases", [(int(starts[k]), hashes[k]) for k in range(1, len(pieces), 2)])


#: Short phrases that name a licence.
NAMES = [
    Notice("gpl", "[gnu general public license]"),
    Notice("apache", "[apache license]"),
    Notice("cc-by", "[cc by]"),
    Notice("mit", "[mit license]"),
]

#: Exact versions of licences, and the wording of notices that don't name theirs.
NOTICES = [
    Notice("gpl-2.0", "[gnu general public license version 2]"),
    Notice("gpl-3.0", "[gnu general public license version 3]"),
    Notice("gpl", "This program is [free software you can redistribute it and or modify it under the terms of the gnu]"),
    Notice("lgpl", "[gnu lesser general public license]"),
    Notice("agpl", "[gnu affero general public license]"),
    Notice("apache-2.0", "[apache license version 2 0]"),
    Notice("mpl-2.0", "[mozilla public license v 2 0]"),
    Notice("mpl-2.0", "[mozilla public license version 2 0]"),
    Notice("epl", "[eclipse public license]"),
    Notice("cc-by-sa", "[cc by sa]"),
    Notice("cc-by-nc", "[cc by nc]"),
    Notice("cc-by-nd", "[cc by nd]"),
    Notice("cc-by-nc-sa", "[cc by nc sa]"),
    Notice("cc-by-nc-nd", "[cc by nc nd]"),
    Notice("cc0", "[cc0 1 0]"),
    Notice("cc-by", "[creative commons attribution] 4.0 international [license]"),
    Notice("mit", "[Permission is hereby granted, free of charge, to any person obtaining a copy] of this software and associated "
                  "documentation files (the \"Software\"), [to deal in the Software without restriction]"),
    Notice("bsd", "[Redistribution and use in source and binary forms, with or without modification, are permitted] provided that "
                  "the following conditions are met: [Redistributions of source code must retain the above copyright notice]"),
    Notice("isc", "[Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee] is hereby granted"),
    Notice("unlicense", "This is [free and unencumbered software released into the public domain]"),
]


@dataclass
class NoticeIndex:
    """The notices' distinct words (hashes, sorted) and how rare each is in the documents."""

    notices: Sequence[Notice]
    words: np.ndarray
    rarity: np.ndarray

    def postings(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of licence words in a batch, and which words stand there."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        places = np.flatnonzero(self.words[at] == hashes)
        return places, at[places]

    def _starts(self, phrase: np.ndarray, places_of: list[np.ndarray], hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """First words of all places of a phrase, by its rarest word first."""
        known = np.searchsorted(self.words, phrase)
        order = np.argsort(-self.rarity[known], kind="stable")
        starts = places_of[known[order[0]]] - order[0]
        starts = starts[(starts >= 0) & (starts + len(phrase) <= len(hashes))]
        for offset in order[1:]:
            starts = starts[hashes[starts + offset] == phrase[offset]]
        return starts[ends[starts] >= starts + len(phrase)]

    def find(self, words) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """First words, end words and scores of each notice's places in a batch of texts."""
        places, which = self.postings(words.hash)
        order = np.argsort(which, kind="stable")
        places_of = np.split(places[order], np.searchsorted(which[order], np.arange(1, len(self.words))))
        ends = np.repeat(words.first[1:], np.diff(words.first))
        return [self._places(notice, places_of, words.hash, ends) for notice in self.notices]

    def _places(self, notice, places_of, hashes, ends) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        (origin, phrase), *later = notice.phrases
        starts = self._starts(phrase, places_of, hashes, ends)
        upto = starts + len(phrase)
        for offset, phrase in later:
            if not len(starts):
                break
            found = self._starts(phrase, places_of, hashes, ends)
            near = np.searchsorted(found, starts + offset - origin - DRIFT)
            at = np.append(found, len(hashes) + DRIFT)[near]
            fits = (at <= starts + offset - origin + DRIFT) & (at < ends[starts])
            starts, upto = starts[fits], at[fits] + len(phrase)
        if notice.text[0] == "[" and notice.text[-1] == "]" and not later:
            return starts, upto, np.ones(len(starts))
        weight = self.rarity[np.searchsorted(self.words, notice.words)]
        around = [hashes[max(0, a - origin - DRIFT): b + len(notice.words) - origin] for a, b in zip(starts, upto)]
        share = [weight[np.isin(notice.words, near)].sum() / weight.sum() for near in around]
        return starts, upto, np.array(share, float)


def _count(index: NoticeIndex):
    """Number of documents that hold each licence word, once for each task; word -1 counts documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(index.words) + 1, np.int64)
        for part in (s for b in batches for s in in_slices(b, "text")):
            words = split(part["text"], LETTERS_DIGITS, lower=True)
            places, which = index.postings(words.hash)
            pairs = np.unique(words.text_of_word()[places] * len(index.words) + which)
            n[:-1] += np.bincount(pairs % len(index.words), minlength=len(index.words))
            n[-1] += len(part)
        yield pa.RecordBatch.from_arrays([pa.array([*range(len(index.words)), -1]), pa.array(n)], ["word", "n"])

    return run


def build_index(docs: DataFrame, notices: Sequence[Notice] = (*NAMES, *NOTICES), text_col: str = "text") -> NoticeIndex:
    """Index the notices' words by how few documents hold them."""
    words = np.unique(np.concatenate([notice.words for notice in notices]))
    index = NoticeIndex(notices, words, np.ones(len(words)))
    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(_count(index), "word long, n long").groupBy("word").agg(F.sum("n"))
    found = dict(counts.collect())
    held = np.array([found.get(k, 0) for k in range(len(words))])
    return NoticeIndex(notices, words, np.log((found.get(-1, 0) + 1) / (held + 0.5)) + 1e-9)


_MATCHES = pa.struct([("notice", pa.int32()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("score", pa.float64())])


def _scan(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in in_slices(b, "text")):
            words = split(part["text"], LETTERS_DIGITS, lower=True)
            found = shared.value.find(words)
            notice = np.repeat(np.arange(len(found), dtype=np.int32), [len(starts) for starts, *_ in found])
            starts, ends, scores = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((notice, starts))
            starts, ends = starts[order], ends[order]
            cuts = np.searchsorted(starts, words.first)
            text_begin = np.repeat(words.first[:-1], np.diff(cuts))
            matches = pa.StructArray.from_arrays(
                [pa.array(notice[order]), pa.array(starts - text_begin), pa.array(ends - text_begin), pa.array(scores[order])],
                fields=list(_MATCHES))
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), matches)],
                ["id", "n_words", "matches"])

    return run


def scan_licenses(docs: DataFrame, index: NoticeIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find all notices in every text.

    Returns the id column, ``n_words`` and ``matches``: the notice (its number in
    the index), its ``label``, first word and end word in the text, and the share
    of the notice's words found there, weighted by rarity.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    labels = F.array(*[F.lit(notice.label) for notice in index.notices])
    found = texts.mapInArrow(_scan(docs.sparkSession.sparkContext.broadcast(index)), f"id {kind}, n_words long, "
                             "matches array<struct<notice: int, first_word: long, end_word: long, score: double>>")
    return found.select(F.col("id").alias(id_col), "n_words",
                        F.transform("matches", lambda m: m.withField("label", labels[m["notice"]])).alias("matches"))


def _labels(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")


def license_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that every document names or states, and the places where the short names stand."""
    docs = tables.read(spark, base_dir, "documents")
    names = F.filter("matches", lambda m: m["notice"] < len(NAMES))
    starts = F.transform("names", lambda m: m["first_word"])
    return scan_licenses(docs, build_index(docs)).withColumn("names", names).select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), _labels(F.col("names")).alias("base_labels"), _labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"))
