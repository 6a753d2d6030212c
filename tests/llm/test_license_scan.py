"""Licence places against a plain search, and notices in built texts."""

import random
import re

from pyspark.sql import functions as F

from tallyframe.llm import license_scan
from tallyframe.llm.license_scan import NAMES, NOTICES, Notice

from .conftest import documents

NOT_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_names_stand_where_a_plain_search_finds_them(spark):
    rng = random.Random(12)
    parts = ["gnu", "general", "public", "License", "apache", "CC", "by", "mit", "ähnlich", "cc by", "MIT License", "GNU General Public License"]
    rows = [(k, rng.choice([" ", ", ", "-"]).join(rng.choice(parts) for _ in range(rng.randrange(30)))) for k in range(300)]
    docs = documents(spark, rows)
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs, license_scan.build_index(docs, NAMES)).collect()}
    phrases = [(k, notice.text.strip("[]").split()) for k, notice in enumerate(NAMES)]
    for i, text in rows:
        words = NOT_ASCII_PUNCTUATION.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        want = [(at, k, at + len(p)) for at in range(len(words)) for k, p in phrases if words[at:at + len(p)] == p]
        assert [(m.first_word, m.notice, m.end_word) for m in got[i].matches] == want and got[i].n_words == len(words)


def test_notices_need_their_key_phrases_in_place(spark):
    mit = next(notice.text for notice in NOTICES if notice.label == "mit")
    whole = re.sub(r"[\[\]]", "", mit)
    first, second = re.findall(r"\[(.*?)\]", mit)
    far = " filler" * 60
    rows = [(1, f"Copyright (c) Somebody.\n{whole}."), (2, first), (3, f"{first}{far} {second}"), (4, f"{second} {first}"),
            (5, whole.replace("and associated documentation files", "and all of its many documentation files")), (6, "free of charge" * 3)]
    docs = documents(spark, rows)
    got = {r.doc_id: r.matches for r in license_scan.scan_licenses(docs, license_scan.build_index(docs)).collect()}
    assert {i for i, found in got.items() if found} == {1, 5}
    assert got[1][0].label == "mit" and got[1][0].first_word == 3 and got[1][0].score == 1.0 and 0.5 < got[5][0].score < 1.0


def test_phrases_do_not_cross_texts_and_odd_rows_pass(spark, odd_rows):
    docs = documents(spark, [(20, "mit"), (21, "license apache"), (22, "license"), *odd_rows]).coalesce(1)
    got = license_scan.scan_licenses(docs, license_scan.build_index(docs))
    assert got.count() == len(odd_rows) + 3 and got.where(F.size("matches") > 0).count() == 0
    index = license_scan.build_index(docs.limit(0), [Notice("x", "[mit license]")])
    assert license_scan.scan_licenses(docs.limit(0), index).count() == 0
