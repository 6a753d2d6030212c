"""The manifest against a tree built plainly in Python."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import manifest

from .conftest import documents


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and the siblings on each leaf's way up."""
    paths, owners, level = [[] for _ in digests], [[i] for i in range(len(digests))], digests
    while len(level) > 1:
        runs = [range(k, min(k + 16, len(level))) for k in range(0, len(level), 16)]
        for run in runs:
            for k in run:
                for leaf in owners[k]:
                    paths[leaf].append(("".join(level[run.start:k]), "".join(level[k + 1:run.stop])))
        owners = [[leaf for k in run for leaf in owners[k]] for run in runs]
        level = [_hash("".join(level[run.start:run.stop])) for run in runs]
    return level[0], paths


def _expected(rows, change):
    """(id, leaf, subroot, root, path, folded root) of each (id, source, text)."""
    sources = defaultdict(list)
    for i, source, text in rows:
        sources[source].append((i is not None, i or 0, _leaf(i, source, text), _leaf(i, source, change(text)), i))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: _tree([x[2] for x in sorted(sources[name])]) for name in names}
    root, above = _tree([trees[name][0] for name in names])
    for k, name in enumerate(names):
        for (_, _, leaf, found, i), own in zip(sorted(sources[name]), trees[name][1]):
            path = own + above[k]
            for left, right in path:
                found = _hash(left + found + right)
            yield i, leaf, trees[name][0], root, path, found


@pytest.mark.parametrize("sizes", [[1], [17], [1, 16, 300, 2], [3] * 20])
def test_manifest_equals_a_plain_tree(spark, sizes):
    names = [None, "", "b", "é", *(f"s{k}" for k in range(20))]
    rows = [(1000 * k + j, names[k], None if j % 7 == 3 else f"Text É {j}") for k, n in enumerate(sizes) for j in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("position", F.lit("x"))
    upper = F.translate("text", "T", "t")
    got = manifest.merkle_manifest(table, ["doc_id", "source", "text"], seen={"text": upper}).collect()
    found = {(r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path)), r.folded_root) for r in got}
    want = {(i, leaf, sub, root, tuple(path), folded)
            for i, leaf, sub, root, path, folded in _expected(rows, lambda t: t and t.replace("T", "t"))}
    assert len(got) == len(rows) and found == want
    assert all(r.verified == (r.root == r.folded_root) for r in got)
    assert {r.doc_id for r in got if r.verified} == {i for i, _, text in rows if text is None}


def test_manifest_of_odd_rows(spark, odd_rows):
    docs = documents(spark, odd_rows)
    got = manifest.merkle_manifest(docs, ["doc_id", "text"], source_col="kept").collect()
    assert len(got) == len(odd_rows) and all(r.verified for r in got)
    assert len({r.leaf for r in got}) == len(odd_rows) - 1
    assert manifest.merkle_manifest(docs.limit(0), ["doc_id", "text"], source_col="kept").count() == 0
