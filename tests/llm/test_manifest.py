"""The dataset manifest against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tripkit.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, digest string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text=None):
    row = [*row[:4], row[4] if text is None else text]
    return sha(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def rise(nodes):
    """Levels from ``nodes`` to the top."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def way_up(levels, at):
    found = []
    for nodes in levels[:-1]:
        start = at - at % 3
        found.append((nodes[start:at], nodes[at + 1 : start + 3]))
        at //= 3
    return found


def expected(rows, changed):
    """All results, from whole trees in memory."""
    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0], leaf(r))) for s in names}
    trees = {s: rise([leaf(r) for r in members[s]]) for s in names}
    top = rise([trees[s][-1][0] for s in names])
    found = []
    for k, s in enumerate(names):
        for at, row in enumerate(members[s]):
            path = way_up(trees[s], at) + way_up(top, k)
            digest = leaf(row, changed(row))
            for left, right in path:
                digest = sha(*left, digest, *right)
            proof = sha(*("".join(left + right) for left, right in path))
            found.append((row[0], leaf(row), trees[s][-1][0], top[-1][0], proof, digest, digest == top[-1][0]))
    return sorted(found, key=str)


def rows_for(sizes):
    rows = []
    for source, size in sizes.items():
        rows += [(len(rows) + i, source, None if i % 3 else "en", i, None if i % 7 == 1 else f"line {i}\nnext é", "clash") for i in range(size)]
    return rows


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_equals_whole_trees(spark, levels):
    rows = rows_for({"b": 100, None: 4, "a": 1, "é": 27, "": 10, "c": 28, "-": 9, "d": 2, "e": 3, "f": 5, "g": 1})
    rows += [(None, "b", "en", 1, "without id", None), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    received = {"text": F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))}
    found = manifest.verify(manifest.build_manifest(docs, received, levels=levels))
    changed = lambda row: row[4].replace("\n", "") if row[4] and row[0] is not None and row[0] % 2 == 0 else None
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, changed)


def test_small_tables(spark):
    docs = spark.createDataFrame([(5, None, None, None, None, None)], SCHEMA)
    only = manifest.verify(manifest.build_manifest(docs)).first()
    assert only["leaf"] == only["subroot"] == only["root"] == sha("1:5----") and only["verified"]
    assert manifest.verify(manifest.build_manifest(docs.limit(0))).count() == 0
