import random
import re

from tripkit.llm import similarity
from tripkit.llm.components import connected_components
from tripkit.llm.similarity import near_duplicates

SCHEMA = "doc_id long, text string, id string, n double"


def expected(rows, percent, size):
    """All pairs compared, as plain Python sets."""
    sets = {}
    for key, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[key] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if sets[a] and sets[b] and group[a] < group[b] and 100 * common >= percent * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    return {k: (len(s), group[k]) for k, s in sets.items()}


def result(spark, rows, **options):
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), **options).collect()
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found}


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "Zé"]
    rows = []
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([3, 12, 60, 200]))
        for _ in range(rng.choice([1, 2, 8])):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary).upper()
            rows.append((rng.randrange(10**6) * 100 + len(rows), rng.choice([" ", "\n", " \t"]).join(copy), "x", None))
    for percent, size in ((85, 4), (80, 5), (60, 2)):
        assert result(spark, rows, percent=percent, size=size) == expected(rows, percent, size)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (2, "", None, None), (3, " \n", None, None), (4, "One two", None, None), (5, "one  TWO", None, None), (6, "one", None, None)]
    assert result(spark, rows) == {1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (1, 6)}
    assert result(spark, []) == {}
    repeated = near_duplicates(spark.createDataFrame([rows[3], rows[3], (None, "one two", None, None), (None, "else", None, None)], SCHEMA))
    assert sorted(map(tuple, repeated.collect()), key=str) == [(4, 1, 4), (4, 1, 4), (None, 1, 4), (None, 1, None)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 5), (3, 2), (2, 3), (None, 7)], "x long, y long")
    found = {tuple(r) for r in connected_components(links).collect()}
    assert found == {(i, 10) for i in range(11, 61)} | {(3, 2)}


def test_settled_clusters_are_not_searched(spark):
    """Of two clusters, only the one with a document outside its largest component is searched again."""
    edges = lambda pairs: spark.createDataFrame(pairs, "node long, component long")
    clusters = edges([(i, 0) for i in range(1, 1500)] + [(i, 2000) for i in range(2001, 3500)])
    found = similarity._unsettled(clusters, edges([(i, 0) for i in range(1, 1500)])).where("cluster = 0")
    assert found.isEmpty()
    known = edges([(i, 0) for i in range(1, 1500)] + [(i, 2000) for i in range(2001, 3499)])
    rows = similarity._unsettled(clusters, known).collect()
    assert len(rows) == 1500 and {r["cluster"] for r in rows} == {2000}
    # Each settled document meets one block, that of the single other document.
    assert {(r["block"] > 0, r["partners"]) for r in rows if r["id"] != 3499} == {(True, 1)}
    assert [(r["block"], r["partners"]) for r in rows if r["id"] == 3499] == [(0, 4)]


def test_blocks_of_large_clusters_find_all_links(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_DOCUMENTS", 3)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(40):
        copy = list(base)
        for _ in range(rng.choice([0, 1, 2, 3, 4])):
            copy[rng.randrange(60)] = f"x{rng.randrange(9)}"
        rows.append((i, " ".join(copy), None, None))
    assert result(spark, rows, percent=85, size=4) == expected(rows, 85, 4)
