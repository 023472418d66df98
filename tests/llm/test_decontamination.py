import random
import re

from tripkit.llm.decontamination import benchmark_hits, proximity_matches
from tripkit.llm.jobs import benchmark_overlap

DOCS, ITEMS = "doc_id long, text string, items int, window string", "item_id long, text string, term string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, size=10):
    out = {}
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            terms = words(passage)
            for i in range(max(1, len(terms) - size + 1)) if terms else ():
                window = terms[i : i + size]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item))
        out[doc] = (len(own), len(hit), sorted(found))
    return out


def result(spark, docs, items, **options):
    d = spark.createDataFrame([(*r, 1, "w") for r in docs], DOCS)
    b = spark.createDataFrame([(*r, "t") for r in items], ITEMS)
    return {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in benchmark_hits(d, b, **options).collect()}


def test_equals_plain_search(spark):
    rng = random.Random(3)
    vocabulary = ["the", "of", "É", "é", "Über", "x1"] + [f"term{i}" for i in range(40)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 9, 10, 11, 30])))) for i in range(12)]
    docs = []
    for i in range(60):
        text = rng.choices(vocabulary, k=rng.choice([0, 5, 80]))
        for _ in range(rng.choice([0, 1, 3])):
            passage = rng.choice(items)[1].split()
            text += passage[rng.choice([0, 0, 4]) :] + rng.choices(vocabulary, k=2)
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(w.upper() if rng.random() < 0.3 and w.isascii() else w for w in text) + rng.choice(["", "."])))
    assert result(spark, docs, items) == expected(docs, items)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "..."), (4, "a b"), (None, "a b c"), (5, "a " * 50_000)]
    items = [(1, None), (2, "!"), (3, "A b"), (3, "A b"), (10, "b"), (7, "a " * 12)]
    found = result(spark, docs, items)
    assert found == {1: (0, 0, []), 2: (0, 0, []), 3: (0, 0, []), 4: (2, 2, ["10", "3"]), None: (3, 2, ["10", "3"]), 5: (50_000, 50_000, ["7"])}
    assert result(spark, docs[3:4], []) == {4: (2, 0, [])}
    assert result(spark, [], items) == {}


def test_reworded_passages_are_near(spark):
    passage = "the quick red fox ran over lazy sleeping dogs today"
    reworded = "so the quick red fox then ran over some lazy sleeping dogs"
    docs = spark.createDataFrame([(1, reworded), (2, "the fox " + "the " * 40), (3, "fox")], "doc_id long, text string")
    items = spark.createDataFrame([(5, passage), (6, None)], "item_id long, text string")
    assert {(r["doc_id"], *r["items"]) for r in proximity_matches(docs, items).collect()} == {(1, 5)}


def test_overlap_reports_reworded_passages(spark, tmp_path):
    passage = [f"term{i}" for i in range(30)]
    reworded = " ".join("other" if i % 10 == 5 else w for i, w in enumerate(passage))
    spark.createDataFrame([(1, reworded), (2, " ".join(passage)), (3, "none of it"), (None, reworded)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, " ".join(passage))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: (r["n_hit"], r["contaminated"], r["n_near_items"]) for r in benchmark_overlap(spark, str(tmp_path)).collect()}
    assert found == {1: (0, False, 1), 2: (30, True, 1), 3: (0, False, 0), None: (0, False, 1)}


def in_order(a, b):
    best = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(best[j] + 1 if x == y else max(best[j + 1], row[j]))
        best = row
    return best[-1]


def test_ordinary_text_is_not_near(spark):
    """Texts of common words share rare terms with the passages, but not their order."""
    rng = random.Random(6)
    common = "the of and to in a is that for it as was with be by on not he his but".split()
    rare = [f"name{i}" for i in range(30)]
    text = lambda n: [rng.choice(rare) if rng.random() < 0.15 else rng.choice(common) for _ in range(n)]
    items = [(i, text(30)) for i in range(8)]
    docs = [(i, text(300)) for i in range(40)]
    for i, (_, passage) in enumerate(items):
        docs.append((100 + i, text(50) + ["changed" if k % 10 == 4 else w for k, w in enumerate(passage)] + text(50)))
    d = spark.createDataFrame([(i, " ".join(t)) for i, t in docs], "doc_id long, text string")
    b = spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string")
    found = {(r["doc_id"], i) for r in proximity_matches(d, b).collect() for i in r["items"]}
    texts, passages = dict(docs), dict(items)
    for doc, item in found:
        own, passage = texts[doc], passages[item]
        assert any(in_order(passage[i : i + 10], own[at : at + 20]) >= 8 for i in range(21) for at in range(len(own)))
    assert {(100 + i, i) for i in range(8)} <= found
    assert {r["doc_id"]: set(r["near_items"]) for r in benchmark_hits(d, b, slack=5).collect()} == {
        doc: {str(i) for other, i in found if other == doc} for doc, _ in docs
    }
