import numpy as np

from tripkit.llm.licenses import EDGES, TEMPLATES, align, find_licenses, winnow

SCHEMA = "doc_id long, text string, license string, start int"


def found(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    return sorted((r["doc_id"], r["license"], round(r["coverage"], 2), r["start"], r["end"]) for r in find_licenses(docs, **options).collect())


def test_notices_are_found_with_their_places(spark):
    mit = TEMPLATES["MIT"]
    changed = mit.replace("any person", "every single person").replace("merge, ", "").upper()
    texts = ["It says: released under the MIT license! And more", None, "", "one two", f"x y\n{mit}\n\nAll rights reserved.", changed, "licensed under CC BY-NC 4.0. Licensed under CC BY 4.0."]
    n = len(mit.split())
    assert found(spark, texts) == [
        (0, "MIT-notice", 1.0, 2, 7),
        (4, "MIT", 1.0, 2, 2 + n),
        (4, "all-rights-reserved", 1.0, 2 + n, 5 + n),
        (5, "MIT", round((n - 2) / n, 2), 0, n),
        (6, "CC-BY-NC-notice", 1.0, 0, 5),
        (6, "CC-BY-notice", 1.0, 5, 10),
    ]
    assert found(spark, []) == [] and found(spark, texts, templates={}) == []


def test_every_template_finds_itself(spark):
    assert [(r[1], r[2]) for r in found(spark, list(TEMPLATES.values()))] == [(name, 1.0) for name in TEMPLATES]


def test_alignment_equals_a_full_table():
    rng = np.random.default_rng(4)
    for _ in range(30):
        a, b = rng.integers(0, 4, 9).astype(np.uint64), rng.integers(0, 4, 9).astype(np.uint64)
        table = np.zeros((10, 10), int)
        for i in range(9):
            for j in range(9):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert align(a, b, 0, band=10)[0] == table[-1, -1]
    assert set(winnow(np.arange(20, dtype=np.uint64)).values()) <= set(range(18))


def common_words(a, b):
    """Length of the longest common sequence, by the full table."""
    best = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(best[j] + 1 if x == y else max(best[j + 1], row[j]))
        best = row
    return best[-1]


def test_coverage_equals_a_plain_search(spark):
    """Commented, numbered, halved and changed licence texts, each compared with its whole template."""
    rng = np.random.default_rng(7)
    plain = lambda text: [w.strip(EDGES) for w in text.lower().split()]
    texts, expected = [], []
    for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "LGPL-2.1", "Apache-2.0"):
        words = TEMPLATES[name].split()
        commented = "\n".join(f"{k} # " + " ".join(words[k : k + 11]) for k in range(0, len(words), 11))
        changed = " ".join("changed" if rng.random() < 0.05 else w for w in words)
        for text in (commented, changed, " ".join(words[: len(words) // 2])):
            expected.append((len(texts), name, round(common_words(plain(TEMPLATES[name]), plain(text)) / len(words), 2)))
            texts.append(text)
    rows = found(spark, texts, least_coverage=0.4)
    best = {(r[0], r[1]): r[2] for r in rows}
    # Halves of the two BSD licences are the same up to the third clause.
    assert [e for e in expected if best.get(e[:2]) != e[2] and not (e[1].startswith("BSD") and e[0] % 3 == 2)] == []
    halves = [r[2] for r in rows if r[0] % 3 == 2]
    assert all(0.45 <= share <= 0.62 for share in halves)
    # Half a licence is none, but the first half of the Apache header holds the whole short notice.
    whole = {(i, name) for i, name, _ in expected if i % 3 != 2}
    assert {r[:2] for r in found(spark, texts)} == whole | {(20, "Apache-2.0-notice")}
