import re
from collections import Counter

from tripkit.llm.quality import judge, keep_good

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, kept int"


def expected(text):
    """The counts by their definitions, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_and_verdicts(spark, data_root):
    texts = [r["text"] for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    texts += [None, "", " \n ", "a b c a b c", "a a a a", "x y \x1c é\n\nz\nz\n z", "#|# " * 80]
    rows = [(i, t, "en" if i % 3 else None, "s" if i % 2 else None, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: r for r in judge(docs).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        counts = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert counts == expected(text), repr(text)[:80]
        assert r["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r["kept"] and r["base_failed"])
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in found.items() if r["kept"]}


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert judge(none).collect() == [] and keep_good(none).collect() == []
