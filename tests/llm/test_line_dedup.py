import random

from tripkit.llm.line_dedup import remove_repeated_lines

SCHEMA = "doc_id long, text string, n_lines string, id long"


def cleaned(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA)
    return sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_removed"]) for r in remove_repeated_lines(docs, **options).collect()), key=str)


def test_later_occurrences_go_as_whole_passages(spark):
    passage = "one\ntwo\nthree\nfour"
    rows = [(2, f"start\n{passage}\nend"), (1, f"{passage}"), (3, f"two\nthree\n\nfour\nown\none\ntwo"), (4, "one\ntwo"), (5, "a\nb\nc\na\nb\nc\n\nd")]
    assert cleaned(spark, rows) == [
        (1, passage, 4, 0),
        (2, "start\nend", 6, 4),
        (3, "own\none\ntwo", 6, 3),
        (4, "one\ntwo", 2, 0),
        (5, "a\nb\nc\nd", 7, 3),
    ]


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n\n \n"), (4, "a\nb\nc"), (4, "a\nb\nc"), (None, "a\nb\nc"), (9, "a\nb\nc")]
    assert cleaned(spark, rows) == [
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, " \n\n \n", 0, 0),
        (4, "", 3, 3),
        (4, "", 3, 3),
        (9, "", 3, 3),
        (None, "a\nb\nc", 3, 0),
    ]
    assert cleaned(spark, []) == []


def test_a_text_of_many_repeated_lines(spark):
    text = "\n".join(["x", "y", "z"] * 20_000)
    assert cleaned(spark, [(1, text)]) == [(1, "x\ny\nz", 60_000, 59_997)]


def test_long_passages_on_one_or_two_lines(spark):
    sentence = lambda name, n: " ".join(f"{name}{i}" for i in range(n)) + "."
    long, short = sentence("a", 60), sentence("b", 9)
    halves = f"{sentence('c', 30)}\n{sentence('d', 25)}"
    rows = [
        (1, f"{long}  {short}"),
        (2, f"Own start. {long} {short} Own  end.\nlast"),
        (3, f"{long} {short}"),
        (4, halves),
        (5, f"x\n{halves}\n{short}"),
        (6, short),
    ]
    assert cleaned(spark, rows) == [
        (1, f"{long}  {short}", 1, 0),
        (2, "Own start. Own  end.\nlast", 2, 0),
        (3, "", 1, 1),
        (4, halves, 2, 0),
        (5, f"x\n{short}", 4, 2),
        (6, short, 1, 0),
    ]


def plain_windows(text):
    """All windows of a text, as words, and the parts they cover; written out part by part."""
    parts, lines = [], 0
    for line in text.split("\n"):
        words = line.split()
        start = 0
        for k, word in enumerate(words, 1):
            ends = word.rstrip("\"')]").endswith((".", "!", "?")) and len(word) - len(word.rstrip("\"')]")) <= 2
            if ends or k == len(words):
                parts.append({"words": words[start:k], "opens": start == 0, "sentence": ends, "line": lines})
                start = k
        lines += bool(words)
    if parts:
        parts[-1]["sentence"] = True
    count = len(parts)
    words = lambda a, b: tuple(w for p in parts[a : b + 1] for w in p["words"])
    ends_line = lambda b: b + 1 == count or parts[b + 1]["opens"]
    found = set()
    for a in range(count):
        runs = [b for b in range(a, count) if len(words(a, b)) >= 50]
        found |= {(a, b) for b in [*runs[:1], *[b for b in runs if parts[b]["sentence"]][:1]]}
        back = [b for b in range(a, -1, -1) if len(words(b, a)) >= 50]
        found |= {(b, a) for b in [*back[:1], *[b for b in back if b == 0 or parts[b - 1]["sentence"]][:1]]}
        if parts[a]["opens"]:
            found |= {(a, b) for b in range(a, count) if ends_line(b) and parts[b]["line"] == parts[a]["line"] + 2}
    return parts, {(a, b): words(a, b) for a, b in found}


def plain_removal(rows):
    """Words left in each text, by comparing all windows."""
    cut = {i: plain_windows(text) for i, text in rows}
    first = {}
    for i in sorted(cut):
        for (a, b), words in sorted(cut[i][1].items()):
            first.setdefault(words, (i, a))
    left = {}
    for i, (parts, windows) in cut.items():
        gone = {k for (a, b), words in windows.items() if first[words] != (i, a) for k in range(a, b + 1)}
        left[i] = [w for k, p in enumerate(parts) if k not in gone for w in p["words"]]
    return left


def test_equals_a_comparison_of_all_windows(spark):
    rng = random.Random(11)
    sentences = [" ".join(f"w{rng.randrange(40)}" for _ in range(rng.choice([1, 3, 8, 20, 55]))) + rng.choice([".", "!", ".)", "", '."']) for _ in range(12)]
    rows = [(i, "".join(rng.choice(sentences) + rng.choice([" ", " ", "\n", "\n\n", "  "]) for _ in range(rng.randrange(1, 14)))) for i in range(120)]
    found = {i: text.split() for i, text, _, _ in cleaned(spark, rows)}
    assert found == plain_removal(rows)


def test_line_breaks_hide_no_long_passage(spark):
    words = [f"w{i}" + "." * (i % 15 == 14) for i in range(135)]
    wrapped = "\n".join(" ".join(words[i : i + 45]) for i in range(0, 135, 45))
    narrow = "\n".join(" ".join(words[i : i + 11]) for i in range(0, 135, 11))
    rows = [(1, wrapped), (2, " ".join(words)), (3, "Own start.\n" + narrow + "\nOwn end.")]
    assert [(i, text) for i, text, _, _ in cleaned(spark, rows)] == [(1, wrapped), (2, ""), (3, "Own start.\nOwn end.")]
