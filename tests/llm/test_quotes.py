import random

from tripkit.llm.quotes import link_quotes

SCHEMA = "message_id long, sent int, text string, topic string, id string, level int"

# Made-up mail for the test.
MAIL = [
    (10, 1, "Shall we meet?\nOn Monday", "a"),
    (11, 2, "> shall we  meet?\n> On Monday\n\nYes.\n\nAt noon?", "a"),
    (12, 3, ">> Shall we meet?\n>> On Monday\n> Yes.\n>\n> At noon?\nFine", "a"),
    (13, 4, "> Shall we meet?\n> On Monday\nI can't", "a"),
    (14, 5, "> > Yes.\nNo outer quote is known\n> who wrote this", "a"),
    (20, 1, "Shall we meet?\nOn Monday", "b"),
    (21, 9, "> Shall we meet?\n> On Monday\n", "b"),
    (30, 3, None, None),
    (31, 3, "", None),
    (32, 0, "> Fine", "a"),
]


def rows(spark, mail, **options):
    frame = spark.createDataFrame([(*m, "x", 1) for m in mail], SCHEMA)
    return [tuple(r) for r in link_quotes(frame, topic_column="topic", **options).collect()]


def test_threads_are_rebuilt_without_quotes(spark):
    assert rows(spark, MAIL[::-1]) == [
        (10, 10, None, 0, 1, 0, 0, "Shall we meet?\nOn Monday"),
        (11, 10, 10, 1, 2, 1, 1, "Yes.\n\nAt noon?"),
        (12, 10, 11, 2, 3, 3, 3, "Fine"),
        (13, 10, 10, 1, 4, 1, 1, "I can't"),
        (14, 10, 11, 2, 5, 2, 1, "No outer quote is known"),
        (20, 20, None, 0, 1, 0, 0, "Shall we meet?\nOn Monday"),
        (21, 20, 20, 1, 9, 1, 1, ""),
        (30, 30, None, 0, 3, 0, 0, ""),
        (31, 31, None, 0, 3, 0, 0, ""),
        (32, 32, None, 0, 0, 1, 0, ""),
    ]


def test_repeated_and_null_ids(spark):
    assert rows(spark, [MAIL[0], MAIL[0], (None, 2, "> Shall we meet?", "a"), MAIL[1]]) == rows(spark, MAIL[:2])
    assert rows(spark, []) == []


def test_a_long_thread(spark):
    mail = [(i, i, f"answer {i}" + (f"\n> answer {i - 1}" if i else ""), "a") for i in range(70)]
    assert [r[:4] for r in rows(spark, mail)] == [(i, 0, i - 1 if i else None, i) for i in range(70)]


def slow_links(mail):
    """Whom each message answers, by looking through all older messages for every quoted passage."""
    parsed = {}
    for key, _, text in mail:
        levels = [(len(line) - len(line.lstrip(">")), line.lstrip("> ")) for line in text.split("\n")]
        parsed[key] = [(level, line) for level, line in levels if line]
    below = lambda key, level: next((line for l, line in parsed[key] if l == level + 1), None)
    answers = {}
    for key, sent, _ in mail:
        found = []
        for level, line in parsed[key]:
            writers = [(s, k) for k, s, _ in mail if level and (s, k) < (sent, key) and (0, line) in parsed[k]]
            same = [w for w in writers if below(w[1], 0) == below(key, level)]
            if writers:
                found.append((-level, min(same or writers)))
        answers[key] = max(found)[1][1] if found else None
    return answers


def test_links_equal_a_slow_search(spark):
    """Made-up mail of few different texts, so that many messages read alike."""
    rng = random.Random(2)
    mail = []
    for i in range(120):
        text = [f"text {rng.randrange(25)}"]
        if mail and rng.random() < 0.8:
            quoted = rng.choice(mail)[2].split("\n")
            # A blank line keeps neighbouring quotes apart.
            text = [line and (">" if line[0] == ">" else "> ") + line for line in quoted if line.count(">") < 3] + [""] + text
        mail.append((i, i // 2, "\n".join(text)))
    frame = spark.createDataFrame(mail, "message_id long, sent int, text string")
    found = {r["message_id"]: r["reply_to"] for r in link_quotes(frame).collect()}
    assert found == slow_links(mail)
    assert sum(v is not None for v in found.values()) > 80
