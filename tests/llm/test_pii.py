import re

from tripkit.llm.pii import find_personal_data, redact, span_text

SCHEMA = "doc_id long, text string, email string, base int"

# Made-up addresses and numbers for the test.
TEXTS = [
    None,
    "",
    "é mail: a.b@mail7.example.com, x@y, @z.com a@b.c_d@e.f a@b.c@d.e -@-.-",
    "ip 1.2.3.4 and 256.1.1.1 or 1.2.3.4.5.6.7.8 then 001.02.3.255 999.1.1.1.1 1.2.3",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 4111111111111111 5 55--4111111111111111 12345678901234567890123",
    "call +1 (415) 555-0100. +49 30 1234567 ( x +12 +1234567890123456 ++1 234 567 890",
    "IBAN DE89 3704 0044 0532 0130 00 ok, GB82WEST12345698765432, DE89 3704 0044 0532 0130 01",
    "my ssn is 219-09-9999" + " and so on" * 5 + " part no 219-09-9999",
    "\U0001f642 x@y.zz" * 400,
    "1" * 30_000 + "a." * 30_000,
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    """Plain search from the left, one kind after the other."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, rule, right in rules for m in re.finditer(rule, text or "") if right(m[0]))


def test_base_spans_equal_a_plain_search(spark, data_root):
    texts = TEXTS[:-1] + [r["text"] for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    docs = spark.createDataFrame([(i, t, "e", 1) for i, t in enumerate(texts)], SCHEMA)
    found = find_personal_data(docs).select("doc_id", span_text("base").alias("base")).collect()
    assert {r["doc_id"]: r["base"] for r in found} == {i: expected(t) for i, t in enumerate(texts)}


def test_checksums_and_context_decide_on_the_rest(spark):
    docs = spark.createDataFrame([(i, t, "e", 1) for i, t in enumerate(TEXTS)], SCHEMA)
    more = {r["doc_id"]: [(s["kind"], TEXTS[r["doc_id"]][s["start"] : s["end"]]) for s in r["spans"][len(r["base"]) :]] for r in find_personal_data(docs).collect()}
    assert more.pop(6) == [("iban", "DE89 3704 0044 0532 0130 00"), ("iban", "GB82WEST12345698765432")]
    assert more.pop(7) == [("ssn", "219-09-9999")]
    assert not any(more.values())


def test_redaction(spark):
    docs = spark.createDataFrame([(1, "a@b.cc, +1 (415) 555-0100 and 1.2.3.999", "e", 1), (2, None, "e", 1)], SCHEMA)
    assert [r["text"] for r in redact(docs).orderBy("doc_id").collect()] == ["<email>, <phone> and 1.2.3.999", None]
    assert find_personal_data(docs.limit(0)).collect() == []


def test_secrets_need_variety_and_context(spark):
    # Made-up keys.
    texts = [
        'token = "9f86d081884c7d659a2feaa0c55ad015"',
        "API_KEY: AbCd-1234_efGh5678ijKL",
        "commit 9f86d081884c7d659a2feaa0c55ad015 fixes it",
        "token = Donaudampfschifffahrtsgesellschaft",
        "secret = 11111111111111111111111a",
        "9f86d081884c7d659a2feaa0c55ad015",
    ]
    docs = spark.createDataFrame([(i, t, "e", 1) for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"]] for r in find_personal_data(docs).collect()}
    assert found == {0: ["9f86d081884c7d659a2feaa0c55ad015"], 1: ["AbCd-1234_efGh5678ijKL"], 2: [], 3: [], 4: [], 5: []}
