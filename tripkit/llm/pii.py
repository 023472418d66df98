"""Personal data in texts: patterns propose spans, checksums confirm them, context rates them.

Everything is a Spark SQL expression over one row; nothing is shuffled. For
each kind the text is both split at the pattern and searched for it. The
lengths of the parts give every match's place, and the parts on either side of
a match hold the words that make it more or less likely to be personal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40


def _luhn(match: Column) -> Column:
    digits = F.reverse(F.translate(match, " -", ""))
    doubled = F.array(*[F.lit(sum(divmod(2 * d, 10))) for d in range(10)])
    digit = lambda i: F.substring(digits, i, F.lit(1)).cast("int")
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda sum_, i: sum_ + F.when(i % 2 == 0, F.get(doubled, digit(i))).otherwise(digit(i))
    )
    return total % 10 == 0


def _mod_97(match: Column) -> Column:
    """International account numbers: the first four characters go last, letters count from 10."""
    plain = F.translate(match, " ", "")
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    value = lambda c: F.conv(c, 36, 10).cast("long")
    rest = F.aggregate(F.split(moved, ""), F.lit(0).cast("long"), lambda rest, c: F.when(c == "", rest).otherwise((rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97))
    return F.length(plain).between(15, 34) & (rest == 1)


def _digits_between(low: int, high: int):
    return lambda match: F.length(F.regexp_replace(match, "[^0-9]", "")).between(low, high)


def _looks_random(match: Column) -> Column:
    """Letters and digits in a variety that words and plain numbers don't have."""
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]") & (F.size(F.array_distinct(F.split(match, ""))) >= 10)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs`` is a text without which there is no match. ``score`` is that of
    a confirmed match; context words move it by 0.3 up or down.
    """

    name: str
    needs: str
    pattern: str
    confirm: object
    score: float
    more: str
    less: str


# Possessive repeats and look-behinds keep every search linear in the text. A
# match starts where a plain search from the left would start one.
LOCAL = "[A-Za-z0-9._%+-]"
BASE_KINDS = (
    Kind(
        "email", "@", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.9,
        "mail|contact|write to|reach", "example only|noreply|no-reply",
    ),
    Kind(
        "ip", ".", r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
        lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$"), 0.6,
        r"\bip\b|address|host|server|login|client", r"version|release|section|\bv$",
    ),
    Kind(
        "card", "", r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,18}(?![ -]?[0-9])", _luhn, 0.7,
        "card|visa|credit|debit|payment|expir", "isbn|order|tracking|serial|part no",
    ),
    Kind(
        "phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", _digits_between(9, 15), 0.7,
        "phone|call|tel|mobile|fax|whatsapp", "score|total|sum",
    ),
)
MORE_KINDS = (
    Kind(
        "iban", "", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _mod_97, 0.8,
        "iban|account|bank|transfer|konto", "serial|part no",
    ),
    # No checksum confirms these, so only context lifts them over the usual limit.
    Kind(
        "ssn", "-", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda m: F.lit(True), 0.3,
        r"\bssn\b|social security|tax id", "order|tracking|part no",
    ),
    Kind(
        "secret", "", r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+", _looks_random, 0.3,
        r"token|secret|passw|bearer|credential|api.?key|private.?key|access.?key", "sha-?1|sha-?256|md5|checksum|commit|digest",
    ),
)
SPAN = "struct<kind:string,start:int,end:int,score:double>"


def _spans(text: Column, kind: Kind) -> Column:
    """The kind's confirmed matches in order, as an array of ``SPAN``."""
    around = F.split(text, kind.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    steps = F.transform(found, lambda m, i: F.struct(F.length(F.get(around, i)).alias("gap"), F.length(m).alias("size")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    places = F.aggregate(
        steps,
        start,
        lambda done, step: F.struct(
            (done["at"] + step["gap"] + step["size"]).alias("at"), F.concat(done["starts"], F.array(done["at"] + step["gap"])).alias("starts")
        ),
        lambda done: done["starts"],
    )

    def span(row: Column) -> Column:
        near = F.lower(F.concat(F.right(row["before"], F.lit(CONTEXT_CHARS)), F.lit("\n"), F.left(row["after"], F.lit(CONTEXT_CHARS))))
        score = F.lit(kind.score) + F.when(near.rlike(kind.more), 0.3).otherwise(0.0) - F.when(near.rlike(kind.less), 0.3).otherwise(0.0)
        return F.struct(
            F.lit(kind.name).alias("kind"),
            row["start"].alias("start"),
            (row["start"] + F.length(row["match"])).alias("end"),
            F.round(F.least(score, F.lit(1.0)), 2).alias("score"),
        )

    rows = F.zip_with(
        F.transform(found, lambda m, i: F.struct(m.alias("match"), F.get(around, i).alias("before"), F.get(around, i + 1).alias("after"))),
        places,
        lambda row, at: F.struct(row["match"].alias("match"), row["before"].alias("before"), row["after"].alias("after"), at.alias("start")),
    )
    spans = F.transform(F.filter(rows, lambda row: kind.confirm(row["match"])), span)
    return F.when(F.contains(text, F.lit(kind.needs)) & text.rlike(kind.pattern), spans).otherwise(F.array()).cast(f"array<{SPAN}>")


def find_personal_data(docs: DataFrame, least_score: float = 0.5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every whole text: the id and two arrays of kind, start, end and score.

    ``base`` holds e-mail addresses, IP addresses, payment cards and phone
    numbers, whatever their score. ``spans`` adds bank accounts, social
    security numbers and secrets, such as access tokens, of at least
    ``least_score``. Both are ordered by kind,
    then start; places count code points and the end is exclusive. Null and
    empty texts have no spans. Repeated rows are searched alike; other columns
    are ignored.
    """
    text = F.coalesce(F.col("__text"), F.lit(""))
    texts = docs.select(F.col(id_column), F.col(text_column).alias("__text"))
    each = texts.select(id_column, *[_spans(text, kind).alias(kind.name) for kind in BASE_KINDS + MORE_KINDS])
    more = F.filter(F.concat(*[F.col(kind.name) for kind in MORE_KINDS]), lambda s: s["score"] >= least_score)
    base = F.concat(*[F.col(kind.name) for kind in BASE_KINDS])
    return each.select(F.col(id_column), base.alias("base"), F.concat(base, more).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, least_score: float = 0.5, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data replaced by its kind in angle brackets, kind by kind.

    A match is replaced if it is confirmed and its score without context
    reaches ``least_score``.
    """
    def replaced(kind: Kind) -> Column:
        text = F.col(text_column)
        around, found = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
        kept = F.transform(found, lambda m: F.when(kind.confirm(m), F.lit(f"<{kind.name}>")).otherwise(m))
        parts = F.zip_with(around, kept, lambda before, m: F.concat(before, F.coalesce(m, F.lit(""))))
        return F.when(text.rlike(kind.pattern), F.array_join(parts, "")).otherwise(text)

    for kind in BASE_KINDS + MORE_KINDS:
        if kind.score >= least_score:
            docs = docs.withColumn(text_column, replaced(kind))
    return docs
