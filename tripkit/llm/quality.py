"""Quality rules whose thresholds follow each language and source.

Documents are measured once. Quantile sketches of the measures, kept per
language and source and merged across tasks, say what is usual there. A
document is rejected when a measure lies far above the usual range of its own
language and source, so that a source of tables or code isn't judged by the
habits of prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.llm.words import hash_strings, rolling_hashes, split_words, text_slices
from tripkit.operators.zones import checked_broadcast
from tripkit.session import materialize

SYMBOLS = b"#*$%&|<>"
BLANKS = " \t\n\v\f\r"

# Share of the text each measure counts, and the least spread that its limit
# assumes: groups without any symbols still tolerate a few.
MEASURES = {
    "symbol_share": 0.01,
    "capital_share": 0.04,
    "duplicate_line_share": 0.08,
    "repeated_word_share": 0.06,
}
SPREADS = 6.0
PRIOR_DOCUMENTS = 200
SKETCH_SIZE = 400
# Measuring takes many times the memory of its text.
SLICE_BYTES = 1 << 20


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts that the rules use, one row per document, with ``lang`` and ``source`` passed on.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_capitals`` (A-Z); ``n_lines`` with a word and ``n_dup_lines``, those
    equal to an earlier one; ``n_repeat_words``, words in three-word windows
    that the text has more than once. Null texts count as empty.
    """
    symbol = np.zeros(256, np.int64)
    symbol[list(SYMBOLS)] = 1
    capital = np.zeros(256, np.int64)
    capital[ord("A") : ord("Z") + 1] = 1
    later = np.zeros(256, np.int64)
    later[0x80:0xC0] = 1  # bytes that continue a character

    def sums(table: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(table[data])))[bounds])

    def repeated_words(rolled: np.ndarray) -> int:
        ordered = np.sort(rolled)
        if len(ordered) < 2 or not (twice := ordered[1:][ordered[1:] == ordered[:-1]]).size:
            return 0
        starts = np.isin(rolled, twice)
        covered = np.zeros(len(rolled) + 2, bool)
        for i in range(3):
            covered[i : i + len(rolled)] |= starts
        return int(covered.sum())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text", SLICE_BYTES):
                words, bounds = split_words(texts)
                rolled = rolling_hashes(hash_strings(words), 3)
                pairs = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
                binary = texts.cast(pa.large_binary())
                offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
                data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
                offsets = offsets - offsets[0]
                blanks = np.zeros(256, np.int64)
                blanks[list(BLANKS.encode())] = 1
                lines = [[x for x in text.split("\n") if x.strip(BLANKS)] for text in texts.to_pylist()]
                yield pa.record_batch(
                    {
                        "id": rows.column("id"),
                        "lang": rows.column("lang"),
                        "source": rows.column("source"),
                        "n_words": np.diff(bounds),
                        "word_chars": np.diff(offsets) - sums(blanks + later, data, offsets),
                        "n_symbols": sums(symbol, data, offsets),
                        "n_capitals": sums(capital, data, offsets),
                        "n_lines": np.array([len(x) for x in lines], np.int64),
                        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
                        "n_repeat_words": np.array([repeated_words(rolled[a : b - 2]) if b - a > 3 else 0 for a, b in pairs], np.int64),
                    }
                )

    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col("lang").cast("string"), F.col("source").cast("string"))
    kind = chosen.schema["id"].dataType.simpleString()
    counts = "n_words word_chars n_symbols n_capitals n_lines n_dup_lines n_repeat_words".split()
    found = chosen.mapInArrow(counted, f"id {kind}, lang string, source string, " + ", ".join(f"{c} long" for c in counts))
    return found.withColumnRenamed("id", id_column)


def _shares() -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
    }


def _sketches(rows: DataFrame, keys: list[str]) -> DataFrame:
    merged = [F.kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name in MEASURES]
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"), *merged)


def adaptive_limits(measures: DataFrame, salts: int = 32) -> DataFrame:
    """Upper limit of each measure per ``lang`` and ``source``, as columns ``<measure>_limit``.

    A limit is the median plus ``SPREADS`` times the distance from the lowest
    tenth to the median. Sketches are built per input task, merged per salt,
    then per source, then per language, so a source with a third of all rows
    is merged by many tasks. Small sources lean on their language: a source's
    own limit weighs ``n / (n + PRIOR_DOCUMENTS)``. Nulls form a group.
    """
    shares = measures.select("lang", "source", (F.spark_partition_id() % salts).alias("salt"), *(c.alias(k) for k, c in _shares().items()))
    first = [F.kll_sketch_agg_double(name, SKETCH_SIZE).alias(name) for name in MEASURES]
    salted = shares.groupBy("lang", "source", "salt").agg(F.count("*").alias("n"), *first)
    sources = materialize(_sketches(salted, ["lang", "source"]), "sketches")

    def limits(rows: DataFrame, suffix: str) -> list[Column]:
        found = []
        for name, least in MEASURES.items():
            middle, low = (F.kll_sketch_get_quantile_double(rows[name], F.lit(q)) for q in (0.5, 0.1))
            found.append((middle + SPREADS * F.greatest(middle - low, F.lit(least))).alias(name + suffix))
        return found

    languages = _sketches(sources, ["lang"])
    usual = languages.select(F.col("lang").alias("language"), *limits(languages, "_usual"))
    own = sources.select("lang", "source", "n", *limits(sources, "_own"))
    weight = F.col("n") / (F.col("n") + PRIOR_DOCUMENTS)
    blended = [(weight * F.col(f"{m}_own") + (1 - weight) * F.col(f"{m}_usual")).alias(f"{m}_limit") for m in MEASURES]
    return own.join(usual, F.col("lang").eqNullSafe(F.col("language"))).select("lang", "source", *blended)


def base_failed() -> Column:
    """Whether measures break the fixed rules: under 50 words, or more than half of them repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed``: under 50 words, or more than half of the words repeated.
    ``reasons``: the measures above their limit. ``kept``: neither applies.
    Null and empty texts fail. Repeated rows are judged alike; other columns
    are ignored.
    """
    measures = materialize(measure(docs, id_column, text_column), "measures")
    limits = adaptive_limits(measures).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    over = [F.when(share > F.col(f"{name}_limit"), F.lit(name)) for name, share in _shares().items()]
    judged = measures.join(checked_broadcast(materialize(limits, "limits")), same, "left")
    return (
        judged.withColumn("base_failed", base_failed())
        .withColumn("reasons", F.array_compact(F.array(*over)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0))
        .select(*measures.columns, "base_failed", "reasons", "kept")
    )


def keep_good(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps. Rows that share an id go only if all of them fail."""
    verdicts = judge(docs, id_column, text_column).groupBy(F.col(id_column).alias("judged")).agg(F.bool_or("kept").alias("kept"))
    rejected = checked_broadcast(materialize(verdicts.where("not kept").select("judged"), "rejected"))
    return docs.join(rejected, docs[id_column].eqNullSafe(rejected["judged"]), "left_anti")
