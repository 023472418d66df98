"""Finding benchmark passages in training documents with a positional index.

A passage is searched like a phrase in a search engine. The index lists, for
a term, every document and position that has it. The lists of a passage's two
rarest terms are shifted by the terms' offsets and intersected; only the few
positions that remain are compared with the whole passage. Frequent terms
never enter the index, so its size follows the rare words, not the corpus.

Words are runs of letters A-Z (folded to lower case), digits and all
characters beyond ASCII.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.operators.zones import checked_broadcast
from tripkit.session import materialize

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The text's words in order; an empty string may stand at either end. Null for null texts."""
    # lower() would also fold letters beyond ASCII, so it serves only texts without any.
    folded = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.split(folded, SEPARATORS)


def _count(words: Column) -> Column:
    """Number of words, without the empty strings at the ends."""
    ends = (F.get(words, F.lit(0)) == "").cast("long") + ((F.size(words) > 1) & (F.get(words, F.size(words) - 1) == "")).cast("long")
    return F.coalesce(F.size(words) - ends, F.lit(0)).cast("long")


def benchmark_windows(benchmark: DataFrame, size: int = 10, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Every run of ``size`` words of the items, once: ``(window, terms, items)``.

    An item with fewer words, but not none, is one window. ``items`` lists the
    ids of the items that have the window.
    """
    items = benchmark.select(F.col(id_column).alias("item"), F.filter(words_of(F.col(text_column)), lambda w: w != "").alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))
    runs = items.where(F.size("words") > 0).select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("terms"))
    distinct = runs.groupBy("terms").agg(F.collect_set("item").alias("items"))
    return distinct.select(F.xxhash64("terms", F.size("terms")).alias("window"), "terms", "items")


def positional_index(docs: DataFrame, terms: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Postings ``(term, id, at)`` of the given ``term`` rows in all documents."""
    words = docs.select(F.col(id_column).alias("id"), F.posexplode_outer(words_of(F.col(text_column))).alias("at", "term"))
    return words.join(checked_broadcast(terms), "term").select("term", "id", "at")


def _anchors(docs: DataFrame, windows: DataFrame, count: int, text_column: str) -> DataFrame:
    """The ``count`` rarest terms that the documents have of each window: ``(window, whole, rank, term, offset)``.

    ``whole`` is false if a term of the window is in no document, which rules out an exact match.
    """
    used = windows.select("window", F.posexplode("terms").alias("offset", "term"))
    words = docs.select(F.explode_outer(words_of(F.col(text_column))).alias("term"))
    frequency = words.join(checked_broadcast(used.select("term").distinct()), "term").groupBy("term").agg(F.count("*").alias("n"))
    rated = used.join(frequency, "term", "left").select("window", "n", F.when(F.col("n").isNotNull(), F.struct("n", "offset", "term")).alias("t"))
    # collect_list leaves out the nulls.
    rarest = rated.groupBy("window").agg((F.count("n") == F.count("*")).alias("whole"), F.slice(F.array_sort(F.collect_list("t")), 1, count).alias("rarest"))
    return rarest.select("window", "whole", F.posexplode("rarest").alias("rank", "t")).select("window", "whole", "rank", "t.term", "t.offset")


def _shifted(postings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Where each window would start, from each of its indexed terms: ``(id, window, rank, start)``."""
    return postings.join(checked_broadcast(anchors), "term").select("id", "window", "rank", (F.col("at") - F.col("offset")).alias("start"))


def phrase_candidates(postings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Intersect the offset-adjusted lists: ``(id, window, start)`` where all indexed terms stand in place."""
    needed = anchors.groupBy("window").agg(F.count("*").alias("needed"))
    met = _shifted(postings, anchors).where("start >= 0").groupBy("id", "window", "start").agg(F.count_distinct("rank").alias("k"))
    return met.join(checked_broadcast(needed), "window").where("k = needed").select("id", "window", "start")


def _near(shifted: DataFrame, slack: int) -> DataFrame:
    """``(id, window, start)`` where any two indexed terms of a window are up to ``slack`` words off their distance."""
    # If two terms imply near starts, so do two neighbours in the order of starts.
    order = Window.partitionBy("id", "window").orderBy("start", "rank")
    placed = shifted.select("id", "window", "rank", "start", F.lag("rank").over(order).alias("rank2"), F.lag("start").over(order).alias("other"))
    near = placed.where((F.col("rank") != F.col("rank2")) & (F.col("start") - F.col("other") <= slack))
    return near.select("id", "window", F.when(F.col("rank") < F.col("rank2"), F.col("start")).otherwise(F.col("other")).alias("start")).distinct()


def _in_order(terms: Column, region: Column) -> Column:
    """How many of ``terms`` stand in ``region`` in the same order: their longest common subsequence.

    Works on one bit for each word of the region, which must have at most 62.
    """
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i)
    everything = bit(F.size(region)) - 1

    def step(free: Column, term: Column) -> Column:
        places = F.aggregate(F.transform(region, lambda word, i: F.when(word == term, bit(i)).otherwise(F.lit(0).cast("long"))), F.lit(0).cast("long"), lambda a, b: a + b)
        met = free.bitwiseAND(places)
        return (free + met).bitwiseOR(free - met).bitwiseAND(everything)

    return F.size(region) - F.bit_count(F.aggregate(terms, everything, step))


def _reworded(words: Column, candidate: Column, slack: int, percent: int) -> Column:
    """Whether at least ``percent`` of the candidate's terms stand around its start, in order."""
    first = F.greatest(candidate["start"] - slack, F.lit(0))
    region = F.slice(words, first + 1, F.size(candidate["terms"]) + 2 * slack)
    return _in_order(candidate["terms"], region) * 100 >= F.size(candidate["terms"]) * percent


def _with_candidates(docs: DataFrame, candidates: DataFrame, windows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(id, words, exact, near)``: every document with its candidates ``(id, window, start, loose)`` of both kinds."""
    candidate = F.struct("start", "terms", "items")
    grouped = candidates.join(checked_broadcast(windows), "window").groupBy("id")
    lists = grouped.agg(F.collect_list(F.when(~F.col("loose"), candidate)).alias("exact"), F.collect_list(F.when(F.col("loose"), candidate)).alias("near"))
    by_document = checked_broadcast(materialize(lists.withColumnRenamed("id", "__id"), "candidates"))
    words = docs.select(F.col(id_column), words_of(F.col(text_column)).alias("words"))
    return words.join(by_document, F.col(id_column).eqNullSafe(F.col("__id")), "left").drop("__id")


def _checked_size(size: int, slack: int) -> None:
    if size + 2 * slack > 62:
        raise ValueError("size + 2 * slack must be at most 62")


def proximity_matches(
    docs: DataFrame, benchmark: DataFrame, slack: int = 5, size: int = 10, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Documents that have most words of a benchmark window in order: reworded passages.

    A place is a candidate if two of a window's three rarest terms stand there
    up to ``slack`` words off their distance, so that any one word may be
    changed. It counts if at least ``percent`` of the window's words stand
    around it in order. Returns the id, the window's ``items`` and ``start``,
    the position that the first of the terms implies. Null texts and items
    match nothing.
    """
    _checked_size(size, slack)
    windows = materialize(benchmark_windows(benchmark, size), "windows")
    anchors = materialize(_anchors(docs, windows, 3, text_column), "anchors")
    shifted = materialize(_shifted(positional_index(docs, anchors.select("term").distinct(), id_column, text_column), anchors), "postings")
    near = _near(shifted, slack).withColumn("loose", F.lit(True))
    found = _with_candidates(docs, near, windows, id_column, text_column)
    kept = found.select(id_column, F.explode(F.filter("near", lambda c: _reworded(F.col("words"), c, slack, percent))).alias("c"))
    return kept.select(id_column, "c.items", "c.start")


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    slack: int | None = None,
    percent: int = 80,
) -> DataFrame:
    """Exact occurrences of benchmark windows: one row per document.

    Returns the id, ``n_words``, ``n_hit`` (words inside any occurrence) and
    ``items``, the sorted distinct ids of the items found, as strings. Null
    and blank texts have no words; repeated rows get equal rows; documents
    that share an id are searched separately, but should not exist. An empty
    benchmark hits nothing. Other columns are ignored.

    With ``slack``, ``near_items`` lists the items found by
    ``proximity_matches`` in the same way, from the same index.
    """
    if slack is not None:
        _checked_size(size, slack)
    windows = materialize(benchmark_windows(benchmark, size), "windows")
    indexed = materialize(_anchors(docs, windows, 2 if slack is None else 3, text_column), "anchors")
    anchors = indexed.where("whole and rank < 2")
    terms = (anchors if slack is None else indexed).select("term").distinct()
    postings = materialize(positional_index(docs, terms, id_column, text_column), "postings")
    candidates = phrase_candidates(postings, anchors).withColumn("loose", F.lit(False))
    if slack is not None:
        candidates = candidates.unionByName(_near(_shifted(postings, indexed), slack).withColumn("loose", F.lit(True)))
    joined = _with_candidates(docs, candidates, windows, id_column, text_column)
    exact = F.filter("exact", lambda c: F.slice("words", c["start"] + 1, F.size(c["terms"])) == c["terms"])
    names = lambda found: F.coalesce(
        F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda c: F.transform(c["items"], lambda i: i.cast("string")))))), F.array().cast("array<string>")
    )
    near = [] if slack is None else [names(F.filter("near", lambda c: _reworded(F.col("words"), c, slack, percent))).alias("near_items")]
    found = joined.select(id_column, _count(F.col("words")).alias("n_words"), exact.alias("found"), *near)
    covered = F.flatten(F.transform("found", lambda c: F.sequence(c["start"], c["start"] + F.size(c["terms"]) - 1)))
    n_hit = F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_hit")
    return found.select(id_column, "n_words", n_hit, names(F.col("found")).alias("items"), *(["near_items"] if near else []))
