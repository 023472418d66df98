"""Near-duplicate documents by exact Jaccard similarity of word shingles.

The search is a T-occurrence search over inverted lists. A document of ``n``
shingles can only be linked with documents that occur in at least ``T`` of its
``n`` lists, where ``T`` follows from the similarity. As in DivideSkip, the
longest lists are set aside: a partner must then occur several times in the
short lists alone, and only such partners are looked up in the long ones, by
binary search.

* The short lists are merged by a shuffle on the shingle. No long list is ever
  built or shuffled.
* Texts with equal shingle sets are one node of the search, however many.
* Every document is first compared with the most central document that it
  shares short lists with. Those that are roughly alike form clusters. A
  cluster is searched in blocks that fit a task, and only links leave the
  task, so that a large group of near copies is never expanded into pairs.
  The shuffle then has to merge lists only between clusters.
* Results are exact: counts of common shingles decide, not estimates. (Two
  different shingles share a 64-bit hash about once in 2^64 comparisons.)
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.components import connected_components
from tripkit.llm.words import shingle_sets, text_slices
from tripkit.operators.zones import checked_broadcast
from tripkit.session import materialize

# Lists of the most frequent shingles come last in every document's order. The
# table has a fixed size; which shingles it holds changes the cost, not the result.
FREQUENT_SHINGLES = 100_000
COUNT_BLOCK = 4_000_000
COUNT_LEAST = 3
# Similarity to the central document that makes a cluster, and documents in a block.
CLUSTER_PERCENT = 60
BLOCK_DOCUMENTS = 512


def _frequent_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """The shingles found in most documents, sorted; at most ``FREQUENT_SHINGLES``.

    Each task counts blocks of several thousand documents and reports only
    what a block holds ``COUNT_LEAST`` times.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= COUNT_LEAST
            return pa.record_batch([pa.array(values[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"])

        held: list[np.ndarray] = []
        for batch in batches:
            for _, part in text_slices(batch, "text"):
                held.extend(shingle_sets(part, size))
                if sum(map(len, held)) >= COUNT_BLOCK:
                    yield counted(held)
                    held = []
        if held:
            yield counted(held)

    counts = texts.select("text").mapInArrow(repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).select("shingle").toArrow()
    return np.sort(top.column("shingle").to_numpy().view(np.uint64))


def _short_lists(texts: DataFrame, percent: int, size: int, frequent: np.ndarray) -> DataFrame:
    """Per document: its number of shingles, a digest of the set, and the shingles whose lists are merged."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = shared.value
        for batch in batches:
            for rows, part in text_slices(batch, "text"):
                sizes, digests, lists = [], [], []
                for found in shingle_sets(part, size):
                    n = len(found)
                    sizes.append(n)
                    digests.append(blake2b(found.tobytes(), digest_size=16).digest() if n else None)
                    common = late[np.minimum(np.searchsorted(late, found), len(late) - 1)] == found if len(late) else np.zeros(n, bool)
                    ordered = np.concatenate((found[~common], found[common]))
                    needed = -(-percent * n // 100)
                    lists.append(ordered[: n - needed + 1 + _spare(n, percent)].view(np.int64) if n else np.zeros(0, np.int64))
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in lists]))).astype(np.int32)
                short = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(lists)))
                yield pa.record_batch(
                    [rows.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), short],
                    names=["id", "n", "digest", "short"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(select, f"id {kind}, n long, digest binary, short array<long>")


def _spare(n, percent: int):
    """Lists merged beyond the fewest possible; a partner must occur in that many more. For ints and columns."""
    share = 100 - percent if percent > 12 else 0
    return n * share // 800 if isinstance(n, int) else F.floor(n * F.lit(share) / 800)


def _similar_sizes(a, b, percent: int):
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _sets(texts: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``(id, found)``: the sorted shingle hashes of the ``wanted`` ids, as bytes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, part in text_slices(batch, "text"):
                found = [x.tobytes() for x in shingle_sets(part, size)]
                yield pa.record_batch([rows.column("id"), pa.array(found, pa.binary())], names=["id", "found"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.join(checked_broadcast(wanted), "id", "left_semi").mapInArrow(sets, f"id {kind}, found binary")


def _hits(values: np.ndarray, within: np.ndarray) -> np.ndarray:
    """Which values stand in the sorted array ``within``, by binary search."""
    return within[np.minimum(np.searchsorted(within, values), len(within) - 1)] == values


def _probe(texts: DataFrame, pairs: DataFrame, least: int, size: int) -> DataFrame:
    """The pairs ``(a, b)`` whose similarity reaches ``least`` percent, with the ``percent`` they reach."""
    known = _sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), size)

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            percents = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                few, many = sorted((np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y)), key=len)
                common = int(_hits(few, many).sum())
                percents.append(100 * common // (len(few) + len(many) - common))
            reached = pa.record_batch([*batch.select(["a", "b"]).columns, pa.array(percents, pa.int32())], names=["a", "b", "percent"])
            yield reached.filter(pa.array([p >= least for p in percents], pa.bool_()))

    kind = texts.schema["id"].dataType.simpleString()
    both = pairs.join(known.toDF("a", "x"), "a").join(known.toDF("b", "y"), "b")
    return both.select("a", "b", "x", "y").mapInArrow(similar, f"a {kind}, b {kind}, percent int")


def divide_skip(query: np.ndarray, lists: dict[int, np.ndarray], needed: int) -> np.ndarray:
    """Numbers that stand in at least ``needed`` of the query's inverted lists.

    The longest lists are set aside. Whoever occurs often enough in the others
    is looked up in the long ones by binary search.
    """
    own = sorted((lists[shingle] for shingle in query.tolist() if shingle in lists), key=len)
    if len(own) < needed:
        return np.zeros(0, np.int64)
    aside = (needed - 1) // 2
    short, long = own[: len(own) - aside], own[len(own) - aside :]
    found, counts = np.unique(np.concatenate(short), return_counts=True)
    found, counts = found[counts >= needed - aside], counts[counts >= needed - aside]
    for one in long if len(found) else []:
        counts = counts + _hits(found, one)
    return found[counts >= needed]


def _block_links(sets: list[np.ndarray], blocks: np.ndarray, components: list, percent: int) -> Iterator[tuple[int, int]]:
    """Linked pairs between two blocks, or within one, leaving out pairs that already share a component."""
    first = np.flatnonzero(blocks == blocks.min())
    second = np.flatnonzero(blocks == blocks.max())
    owner = np.repeat(second, [len(sets[i]) for i in second])
    shingles = np.concatenate([sets[i] for i in second])
    order = np.argsort(shingles, kind="stable")
    values, starts = np.unique(shingles[order], return_index=True)
    lists = dict(zip(values.tolist(), np.split(owner[order], starts[1:])))
    for x in first.tolist():
        for y in divide_skip(sets[x], lists, -(-percent * len(sets[x]) // 100)).tolist():
            if x != y and components[x] != components[y]:
                common = int(_hits(sets[x], sets[y]).sum())
                if 100 * common >= percent * (len(sets[x]) + len(sets[y]) - common):
                    yield x, y


def _unsettled(clusters: DataFrame, components: DataFrame) -> DataFrame:
    """Documents of clusters that are not yet one component, dealt into blocks by a hash.

    Returns ``(id, cluster, component, block, partners)``; a document must meet
    the blocks below ``partners``. Those of a cluster's largest component are
    dealt into the last blocks and don't meet each other.
    """
    members = clusters.select(F.col("node").alias("id"), "component").unionAll(clusters.select("component", "component")).distinct().toDF("id", "cluster")
    known = members.join(components.toDF("id", "component"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    counted = known.groupBy("cluster", "component").agg(F.count("*").alias("k"))
    largest = counted.groupBy("cluster").agg(F.max(F.struct("k", "component")).alias("top"), F.sum("k").alias("members"), F.count("*").alias("parts"))
    blocks = lambda n: F.ceil(n / BLOCK_DOCUMENTS).cast("int")
    open_clusters = largest.where("parts > 1 and members > 2").select(
        "cluster", F.col("top.component").alias("top"), blocks(F.col("members") - F.col("top.k")).alias("others"), blocks(F.col("top.k")).alias("bulk")
    )
    placed = known.join(open_clusters, "cluster").withColumn("settled", F.col("component") == F.col("top"))
    dealt = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    return placed.select(
        "id",
        "cluster",
        "component",
        F.when(F.col("settled"), F.col("others") + dealt("bulk")).otherwise(dealt("others")).alias("block"),
        F.when(F.col("settled"), F.col("others")).otherwise(F.col("others") + F.col("bulk")).alias("partners"),
    )


def _links_within(texts: DataFrame, clusters: DataFrame, components: DataFrame, percent: int, size: int) -> DataFrame:
    """All links ``(a, b)`` between documents of one cluster that are not yet in one component.

    Every two blocks that must meet do so in one group of rows.
    """
    placed = materialize(_unsettled(clusters, components), "clusters")
    known = _sets(texts, placed.select("id"), size).join(placed, "id")
    met = known.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
    met = met.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    keys = ["cluster", "low", "high"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: list[dict]) -> pa.RecordBatch:
            sets = [np.frombuffer(r["found"], np.uint64) for r in rows]
            both = rows[0]["low"] != rows[0]["high"]
            blocks = np.array([r["block"] if both else 0 for r in rows])
            whole = len(set(blocks.tolist())) == 1 + both
            pairs = list(_block_links(sets, blocks, [r["component"] for r in rows], percent)) if whole else []
            ids = [[rows[pair[k]]["id"] for pair in pairs] for k in (0, 1)]
            return pa.record_batch([pa.array(x, kinds) for x in ids], names=["a", "b"])

        held: list[dict] = []
        for batch in batches:
            kinds = batch.schema.field("id").type
            for row in batch.to_pylist():
                if held and any(held[0][k] != row[k] for k in keys):
                    yield links(held)
                    held = []
                held.append(row)
        if held:
            yield links(held)

    kind = texts.schema["id"].dataType.simpleString()
    dealt = met.select(*keys, "block", "id", "component", "found").repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(search, f"a {kind}, b {kind}")


def _central_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """At most one pair per document: with the most central document of the lists that it shares most often."""
    weight = shared.groupBy("id").agg(F.sum("m").alias("weight"))
    weighted = shared.join(weight, "id")
    centre = weighted.groupBy("shingle").agg(F.max(F.struct("weight", "id", "n")).alias("c"))
    met = shared.join(centre, "shingle").where((F.col("id") != F.col("c.id")) & _similar_sizes(F.col("n"), F.col("c.n"), percent))
    counted = met.groupBy("id", F.col("c.id").alias("centre")).agg(F.count("*").alias("k"))
    return counted.groupBy("id").agg(F.max(F.struct("k", "centre")).alias("best")).select(F.col("id").alias("a"), F.col("best.centre").alias("b"))


def _pairs_between(shared: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """All pairs from different clusters that occur together in enough short lists.

    In each list, the documents of its largest cluster are only met by the
    others, never by each other.
    """
    labelled = shared.join(clusters.toDF("id", "cluster"), "id", "left").withColumn("cluster", F.coalesce("cluster", "id"))
    sizes = labelled.groupBy("shingle", "cluster").agg(F.count("*").alias("k"))
    largest = sizes.groupBy("shingle").agg(F.max(F.struct("k", "cluster")).alias("top"), F.count("*").alias("clusters"))
    mixed = labelled.join(largest.where("clusters > 1"), "shingle").withColumn("bulk", F.col("cluster") == F.col("top.cluster"))
    mixed = materialize(mixed.select("shingle", "id", "n", "cluster", "bulk"), "lists")
    x, y = mixed.where("not bulk").alias("x"), mixed.alias("y")
    meets = (
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.cluster") != F.col("y.cluster"))
        & (F.col("y.bulk") | (F.col("x.id") < F.col("y.id")))
        & _similar_sizes(F.col("x.n"), F.col("y.n"), percent)
    )
    met = x.join(y, meets).select(
        F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"), F.least("x.n", "y.n").alias("n")
    )
    return met.groupBy("a", "b", "n").agg(F.count("*").alias("k")).where(F.col("k") > _spare(F.col("n"), percent)).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents linked by similar ``size``-word shingles: one row per document.

    Two documents are linked when ``100 * common >= percent * all`` holds for
    their sets of distinct lower-cased (A-Z) shingles. Returns the id,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Null, empty and blank texts have no shingles and no links. A text shorter
    than a shingle counts as one shingle. Repeated rows keep one result row
    each; rows with a null id join the group of their text, or have a null
    component. Other columns are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be in (0, 100]")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    documents = materialize(_short_lists(texts, percent, size, _frequent_shingles(texts, size)), "short-lists")
    twins = documents.where("digest is not null").groupBy("digest").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("short").alias("short"))
    entries = twins.where("id is not null").select("id", "n", F.explode("short").alias("shingle"))
    met = entries.groupBy("shingle").agg(F.count("*").alias("m")).where("m > 1")
    shared = materialize(entries.join(met, "shingle"), "lists")

    central = materialize(_central_pairs(shared, min(percent, CLUSTER_PERCENT)), "pairs")
    alike = materialize(_probe(texts, central, min(percent, CLUSTER_PERCENT), size), "alike")
    clusters = connected_components(alike.select("a", "b"))
    known = alike.where(F.col("percent") >= percent).select("a", "b")
    within = _links_within(texts, clusters, connected_components(known), percent, size)
    pairs = materialize(_pairs_between(shared, clusters, percent), "pairs")
    between = _probe(texts, pairs, percent, size).select("a", "b")
    components = connected_components(known.unionAll(within).unionAll(between))

    first = documents.where("digest is not null").groupBy("digest").agg(F.min("id").alias("node"))
    grouped = first.join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return documents.select("id", "n", "digest").join(grouped, "digest", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
