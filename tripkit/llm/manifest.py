"""A Merkle tree over a table of documents, and what a changed document does to its root.

Every document is a leaf. The leaves of each source, in the order of their ids,
are hashed in runs of three, level by level, up to one digest for the source;
the sources' digests are hashed up to the root in the same way.

A parent keeps a copy of its hash state from before each child. If a child
changes, hashing goes on from that copy with the new digest and the siblings to
its right; nothing to its left is read again.

The tree is built in blocks of consecutive nodes that span a fixed number of
levels, so that no task holds more than a block, however large a source is. A
block's way up to the root is stored with it, as the siblings on each level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.operators.zones import checked_broadcast
from tripkit.session import materialize

RUN = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left: string, right: string>>"


class Tree:
    """The part of the tree above some consecutive nodes, with a hash state before each child."""

    def __init__(self, digests: list[str], levels: int | None):
        """``levels`` to go up; None for as many as it takes to reach a single node."""
        self.nodes: list[list[str]] = [digests]
        self.states: list[list] = []
        while len(self.states) < levels if levels is not None else len(self.nodes[-1]) > 1:
            states, parents = [], []
            for start in range(0, len(self.nodes[-1]), RUN):
                state = hashlib.sha256()
                for child in self.nodes[-1][start : start + RUN]:
                    states.append(state.copy())
                    state.update(child.encode())
                parents.append(state.hexdigest())
            self.states.append(states)
            self.nodes.append(parents)
        self.top = self.nodes[-1][0]

    def siblings(self, at: int) -> list[tuple[str, str]]:
        """Digests to the left and right of a node and of each node above it."""
        found = []
        for nodes, _ in zip(self.nodes, self.states):
            start = at - at % RUN
            found.append(("".join(nodes[start:at]), "".join(nodes[at + 1 : start + RUN])))
            at //= RUN
        return found

    def fold(self, at: int, digest: str) -> str:
        """The top as it would be with another digest for a node."""
        for nodes, states in zip(self.nodes, self.states):
            state = states[at].copy()
            state.update((digest + "".join(nodes[at + 1 : at - at % RUN + RUN])).encode())
            digest, at = state.hexdigest(), at // RUN
        return digest


def leaf_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 over all fields, each as its length in bytes, a colon and its value; ``-`` for a null."""
    text = lambda c: c.cast("string")
    parts = [F.when(c.isNull(), "-").otherwise(F.concat(F.octet_length(text(c)).cast("string"), F.lit(":"), text(c))) for c in fields.values()]
    return F.sha2(F.concat(*parts), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's place in its tree, ``at``, and the tree's number of nodes, ``n``.

    A large tree spreads over many sorted partitions; a small table says where
    each of them begins. Rows that are equal in ``order`` may change places.
    """
    spread = nodes.withColumn("spread", F.monotonically_increasing_id())
    keys = ["tree", *order, "spread"]
    ordered = spread.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("spread").withColumn("line", F.monotonically_increasing_id())
    # The upper bits of the line number are the partition's.
    ordered = materialize(ordered.withColumn("part", F.shiftright("line", 33)), "ordered-nodes")
    parts = ordered.groupBy("tree", "part").agg(F.count("*").alias("count"), F.min("line").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("count").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = materialize(parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("count").over(tree).alias("n")), "node-counts")
    return ordered.join(checked_broadcast(starts), ["tree", "part"]).withColumn("at", F.col("line") + F.col("shift")).drop("part", "line", "shift")


def _mapped(blocks: DataFrame, rows: Callable[[dict], list[dict]], schema: str) -> DataFrame:
    """Apply ``rows`` to each block."""
    kind = blocks.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(kind)
        for batch in batches:
            for at in range(batch.num_rows):
                yield pa.RecordBatch.from_pylist(rows(batch.slice(at, 1).to_pylist()[0]), out)

    return blocks.mapInArrow(run, kind)


def _climb(nodes: DataFrame, payload: list[str], levels: int) -> list[DataFrame]:
    """Blocks of ``nodes`` with their top digest, then blocks of those tops, up to one top for each tree.

    A block spans ``levels`` levels, or as many as there are if it is its tree's only one.
    """
    rounds, most, size = [], nodes.agg(F.max("n")).first()[0] or 0, RUN**levels
    while True:
        node = F.struct("at", "digest", *payload)
        blocks = nodes.groupBy("tree", F.floor(F.col("at") / size).alias("block")).agg(F.max("n").alias("n"), F.array_sort(F.collect_list(node)).alias("nodes"))
        blocks = blocks.withColumn("levels", F.when(F.col("n") > size, levels))
        kind = blocks.schema["nodes"].dataType.simpleString()
        topped = lambda row: [{**row, "top": Tree([x["digest"] for x in row["nodes"]], row["levels"]).top}]
        rounds.append(materialize(_mapped(blocks, topped, f"tree string, block long, n long, levels int, nodes {kind}, top string"), "tree-blocks"))
        if most <= size:
            return rounds
        most = -(-most // size)
        payload = ["from_tree", "from_block"]
        nodes = rounds[-1].select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("n") / size).alias("n"), F.col("top").alias("digest"), F.col("tree").alias("from_tree"), F.col("block").alias("from_block")
        )


def _with_paths(blocks: DataFrame, above: DataFrame | None) -> DataFrame:
    """Blocks with the siblings on their way up to the root."""
    if above is None:
        return blocks.withColumns({"path": F.array().cast(PATH), "subroot": F.lit(None).cast("string"), "root": F.col("top")})
    here = (F.col("tree") == F.col("from_tree")) & (F.col("block") == F.col("from_block"))
    return blocks.join(above, here).drop("from_tree", "from_block")


def _paths_of_nodes(blocks: DataFrame, are_subroots: bool) -> DataFrame:
    """The way up to the root from each node, which is the top of a block further down."""

    def rows(row: dict) -> list[dict]:
        tree = Tree([x["digest"] for x in row["nodes"]], row["levels"])
        above = [(p["left"], p["right"]) for p in row["path"]]
        return [
            {
                "from_tree": node["from_tree"],
                "from_block": node["from_block"],
                "path": [{"left": a, "right": b} for a, b in tree.siblings(at) + above],
                "subroot": node["digest"] if are_subroots else row["subroot"],
                "root": row["root"],
            }
            for at, node in enumerate(row["nodes"])
        ]

    return _mapped(blocks, rows, f"from_tree string, from_block long, path {PATH}, subroot string, root string")


def build_manifest(
    docs: DataFrame,
    received: dict[str, Column] | None = None,
    fields: tuple[str, ...] = FIELDS,
    id_column: str = "doc_id",
    group_column: str = "source",
    levels: int = 7,
) -> DataFrame:
    """The manifest: one row for each block of documents, with its way up to the root.

    ``nodes`` holds the documents in order: ``at``, ``digest``, ``received`` and
    ``id``. ``path`` holds the siblings on each level above the block,
    ``subroot`` and ``root`` the digests of the source and of the whole table.
    ``received`` gives expressions for fields that may have changed since, such
    as another copy of the text. A block spans ``levels`` levels. Documents without a source form a tree of their
    own, which comes first, as do documents without an id within their source.
    Rows that share an id are ordered by their digests. An empty table has an
    empty manifest. Columns outside ``fields`` don't count.
    """
    own = {name: F.col(name) for name in fields}
    source = F.col(group_column).cast("string")
    leaves = docs.select(
        F.col(id_column).alias("id"),
        # Other sources come after the missing one, in the order of their bytes.
        F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source)).alias("tree"),
        leaf_digest(own).alias("digest"),
        leaf_digest(own | (received or {})).alias("received"),
    )
    # Stored, so that sorting doesn't read the documents twice.
    leaves = materialize(leaves, "leaves")
    by_source = _climb(_placed(leaves, ["id", "digest"]), ["received", "id"], levels)
    tops = by_source[-1].select(F.lit("").alias("tree"), F.col("top").alias("digest"), F.col("tree").alias("from_tree"), F.col("block").alias("from_block"))
    sources = _climb(_placed(tops, ["from_tree"]), ["from_tree", "from_block"], levels)
    above = None
    for number in reversed(range(len(sources))):
        above = materialize(_paths_of_nodes(_with_paths(sources[number], above), are_subroots=number == 0), "tree-paths")
    for blocks in reversed(by_source[1:]):
        above = materialize(_paths_of_nodes(_with_paths(blocks, above), are_subroots=False), "tree-paths")
    return _with_paths(by_source[0], above)


def verify(manifest: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Fold each document's received digest up to a root and compare it with the manifest's.

    Returns the id, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of
    all siblings, level by level, from left to right), ``folded_root`` and
    ``verified``.
    """

    def rows(row: dict) -> list[dict]:
        tree = Tree([x["digest"] for x in row["nodes"]], row["levels"])
        # States after the siblings to the left, shared by all documents of the block.
        above = [(hashlib.sha256(p["left"].encode()), p["right"].encode()) for p in row["path"]]
        siblings = "".join(p["left"] + p["right"] for p in row["path"])
        found = []
        for at, node in enumerate(row["nodes"]):
            folded = tree.fold(at, node["received"])
            for before, right in above:
                state = before.copy()
                state.update(folded.encode() + right)
                folded = state.hexdigest()
            proof = "".join([a + b for a, b in tree.siblings(at)]) + siblings
            found.append(
                {
                    "id": node["id"],
                    "leaf": node["digest"],
                    "subroot": row["subroot"],
                    "root": row["root"],
                    "proof_sha256": hashlib.sha256(proof.encode()).hexdigest(),
                    "folded_root": folded,
                    "verified": folded == row["root"],
                }
            )
        return found

    kind = manifest.schema["nodes"].dataType.elementType["id"].dataType.simpleString()
    schema = f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _mapped(manifest, rows, schema).withColumnRenamed("id", id_column)
