"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Every anchor has a few positives, and each positive accepts negatives within a
range of scores below its own. These ranges overlap. The positives' upper
limits therefore divide an anchor's scores into slots that don't overlap, and
only the best few rows of each slot are kept, wherever rows are scored. The
best rows below a limit are then the first ones of its slot and all lower slots
together, so one search answers every range of the anchor.

Rows are scored in blocks: anchors and rows are packed into matrices of bounded
size, and every anchor block meets every row block once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.session import materialize

ROW_BLOCK_BYTES = 1 << 20
ANCHOR_BLOCK_BYTES = 1 << 18
# Blocks of each kind that meet in one group of the join.
ROW_BLOCKS, ANCHOR_BLOCKS = 8, 4
SCORED_AT_ONCE = 1 << 20
# Whole numbers up to this size, so that sums of 8192 products are exact.
LARGEST = 1 << 20
FAR = 1 << 62
BLOCK = "size int, ids binary, labels binary, limits binary, vectors binary"


def _packed(rows: DataFrame, block_bytes: int) -> DataFrame:
    """Rows (``id``, ``label``, ``limits``, ``vector``) as matrices of at most ``block_bytes``, one vector length each."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                same = batch.filter(pa.array(sizes == size))
                count = max(1, block_bytes // (4 * size + 1))
                for start in range(0, same.num_rows, count):
                    part = same.slice(start, count)
                    flat = lambda name: part.column(name).flatten().to_numpy()
                    yield pa.record_batch(
                        {
                            "size": pa.array([size], pa.int32()),
                            "ids": pa.array([part.column("id").to_numpy().tobytes()], pa.binary()),
                            "labels": pa.array([part.column("label").to_numpy().tobytes()], pa.binary()),
                            "limits": pa.array([flat("limits").tobytes()], pa.binary()),
                            "vectors": pa.array([flat("vector").astype(np.float32).tobytes()], pa.binary()),
                        }
                    )

    blocks = rows.select("id", "label", "limits", "vector").mapInArrow(packed, BLOCK)
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


def _pairs(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """Every anchor block beside every row block of the same vector length."""
    across = lambda blocks, each: -(-blocks.count() // each) or 1
    n_rows, n_anchors = across(rows, ROW_BLOCKS), across(anchors, ANCHOR_BLOCKS)
    group = lambda count: F.pmod(F.xxhash64("block"), F.lit(count)).cast("int")
    everywhere = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    one = anchors.select("*", group(n_anchors).alias("anchor_group"), everywhere(n_rows).alias("row_group"))
    two = rows.drop("limits").select("*", group(n_rows).alias("row_group"), everywhere(n_anchors).alias("anchor_group"))
    two = two.withColumnsRenamed({c: f"row_{c}" for c in ("ids", "labels", "vectors")}).drop("block")
    return one.join(two, ["anchor_group", "row_group", "size"]).drop("anchor_group", "row_group")


def _best(found: dict[str, np.ndarray], keep: int) -> dict[str, np.ndarray]:
    """The first ``keep`` rows of each anchor and slot: highest score, then smallest id."""
    order = np.lexsort((found["id"], -found["score"], found["slot"], found["anchor"]))
    found = {name: values[order] for name, values in found.items()}
    new = np.append(True, (np.diff(found["anchor"]) != 0) | (np.diff(found["slot"]) != 0))[: len(order)]
    first = np.flatnonzero(new)
    place = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return {name: values[place < keep] for name, values in found.items()}


def _best_in_slots(anchors: DataFrame, rows: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """For each anchor and slot, its best rows: ``(anchor, slot, score, id)``.

    An anchor's ``limits`` descend; slot ``i`` holds the scores up to limit
    ``i`` and above limit ``i + 1``. Each task keeps the best rows so far.
    """
    scored_at_once, held = SCORED_AT_ONCE, ANCHOR_BLOCKS

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, dict[str, np.ndarray]] = {}
        schema = pa.schema([(name, pa.int64()) for name in ("anchor", "slot", "score", "id")])

        def pair(row: dict) -> None:
            ids, labels = (np.frombuffer(row[name], np.int64) for name in ("ids", "labels"))
            others, other_labels = (np.frombuffer(row[name], np.int64) for name in ("row_ids", "row_labels"))
            limits = np.frombuffer(row["limits"], np.int64).reshape(len(ids), -1).astype(np.float64)
            left, right = (np.frombuffer(row[name], np.float32).reshape(-1, row["size"]) for name in ("vectors", "row_vectors"))
            # Single precision is exact as long as no partial sum can leave its whole numbers.
            norms = [np.sqrt((m.astype(np.float64) ** 2).sum(axis=1)).max(initial=0) for m in (left, right)]
            kind = np.float32 if norms[0] * norms[1] < 1 << 24 else np.float64
            left, right = left.astype(kind), right.astype(kind)
            step = max(1, scored_at_once // max(1, len(others)))
            for start in range(0, len(ids), step):
                part = slice(start, start + step)
                scores = left[part] @ right.T
                fits = (labels[part, None] == other_labels) == same_label
                fits &= ids[part, None] != others
                for slot in range(limits.shape[1] - 1):
                    upper, lower = limits[part, slot, None], limits[part, slot + 1, None]
                    inside = fits & (scores <= upper) & (scores > lower)
                    if len(others) > keep:
                        least = np.partition(np.where(inside, scores, -np.inf), -keep, axis=1)[:, -keep, None]
                        inside &= scores >= least
                    at, other = np.nonzero(inside)
                    new = {"anchor": ids[start + at], "slot": np.full(len(at), slot), "score": scores[at, other].astype(np.int64), "id": others[other]}
                    old = kept.get(row["block"])
                    kept[row["block"]] = _best({k: np.concatenate([old[k], v]) for k, v in new.items()} if old else new, keep)

        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                if row["block"] not in kept and len(kept) == held:
                    yield pa.record_batch(kept.pop(next(iter(kept))), schema)
                pair(row)
        for found in kept.values():
            yield pa.record_batch(found, schema)

    found = _pairs(anchors, rows).mapInArrow(scored, "anchor long, slot long, score long, id long")
    best_first = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= keep)


def _whole(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    low_percent: int = 80,
    high_percent: int = 100,
    scale: int = 256,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels within a range of scores below the positive's.

    Components are multiplied by ``scale`` and rounded down; a score is the
    inner product with the anchor. Higher scores come first, then smaller ids.
    An anchor's positives are its best ``positives`` other rows of its label.
    A negative's score lies between ``low_percent`` and ``high_percent`` of the
    positive's. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``; an anchor or
    positive without any negative has no row.

    Ids and labels are whole numbers. Rows with a null id, label or vector
    take no part, nor do vectors with a component that is null, not finite or
    beyond a million after scaling. Only vectors of equal length meet. A
    repeated row counts each time as positive or negative, but never for an
    anchor with its own id; of anchors that share an id, the one with the
    smallest label and vector counts. Other columns are ignored.
    """
    chosen = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).alias("vector"), is_anchor.alias("anchor")
    )
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    rows = chosen.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & sound)
    rows = rows.withColumn("vector", _whole(F.col("vector"), scale)).withColumn("limits", F.array(F.lit(0).cast("long")))
    blocks = _packed(rows, ROW_BLOCK_BYTES)
    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    anchors = materialize(anchors, "anchors")

    everything = F.array(F.lit(FAR), F.lit(-FAR))
    near = _best_in_slots(_packed(anchors.withColumn("limits", everything), ANCHOR_BLOCK_BYTES), blocks, positives, same_label=True)
    percent = lambda score, share: F.col(score) * F.lit(share)
    upper = ((percent("score", high_percent) - F.pmod(percent("score", high_percent), F.lit(100))) / 100).cast("long")
    near = materialize(near.select("anchor", "place", F.col("id").alias("positive"), "score", upper.alias("upper")), "positives")

    # All anchors get equally many limits; slots between equal limits stay empty.
    limits = near.groupBy("anchor").agg(F.sort_array(F.collect_set("upper"), asc=False).alias("uppers"), F.min(percent("score", low_percent)).alias("least"))
    lowest = F.least(F.floor(F.col("least") / 100) - 1, F.element_at("uppers", -1))
    padded = F.concat("uppers", F.array_repeat(lowest, positives + 1 - F.size("uppers")))
    bounded = anchors.join(limits, anchors["id"] == limits["anchor"]).select("id", "label", "vector", padded.alias("limits"))
    far = _best_in_slots(_packed(bounded, ANCHOR_BLOCK_BYTES), blocks, negatives, same_label=False)

    # Slots descend, so an anchor's rows in order of slot, score and id are in order of score and id.
    ranked = F.array_sort(F.collect_list(F.struct("slot", (-F.col("score")).alias("below"), "id")))
    slots = far.groupBy("anchor").agg(ranked.alias("found")).join(limits.select("anchor", "uppers"), "anchor")
    joined = near.join(slots, "anchor").withColumn("slot", F.array_position("uppers", F.col("upper")) - 1)
    first = F.slice(F.filter("found", lambda row: row["slot"] >= F.col("slot")), 1, negatives)
    within = F.filter(first, lambda row: -row["below"] * 100 >= percent("score", low_percent))
    each = joined.select("anchor", "positive", "score", F.posexplode(within).alias("at", "row"))
    return each.select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        (F.col("at") + 1).cast("int").alias("rank"),
        F.col("row.id").alias("negative_id"),
        F.col("score").alias("positive_score"),
        (-F.col("row.below")).alias("negative_score"),
    )
