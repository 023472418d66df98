"""Removing passages that other documents had first, by overlapping windows.

A text is cut into parts at its line breaks and sentence ends. Every run of
three lines is a window, and so is every shortest run of parts that reaches
``LONG_WORDS`` words, seen from its start or from its end. Windows are hashed by
their words alone, so a long passage is found whatever its line breaks. A window
found more than once keeps its first occurrence (smallest document id, then
earliest position); the parts of all later occurrences go. Overlapping windows
merge into whole passages, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.llm.words import GOLDEN, scramble, text_slices
from tripkit.session import materialize

LONG_WORDS = 50
SLICE_BYTES = 1 << 20
BLANKS = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# How a sentence may end, with up to two closing quotes or brackets after it.
STOPS = [".", "!", "?", "…"]
CLOSERS = ['"', "'", ")", "]", "»", "’", "“", "”"]
# Two odd multipliers for two independent hashes, and a random value for each byte.
BASES = (0x9E3779B97F4A7C17, 0xC2B2AE3D27D4EB4F)
BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64) * GOLDEN)


def _powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, each from two small tables."""

    def table(factor: int, count: int) -> np.ndarray:
        factors = np.full(count, factor, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    most = int(exponents.max(initial=0))
    return table(pow(base, 1024, 1 << 64), (most >> 10) + 1)[exponents >> 10] * table(base, 1024)[exponents & 1023]


def _ends_with(data: np.ndarray, ends: np.ndarray, text: str) -> np.ndarray:
    """Whether ``text`` stands right before each of ``ends``."""
    found = ends >= len(text.encode())
    for back, byte in enumerate(reversed(text.encode()), 1):
        found &= data[np.maximum(ends - back, 0)] == byte
    return found


@dataclass
class Parts:
    """Some texts, one after the other in ``data``, and their parts."""

    data: np.ndarray
    bounds: np.ndarray

    def __post_init__(self):
        solid = ~BLANKS[self.data]
        opens = np.zeros(len(self.data) + 1, bool)
        opens[self.bounds] = True
        before, after = np.append(False, solid[:-1]), np.append(solid[1:], False)
        self.starts = np.flatnonzero(solid & (~before | opens[:-1]))  # of words
        self.stops = np.flatnonzero(solid & (~after | opens[1:])) + 1
        text = np.searchsorted(self.bounds, self.starts, side="right") - 1
        line = np.cumsum(self.data == ord("\n"))[self.starts] if len(self.starts) else self.starts
        changes = lambda values: np.append(values[1:] != values[:-1], True)[: len(values)]
        text_end = changes(text)
        line_end = text_end | changes(line)
        sentence_end = self._sentence_ends() | text_end
        self.ends = np.flatnonzero(line_end | sentence_end) + 1  # of parts, counted in words
        self.begins = np.append(0, self.ends[:-1])[: len(self.ends)]
        self.text = text[self.begins]
        self.line_end, self.sentence_end = line_end[self.ends - 1], sentence_end[self.ends - 1]
        self.first = np.searchsorted(self.text, np.arange(len(self.bounds)))  # each text's first part

    def _sentence_ends(self) -> np.ndarray:
        """Whether a sentence ends with each word."""
        last = np.isin(np.arange(256), [s.encode()[-1] for s in STOPS + CLOSERS])
        found = np.zeros(len(self.stops), bool)
        words = np.flatnonzero(last[self.data[self.stops - 1]])
        ends = self.stops[words]
        for _ in range(3):
            for stop in STOPS:
                found[words] |= _ends_with(self.data, ends, stop)
            closed = sum(len(c.encode()) * _ends_with(self.data, ends, c) for c in CLOSERS)
            words, ends = words[closed > 0], (ends - closed)[closed > 0]
        return found

    @cached_property
    def opens_line(self) -> np.ndarray:
        return np.append(True, self.line_end[:-1])[: len(self.ends)]

    @cached_property
    def part_starts(self) -> list[int]:
        """Where each part's first word begins."""
        return self.starts[self.begins].tolist()

    @cached_property
    def part_stops(self) -> list[int]:
        """Where each part's last word ends."""
        return self.stops[self.ends - 1].tolist()

    @cached_property
    def part_lines(self) -> list[int]:
        """A number for each part's line."""
        return np.cumsum(self.opens_line).tolist()

    def windows(self, lines: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last part of every window."""
        count = len(self.ends)
        every = np.arange(count)
        sentence_start = np.append(True, self.sentence_end[:-1])[:count]
        firsts, lasts = [], []
        # Short of the text's last part, a wrapped line may end where no sentence does; so both kinds of ends are tried.
        for ends in (every, every[self.sentence_end]):
            at = np.searchsorted(self.ends[ends], self.begins + LONG_WORDS)
            inside = at < len(ends)
            firsts.append(every[inside])
            lasts.append(ends[at[inside]])
        for starts in (every, every[sentence_start]):
            at = np.searchsorted(self.begins[starts], self.ends - LONG_WORDS, side="right") - 1
            inside = at >= 0
            firsts.append(starts[at[inside]])
            lasts.append(every[inside])
        heads, tails = every[self.opens_line], every[self.line_end]
        firsts.append(heads[: max(0, len(heads) - lines + 1)])
        lasts.append(tails[lines - 1 :])
        first, last = np.divmod(np.unique(np.concatenate(firsts) * count + np.concatenate(lasts)), max(count, 1))
        same = self.text[first] == self.text[last]
        return first[same], last[same]

    def hashes(self, first: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
        """Two hashes for the words of each window."""
        solid = ~BLANKS[self.data]
        # Words are kept apart by a gap of one place.
        word = np.zeros(len(self.data), np.int64)
        word[self.starts] = 1
        places = (np.cumsum(solid) + np.cumsum(word) - 2)[solid]
        values = BYTE_VALUES[self.data[solid]]
        before = np.append(0, np.cumsum(solid))
        a, b = self.starts[self.begins[first]], self.stops[self.ends[last] - 1]
        found = []
        for base in BASES:
            sums = np.append(np.uint64(0), np.cumsum(values * _powers(base, places), dtype=np.uint64))
            back = _powers(pow(base, -1, 1 << 64), places[before[a]])
            found.append(scramble((sums[before[b]] - sums[before[a]]) * back).view(np.int64))
        return found


def _parts(texts: pa.Array) -> Parts:
    binary = texts.cast(pa.large_binary())
    bounds = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    return Parts(np.frombuffer(binary.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0])


def _windows(docs: DataFrame, lines: int, id_column: str, text_column: str) -> DataFrame:
    """``(id, at, n, low, high)``: 96 bits of hash for the window of ``n`` parts from part ``at`` on."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text", SLICE_BYTES):
                parts = _parts(texts)
                first, last = parts.windows(lines)
                low, high = parts.hashes(first, last)
                high = (high >> 32).astype(np.int32)
                text = parts.text[first]
                at = (first - parts.first[text]).astype(np.int32)
                yield pa.record_batch({"id": rows.column("id").take(pa.array(text)), "at": at, "n": (last - first + 1).astype(np.int32), "low": low, "high": high})

    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(found, f"id {chosen.schema['id'].dataType.simpleString()}, at int, n int, low long, high int")


def repeated_parts(docs: DataFrame, lines: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document with later occurrences: ``id`` and ``gone``, the runs of parts to remove (``at``, ``n``)."""
    windows = materialize(_windows(docs, lines, id_column, text_column), "windows")
    first = windows.groupBy("low", "high").agg(F.count("*").alias("n_found"), F.min(F.struct("id", "at")).alias("first"))
    # Stored, so that Spark can split the join where one passage is very common.
    first = materialize(first.where("n_found > 1").select("low", "high", "first"), "repeated-windows")
    later = windows.join(first, ["low", "high"]).where(~F.struct("id", "at").eqNullSafe(F.col("first")))
    return later.groupBy("id").agg(F.collect_set(F.struct("at", "n")).alias("gone"))


def _without(parts: Parts, data: bytes, text: int, gone: list[dict]) -> tuple[str, int]:
    """A text without some runs of its parts, and how many of its lines still have some text."""
    first, count = int(parts.first[text]), int(parts.first[text + 1] - parts.first[text])
    begin, end = int(parts.bounds[text]), int(parts.bounds[text + 1])
    changes = [0] * (count + 1)
    for run in gone:
        # Rows that share an id may have fewer parts.
        changes[min(run["at"], count)] += 1
        changes[min(run["at"] + run["n"], count)] -= 1
    left = [first + k for k, covered in enumerate(accumulate(changes[:count])) if not covered]
    out, n_lines, last = [], 0, None
    for k in left:
        start = parts.part_stops[k - 1] if k > first else begin
        stop = parts.part_stops[k]
        opens = k == first or parts.part_lines[k] != parts.part_lines[k - 1]
        if opens:
            # A line begins after the last line break before its first word.
            start = data.rfind(b"\n", start, parts.part_starts[k]) + 1 or start
        if k == first + count - 1 or parts.part_lines[k + 1] != parts.part_lines[k]:
            stop = line_end if (line_end := data.find(b"\n", stop, end)) >= 0 else end
        piece = data[start:stop]
        if last is None or parts.part_lines[k] != parts.part_lines[last]:
            n_lines += 1
            out.append(b"\n" if out else b"")
            piece = piece if opens else piece.lstrip()
        out.append(piece)
        last = k
    return b"".join(out).decode(), n_lines


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType())]))
def _shortened(texts: pa.Array, gone: pa.Array) -> pa.Array:
    found: list[tuple[str | None, int]] = [(None, 0)] * len(texts)
    cut = np.flatnonzero(gone.is_valid().to_numpy(zero_copy_only=False))
    chosen = pa.record_batch({"text": texts.take(pa.array(cut)), "gone": gone.take(pa.array(cut)), "at": cut})
    for rows, slice_texts in text_slices(chosen, "text", SLICE_BYTES):
        parts = _parts(slice_texts)
        data = parts.data.tobytes()
        for k, (at, runs) in enumerate(zip(rows.column("at").to_pylist(), rows.column("gone").to_pylist())):
            found[at] = _without(parts, data, k, runs)
    return pa.StructArray.from_arrays([pa.array([r[0] for r in found], pa.string()), pa.array([r[1] for r in found], pa.int64())], ["text", "n_lines"])


def remove_repeated_lines(docs: DataFrame, lines: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text, plus ``n_lines`` and ``n_removed``.

    Passages of ``lines`` lines or of ``LONG_WORDS`` words count. Words compare
    exactly, white space doesn't count, and a text that loses parts loses its
    blank lines too. Shorter texts have no window and stay as they are, as do
    null and empty texts. Both counts are of non-blank lines; a line is removed
    when nothing of it is left. A passage that repeats within one text is cut
    there too. Exact repeats of a whole row are treated alike: all keep a
    passage that they have first, and all lose one that an earlier document
    has. Rows that share an id but not the text lose the same positions.
    Existing columns named like the two counts are replaced.
    """
    gone = repeated_parts(docs, lines, id_column, text_column).toDF("__id", "__gone")
    joined = docs.join(gone, F.col(id_column).eqNullSafe(F.col("__id")), "left").drop("__id")
    cut = F.col("__gone").isNotNull() & F.col(text_column).isNotNull()
    # Only texts that lose something leave the JVM.
    short = joined.withColumn("__short", _shortened(F.when(cut, F.col(text_column)), F.when(cut, F.col("__gone"))))
    filled = F.filter(F.split(text_column, "\n"), lambda line: F.trim(line, F.lit(" \t\r\v\f")) != "")
    n_lines = F.when(F.col(text_column).isNull(), F.lit(0)).otherwise(F.size(filled))
    return (
        short.withColumn("n_lines", n_lines.cast("long"))
        .withColumn("n_removed", F.when(cut, F.col("n_lines") - F.col("__short.n_lines")).otherwise(F.lit(0)).cast("long"))
        .withColumn(text_column, F.when(cut, F.col("__short.text")).otherwise(F.col(text_column)))
        .drop("__gone", "__short")
    )
