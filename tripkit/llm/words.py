"""Columnar word helpers shared by the text operators.

Tasks receive Arrow batches. These helpers cut a batch into slices of bounded
text size, split texts into words without creating one Python object per word,
and hash words and word shingles with numpy. Words are runs of characters
other than ASCII white space (space, tab, line feed, vertical tab, form feed,
carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut ``batch`` into row ranges holding about ``max_bytes`` of ``column``, one row at least.

    Yields the rows and their texts, with null texts as empty ones.
    """
    texts = batch.column(column).cast(pa.large_string())
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        # Filling copies the text, so it takes one slice at a time.
        yield batch.slice(start, stop - start), pc.fill_null(texts.slice(start, stop - start), "")
        start = stop
        # Arrow would keep what the slice took, also while the process waits for other work.
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and the bounds of each text's words; ``lower`` folds A-Z only."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    bounds = lists.offsets.to_numpy().astype(np.int64)
    bounds -= bounds[0]
    words = lists.flatten()
    # Texts that begin or end with white space give empty strings there.
    filled = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    if not filled.all():
        words = words.filter(pa.array(filled))
        bounds = np.concatenate(([0], np.cumsum(filled)))[bounds]
    return words, bounds


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order is as good as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """64-bit hash of each string's UTF-8 bytes, equal in every process.

    Takes eight bytes of every string at a time, straight from Arrow's buffer.
    """
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[strings.offset : strings.offset + len(strings) + 1]
    lengths = np.diff(bounds)
    padded = np.zeros((bounds[-1] if len(bounds) else 0) + 8, np.uint8)
    if data is not None:
        padded[: bounds[-1]] = np.frombuffer(data, np.uint8)[: bounds[-1]]
    at_any_byte = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    hashes = scramble(lengths.astype(np.uint64) + GOLDEN)
    rest = np.flatnonzero(lengths > 0)
    done = 0
    while len(rest):
        left = np.minimum(lengths[rest] - done, 8).astype(np.uint64)
        part = at_any_byte[bounds[rest] + done] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * left))
        hashes[rest] = scramble((hashes[rest] * GOLDEN) ^ part)
        done += 8
        rest = rest[lengths[rest] > done]
    return hashes


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes; runs cut off at the end are hashed short."""
    rolled = np.zeros(len(hashes), np.uint64)
    for i in range(min(size, len(hashes))):
        odd = (int(GOLDEN) * (2 * i + 1) + 2 * i) % (1 << 64)
        rolled[: len(hashes) - i] += hashes[i:] * np.uint64(odd)
    return scramble(rolled)


def shingle_sets(texts: pa.Array, size: int = 4) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's lower-cased ``size``-word shingles.

    A text with fewer words, but not none, has its whole word sequence as its
    only shingle. A text without words has none.
    """
    words, bounds = split_words(texts, lower=True)
    hashes = hash_strings(words)
    rolled = rolling_hashes(hashes, size)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if stop - start >= size:
            found = np.sort(rolled[start : stop - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        else:
            yield rolling_hashes(hashes[start:stop], size)[:1]
