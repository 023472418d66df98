"""Licence notices in documents: fingerprints propose them, alignment measures them.

Each template is reduced to a few fingerprints by winnowing: of every few
neighbouring word triples, the one with the smallest hash. An inverted index
over all templates maps a fingerprint to its templates and places. A document
that holds a fingerprint is aligned with the template around that place, in a
band that allows for changed, missing and added words and grows with the template.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.license_texts import TEMPLATES
from tripkit.llm.words import hash_strings, rolling_hashes, split_words, text_slices

EDGES = ".,;:!?()[]{}<>\"'*"
GRAM = 3
WINDOW = 4
BAND = 6


@dataclass
class Template:
    """A licence text as word hashes."""

    name: str
    words: np.ndarray

    @property
    def band(self) -> int:
        """Longer texts drift further: comment marks and line numbers add up to two words a line."""
        return max(BAND, len(self.words) // 5)


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = split_words(texts, lower=True)
    return hash_strings(pc.ascii_trim(words, characters=EDGES)), bounds


def winnow(words: np.ndarray, gram: int = GRAM, window: int = WINDOW) -> dict[int, int]:
    """Fingerprints of a word sequence and their places: the least hash of every ``window`` neighbouring grams."""
    grams = rolling_hashes(words, gram)[: max(1, len(words) - gram + 1)]
    places = {i + int(np.argmin(grams[i : i + window])) for i in range(max(1, len(grams) - window + 1))}
    return {int(grams[i]): i for i in sorted(places)}


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Longest common word sequence within ``band`` of a diagonal: matched words, first and last place in ``words``.

    Place ``i`` of the template is compared with the places ``i + shift - band``
    to ``i + shift + band``.
    """
    width = 2 * band + 1
    best = [(0, -1, -1)] * (width + 1)
    for i, word in enumerate(template.tolist()):
        row = [(0, -1, -1)] * (width + 1)
        for k in range(width):
            at = i + shift - band + k
            # Without a match, a template word is skipped (above) or a text word (left).
            # Of equally long matches, the one that starts last spans the fewest words.
            row[k] = max(best[k + 1], row[k - 1] if k else (0, -1, -1), key=lambda cell: cell[:2])
            if 0 <= at < len(words) and words[at] == word:
                count, first, _ = best[k]
                row[k] = max(row[k], (count + 1, first if count else at, at), key=lambda cell: cell[:2])
        best = row
    return max(best, key=lambda cell: cell[:2])


def find_licenses(
    docs: DataFrame, templates: dict[str, str] | None = None, least_coverage: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Licence notices in every whole text, one row per notice found.

    Returns the id, ``license``, ``coverage`` (share of the template's words
    that the text has in order), ``start`` and ``end`` (words of the text, end
    exclusive). Case and punctuation at word edges don't count. Of notices that
    overlap, the one with most matched words stays; ties go to the higher
    coverage, then to the earlier name. Null and empty texts, and texts shorter
    than a word triple, have none. Repeated rows are searched alike; other
    columns are ignored.
    """
    texts = dict(TEMPLATES if templates is None else templates)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Template(name, _hashed_words(pa.array([text]))[0]) for name, text in sorted(texts.items())]
        index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, template in enumerate(known):
            for mark, place in winnow(template.words).items():
                index[mark].append((number, place))
        marks = np.array(sorted(index), np.uint64)

        def notices(words: np.ndarray, grams: np.ndarray, places: np.ndarray) -> list[tuple[str, float, int, int]]:
            tried: dict[int, list[int]] = defaultdict(list)
            found = []
            for at in places.tolist():
                for number, place in index[int(grams[at])]:
                    shift, template = at - place, known[number]
                    # Nearby shifts lie in the same band.
                    if any(abs(shift - near) <= template.band // 2 for near in tried[number]):
                        continue
                    tried[number].append(shift)
                    low = max(0, shift - template.band)
                    part = words[low : max(0, shift + len(template.words) + template.band)]
                    # No alignment matches more words than the part has at all.
                    if np.isin(template.words, part).mean() < least_coverage:
                        continue
                    matched, first, last = align(template.words, part, shift - low, template.band)
                    coverage = matched / len(template.words)
                    if coverage >= least_coverage:
                        found.append((-matched, -coverage, template.name, low + first, low + last + 1))
            kept: list[tuple[str, float, int, int]] = []
            taken = np.zeros(len(words), bool)
            for _, coverage, name, start, end in sorted(found):
                if not taken[start:end].any():
                    taken[start:end] = True
                    kept.append((name, -coverage, start, end))
            return sorted(kept, key=lambda notice: notice[2])

        for batch in batches:
            for rows, part in text_slices(batch, "text"):
                hashes, bounds = _hashed_words(part)
                grams = rolling_hashes(hashes, GRAM)
                at = np.flatnonzero(marks[np.minimum(np.searchsorted(marks, grams), len(marks) - 1)] == grams) if len(marks) else np.zeros(0, np.int64)
                owner = np.searchsorted(bounds, at, side="right") - 1
                at, owner = (x[at + GRAM <= bounds[owner + 1]] for x in (at, owner))
                out = []
                for row in np.unique(owner).tolist():
                    start, end = bounds[row], bounds[row + 1]
                    out += [(row, *n) for n in notices(hashes[start:end], grams[start:end], at[owner == row] - start)]
                columns = list(zip(*out)) if out else [[]] * 5
                types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
                row, *values = [pa.array(c, t) for c, t in zip(columns, types)]
                yield pa.record_batch([rows.column("id").take(row), *values], names=["id", "license", "coverage", "start", "end"])

    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    found = chosen.mapInArrow(search, f"id {kind}, license string, coverage double, start long, end long")
    return found.withColumnRenamed("id", id_column)
