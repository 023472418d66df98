"""SentencePiece encoding that keeps track of where every piece stands in the original text.

A text is first normalized: at each place, the longest entry of the model's
compiled character map is replaced, and each byte written remembers the byte
that it came from. The normalized text is then encoded, and the borders of its
pieces are projected back, which gives each piece's span in the original text.

The text is cut between characters that no piece of the vocabulary has side by
side. No merge crosses such a cut, so each distinct part of a slice of
documents is encoded once and its ids are gathered for all its places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripkit.llm.words import text_slices

BLANK = "▁"  # stands for a space in the vocabulary
SLICE_BYTES = 1 << 20
KNOWN_BYTES = 24 << 20
# Piece types of the model file.
UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 2, 3, 4, 5, 6


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a protocol buffer message's fields."""

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    at = 0
    while at < len(message):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            yield field, message[at : at + size]
            at += size


def _message(field: int, content: bytes) -> bytes:
    """``content`` as a field of a protocol buffer message."""
    size, out = len(content), bytes([field * 8 + 2])
    while size > 127:
        out, size = out + bytes([size & 127 | 128]), size >> 7
    return out + bytes([size]) + content


class CharacterMap:
    """The replacements of a compiled character map: a double-array trie, then the texts it points to."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, min(4, len(compiled))).astype(np.int64)
        self.texts = compiled[4 + size :]

    def _below(self, at: np.ndarray) -> np.ndarray:
        """Where the children of the units at ``at`` are found, each at its label's distance."""
        units = self.units[at]
        return at ^ ((units >> 10) << ((units & 512) >> 6))

    def longest(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each byte, the length of the longest entry that begins there, and where its replacement stands.

        ``ends`` says for each byte where its text ends.
        """
        sizes, texts = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
        going, size = np.arange(len(data)), 0
        base = self._below(np.zeros(len(data), np.int64))
        # All places go down the trie together; most drop out after a step or two.
        while len(going):
            labels = data[going + size].astype(np.int64)
            at = np.minimum(base ^ labels, len(self.units) - 1)
            fits = (self.units[at] & 0x800000FF) == labels
            going, at, size = going[fits], at[fits], size + 1
            base = self._below(at)
            whole = (self.units[at] >> 8 & 1) > 0
            sizes[going[whole]], texts[going[whole]] = size, self.units[base[whole]] & 0x7FFFFFFF
            inside = going + size < ends[going]
            going, base = going[inside], base[inside]
        return sizes, texts

    def apply(self, data: np.ndarray, source: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Replace the longest entry at each place, from left to right; every byte keeps its original's place."""
        sizes, texts = self.longest(data, np.repeat(bounds[1:], np.diff(bounds)))
        parts, sources, widths, done = [], [], np.ones(len(data), np.int64), 0
        for at in np.flatnonzero(sizes).tolist():
            if at >= done:
                text = self.texts[texts[at] : self.texts.index(b"\0", texts[at])]
                parts += [data[done:at], np.frombuffer(text, np.uint8)]
                sources += [source[done:at], np.full(len(text), source[at])]
                widths[at : at + sizes[at]] = 0
                widths[at] = len(text)
                done = at + int(sizes[at])
        return np.concatenate([*parts, data[done:]]), np.concatenate([*sources, source[done:]]), np.concatenate(([0], np.cumsum(widths)))[bounds]


class PieceEncoder:
    """Encodes slices of texts for a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        pieces, trainer, rules = [], {}, {}
        for field, value in _fields(model):
            if field == 1:
                piece = dict(_fields(value))
                pieces.append((piece[1].decode(), piece.get(3, 1)))
            elif field == 2:
                trainer |= dict(_fields(value))
            elif field == 3:
                rules |= dict(_fields(value))
        kinds = {kind for _, kind in pieces}
        if trainer.get(3) != 2 or BYTE not in kinds or kinds & {USER_DEFINED, UNUSED} or trainer.get(24) or not rules.get(5, 1):
            raise ValueError("expected a BPE model with byte fallback, spaces before words, and no pieces defined by hand")
        self.map = CharacterMap(rules[2]) if rules.get(2) else None
        self.prefix, self.squeeze = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        # Texts come normalized: no character map, no space in front, no squeezing.
        self.processor = SentencePieceProcessor(model_proto=model + _message(3, _message(2, b"") + bytes([24, 0, 32, 0])))
        self.meets = np.zeros((256, 256), bool)
        written = []
        for text, kind in pieces:
            if kind == BYTE:
                written.append(bytes([int(text[3:5], 16)]))
                continue
            written.append({UNKNOWN: " ⁇ ", CONTROL: ""}.get(kind, text.replace(BLANK, " ")).encode())
            if kind == 1:
                characters = [c.encode() for c in written[-1].decode()]
                for one, two in zip(characters, characters[1:]):
                    self.meets[one[-1], two[0]] = True
        # Bytes inside a character stay together.
        self.meets[:, 0x80:0xC0] = True
        self.texts = pa.array(written, pa.large_binary())
        self.sizes = np.array([len(text) for text in written])
        self.known: dict[bytes, np.ndarray] = {}
        self.known_bytes = 0

    def normalize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All texts as one run of normalized bytes, the original byte of each, and each text's bounds.

        A space stands for the vocabulary's blank. Originals are counted from
        the start of their own text.
        """
        binary = texts.cast(pa.large_binary())
        bounds = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
        data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        source = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
        if self.map:
            data, source, bounds = self.map.apply(data, source, bounds)
        blank = np.frombuffer(BLANK.encode(), np.uint8)
        marks = np.flatnonzero(data == blank[0])
        marks = marks[(np.append(data, [0, 0])[marks + 1] == blank[1]) & (np.append(data, [0, 0])[marks + 2] == blank[2])]
        keep = np.ones(len(data), bool)
        if len(marks):
            data = data.copy()
            data[marks] = ord(" ")
            keep[marks + 1] = keep[marks + 2] = False
        if self.squeeze:
            data, source, bounds = self._kept(data, source, bounds, keep)
            space = data == ord(" ")
            first, last = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
            first[bounds[:-1]] = last[bounds[1:]] = True
            keep = ~(space & (np.append(True, space[:-1]) | first[:-1]))
            # At most one space is left at each end of a text.
            keep &= ~(space & last[1:])
            data, source, bounds = self._kept(data, source, bounds, keep)
            keep = np.ones(len(data), bool)
            ends = bounds[1:][(np.diff(bounds) > 0)] - 1
            keep[ends[data[ends] == ord(" ")]] = False
        if not keep.all():
            data, source, bounds = self._kept(data, source, bounds, keep)
        if self.prefix:
            filled = np.diff(bounds) > 0
            at = bounds[:-1][filled]
            data, source = np.insert(data, at, ord(" ")), np.insert(source, at, source[at] if len(at) else 0)
            bounds = bounds + np.concatenate(([0], np.cumsum(filled)))
        return data, source, bounds

    @staticmethod
    def _kept(data: np.ndarray, source: np.ndarray, bounds: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return data[keep], source[keep], np.concatenate(([0], np.cumsum(keep)))[bounds]

    def _encode_parts(self, parts: pa.Array) -> list[np.ndarray]:
        """Ids of distinct parts of text, from memory where they were seen before."""
        texts = parts.to_pylist()
        new = [text for text in texts if text not in self.known]
        fresh = dict(zip(new, (np.array(ids, np.int32) for ids in self.processor.encode([text.decode() for text in new])))) if new else {}
        found = [fresh[text] if text in fresh else self.known[text] for text in texts]
        size = sum(map(len, new)) + 200 * len(new)
        if self.known_bytes + size > KNOWN_BYTES:
            self.known, self.known_bytes = {}, 0
        if size <= KNOWN_BYTES:
            self.known |= fresh
            self.known_bytes += size
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a row, where each text's ids begin and end, and each id's span.

        Spans are pairs of byte offsets in the original text, end exclusive.
        """
        data, source, bounds = self.normalize(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64), np.zeros((0, 2), np.int32)
        cut = np.append(True, ~self.meets[data[:-1], data[1:]])
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(cut)
        offsets = np.append(starts, len(data))
        parts = pc.dictionary_encode(pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]))
        encoded = self._encode_parts(parts.dictionary)
        sizes = np.array([len(ids) for ids in encoded])
        lists = pa.LargeListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))), np.concatenate(encoded))
        codes = parts.indices.to_numpy()
        ids = lists.take(parts.indices).flatten().to_numpy()
        part_ends = np.concatenate(([0], np.cumsum(sizes[codes])))
        ends = part_ends[np.searchsorted(offsets, bounds)]
        places = np.concatenate(([0], np.cumsum(self.sizes[ids])))
        # A text's last piece ends with the text; the others end where the next one begins.
        begins = source[places[:-1]]
        stops = np.append(begins[1:], 0)
        filled = np.diff(ends) > 0
        stops[ends[1:][filled] - 1] = pc.binary_length(texts).to_numpy()[filled]
        return ids, ends, np.stack([begins, stops], axis=1).astype(np.int32)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Texts of consecutive id ranges, through the table of piece texts."""
        written = self.texts.take(pa.array(ids))
        ends = np.frombuffer(written.buffers()[1], np.int64)[written.offset :][bounds] if len(ids) else np.zeros(len(bounds), np.int64)
        data = memoryview(written.buffers()[2] or b"")
        texts = [bytes(data[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        return pa.array([text[1:] if self.prefix and text[:1] == b" " else text for text in texts], pa.binary())


_encoders: dict[bytes, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process and model."""
    if model not in _encoders:
        _encoders.clear()
        _encoders[model] = PieceEncoder(model)
    return _encoders[model]


def encode(docs: DataFrame, model: bytes, decoded: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of every text: ``(id, ids, spans)``, two arrays of equal length.

    ``model`` is the content of the model file. A span holds the ``start`` and
    ``stop`` of a piece, as byte offsets in the UTF-8 text, end exclusive. A
    piece that the text doesn't have, such as the space put in front, has an
    empty span; spaces that the model's rules drop at the end of a text belong
    to the last piece. With ``decoded``, the text that the ids decode to is
    another column. Null and empty texts have no pieces. The markers of control
    pieces are ordinary text. Repeated rows are encoded alike; other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for rows, texts in text_slices(batch, "text", SLICE_BYTES):
                ids, ends, spans = encoder.encode(texts)
                bounds = pa.array(ends, pa.int32())
                places = pa.StructArray.from_arrays([pa.array(spans[:, 0]), pa.array(spans[:, 1])], ["start", "stop"])
                columns = {
                    "id": rows.column("id"),
                    "ids": pa.ListArray.from_arrays(bounds, pa.array(ids, pa.int32())),
                    "spans": pa.ListArray.from_arrays(bounds, places),
                }
                if decoded:
                    columns["decoded"] = encoder.decode(ids, ends)
                yield pa.record_batch(columns)

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(encoded, f"id {kind}, ids array<int>, spans array<struct<start: int, stop: int>>" + ", decoded binary" * decoded)
    found = found.withColumn("decoded", F.col("decoded").cast("string")) if decoded else found
    return found.withColumnRenamed("id", id_column)


def decode(tokens: DataFrame, model: bytes, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """Texts of stored ids: ``(id, decoded)``. Null and empty ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            lists = pc.fill_null(batch.column("ids"), [])
            bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))).astype(np.int64)
            yield pa.record_batch({"id": batch.column("id"), "decoded": encoder.decode(lists.flatten().to_numpy(zero_copy_only=False), bounds)})

    chosen = tokens.select(F.col(id_column).alias("id"), F.col(ids_column).cast("array<int>").alias("ids"))
    kind = chosen.schema["id"].dataType.simpleString()
    found = chosen.mapInArrow(texts, f"id {kind}, decoded binary")
    return found.select(F.col("id").alias(id_column), F.col("decoded").cast("string").alias("decoded"))
