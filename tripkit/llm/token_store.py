"""A store of token ids that gives access to any single token.

Ids are kept as directly addressable codes. The lowest eight bits of every id
form the first level. A bitmap says which ids have more bits; those continue
in the next level, and so on. A rank directory counts the set bits before each
block of 512, so the continuation of an id is found without reading its
neighbours. Small ids take one byte and a bit.

A store is a folder of Parquet files. Each row is a segment of about a million
ids: the codes, the document ids, and where each document ends. Documents lie
in ascending order of their ids.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripkit.llm.words import text_slices
from tripkit.operators.zones import checked_broadcast

BLOCK = 512
SEGMENT_IDS = 1 << 20
CACHED_PIECES = 300_000
ENCODE_BYTES = 1 << 20


class DirectCodes:
    """Ids as directly addressable codes, written to and read from one binary value."""

    def __init__(self, data: bytes):
        header = np.frombuffer(data, "<u8", 1)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        count, at = int(header[0]), 8
        while count:
            blocks = -(-count // BLOCK)
            chunks = np.frombuffer(data, np.uint8, count, at)
            bitmap = np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at + count)
            ranks = np.frombuffer(data, "<u4", blocks + 1, at + count + len(bitmap))
            self.levels.append((chunks, bitmap, ranks))
            at += count + len(bitmap) + ranks.nbytes
            count = int(ranks[-1])

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    @staticmethod
    def pack(ids: np.ndarray) -> bytes:
        parts, rest = [np.uint64(len(ids)).tobytes()], np.asarray(ids, np.uint32)
        while len(rest):
            more = rest > 0xFF
            blocks = -(-len(rest) // BLOCK)
            bits = np.zeros(blocks * BLOCK, bool)
            bits[: len(rest)] = more
            ranks = np.concatenate(([0], np.cumsum(bits.reshape(blocks, BLOCK).sum(axis=1)))).astype("<u4")
            parts += [rest.astype(np.uint8).tobytes(), np.packbits(bits, bitorder="little").tobytes(), ranks.tobytes()]
            rest = rest[more] >> 8
        return b"".join(parts)

    def get(self, places: np.ndarray) -> np.ndarray:
        """The ids at any places, in any order; only their own codes are read."""
        places = np.asarray(places, np.int64)
        if len(places) and (places.min() < 0 or places.max() >= len(self)):
            raise IndexError("no such token")
        ids, going = np.zeros(len(places), np.uint32), np.arange(len(places))
        for level, (chunks, bitmap, ranks) in enumerate(self.levels):
            ids[going] |= chunks[places].astype(np.uint32) << np.uint32(8 * level)
            on = (bitmap[places >> 3] >> (places & 7).astype(np.uint8)) & 1 > 0
            going, places = going[on], places[on]
            words = bitmap.view("<u8").reshape(-1, BLOCK // 64)[places // BLOCK]
            inside = places % BLOCK
            whole = np.arange(BLOCK // 64) < (inside // 64)[:, None]
            last = words[np.arange(len(places)), inside // 64] & ((np.uint64(1) << (inside % 64).astype(np.uint64)) - np.uint64(1))
            before = np.where(whole, np.bitwise_count(words), 0).sum(axis=1) + np.bitwise_count(last)
            places = ranks[places // BLOCK].astype(np.int64) + before.astype(np.int64)
        return ids

    def all(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(0, np.uint32)
        for chunks, bitmap, _ in reversed(self.levels):
            more = np.unpackbits(bitmap, count=len(chunks), bitorder="little").view(bool)
            level = chunks.astype(np.uint32)
            level[more] |= ids << np.uint32(8)
            ids = level
        return ids


def _bytes_of(characters: str) -> np.ndarray:
    """A table of all 256 bytes that marks the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode()))


def _starts(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of large strings and where each begins, with the end of the last."""
    _, offsets, data = strings.buffers()
    places = np.frombuffer(offsets, np.int64)[strings.offset : strings.offset + len(strings) + 1] if len(strings) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8), places


class PieceEncoder:
    """The tokenizers library with a memory for frequent pieces of text.

    Texts are cut where byte-level pre-tokenization always starts a new piece:
    before a space that a visible character follows, and between a letter and
    a mark. Each distinct piece is encoded once. The library takes new pieces
    as one text; a token of this kind stands for a fixed number of bytes, which
    tells whose it is. Texts that may hold special tokens are encoded whole.
    """

    LETTERS, MARKS = _bytes_of(string.ascii_letters), _bytes_of(string.punctuation)
    # First bytes of visible characters. C2 and E1 to E3 also begin white space.
    VISIBLE = LETTERS | MARKS | _bytes_of(string.digits) | np.isin(np.arange(256), [*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
    # Keeps a piece that begins with a mark apart from the piece before it.
    SPACER = " x"

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # The vocabulary writes each byte as one character.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._remember(pa.array([], pa.large_string()), pa.array([], pa.large_list(pa.uint32())))

    def _remember(self, pieces: pa.Array, ids: pa.Array) -> None:
        self.known, self.ids = pieces[:CACHED_PIECES], ids[:CACHED_PIECES]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All pieces of the texts in order, none of them empty, and the bounds of each text's pieces."""
        data, ends = _starts(texts)
        content, ends = data[ends[0] : ends[-1]], ends - ends[0]
        begins = np.zeros(len(content) + 1, bool)
        before, after = content[:-1], content[1:]
        begins[: len(before)] = (before == 0x20) & self.VISIBLE[after]
        begins[1 : len(before) + 1] |= self.LETTERS[before] & self.MARKS[after]
        begins[ends] = True
        places = np.flatnonzero(begins)
        pieces = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(content))
        return pieces, np.searchsorted(places, ends)

    def _encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text on its own."""
        found = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
        return pa.array([np.array(e.ids, np.uint32) for e in found], pa.large_list(pa.uint32()))

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Ids of each piece, most of them found by encoding one text."""
        data, places = _starts(pieces)
        first, second = data[places[:-1]], data[np.minimum(places[:-1] + 1, places[1:] - 1)]
        marked = self.MARKS[first]
        joined = marked | (first == 0x20) & self.VISIBLE[second]
        spacers = pc.if_else(pa.array(marked[joined]), pa.scalar(self.SPACER, pa.large_string()), pa.scalar("", pa.large_string()))
        parts = pc.binary_join_element_wise(spacers, pieces.filter(pa.array(joined)), pa.scalar("", pa.large_string()))
        text = "".join(parts.to_pylist())
        if not text or any(special in text for special in self.specials):
            return self._encode(pieces)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        done = np.concatenate(([0], np.cumsum(self.sizes[ids])))
        stops = np.cumsum(pc.binary_length(parts).to_numpy())
        bounds = np.column_stack((stops - np.diff(places)[joined], stops)).ravel()
        tokens = np.searchsorted(done, bounds)
        if (done[tokens] != bounds).any():
            raise ValueError("expected a byte-level vocabulary")
        # Every second list is a piece; those between them are spacers.
        between = pa.LargeListArray.from_arrays(pa.array(tokens), pa.array(ids))
        order = np.empty(len(pieces), np.int64)
        order[joined], order[~joined] = 2 * np.arange(len(parts)), len(between) + np.arange(len(pieces) - len(parts))
        return pa.concat_arrays([between, self._encode(pieces.filter(pa.array(~joined)))]).take(pa.array(order))

    def _encode_usual(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cut, bounds = self._cut(texts)
        pieces = pc.dictionary_encode(cut)
        distinct = pieces.dictionary
        places = pc.fill_null(pc.index_in(distinct, value_set=self.known), -1).to_numpy().astype(np.int64)
        if len(self.known) + np.count_nonzero(places < 0) > CACHED_PIECES:
            self._remember(self.known[:0], self.ids[:0])
            places[:] = -1
        new = distinct.filter(pa.array(places < 0))
        places[places < 0] = len(self.known) + np.arange(len(new))
        ids = pa.concat_arrays([self.ids, self._encode_pieces(new)])
        self._remember(pa.concat_arrays([self.known, new]), ids)
        found = ids.take(pa.array(places[pieces.indices.to_numpy()]))
        return found.flatten().to_numpy(), found.offsets.to_numpy()[bounds]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's bounds."""
        whole = np.zeros(len(texts), bool)
        for special in self.specials:
            whole |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._encode_usual(texts)
        ids, bounds = self._encode_usual(texts.filter(pa.array(~whole)))
        direct, usual = iter(self._encode(texts.filter(pa.array(whole)))), iter(np.split(ids, bounds[1:-1]))
        parts = [next(direct).values.to_numpy() if w else next(usual) for w in whole]
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))


_encoders: dict[str, PieceEncoder] = {}


def _encoder(definition: str) -> PieceEncoder:
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = PieceEncoder(definition)
    return _encoders[definition]


def write_token_store(docs: DataFrame, path: str, definition: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text and write all ids to a new store at ``path``.

    ``definition`` is the content of a byte-level tokenizer file. ``end_id``
    closes each document; a null or empty text is the end id alone. Documents
    are dealt to tasks by ranges of their ids, so segments are written in
    parallel and still in order. Null ids come first; repeated rows are all
    stored, in any order among themselves.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kind = docs.schema[id_column].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, order = _encoder(shared.value), TaskContext.get().partitionId(), 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def segment() -> pa.RecordBatch:
            keys = pa.concat_arrays([k for k, _, _ in held])
            ends = np.cumsum(np.concatenate([n for _, n, _ in held]))
            codes = DirectCodes.pack(np.concatenate([ids for _, _, ids in held]))
            whole = pa.array([0, len(keys)], pa.int32())
            return pa.record_batch(
                {
                    "part": pa.array([part], pa.int32()),
                    "number": pa.array([order], pa.int32()),
                    "n_ids": pa.array([ends[-1]], pa.int64()),
                    "ids": pa.ListArray.from_arrays(whole, keys),
                    "ends": pa.ListArray.from_arrays(whole, pa.array(ends, pa.int64())),
                    "codes": pa.array([codes], pa.binary()),
                }
            )

        for batch in batches:
            for rows, texts in text_slices(batch, "text", ENCODE_BYTES):
                ids, bounds = encoder.encode(texts)
                held.append((rows.column("id"), np.diff(bounds) + 1, np.insert(ids, bounds[1:], end_id)))
                if sum(len(x) for _, _, x in held) >= SEGMENT_IDS:
                    yield segment()
                    held, order = [], order + 1
        if held:
            yield segment()

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    schema = f"part int, number int, n_ids long, ids array<{kind}>, ends array<long>, codes binary"
    ordered.mapInArrow(segments, schema).write.parquet(path)


def read_token_store(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Documents of a store: id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    ``n_tokens`` includes the end id. The checksum covers the document's ids
    as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(path)
    kind = stored.schema["ids"].dataType.elementType.simpleString()
    # Sums per part first, so that no task sees more than one row per part or one part's segments.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("number")) - F.col("n_ids")
    firsts = stored.select("part", "number", inside.alias("inside")).join(checked_broadcast(parts), "part")
    firsts = firsts.select("part", "number", (F.col("before") + F.col("inside")).alias("first"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, ends = (batch.column(name)[row].values for name in ("keys", "ends"))
                ends = np.concatenate(([0], ends.to_numpy()))
                data = memoryview(DirectCodes(batch.column("codes")[row].as_py()).all().astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.record_batch(
                    {"id": keys, "start": ends[:-1] + batch.column("first")[row].as_py(), "n_tokens": np.diff(ends), "ids_crc32": pa.array(sums, pa.int64())}
                )

    located = stored.withColumnRenamed("ids", "keys").join(checked_broadcast(firsts), ["part", "number"])
    found = located.select("keys", "ends", "codes", "first").mapInArrow(documents, f"id {kind}, start long, n_tokens long, ids_crc32 long")
    return found.withColumnRenamed("id", id_column)


def tokens_at(spark: SparkSession, path: str, wanted: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Single tokens of stored documents: adds ``token`` to rows ``(id, at)``; ``at`` counts from 0.

    Reads only the codes asked for. Rows without such a document or place drop out.
    """
    stored = spark.read.parquet(path)
    places = stored.select("part", "number", F.posexplode("ids").alias("row", "id"), "ends")
    start = F.when(F.col("row") > 0, F.get("ends", F.col("row") - 1)).otherwise(F.lit(0))
    located = places.select("part", "number", "id", start.alias("start"), F.get("ends", "row").alias("end"))
    rows = wanted.select(F.col(id_column).alias("id"), F.col("at").cast("long").alias("at")).join(located, "id")
    rows = rows.where("at >= 0 and start + at < end").select("part", "number", "id", "at", (F.col("start") + F.col("at")).alias("place"))
    grouped = rows.groupBy("part", "number", (F.monotonically_increasing_id() % 64).alias("salt")).agg(F.collect_list(F.struct("id", "at", "place")).alias("asked"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asked = pa.RecordBatch.from_struct_array(batch.column("asked")[row].values)
                tokens = DirectCodes(batch.column("codes")[row].as_py()).get(asked.column("place").to_numpy())
                yield pa.record_batch({"id": asked.column("id"), "at": asked.column("at"), "token": pa.array(tokens, pa.int64())})

    kind = stored.schema["ids"].dataType.elementType.simpleString()
    found = grouped.join(stored.select("part", "number", "codes"), ["part", "number"]).select("asked", "codes")
    return found.mapInArrow(look_up, f"id {kind}, at long, token long").withColumnRenamed("id", id_column)
