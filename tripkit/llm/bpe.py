"""Byte-pair encoding in linear time, and decoding through an offset table.

The encoder doesn't replay merges. From the left of a piece of text, the longest
token is taken that may follow the one before it; where none may, the last token
is taken back and a shorter one tried. A prefix tree of the vocabulary gives the
longest token at a place, and a table the next shorter one. Two tokens may be
neighbours if no merge would join parts of both. A sequence whose neighbours all
pass is the encoding that the merges would give.

Each distinct word of a slice of documents is encoded once and its ids are
then gathered for all its places.
"""

from __future__ import annotations

import json
import math
import re
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripkit.llm.words import GOLDEN, split_words, text_slices

WORD_END = "</w>"
END = "\U0010fffd"
GAP = "\U0010fffc"
CACHED_WORDS = 100_000
PAIR_BITS = 20
NONE, UNSEEN = -1, -2  # in place of a token
ENCODE_BYTES = 1 << 20
# Encoding new words needs many times the memory of their text, so only some are encoded at a time.
NEW_WORDS = 10_000


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


class PrefixTree:
    """The longest token at any place of a text, for many places together.

    The tree is a sorted array of its edges, each a node and a letter; the edge
    at position ``i`` leads to node ``i + 1``.
    """

    def __init__(self, tokens: dict[int, str], count: int):
        ids = np.fromiter(tokens, np.int64, len(tokens))
        lengths = np.fromiter(map(len, tokens.values()), np.int64, len(tokens))
        codes = np.frombuffer("".join(tokens.values()).encode("utf-32-le"), "<u4")
        known = np.unique(codes)
        # Letters are numbered from 1; 0 stands for all that no token has.
        self.letters = np.zeros(sys.maxunicode + 1, np.int32)
        self.letters[known] = np.arange(1, len(known) + 1)
        self.width = len(known) + 1
        self.sizes = np.zeros(count, np.int64)
        self.sizes[ids] = lengths
        self.shorter = np.full(count, NONE, np.int32)  # the longest token that each one begins with
        text, starts = self.letters[codes], np.cumsum(lengths) - lengths
        node, best = np.zeros(len(ids), np.int64), np.full(len(ids), NONE, np.int32)
        edges, ends, total, depth = [], [np.array([NONE], np.int32)], 0, 0
        while len(ids):
            level, place = np.unique(node * self.width + text[starts + depth], return_inverse=True)
            node = place + total + 1
            depth, total = depth + 1, total + len(level)
            whole = lengths == depth
            end = np.full(len(level), NONE, np.int32)
            end[place[whole]] = ids[whole]
            self.shorter[ids[whole]] = best[whole]
            best = np.where(end[place] == NONE, best, end[place])
            edges.append(level)
            ends.append(end)
            ids, lengths, starts, node, best = (x[~whole] for x in (ids, lengths, starts, node, best))
        self.edges, self.ends = np.concatenate([*edges, [np.iinfo(np.int64).max]]), np.concatenate(ends)

    def letters_of(self, text: str) -> np.ndarray:
        return self.letters[np.frombuffer(text.encode("utf-32-le"), "<u4")]

    def longest(self, text: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The longest token that begins at each of ``places``, or ``NONE``. The text ends with a letter of no token."""
        found = np.full(len(places), NONE, np.int32)
        every, node, at = np.arange(len(places)), np.zeros(len(places), np.int64), places
        while len(every):
            wanted = node * self.width + text[at]
            edge = np.searchsorted(self.edges, wanted)
            on = self.edges[edge] == wanted
            every, node, at = every[on], edge[on] + 1, at[on] + 1
            end = self.ends[node]
            found[every[end != NONE]] = end[end != NONE]
        return found


class WordEncoder:
    """Encodes distinct words for a tokenizer file whose vocabulary marks word ends.

    The file's own rules normalize text and cut words into pieces; the pieces
    are encoded here.
    """

    def __init__(self, definition: str):
        content = json.loads(definition)
        model = content["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != WORD_END or content["decoder"] is not None:
            raise ValueError("expected a BPE vocabulary with word ends and no decoder")
        # Only the rules for normalizing and cutting are needed from the library, not its copy of the vocabulary.
        self.rules = Tokenizer.from_str(json.dumps({**content, "added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}))
        self.specials = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else re.compile("(?!)")
        vocabulary = model["vocab"]
        count = max(vocabulary.values()) + 1
        # The merge that makes each token: its rank and the two parts; characters have none.
        self.ranks: dict[tuple[int, int], int] = {}
        self.made, self.first, self.second = [0] * count, [-1] * count, [-1] * count
        for rank, merge in enumerate(model["merges"]):
            one, two = merge if isinstance(merge, list) else merge.split(" ")
            pair, token = (vocabulary[one], vocabulary[two]), vocabulary[one + two]
            if self.first[token] >= 0 or max(self.made[pair[0]], self.made[pair[1]]) > rank:
                raise ValueError("expected one merge for each token, after those of its parts")
            self.ranks[pair] = rank
            self.made[token], (self.first[token], self.second[token]) = rank, pair
        tokens = {}
        for token, i in vocabulary.items():
            # A token whose parts would be torn apart by an earlier merge never arises.
            if self.first[i] < 0 or self._may_follow(self.first[i], self.second[i], self.made[i]):
                tokens[i] = token[: -len(WORD_END)] + END if token.endswith(WORD_END) and token != WORD_END else token
        self.tree = PrefixTree(tokens, count)
        self.sizes = self.tree.sizes
        self.pairs = np.full(1 << PAIR_BITS, -1, np.int64)
        self.words: dict[str, bytes] = {}
        by_id = {i: t for t, i in (vocabulary | self.specials).items()}
        names = [by_id[i] for i in range(len(by_id))]
        # Arrow keeps these strings in one buffer with a table of offsets.
        self.texts = pa.array([name + " " for name in names], pa.large_string())

    def _may_follow(self, left: int, right: int, before: float = math.inf) -> bool:
        """Whether the merges leave ``left`` and ``right`` apart, up to rank ``before``.

        While the two tokens are put together, ever longer parts meet at their
        border. They stay apart unless two such parts have a merge that comes
        before each is merged into its own token. Of equal merges, the left
        one comes first.
        """
        tail, tail_until = left, before
        while tail >= 0:
            head, head_until = right, before
            while head >= 0:
                rank = self.ranks.get((tail, head))
                if rank is not None and rank < tail_until and rank <= head_until:
                    return False
                head, head_until = self.first[head], self.made[head]
            tail, tail_until = self.second[tail], self.made[tail]
        return True

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_may_follow`` for many pairs (left -1: start of a piece), with a table of pairs seen before."""
        pairs = (left.astype(np.int64) + 1) * len(self.sizes) + right
        slots = (pairs.astype(np.uint64) * GOLDEN) >> np.uint64(64 - PAIR_BITS)
        known = self.pairs[slots]
        new = np.flatnonzero(known >> 1 != pairs)
        if len(new):
            distinct, places = np.unique(pairs[new], return_inverse=True)
            lefts, rights = np.divmod(distinct, len(self.sizes))
            fits = np.fromiter(map(self._may_follow, (lefts - 1).tolist(), rights.tolist()), np.int64, len(distinct))
            known[new] = self.pairs[slots[new]] = 2 * pairs[new] + fits[places]
        return known & 1 > 0

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece. All pieces advance together, by one token or one step back at a time."""
        if not pieces:
            return []
        text = self.tree.letters_of("".join([piece + END + GAP for piece in pieces]))
        upcoming = np.full(len(text), UNSEEN, np.int32)  # the token to try next at each place
        last = np.full(len(text), NONE, np.int32)  # the token that ends before each place
        goals = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) + 2) - 1
        at, goal = np.concatenate(([0], goals[:-1] + 1)), goals
        # A valid encoding of the text up to a place is unique, so a token
        # that failed at a place fails there for good.
        while len(at):
            unseen = at[upcoming[at] == UNSEEN]
            upcoming[unseen] = self.tree.longest(text, unseen)
            left, token = last[at], upcoming[at]
            stuck = token == NONE
            if (left[stuck] < 0).any():
                raise ValueError("a piece of text has characters outside the vocabulary")
            fits = ~stuck & self._fit(left, token)
            ahead = at + self.sizes[token]
            last[ahead[fits]] = token[fits]
            tried = np.where(stuck, at - self.sizes[left], at)
            failed = tried[~fits]
            upcoming[failed] = self.tree.shorter[upcoming[failed]]
            at = np.where(fits, ahead, tried)
            going = at < goal
            at, goal = at[going], goal[going]
        # Walk back from the ends; places that were given up are not on the way.
        chosen, at = np.zeros(len(text), bool), goals
        while len(at):
            chosen[at] = True
            at = at - self.sizes[last[at]]
            at = at[last[at] >= 0]
        data = last[chosen].astype("<u4").tobytes()
        ends = (4 * np.cumsum(chosen)[goals]).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _encode_plain(self, words: list[str]) -> list[bytes]:
        """Encode words that hold neither special tokens nor white space beyond ASCII."""
        if not words:
            return []
        text = self.rules.normalizer.normalize_str(" ".join(words))
        starts = np.cumsum([0] + [len(w) + 1 for w in text.split(" ")])
        pieces = self.rules.pre_tokenizer.pre_tokenize_str(text)
        firsts = np.searchsorted([span[0] for _, span in pieces], starts)
        index: dict[str, int] = {}
        codes = np.array([index.setdefault(piece, len(index)) for piece, _ in pieces])
        ids, ends = gather(codes, self.encode_pieces(list(index)))
        data, bounds = ids.astype("<u4").tobytes(), (4 * ends[firsts]).tolist()
        return [data[a:b] for a, b in zip(bounds, bounds[1:])]

    def _encode_odd(self, word: str) -> bytes:
        ids = b""
        for part in self.special.split(word):
            if part in self.specials:
                ids += packed([self.specials[part]])
            else:
                pieces = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(part))
                ids += b"".join(self.encode_pieces([piece for piece, _ in pieces]))
        return ids

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        found = list(map(self.words.get, words))
        plain = [w for w, ids in zip(words, found) if ids is None]
        text = " ".join(plain)
        if text.split() != plain or self.special.search(text):
            odd = {w for w in plain if len(w.split()) != 1 or self.special.search(w)}
            self.words.update((w, self._encode_odd(w)) for w in odd)
            plain = [w for w in plain if w not in odd]
        for start in range(0, len(plain), NEW_WORDS):
            part = plain[start : start + NEW_WORDS]
            self.words.update(zip(part, self._encode_plain(part)))
        found = [self.words[w] if ids is None else ids for w, ids in zip(words, found)]
        if len(self.words) > CACHED_WORDS:
            # The words in use stay, as the common ones are among them.
            self.words = dict(zip(words[:CACHED_WORDS], found))
        return found


def gather(codes: np.ndarray, encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``encoded[code]`` for all codes: the ids, and where each code's ids begin and end."""
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    lists = pa.LargeListArray.from_arrays(
        pa.array(np.concatenate(([0], np.cumsum(sizes)))), pa.array(np.frombuffer(b"".join(encoded), "<u4"))
    )
    ids = lists.take(pa.array(codes)).flatten().to_numpy()
    return ids, np.concatenate(([0], np.cumsum(sizes[codes])))


_encoders: dict[str, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One encoder per worker process and tokenizer file."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def decode_ids(encoder: WordEncoder, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Texts of consecutive id ranges: token texts joined by spaces, as without a decoder."""
    tokens = encoder.texts.take(pa.array(ids))
    ends = np.frombuffer(tokens.buffers()[1], np.int64)[tokens.offset :][bounds] if len(ids) else np.zeros(len(bounds), np.int64)
    data = memoryview(tokens.buffers()[2] or b"")
    return pa.array([bytes(data[a : max(a, b - 1)]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary())


def encode(docs: DataFrame, definition: str, decoded: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text: ``(id, ids)``, little-endian unsigned 32-bit integers in a binary column.

    ``definition`` is the content of the tokenizer file. With ``decoded``, the
    text that the ids decode to is a third column. Null and empty texts have no
    ids. Special tokens written out in a text get their own id. Repeated rows
    are encoded alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for rows, texts in text_slices(batch, "text", ENCODE_BYTES):
                words, bounds = split_words(texts)
                distinct = pc.dictionary_encode(words)
                codes = distinct.indices.to_numpy(zero_copy_only=False)
                ids, ends = gather(codes, encoder.encode_words(distinct.dictionary.to_pylist()))
                at = ends[bounds]
                parts = [ids[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                columns = {"id": rows.column("id"), "ids": pa.array(parts, pa.binary())}
                if decoded:
                    columns["decoded"] = decode_ids(encoder, ids, at)
                yield pa.record_batch(columns)
        # The process may go on to other work.
        encoder.words = {}

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(encoded, f"id {kind}, ids binary" + ", decoded binary" * decoded)
    found = found.withColumn("decoded", F.col("decoded").cast("string")) if decoded else found
    return found.withColumnRenamed("id", id_column)


def decode(tokens: DataFrame, definition: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """Texts of stored ids: ``(id, decoded)``. Null and empty ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(definition)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            parts = [x or b"" for x in batch.column("ids").to_pylist()]
            bounds = np.concatenate(([0], np.cumsum([len(x) // 4 for x in parts]))).astype(np.int64)
            yield pa.record_batch({"id": batch.column("id"), "decoded": decode_ids(encoder, np.frombuffer(b"".join(parts), "<u4"), bounds)})

    chosen = tokens.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    kind = chosen.schema["id"].dataType.simpleString()
    found = chosen.mapInArrow(texts, f"id {kind}, decoded binary")
    return found.select(F.col("id").alias(id_column), F.col("decoded").cast("string").alias("decoded"))
