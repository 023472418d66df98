import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tripkit.llm import bpe, token_store
from tripkit.llm.words import split_words, text_slices

SCHEMA = "doc_id long, text string, id string, ids long"
ODD_TEXTS = [
    "",
    " ",
    "a",
    "  two  spaces \n and\t tabs \n\n ",
    "<|endoftext|> x<|startoftext|>y <|endoftext|>",
    "</w> a</w>b ΑΣ Σ é é É ǅ İstanbul",
    "it's I'LL don't!!!???..... 123 ½ Ⅷ 漢字",
    "zero\x00byte \x1c x\x1cy \x85 a  b  c",
    "a" * 3000,
    "\U0001f642\U0001f44d\U0001f3fd",
]


def definition(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def rows(spark, data_root):
    texts = [r["text"] for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    return [(i, t, "x", 1) for i, t in enumerate(ODD_TEXTS + texts)] + [(-5, None, None, None)]


def test_encoding_equals_the_library(spark, rows):
    content = definition("word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    found = bpe.encode(spark.createDataFrame(rows, SCHEMA), content, decoded=True)
    decoded = {r["doc_id"]: r["decoded"] for r in bpe.decode(found.select("doc_id", "ids"), content).collect()}
    got = {r["doc_id"]: r for r in found.collect()}
    assert len(got) == len(rows)
    for key, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[key]["ids"], "<u4").tolist() == ids
        assert got[key]["decoded"] == decoded[key] == library.decode(ids, skip_special_tokens=False)


def test_encoding_new_words_takes_little_memory():
    encoder, rng = bpe.WordEncoder(definition("word_bpe_49k.json")), random.Random(4)
    texts = [" ".join(f"{rng.getrandbits(40):x}" for _ in range(500)) for _ in range(200)]
    tracemalloc.start()
    try:
        for _, part in text_slices(pa.record_batch({"text": texts}), "text", bpe.ENCODE_BYTES):
            encoder.encode_words(split_words(part)[0].to_pylist())
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()


def test_slices_copy_only_their_own_text():
    batch = pa.record_batch({"text": pa.array([None] + ["Ab " * 3000] * 1000)})
    before, sizes = pa.total_allocated_bytes(), []
    for rows, texts in text_slices(batch, "text", 1 << 16):
        assert texts.to_pylist() == [t or "" for t in rows.column("text").to_pylist()]
        sizes.append(pa.total_allocated_bytes() - before)
        assert set(split_words(texts, lower=True)[0].to_pylist()) == {"ab"}
    assert max(sizes) < 1 << 20


def test_common_words_are_encoded_once(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_WORDS", 50)
    encoder, given = bpe.WordEncoder(definition("word_bpe_49k.json")), []
    encode = encoder.encode_pieces
    monkeypatch.setattr(encoder, "encode_pieces", lambda pieces: given.extend(pieces) or encode(pieces))
    common, rng = ["common" + "abcdefghij"[i] for i in range(10)], random.Random(5)
    for _ in range(20):
        encoder.encode_words(common + ["".join(rng.choices("klmnopqrs", k=12)) for _ in range(20)])
    assert len(given) == 10 + 20 * 20


def test_direct_codes_return_every_id():
    rng = np.random.default_rng(1)
    for ids in ([], [0], [255, 256, 70_000, 2**32 - 1], rng.integers(0, 2 ** rng.integers(1, 33, 5000))):
        ids = np.array(ids, np.uint32)
        codes = token_store.DirectCodes(token_store.DirectCodes.pack(ids))
        places = rng.permutation(len(ids))
        assert codes.all().tolist() == ids.tolist()
        assert codes.get(places).tolist() == ids[places].tolist()
    with pytest.raises(IndexError):
        codes.get(np.array([len(ids)]))


def test_store_round_trip(spark, rows, tmp_path, monkeypatch):
    content = definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    monkeypatch.setattr(token_store, "SEGMENT_IDS", 20_000)
    path = str(tmp_path / "store")
    random.Random(2).shuffle(rows)
    token_store.write_token_store(spark.createDataFrame(rows, SCHEMA), path, content)
    found = {r["doc_id"]: tuple(r)[1:] for r in token_store.read_token_store(spark, path).collect()}
    start, asked = 0, []
    for key, text, *_ in sorted(rows):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert found[key] == (start, len(ids), zlib.crc32(ids.tobytes())), repr(text)[:80]
        start += len(ids)
        asked.append((key, len(ids) // 2, int(ids[len(ids) // 2])))
    wanted = spark.createDataFrame([r[:2] for r in asked] + [(0, 99), (-77, 0)], "doc_id long, at long")
    assert sorted(map(tuple, token_store.tokens_at(spark, path, wanted).collect())) == sorted(asked)


def test_new_pieces_reach_the_library_as_one_text():
    encoder = token_store.PieceEncoder(definition("byte_bpe_50k.json"))
    library, given = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    rng = random.Random(3)
    parts = [" ", " ", "\n", "\t", "\u00a0", "\u2003", "a", "Bc", "'s", "7", "(", ".", "é", "漢", "\u0301", "ж"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(300))) for _ in range(50)]
    for _ in range(2):
        ids, bounds = encoder.encode(pa.array(texts, pa.large_string()))
        expected = [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == expected
    assert len(given) <= len(texts) + 1


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert bpe.encode(none, definition("word_bpe_49k.json")).collect() == []
    token_store.write_token_store(none, str(tmp_path / "store"), definition("byte_bpe_50k.json"))
    assert token_store.read_token_store(spark, str(tmp_path / "store")).collect() == []
