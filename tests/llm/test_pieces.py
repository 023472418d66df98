"""Piece encoding against the sentencepiece library."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tripkit.llm import pieces

ODD = ["", " ", "  ", " a", "a  b \n c\td", "\u2581\u2581 a \u2581", "<s> x </s> <unk>", "\x00", "x" * 5000, "\u2580 \u2582", "e\u0301", "tail  "]


@pytest.fixture(scope="module")
def plain():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def mapped(plain):
    """The same vocabulary with a character map, and with repeated spaces dropped."""
    made = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    rules = next(dict(pieces._fields(value)) for field, value in pieces._fields(made) if field == 3)
    return plain + pieces._message(3, pieces._message(2, rules[2]) + bytes([32, 1]))


def texts():
    rng = random.Random(5)
    signs = "  \u2581ab\u00bd\u2460\uff8a\uff9e\u00e9e\u0301\u3000\n\u00a8\u2026\U0001f600.,"
    return ODD + ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 40))) for _ in range(1500)]


@pytest.mark.parametrize("name", ["plain", "mapped"])
def test_equals_the_library(name, request):
    model = request.getfixturevalue(name)
    library, encoder = SentencePieceProcessor(model_proto=model), pieces.PieceEncoder(model)
    ids, ends, spans = encoder.encode(pa.array(texts(), pa.large_string()))
    decoded = encoder.decode(ids, ends).to_pylist()
    for text, a, b, back in zip(texts(), ends, ends[1:], decoded):
        assert ids[a:b].tolist() == library.encode(text), text
        assert back.decode() == library.decode(library.encode(text)), text
        # The library gives all bytes of a character outside the vocabulary to one piece.
        stated = library.encode(text, return_type="proto").pieces
        whole = [k for k, piece in enumerate(stated) if not library.is_byte(piece.id)]
        assert [spans[a + k][0] for k in whole] == [stated[k].begin for k in whole], text


def test_spans_cover_the_text(plain):
    encoder = pieces.PieceEncoder(plain)
    for text in texts():
        ids, _, spans = encoder.encode(pa.array([text], pa.large_string()))
        data = text.encode()
        assert b"".join(data[a:b] for a, b in spans) == data
        for i, (a, b) in zip(ids, spans):
            if b - a == len(encoder.texts[i].as_py()):
                assert data[a:b].replace("\u2581".encode(), b" ") == encoder.texts[i].as_py()


def test_tables(spark, plain):
    rows = [(1, "Two words", "x"), (1, "Two words", "y"), (None, None, None), (3, "", "z"), (4, "word " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    found = pieces.encode(docs, plain, decoded=True)
    by_id = {r["doc_id"]: r for r in found.collect()}
    assert found.count() == 5 and by_id[None]["ids"] == by_id[3]["ids"] == []
    assert by_id[4]["decoded"] == "word " * 50_000
    assert [tuple(s) for s in by_id[1]["spans"]] == [(0, 3), (3, 9)]
    back = pieces.decode(found.select("doc_id", F.when(F.col("doc_id") != 3, F.col("ids")).alias("ids")), plain)
    assert {(r["doc_id"], r["decoded"]) for r in back.collect()} == {(r["doc_id"], r["decoded"]) for r in found.collect()}
    assert pieces.encode(docs.limit(0), plain).count() == 0


def test_other_models_are_refused():
    with pytest.raises(ValueError):
        pieces.PieceEncoder(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
