"""Encoders give the same ids however few chunks they may remember. The texts are made up."""

import gc
import os
import random

import pyarrow as pa
import pytest

from slicewise.llm import token_files, unigram

SPACED = ["", " a", "a ", "  ", " ", "a  b", "\t x", "▁a b▁", "one, two. three"]


@pytest.fixture
def texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 9))) for _ in range(400)]
    return SPACED + [" ".join(draw.choices(words, k=30)) + "." for _ in range(60)]


def _model(name, mode):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), mode) as file:
        return file.read()


def test_pieces(texts, monkeypatch):
    model = unigram.PieceModel(_model("piece_bpe_32k.model", "rb"))
    whole = [model.best_pieces([b" " + t.encode()])[0] if t else b"" for t in texts]
    monkeypatch.setattr(unigram, "REMEMBERED_CHUNKS", 50)
    encoder = unigram.ChunkEncoder(model)
    assert [ids for t in texts + texts for ids in encoder.encode([t])] == whole + whole


def test_pieces_leave_no_encoder_in_the_worker(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    run = unigram._encoder(spark.range(0), path)
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": texts})
    assert sum(part.num_rows for part in run(iter([batch]))) == len(texts)
    gc.collect()
    assert not [x for x in gc.get_objects() if type(x) is unigram.ChunkEncoder]


def test_tokens(texts, monkeypatch):
    encoder = token_files.BpeEncoder(_model("byte_bpe_50k.json", "r"))
    whole = [encoder._library(t) for t in texts]
    monkeypatch.setattr(token_files, "REMEMBERED_CHUNKS", 50)
    assert [encoder.encode(t) for t in texts + texts] == whole + whole
