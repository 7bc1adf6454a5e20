"""Piece ids and decoded texts against the sentencepiece library."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from encore.llm.pieces import PieceModel, WordTable, decode_pieces, encode_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return PieceModel(PATH)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def _texts():
    """Made-up texts: random letters, white space of every kind, markers and characters without a piece."""
    rng = random.Random(7)
    pools = ["ab \n\t", "thein gs ", "aaaa  b", "éß漢字𠮷   \u0085١٢x", "▁ a▁", "0123 !?'-_<|>", " "]
    texts = ["".join(rng.choice(p) for _ in range(rng.randrange(90))) for p in pools for _ in range(60)]
    texts += ["", " ", "<s>", "</s> <unk> <0x41>", "\x00a\x00", "﻿x​", "👩‍👩‍👧 🇩🇪", " " * 450 + "x" + " " * 37]
    texts += ["".join(rng.choice("etaoinshr") for _ in range(3000)), "ab" * 2000, "漢" * 300]
    words = "reading unbelievable Straße naïve antidot 東京 don't 3.14159 foo_bar   indented".split(" ")
    return texts + [" ".join(rng.choices(words, k=40)) for _ in range(20)]


def test_ids_equal_the_library(model, library):
    texts, table = _texts(), WordTable(model, most=50)
    for start in range(0, len(texts), 7):
        part = texts[start:start + 7]
        ids, ends = table.encode(part)
        for text, own in zip(part, np.split(ids, ends[:-1])):
            assert own.tolist() == library.encode(text), text[:80]


def test_decoded_texts_equal_the_library(model, library):
    rng = random.Random(5)
    for _ in range(400):
        ids = [rng.choice([rng.randrange(262), rng.randrange(259, 262), rng.randrange(32000)]) for _ in range(rng.randrange(9))]
        assert model.decode(np.array([5, *ids], dtype=np.int64), np.array([1, len(ids) + 1]))[1] == library.decode(ids), ids


def test_table_round_trip_keeps_other_columns(spark, model):
    rows = [(i, t, "x") for i, t in enumerate(_texts())] + [(None, None, None), (1, "twice", None), (1, "twice", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    coded = encode_pieces(docs, model)
    assert coded.columns == ["doc_id", "ids", "piece_ids"]
    back = decode_pieces(coded, model).collect()
    want = sorted((str(a), (b or "").replace("▁", " "), str(c)) for a, b, c in rows)
    assert sorted((str(r.doc_id), r.text, str(r.ids)) for r in back) == want
    assert decode_pieces(encode_pieces(docs.limit(0), model), model).count() == 0
    with pytest.raises(ValueError):
        encode_pieces(docs, model, ids_col="ids")


def test_long_words_take_time_in_proportion(model):
    import time
    rng = random.Random(1)
    word = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(100_000))
    began = time.process_time()
    WordTable(model).encode([word])
    assert time.process_time() - began < 5
