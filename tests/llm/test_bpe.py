"""Batched BPE against the tokenizers library, and exact round trips."""

import os
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from encore.llm.bpe import BytePairEncoder, decode_tokens, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(PATH)


def _texts():
    rng = random.Random(3)
    pools = ["ab 's'll \n\t", "aaaa  b", "éß漢字   \u0085١٢x", "0123 !?'-_<|>", "the of and ing"]
    texts = ["".join(rng.choice(p) for _ in range(rng.randrange(60))) for p in pools for _ in range(60)]
    texts += ["", " ", "\n\n x", "it's 'tis we'll ''s x'", "a<|endoftext|> b<|endoftext|>", "a" * 5000,
              "\x1c\x1d \x1f x\x00y ᠎ ​ z ﻿", "👩‍👩‍👧 🇩🇪 é"]
    words = "reading unbelievable Straße naïve антидот 東京 don't 3.14159 foo_bar".split()
    return texts + [" ".join(rng.choices(words, k=40)) for _ in range(20)]


def test_ids_and_text_equal_the_library(encoder):
    library = Tokenizer.from_file(PATH)
    texts = _texts()
    for text, ids in zip(texts, encoder.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want, text
        assert encoder.decode(ids) == library.decode(want, skip_special_tokens=False) == text


def test_long_words_equal_the_library_in_little_time(encoder):
    """Words of random letters, of few letters and of one, up to 100,000 letters."""
    library, rng = Tokenizer.from_file(PATH), random.Random(9)
    words = ["".join(rng.choice(p) for _ in range(n)) for p in ("abcdefghijklmnopqrstuvwxyz", "etaoin", "ab", "a", "éß漢") for n in (401, 5000)]
    for word in words:
        assert encoder.encode([word, "x"])[0].tolist() == library.encode(word, add_special_tokens=False).ids
    word = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(100_000))
    began = time.process_time()
    ids = encoder.encode([word])[0]
    assert time.process_time() - began < 4
    assert ids.tolist() == library.encode(word, add_special_tokens=False).ids


def test_bytes_that_are_not_text_decode_like_the_library(encoder):
    library = Tokenizer.from_file(PATH)
    rng = random.Random(5)
    for _ in range(200):
        ids = [rng.choice([rng.randrange(256), rng.randrange(50257)]) for _ in range(12)]
        assert encoder.decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False)


def test_table_round_trip_keeps_other_columns(spark, encoder):
    rows = [(i, t, "x") for i, t in enumerate(_texts())] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    coded = encode_texts(docs, encoder)
    assert coded.columns == ["doc_id", "id", "token_ids"]
    back = decode_tokens(coded, encoder).collect()
    assert sorted((str(r.doc_id), r.text, str(r.id)) for r in back) == sorted((str(a), b or "", str(c)) for a, b, c in rows)
    assert encode_texts(docs.limit(0), encoder).count() == 0
    checked = encode_texts(docs, encoder, check_col="same")
    assert checked.columns == ["doc_id", "id", "token_ids", "same"] and checked.where("same").count() == len(rows)
    with pytest.raises(ValueError):
        encode_texts(docs, encoder, ids_col="id")
    with pytest.raises(ValueError):
        encode_texts(docs, encoder, check_col="id")
