"""Piece counts against plain greedy longest matching."""

import os
import random

import numpy as np

from encore.llm.wordpiece import PieceAutomaton, byte_level_pieces, token_counts


def _greedy(word, pieces):
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
        if not size:
            return 1
        word, count = word[size:], count + 1
    return count


def test_counts_equal_greedy_matching():
    rng = random.Random(2)
    for _ in range(60):
        pieces = {bytes(rng.choices(b"abc", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 12))}
        words = [bytes(rng.choices(b"abc", k=rng.randint(1, 14))) for _ in range(80)]
        ends = np.cumsum([len(w) for w in words])
        starts = ends - [len(w) for w in words]
        got = PieceAutomaton(pieces).count(np.frombuffer(b"".join(words), np.uint8), starts, ends)
        assert got.tolist() == [_greedy(w, pieces) for w in words]


def test_table_counts(spark):
    pieces = byte_level_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", None, " \n", "the unbelievable Straße", "x" * 3000, "漢字 don't\tstop"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, id int")
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts(docs, PieceAutomaton(pieces)).collect()}
    known = set(pieces)
    want = {i: [_greedy(b" " + w.encode(), known) for w in (t or "").split()] for i, t in enumerate(texts)}
    assert got == {i: (len(w), sum(w)) for i, w in want.items()}
