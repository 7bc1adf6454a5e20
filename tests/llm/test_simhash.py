"""Near-duplicate groups against a brute-force version on small made-up texts."""

import random

import numpy as np
import xxhash

from encore.llm import simhash
from encore.llm.components import connected_components


def _reference_fingerprint(text, shingle=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def _brute_components(prints, bits):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if bin(prints[i] ^ prints[j]).count("1") <= bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}é" for i in range(300)]
    texts = {0: None, 1: "", 2: " \n\t", 3: "One", 4: "ONE\x0b", 5: "two words"}
    for i in range(6, 90):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([4, 60, 400]))]
        texts[i] = " ".join(words)
        if i % 3 == 0:  # a near copy of an earlier long text
            source = texts[rng.randrange(6, i + 1)].split(" ")
            source[rng.randrange(len(source))] = "changed"
            texts[i] = "\n".join(source)
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, id string")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {k: _reference_fingerprint(v) for k, v in texts.items()}
    assert {k: v[0] for k, v in got.items()} == prints
    assert {k: v[1] for k, v in got.items()} == _brute_components(prints, 3)
    assert len({v[1] for v in got.values()}) < 80


def test_links_connect_a_large_cell_split_into_chunks(spark):
    rng = np.random.default_rng(1)
    center = int(rng.integers(1 << 62))
    prints = {center ^ sum(1 << int(b) for b in rng.choice(64, size=rng.integers(0, 6), replace=False))
              for _ in range(400)}
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = simhash.fingerprint_links(table, 3, cell_rows=16)
    got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    want = _brute_components({p: p % 2**64 for p in prints}, 3)
    assert {p: got.get(p, p) for p in prints} == want


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(7, "a b c"), (7, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert [r.component_id for r in simhash.near_duplicate_groups(docs).collect()] == [7, 7, 7]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (99, 100), (5, 5), (None, 3)],
                                  "x int, y int")
    got = {r.node: r.component for r in connected_components(edges, "x", "y").collect()}
    assert got == {i: 0 for i in range(61)} | {99: 99, 100: 99}
