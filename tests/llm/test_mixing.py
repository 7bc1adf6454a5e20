"""Source mixes against their targets on small made-up tables."""

import math
from collections import Counter

import pytest

from encore.llm.mixing import mix_sources, source_plan

SIZES = {"a": 6000, "b": 600, "c": 60, "d": 0}


def _sizes(spark):
    return spark.createDataFrame(list(SIZES.items()), "source string, tokens long")


def test_targets_are_met(spark):
    plan = {r.source: r for r in source_plan(_sizes(spark), max_repeats=4).collect()}
    assert plan["c"].passes == pytest.approx(4, rel=1e-4) and plan["a"].passes == 1 and plan["d"].weight == 0
    assert sum(r.weight for r in plan.values()) == pytest.approx(1)
    weights = [r.weight for r in source_plan(_sizes(spark), entropy=0.8).collect() if r.weight]
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.8, abs=1e-4)
    with pytest.raises(ValueError):
        source_plan(_sizes(spark))


def test_rows_are_repeated_to_their_budget(spark):
    texts = [(i, s, "w " * 6) for s, n in SIZES.items() for i in range(n // 6)]
    texts += [(1, "a", None), (2, None, "one two"), (3, "a", "")]
    docs = spark.createDataFrame(texts, "doc_id long, source string, text string")
    mixed = mix_sources(docs, max_repeats=2.5).collect()
    first = Counter((r.doc_id, r.source, r.text) for r in mixed if r.mix_pass == 0)
    assert first == Counter(texts)
    tokens = Counter()
    for r in mixed:
        tokens[r.source] += r.mix_tokens
        assert 0 <= r.mix_position <= 1
    passes = {r.source[1:]: r for r in source_plan(
        spark.createDataFrame([("=a", 6000), ("=b", 600), ("=c", 60), ("", 2)], "source string, tokens long"),
        max_repeats=2.5).collect()}
    for source in "abc":
        budget = passes[source].passes * SIZES[source]
        assert budget - 6 < tokens[source] <= budget + 1e-6
    assert mix_sources(docs.limit(0), max_repeats=2).count() == 0
    with pytest.raises(ValueError):
        mix_sources(docs.withColumnRenamed("text", "mix_pass"), max_repeats=2)
