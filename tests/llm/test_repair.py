"""Conversation repair against a search over all short edit sequences, on turns made up for the test."""

import hashlib
import heapq
import random
import re

from encore.llm import repair

SOUND = re.compile("(s?(ua)+)?")


def _faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        bare = (text or "").strip(" \t\n\x0b\x0c\r")
        key = (role or "", text or "")
        out.append(1 if not bare else 2 if key in seen else 3 if bare[-1] not in ".!?" else 0)
        seen.add(key)
    return out


def _cheapest(rows):
    """Cost, edits and resulting turns, by trying edits in order of cost and then of their initials."""
    faults = _faults(rows)
    queue = [(0, "", 0, ())]
    while queue:
        cost, edits, at, turns = heapq.heappop(queue)
        roles = "".join((r or "-")[0] for r, _ in turns)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, edits, turns
        if not re.fullmatch("s?(ua)*u?", roles) or edits.endswith("III"):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, edits + "I", at, (*turns, (role, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            stays = 5 if faults[at] == 3 else 0
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, turns))
            if faults[at] not in (1, 2):
                heapq.heappush(queue, (cost + stays, edits + "K", at + 1, (*turns, (role or "", text or ""))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 1 + stays, edits + "R", at + 1, (*turns, (new, text or ""))))
    raise AssertionError


def _conversations():
    rng = random.Random(9)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, ""]
    texts = ["Yes.", "No!", "So what", "", " \n", None, "Well.  ", "Why?", "Then.", "Ah.", "1.", "2.", "3."]
    out = {c: [(t, rng.choice(roles[:5] if c % 3 else roles), rng.choice(texts)) for t in range(rng.randrange(1, 7))]
           for c in range(150)}
    out[150] = [(None, "user", "First."), (3, "assistant", "Second."), (3, "assistant", "Second."), (9, "user", "Third.")]
    out[None] = [(0, "user", "Nobody's."), (1, "assistant", "Nobody's.")]
    return {c: sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or "")) for c, rows in out.items()}


def test_repairs_are_the_cheapest(spark):
    convs = _conversations()
    rows = [(c, *r, "x") for c, own in convs.items() for r in own]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault string")
    found = {r.conv: r for r in repair.repair_report(repair.repair_turns(table)).collect()}
    assert found.keys() == convs.keys()
    for conv, own in convs.items():
        cost, edits, turns = _cheapest(own)
        got, faults = found[conv], _faults(own)
        numbers = {t for t, _, _ in own if t is not None}
        initials = [(r or "")[:1] for _, r, _ in own]
        assert (got.cost, got.audit) == (cost, edits), own
        assert (got.blank, got.duplicate, got.truncated) == tuple(map(faults.count, (1, 2, 3)))
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert got.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()
    assert repair.repair_report(repair.repair_turns(table.limit(0))).count() == 0


def test_state_is_carried_from_batch_to_batch(spark):
    """One conversation of many batches, with a system turn in the middle that has to go."""
    turns = spark.range(20_001).selectExpr(
        "7 AS conv_id", "id AS turn", "concat('Turn ', id, '.') AS text",
        "CASE WHEN id = 10000 THEN 'system' WHEN (id - int(id > 10000)) % 2 = 0 THEN 'user' ELSE 'assistant' END AS role")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "512")
    try:
        report = repair.repair_report(repair.repair_turns(turns)).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert report.cost == 2 and report.audit == "K" * 10_000 + "D" + "K" * 10_000
