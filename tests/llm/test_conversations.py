"""Repair of conversations against a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from shardpack.llm import conversations


def _faults(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        visible = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        faults.append("b" if not visible else "d" if (role, text) in seen else "t" if visible[-1] not in ".!?" else "-")
        seen.add((role, text))
    return faults


def _search(turns):
    """The cheapest edits, the least audit first, found by trying all edits in order of cost."""
    faults = _faults(turns)
    heap = [(0, "", 0, ())]
    while True:
        cost, audit, at, made = heapq.heappop(heap)
        roles = "".join(role[0] for role, _ in made)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(f"{role}:{text}" for role, text in made)
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        inserted = len(audit) - at
        if inserted < len(turns) + 3:
            for role in ("user", "assistant"):
                heapq.heappush(heap, (cost + 3, audit + "I", at, (*made, (role, ""))))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, made))
            if faults[at] in "t-":
                extra = 3 * (faults[at] == "t")
                if role:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, (*made, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, (*made, (new, text))))


def _conversations():
    draw = random.Random(4)
    texts = ["Hello there.", "Well?", "cut off", "", " \t\n", "So it is! ", "yes.", "no."]
    out = [[(i, role, text) for i, role in enumerate(draw.choices(["user", "assistant", "system", "tool", ""], [5, 5, 2, 1, 0.3], k=draw.randint(1, 6))) for text in [draw.choice(texts)]] for _ in range(150)]
    return [*out, [(0, "user", "long. " * 30_000), (3, "assistant", "Fine.")]]


def test_repairs_are_the_cheapest(spark):
    talks = _conversations()
    rows = [(i, turn, role, text, "other") for i, turns in enumerate(talks) for turn, role, text in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, digest string")
    found = {r["conv_id"]: r for r in conversations.repair(table).collect()}
    assert len(found) == len(talks)
    for i, turns in enumerate(talks):
        cost, audit, repaired = _search(turns)
        faults, initials = _faults(turns), [role[:1] for _, role, _ in turns]
        row = found[i]
        assert (row["cost"], row["audit"], row["repaired_sha256"]) == (cost, audit, hashlib.sha256(repaired.encode()).hexdigest()), turns
        assert [row["blank"], row["duplicate"], row["truncated"]] == [faults.count(f) for f in "bdt"]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row["gaps"] == turns[-1][0] + 1 - len(turns)


def test_odd_turns(spark):
    rows = [(None, None, None, None), (None, 4, "user", "Hm."), (1, None, "user", "A."), (1, None, "user", "A."), (1, 7, "assistant", "B."), (2, None, None, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in conversations.repair(table).collect()}
    assert [found[c]["gaps"] for c in (None, 1, 2)] == [0, 0, 0]
    assert [(found[c]["cost"], found[c]["audit"]) for c in (None, 1, 2)] == [(7, "DKI"), (4, "KDK"), (4, "D")]
    assert found[2]["repaired_sha256"] == conversations.EMPTY_SHA256
    assert conversations.repair(table.limit(0)).count() == 0


def test_shared_suffixes_give_the_same_result_as_fresh_ones():
    draw = random.Random(9)
    signatures = sorted({"".join(draw.choices("suaoxSUAO", k=draw.randint(0, 9))) for _ in range(3000)}, key=lambda s: s[::-1])
    automaton = conversations.Automaton()
    assert [automaton.audit(s) for s in signatures] == [conversations.Automaton().audit(s) for s in signatures]
    assert conversations.step.cache_info().currsize < 400
