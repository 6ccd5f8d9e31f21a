"""Repaired conversations against a search over all edits. All turns are made up for the tests."""

import random
import re

from tarifflow.llm.conversation_repair import repair_conversations

END = re.compile(r"(s?(ua)+)?")
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}


def _brute(turns):
    """Least (cost, audit) and its turns by trying every edit, cheapest first."""
    faults, seen = [], set()
    for role, text in turns:
        marks = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not marks else "duplicate" if (role, text) in seen else "truncated" if marks[-1] not in ".!?" else "")
        seen.add((role, text))
    open_, done = [(0, "", 0, ())], set()
    while open_:
        open_.sort()
        cost, audit, at, out = open_.pop(0)
        roles = "".join(r[:1] for r, _ in out)
        if (at, roles[-1:], cost, audit) in done:
            continue
        done.add((at, roles[-1:], cost, audit))
        if at == len(turns) and END.fullmatch(roles):
            return faults, cost, audit, list(out)
        if roles and not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        steps = [("I", (r, ""), at) for r in ("user", "assistant")]
        if at < len(turns):
            steps.append(("D", None, at + 1))
            if faults[at] not in ("blank", "duplicate"):
                steps += [("K", turns[at], at + 1)] + [("R", (r, turns[at][1]), at + 1) for r in ("user", "assistant")]
        for letter, turn, then in steps:
            more = COSTS[letter] + (letter in "KR" and faults[at] == "truncated")
            open_.append((cost + more, audit + letter, then, out + ((turn,) if turn else ())))


def test_repairs_match_a_search_over_all_edits(spark):
    rng = random.Random(4)
    cases = {}
    for i in range(300):
        roles = [rng.choice(["user", "assistant", "user", "assistant", "system", "xy", "tool"]) for _ in range(rng.randint(1, 5))]
        cases[i] = [(r, rng.choice(["Yes.", "No!", "and", " ", "", "Why? ", f"Say {n}."])) for n, r in enumerate(roles)]
    rows = [(i, n, r, t) for i, turns in cases.items() for n, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found.keys() == cases.keys()
    for i, turns in cases.items():
        faults, cost, audit, out = _brute(turns)
        r = found[i]
        assert (r.cost, r.audit, [tuple(t) for t in r.turns]) == (cost, audit, out), turns
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]


def test_odd_conversations(spark):
    """Nulls in every column, equal turn numbers, gaps, a very long conversation, and columns of other names."""
    long_ = [(9, n, "ua"[n % 2].replace("u", "user").replace("a", "assistant"), f"Line {n}.") for n in range(20_001)]
    rows = [
        (None, 1, "user", "Hi."), (None, 4, "assistant", "Yes."),
        (1, None, None, None), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 3, "assistant", "So"),
        *long_,
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    out = {r.conv_id: r for r in repair_conversations(docs).collect()}
    assert (out[None].gaps, out[None].audit, out[None].cost) == (2, "KK", 0)
    assert (out[1].audit, out[1].cost, out[1].blank, out[1].duplicate, out[1].truncated, out[1].illegal) == ("DKDK", 7, 1, 1, 1, 2)
    assert (out[9].audit, out[9].cost) == ("K" * 20_001 + "I", 2)
    assert repair_conversations(docs.where("false")).count() == 0
