"""Conversation repair against an exhaustive search and a plain restatement. All chat turns are made up."""

import collections
import functools
import random
import re

from salesflow.llm import chat_repair

# Roles that may follow, and the roles that a repaired conversation may end with.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
AUDIT = str.maketrans("uaUA", "IIRR")


def search(turns):
    """The least (cost, audit) over all edits, with at most three insertions in a row."""
    @functools.lru_cache(None)
    def go(at, last, inserted):
        found = [(0, "")] if at == len(turns) and last in ("", "a") else []
        ways = [(2, "I", at, role, inserted + 1) for role in "ua" if inserted < 3]
        if at < len(turns):
            role, fault = turns[at]
            ways.append((3, "D", at + 1, None, 0))
            if fault not in "bd":
                ways += [((r != role or e == "R") * 2 + (fault == "t"), e, at + 1, r, 0) for r, e in [(role, "K"), ("u", "R"), ("a", "R")]]
        for cost, edit, then, role, count in ways:
            if role is None or role in FOLLOWS[last]:
                rest = go(then, last if role is None else role, count)
                found += [(cost + rest[0], edit + rest[1])] if rest else []
        return min(found, default=None)

    return go(0, "", 0)


def test_plans_are_the_least_of_all():
    draw = random.Random(1)
    for _ in range(1500):
        turns = [(draw.choice("suua-"), draw.choice("bdt---")) for _ in range(draw.randint(1, 6))]
        cost, plan = chat_repair.least_plan("".join(r + f for r, f in turns))
        assert (cost, plan.translate(AUDIT)) == search(tuple(turns))
        assert "".join(pieces := re.findall(chat_repair.PIECE, plan)) == plan and len(pieces) == len(turns)


def test_long_conversations_are_planned():
    cost, plan = chat_repair.least_plan("u-a-" * 50_000 + "u-")
    assert (cost, plan) == (2, "K" * 100_001 + "a")


def test_conversations_are_reported_and_repaired(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."),
        (2, None, "system", "Be kind."), (2, 3, "user", "What"), (2, 3, "user", "What"), (2, 7, "assistant", " \n"), (2, 8, "assistant", "So."),
        (3, 1, None, None), (3, 1, "tool", "x" * 50_000), (None, 5, "user", "Who?"), (None, 5, "user", "Who?"),
        *((4, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1, 9001)),
    ]
    schema = "conv_id bigint, turn bigint, role string, text string, block string, row_no string"
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], schema).repartition(5)
    report, turns = chat_repair.repair(table)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (3, 1, 1, 1, 2, 7, "KKDDK"), 3: (0, 1, 0, 1, 1, 6, "DD"),
                     None: (0, 0, 1, 0, 1, 5, "KDI"), 4: (0, 0, 0, 0, 0, 0, "K" * 9000)}
    repaired = collections.defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: (r.row_no, r.nth)):
        repaired[r.conv_id].append((r.role, r.text))
    assert repaired[2] == [("system", "Be kind."), ("user", "What"), ("assistant", "So.")]
    assert repaired[None] == [("user", "Who?"), ("assistant", "")] and 3 not in repaired
    assert repaired[4] == [r[2:] for r in rows if r[0] == 4]
    lines = turns.selectExpr("conv_id", "row_no", "if(nth = 0 AND conv_id = 4, text, NULL) AS line")
    whole = {r.conv_id: r.line for r in chat_repair.joined(lines, "line", "|").collect()}
    assert whole[4] == "|".join(r[3] for r in rows if r[0] == 4) and whole[1] is None


def test_no_conversations_give_no_rows(spark):
    report, turns = chat_repair.repair(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"))
    assert report.count() == turns.count() == 0
