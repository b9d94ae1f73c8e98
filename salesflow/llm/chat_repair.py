"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

Turns are edited at the least cost so that roles read: a system turn or none,
then user and assistant in pairs, or nothing at all. An edit keeps a turn,
gives it the role that is due, deletes it, or inserts an empty turn. Costs
come from dynamic programming over (turn, what is due); of the cheapest ways the
one with the least audit, the string of edits' initials, is taken. For that, nodes
are ranked by their next 1, 2, 4, ... edits, each time from the ranks of
both halves, and the path is read through pointers that double as well.

Turns are put in order and numbered over all conversations, and only two
letters of each meet in one task, so a conversation with most of the turns is
cleaned by many tasks; its plan takes about 200 bytes a turn.

Defined results for odd input: null roles and texts are empty; turns without
number come first; turns with equal numbers are ordered by role and text; a
role counts by its first letter; rows without conv_id are one conversation;
an empty table gives no rows.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.storage import numbered, written

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1  # costs
BLANKS = " \t\n\x0b\f\r"
# What is due: anything that may begin, the first user turn behind a system turn, an answer, a question.
BEGIN, OPENED, ASKED, ANSWERED = range(4)
DUE = {BEGIN: "u", OPENED: "u", ASKED: "a", ANSWERED: "u"}
AFTER = {"s": OPENED, "u": ASKED, "a": ANSWERED}
EDITS = "DIKR"  # in the order of an audit
# What a plan says for each edit and state: inserted roles in lower case, given ones in upper case.
SIGNS = np.array([["D", DUE[s], "K", DUE[s].upper()] for s in range(4)])
PIECE = "[ua]*[DKUA](?:[ua]+$)?"  # of a plan: one turn with what is inserted before it, or behind the last
BLOCK = 4096  # turns joined by one task before those of a conversation are


class Step(NamedTuple):
    """Cheapest ways from one turn on, for each state; `arcs[state][edit]` leads to state' behind the turn (4 + state') or before it."""

    costs: tuple[int, ...]  # less the smallest
    least: int
    arcs: np.ndarray


def cheapest(ways: list[dict[int, tuple[int, int]]]) -> Step:
    """`ways[state]` has (cost, arc) by edit, without insertions, which are added here."""
    costs = [min((c for c, _ in way.values()), default=10**9) for way in ways]
    for _ in range(2):  # more insertions in a row only go round in a circle
        costs = [min(c, INSERT + costs[AFTER[DUE[s]]]) for s, c in enumerate(costs)]
    arcs = np.full((4, len(EDITS)), -1)
    for s, way in enumerate(ways):
        for edit, (cost, arc) in (way | {1: (INSERT + costs[AFTER[DUE[s]]], AFTER[DUE[s]])}).items():
            if cost == costs[s] and arc >= 0:
                arcs[s, edit] = arc
    return Step(tuple(c - min(costs) for c in costs), min(costs), arcs)


@lru_cache(maxsize=10_000)
def step_before(after: tuple[int, ...], role: str, fault: str) -> Step:
    """The step of a turn, from the costs after it; these repeat soon, as they differ by little."""
    ways = []
    for state in range(4):
        way = {0: (DELETE + after[state], 4 + state)}
        if fault not in "bd":
            extra = TRUNCATED * (fault == "t")
            if role == DUE[state] or (state, role) == (BEGIN, "s"):
                way[2] = (KEEP + extra + after[AFTER[role]], 4 + AFTER[role])
            way[3] = (REROLE + extra + after[AFTER[DUE[state]]], 4 + AFTER[DUE[state]])
        ways.append(way)
    return cheapest(ways)


END = cheapest([{0: (0, -1)}, {}, {}, {0: (0, -1)}])


def least_plan(turns: str) -> tuple[int, str]:
    """(cost, plan) of a conversation given as two letters a turn: its role's initial and its fault."""
    steps, cost = [END], END.least
    for at in range(len(turns) - 2, -1, -2):
        steps.append(step_before(steps[-1].costs, turns[at], turns[at + 1]))
        cost += steps[-1].least
    arcs = np.stack([s.arcs for s in reversed(steps)])
    arcs = np.where(arcs >= 0, arcs + 4 * np.arange(len(steps))[:, None, None], -1).reshape(-1, len(EDITS))
    path, edits = least_path(arcs)
    return cost + steps[-1].costs[BEGIN], "".join(SIGNS[path % 4, edits])


def least_path(arcs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The path from node 0 whose letters are least, as nodes and letters.

    `arcs[node][letter]` is the node that a letter leads to, or -1; every path
    ends at a node without letters.
    """
    nodes = np.arange(len(arcs))
    leads = arcs >= 0
    inner = leads.any(1)
    first = leads.argmax(1)
    rank, jump = np.where(inner, first + 1, 0), np.where(inner, arcs[nodes, first], nodes)
    while (jump[jump] != jump).any():
        rank = np.unique(rank * len(arcs) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
    letter = np.where(leads, np.arange(arcs.shape[1]) * len(arcs) + rank[arcs], arcs.size).argmin(1)
    jump, path = np.where(inner, arcs[nodes, letter], nodes), nodes[:1]
    while inner[path[-1]]:
        path, jump = np.concatenate([path, jump[path]]), jump[jump]
    path = path[inner[path]]
    return path, letter[path]


@lru_cache(maxsize=50_000)
def remembered_plan(turns: str) -> tuple[int, str]:
    """The plan of a short conversation, many of which are alike."""
    return least_plan(turns)


def plan(turns: Column) -> Column:
    """(cost, plan) of conversations, as `least_plan` gives them."""
    @F.pandas_udf("cost long, plan string")
    def plans(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(remembered_plan if len(t) < 64 else least_plan)(t) for t in column], columns=["cost", "plan"])

    return plans.asNondeterministic()(turns)


def joined(rows: DataFrame, text: str, separator: str) -> DataFrame:
    """(conv_id, first, `text`): the texts of each conversation's rows in order, block by block first; nulls are left out."""
    for order, key in (("row_no", F.expr(f"row_no div {BLOCK}")), ("first", F.lit(0))):
        rows = rows.groupBy("conv_id", key.alias("block")).agg(
            F.min(order).alias("first"), F.sort_array(F.collect_list(F.struct(F.col(order).alias("at"), text))).alias("parts"))
        some = F.filter(F.transform("parts", lambda p: p[text]), lambda t: t.isNotNull())
        rows = rows.select("conv_id", "first", F.when(F.size(some) > 0, F.array_join(some, separator)).alias(text))
    return rows


def inspect(messages: DataFrame) -> DataFrame:
    """The turns of `messages(conv_id, turn, role, text)` in order, with `row_no`, `initial` and `fault`.

    fault is b for a blank turn, d for one whose role and text came earlier in
    the conversation, t for a text that doesn't end a sentence, else -.
    """
    empty = F.lit("")
    rows = messages.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"),
                           F.monotonically_increasing_id().alias("copy"))
    order = ["conv_id", "turn", "role", "text", "copy"]  # the last only spreads equal rows
    rows = numbered(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy"), "turns")
    rows = rows.withColumn("last", F.expr(f"right(rtrim('{BLANKS}', text), 1)"))
    # Numbers of first occurrences, since a frequent text would be a hot key to join by.
    firsts = rows.where("last != ''").groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("row_no").alias("row_no"))
    flagged = rows.join(firsts.select("row_no", F.lit(True).alias("is_first")), "row_no", "left")
    return flagged.selectExpr(
        "conv_id", "row_no", "turn", "role", "text",
        "CASE WHEN left(role, 1) IN ('s', 'u', 'a') THEN left(role, 1) ELSE '-' END AS initial",
        "CASE WHEN last = '' THEN 'b' WHEN is_first IS NULL THEN 'd' WHEN last NOT IN ('.', '!', '?') THEN 't' ELSE '-' END AS fault")


def repair(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What was found and changed in each conversation, and the repaired turns.

    The first has conv_id, gaps (numbers missing between the first and last
    turn), blank, duplicate, truncated (turns by first fault), illegal (neighbours
    whose roles can't follow each other), cost and audit. The second has conv_id,
    row_no, nth, role and text; row_no then nth give the order.
    """
    turns = written(inspect(messages), "inspected-turns")
    codes = joined(turns.withColumn("code", F.concat("initial", "fault")), "code", "")
    plans = written(codes.select("conv_id", "first", "code", plan(F.col("code")).alias("p")).select("conv_id", "first", "code", "p.*"), "plans")
    found = turns.groupBy("conv_id").agg(
        F.expr("coalesce(max(turn) - min(turn) + 1 - count(DISTINCT turn), 0)").alias("gaps"),
        *(F.count_if(F.col("fault") == f[0]).alias(f) for f in ("blank", "duplicate", "truncated")))
    illegal = F.length("initials") - 1 - F.regexp_count("initials", F.lit("(?=su|ua|au)"))
    audits = plans.withColumn("initials", F.regexp_replace("code", "(.).", "$1")).select(F.col("conv_id").alias("id"), illegal.cast("long").alias("illegal"), "cost",
                          F.translate("plan", "uaUA", "IIRR").alias("audit"))
    report = found.join(audits, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")

    pieces = plans.select("first", F.posexplode(F.regexp_extract_all("plan", F.lit(f"({PIECE})"))).alias("at", "piece"))
    edits = turns.join(pieces.select((F.col("first") + F.col("at")).alias("row_no"), "piece"), "row_no")
    signs = edits.select("conv_id", "row_no", "role", "text", F.posexplode(F.split("piece", "")).alias("nth", "sign"))
    given = F.when(F.lower("sign") == "u", "user").when(F.lower("sign") == "a", "assistant").otherwise(F.col("role"))
    return report, signs.where("sign NOT IN ('D', '')").select(
        "conv_id", "row_no", "nth", given.alias("role"), F.when(F.col("sign").isin("u", "a"), "").otherwise(F.col("text")).alias("text"))
