"""Repair the roles of conversations at the least cost and render them.

Legal turns follow an automaton: an optional system turn, then user and
assistant in turn, ending with the assistant.  Each input turn may join the
turn before it, take another role, or have an empty turn put in front of it;
dynamic programming over the automaton's states finds the cheapest mix.  What a
stretch of turns does to the costs is a small matrix, so long conversations are
solved in blocks: first each block's matrix, then the states at its edges, then
the choices inside it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfwise.llm.links import settled

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
#: Roles that may follow each state.
LEGAL = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, INSERT = 1, 3, 2
_NEVER = 1 << 40


def _moves() -> list[list[tuple[int, int, int, bool, int]]]:
    """For each role of an input turn (0: none of ROLES): cost, state before and after, joined, role put in front."""
    moves = []
    for role in range(4):
        options = []
        for before in range(4):
            if before != START:
                options.append((MERGE + RELABEL * (before != role), before, before, True, 0))
            for after in range(1, 4):
                cost = RELABEL * (after != role)
                if after in LEGAL[before]:
                    options.append((cost, before, after, False, 0))
                else:
                    options += [(cost + INSERT, before, after, False, put) for put in LEGAL[before] if after in LEGAL[put]]
        moves.append(sorted(options))
    return moves


MOVES = _moves()


def block_costs(roles: list[int]) -> np.ndarray:
    """Least cost of the turns for each state before and after them."""
    costs = np.where(np.eye(4, dtype=bool), 0, _NEVER)
    for role in roles:
        following = np.full((4, 4), _NEVER)
        for cost, before, after, _, _ in MOVES[role]:
            following[:, after] = np.minimum(following[:, after], costs[:, before] + cost)
        costs = following
    return costs


def choices(roles: list[int], first: int, last: int) -> list[tuple[int, bool, int]]:
    """Role, whether it joins the turn before, and role put in front, for each turn on the cheapest way."""
    best, came = [0 if s == first else _NEVER for s in range(4)], []
    for role in roles:
        following, chosen = [_NEVER] * 4, [None] * 4
        for move in MOVES[role]:
            if best[move[1]] + move[0] < following[move[2]]:
                following[move[2]], chosen[move[2]] = best[move[1]] + move[0], move
        best = following
        came.append(chosen)
    out = []
    for chosen in reversed(came):
        _, before, after, joined, put = chosen[last]
        out.append((after, joined, put))
        last = before
    return out[::-1]


def _edges(blocks: list[np.ndarray]) -> list[tuple[int, int]]:
    """States before and after each block on the cheapest way to a legal end."""
    costs, seen = np.array([0, _NEVER, _NEVER, _NEVER]), []
    for matrix in blocks:
        through = costs[:, None] + matrix
        seen.append(through.argmin(axis=0))
        costs = through.min(axis=0)
    last = int((costs + [_NEVER, INSERT * 2, INSERT, 0]).argmin())
    out = []
    for before in reversed(seen):
        out.append((int(before[last]), last))
        last = int(before[last])
    return out[::-1]


def format_chats(turns: DataFrame, block: int = 4096, opening: str = "<|{role}|>\n", closing: str = "\n<|end|>\n") -> DataFrame:
    """Repair and render conversations (conv_id, turn, role, text).

    Returns one row per input turn: conv_id, turn, role (as repaired), joined
    (part of the turn before it), cost-free where nothing had to change, and
    rendered: this turn's share of the conversation's text.  The shares of a
    conversation, in the order of turn and part, make up its whole text; part
    numbers rows within a block of turns.

    A missing or unknown role may become any role at the price of a relabel;
    role names ignore case and white space around them.  A missing text counts
    as empty.  Turns with equal numbers follow each other by role and text;
    those without a number come first.  Turns without conv_id form one
    conversation.  Other columns are ignored.
    """
    known = F.array_position(F.array(*map(F.lit, ROLES)), F.lower(F.trim("role"))).cast("int")
    turns = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce(known, F.lit(0)).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / block), F.lit(-(2**62))))
    groups = max(8, turns.count() // 20_000)
    turns = turns.withColumn("task", F.pmod(F.xxhash64("conv_id", "block"), F.lit(groups)))
    order = [(c, "ascending") for c in ("conv_id", "block", "turn", "role", "text")]

    def cut(table: pa.Table) -> tuple[pa.Table, list[tuple[int, int]]]:
        table = table.sort_by([o for o in order if o[0] in table.column_names])
        keys = list(zip(table["conv_id"].to_pylist(), table["block"].to_pylist()))
        starts = [k for k in range(len(keys)) if k == 0 or keys[k] != keys[k - 1]]
        return table, list(zip(starts, [*starts[1:], len(keys)]))

    def measure(table: pa.Table) -> pa.Table:
        table, parts = cut(table)
        roles = table["role"].to_pylist()
        costs = [block_costs(roles[a:b]).ravel().tolist() for a, b in parts]
        at = pa.array([a for a, _ in parts], pa.int64())
        return pa.table({"conv_id": table["conv_id"].take(at), "block": table["block"].take(at), "costs": pa.array(costs, pa.list_(pa.int64()))})

    def join_blocks(table: pa.Table) -> pa.Table:
        table = table.sort_by([("conv_id", "ascending"), ("block", "ascending")])
        convs, costs = table["conv_id"].to_pylist(), [np.array(c).reshape(4, 4) for c in table["costs"].to_pylist()]
        starts = [k for k in range(len(convs)) if k == 0 or convs[k] != convs[k - 1]]
        edges = [e for a, b in zip(starts, [*starts[1:], len(convs)]) for e in _edges(costs[a:b])]
        ends = np.isin(np.arange(len(convs)) + 1, [*starts[1:], len(convs)])
        columns = {"first": pa.array([e[0] for e in edges], pa.int32()), "last": pa.array([e[1] for e in edges], pa.int32()), "ends": pa.array(ends)}
        return pa.table({"to_conv": table["conv_id"], "to_block": table["block"], **columns})

    def render(table: pa.Table, edges: pa.Table) -> pa.Table:
        table, parts = cut(table)
        known = {(c, b): (first, last, ends) for c, b, first, last, ends in zip(*(edges[n].to_pylist() for n in ("to_conv", "to_block", "first", "last", "ends")))}
        convs, blocks, roles, texts = (table[c].to_pylist() for c in ("conv_id", "block", "role", "text"))
        rows = []
        for a, b in parts:
            first, last, ends = known[convs[a], blocks[a]]
            state = first
            for part, (role, joined, put) in enumerate(choices(roles[a:b], first, last)):
                shown = "\n" if joined else closing if state != START else ""
                if put:
                    shown += opening.format(role=ROLES[put - 1]) + closing
                if not joined:
                    shown += opening.format(role=ROLES[role - 1])
                rows.append([part, ROLES[role - 1], joined, shown + texts[a + part]])
                state = role
            if ends:
                missing = {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}[last]
                rows[-1][3] += closing + "".join(opening.format(role=ROLES[r - 1]) + closing for r in missing)
        kinds = (("part", pa.int32()), ("role", pa.string()), ("joined", pa.bool_()), ("rendered", pa.string()))
        return pa.table({"conv_id": table["conv_id"], "turn": table["turn"], **{n: pa.array([r[i] for r in rows], kind) for i, (n, kind) in enumerate(kinds)}})

    conv = turns.schema["conv_id"].dataType.simpleString()
    costs = turns.select("task", "conv_id", "block", "turn", "role").groupBy("task").applyInArrow(measure, f"conv_id {conv}, block long, costs array<long>")
    by_conv = costs.groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(groups)).alias("task"))
    edges = settled(by_conv.applyInArrow(join_blocks, f"to_conv {conv}, to_block long, first int, last int, ends boolean"))
    edges = edges.withColumn("task", F.pmod(F.xxhash64("to_conv", "to_block"), F.lit(groups)))
    return turns.groupBy("task").cogroup(edges.groupBy("task")).applyInArrow(render, f"conv_id {conv}, turn long, part int, role string, joined boolean, rendered string")


def format_conversations(spark, data_dir: str) -> DataFrame:
    """All conversations with repaired roles, rendered turn by turn."""
    return format_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))
