"""Chat formatting: repair the order of roles at least cost, then render.

A legal conversation is an optional system message, then user and assistant in
turn, the user first.  Each turn may keep its role, take another, join the
message before it, or be preceded by an empty message.  The cheapest repair is
found by dynamic programming over the role that spoke last.  A conversation of
any length is handled in segments: a segment's cost from every role to every
role is a small table, and the tables add up along the conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.ranking import global_row_number
from ratecraft.sources.store import materialize

ROLES = ("system", "user", "assistant")
START = 3  # the state before any message
FOLLOWS = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
JOIN_COST, GUESS_COST, RELABEL_COST, INSERT_COST = 2, 1, 5, 7
SEGMENT_TURNS = 512
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


@cache
def moves(role: str | None) -> list[tuple[int, int, int, str]]:
    """What can be done with a turn: ``(cost, role before, role after, action)``, the cheapest first.

    Unknown and missing roles are guessed, which costs less than contradicting
    a stated one.
    """
    found = []
    for before in range(4):
        for after, name in enumerate(ROLES):
            cost = 0 if role == name else RELABEL_COST if role in ROLES else GUESS_COST
            action = "keep" if role == name else "relabel"
            if after in FOLLOWS[before]:
                found.append((cost, before, after, action))
            elif before == after:
                found.append((cost + JOIN_COST, before, after, f"{action}, join"))
            else:
                between = next((x for x in FOLLOWS[before] if x and after in FOLLOWS[x]), None)
                if between is not None:
                    found.append((cost + INSERT_COST, before, after, f"{action}, insert {ROLES[between]}"))
    return sorted(found)


def step(costs: np.ndarray, role: str | None) -> tuple[np.ndarray, list]:
    """Extend the costs of reaching each role by one turn; also the move that reaches each cheapest."""
    after, chosen = np.full_like(costs, np.inf), [None] * 4
    for cost, before, then, action in moves(role):
        total = costs[..., before] + cost
        if costs.ndim == 1 and total < after[then]:
            chosen[then] = (before, action)
        after[..., then] = np.minimum(after[..., then], total)
    return after, chosen


def segment_costs(roles: list[str | None]) -> list[float]:
    """Cost of the cheapest repair of a segment from every role to every role, row by row."""
    costs = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        costs, _ = step(costs, role)
    return costs.ravel().tolist()


def choose_ends(tables: list[list[float]]) -> list[tuple[int, int]]:
    """The roles before and after each segment along the cheapest repair of the whole conversation."""
    costs, came = np.array([np.inf, np.inf, np.inf, 0.0]), []
    for table in tables:
        total = costs[:, None] + np.array(table).reshape(4, 4)
        came.append(total.argmin(axis=0))
        costs = total.min(axis=0)
    ends, state = [], int(costs.argmin())
    for back in reversed(came):
        ends.append((int(back[state]), state))
        state = int(back[state])
    return ends[::-1]


def repair(roles: list[str | None], first: int, last: int) -> list[tuple[int, int, str]]:
    """The cheapest repair of a segment between two given roles: role before, role after and action per turn."""
    costs, path = np.full(4, np.inf), []
    costs[first] = 0
    for role in roles:
        costs, chosen = step(costs, role)
        path.append(chosen)
    repaired = []
    for chosen in reversed(path):
        before, action = chosen[last]
        repaired.append((before, last, action))
        last = before
    return repaired[::-1]


def render(before: int, after: int, action: str, text: str, final: bool) -> str:
    """A turn's part of the rendered conversation; marks inside the text are broken up."""
    text = text.replace("<|", "< |")
    closed = "" if before == START else CLOSE
    if action.endswith("join"):
        part = "\n" + text
    elif "insert" in action:
        part = f"{closed}{OPEN}{action.rsplit(' ', 1)[1]}\n{CLOSE}{OPEN}{ROLES[after]}\n{text}"
    else:
        part = f"{closed}{OPEN}{ROLES[after]}\n{text}"
    return part + CLOSE if final else part


def cut_segments(turns: DataFrame) -> DataFrame:
    """Conversations in segments of at most ``SEGMENT_TURNS`` turns: ``conv_id, segment, part, said``.

    A segment is a range of turn numbers.  Where numbers repeat or are missing, a
    range can hold any number of rows; those are ranked and cut into parts.
    """
    segment = F.floor(F.col("turn") / SEGMENT_TURNS).alias("segment")
    turn = F.struct("turn", F.lower(F.trim("role")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said")
    rows = turns.select("conv_id", segment, turn)
    sizes = turns.select("conv_id", segment).groupBy("conv_id", "segment").agg(F.count("*").alias("rows"))
    crowded = materialize(sizes.where(F.col("rows") > SEGMENT_TURNS).select(F.col("conv_id").alias("of"), F.col("segment").alias("at")))
    same = F.col("conv_id").eqNullSafe(F.col("of")) & F.col("segment").eqNullSafe(F.col("at"))
    ranked = global_row_number(rows.join(F.broadcast(crowded), same, "left_semi").distinct(), [F.col(c) for c in ("conv_id", "segment", "said")])
    first = ranked.groupBy(F.col("conv_id").alias("of"), F.col("segment").alias("at")).agg(F.min("position").alias("first"))
    part = F.floor((F.col("position") - F.col("first")) / SEGMENT_TURNS).alias("part")
    parts = ranked.join(F.broadcast(first), same).select("conv_id", "segment", part, "said")
    others = rows.join(F.broadcast(crowded), same, "left_anti").distinct().select("conv_id", "segment", F.lit(0).cast("long").alias("part"), "said")
    return others.union(parts).groupBy("conv_id", "segment", "part").agg(F.array_sort(F.collect_list("said")).alias("said"))


def repair_and_render(turns: DataFrame) -> DataFrame:
    """Repair and render ``turns(conv_id, turn, role, text)``: ``conv_id, position, turn, role, action, rendered``.

    One row per turn; a conversation's ``rendered`` parts, joined by
    ``position``, are its text.  Turns are taken by ``turn`` (null first), then
    role and text; turns repeated in every column count once.  Role names may be
    in any case.  Null texts are empty, and rows without ``conv_id`` form one
    conversation.  A conversation may end with any role.
    """
    segments = cut_segments(turns)
    costs = _table_costs(F.transform("said", lambda s: s["role"]))
    tables = segments.select("conv_id", "segment", "part", costs.alias("costs"), F.size("said").alias("turns"))
    whole = tables.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("segment", "part", "costs", "turns"))).alias("tables"))
    plans = whole.select("conv_id", F.explode(_plan("tables")).alias("plan")).select(F.col("conv_id").alias("of"), "plan.*")
    same = segments["conv_id"].eqNullSafe(plans["of"]) & segments["segment"].eqNullSafe(plans["at"]) & (segments["part"] == plans["of_part"])
    return segments.join(plans, same).select("conv_id", "said", "offset", "first", "last", "final").mapInArrow(
        _render_segments, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, position long, turn {turns.schema['turn'].dataType.simpleString()}, role string, action string, rendered string"
    )


def _table_costs(roles: Column) -> Column:
    return F.pandas_udf(lambda batch: batch.map(segment_costs), "array<double>")(roles)


def _plan(tables: str) -> Column:
    def plan(segments) -> list[dict]:
        offset, rows = 0, []
        for one, (first, last) in zip(segments, choose_ends([s["costs"] for s in segments])):
            rows.append({"at": one["segment"], "of_part": one["part"], "offset": offset, "first": first, "last": last, "final": len(rows) == len(segments) - 1})
            offset += one["turns"]
        return rows

    return F.pandas_udf(lambda batch: batch.map(plan), "array<struct<at:long,of_part:long,offset:long,first:int,last:int,final:boolean>>")(tables)


def _render_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, columns = [], {name: [] for name in ("position", "role", "action", "rendered")}
        said = batch.column("said")
        for row, (turns, offset, first, last, final) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("said", "offset", "first", "last", "final")))):
            for at, (turn, (before, after, action)) in enumerate(zip(turns, repair([t["role"] for t in turns], first, last))):
                rows.append(row)
                columns["position"].append(offset + at)
                columns["role"].append(ROLES[after])
                columns["action"].append(action)
                columns["rendered"].append(render(before, after, action, turn["text"], final and at == len(turns) - 1))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("conv_id").take(pa.array(rows, pa.int64())),
                pa.array(columns["position"], pa.int64()),
                said.flatten().field("turn"),
                *(pa.array(columns[name], pa.string()) for name in ("role", "action", "rendered")),
            ],
            names=["conv_id", "position", "turn", "role", "action", "rendered"],
        )
