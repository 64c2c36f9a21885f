"""Spans of regular-expression matches in whole texts, with SQL functions only.

Positions count code points from 0, with the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,hit:string>>"
NAMED_SPAN = "struct<start:int,rank:int,kind:string,end:int>"
NAMED_SPANS = f"array<{NAMED_SPAN}>"
# Arrays are built in parts of this many items: adding an item copies its part, not the whole array.
PART = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often it is used, also inside loops over arrays."""
    return F.transform(F.array(value), use)[0]


def in_parts(items: Column) -> Column:
    """``items`` cut into arrays of at most ``PART`` items."""
    starts = lambda known: F.when(F.size(known) > 0, F.sequence(F.lit(1), F.size(known), F.lit(PART))).otherwise(F.array().cast("array<int>"))
    return once(items, lambda known: F.transform(starts(known), lambda start: F.slice(known, start, PART)))


def running(items: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each item, where ``step(state, item)`` gives the next state and ``first`` is the one before all items."""
    last = lambda states: F.element_at(states, -1)
    add = lambda states, item: F.concat(states, F.array(step(last(states), item)))
    # Every part begins with the last state of the part before it, which is taken off at the end.
    add_part = lambda parts, part: F.concat(parts, F.array(F.aggregate(part, F.slice(last(parts), -1, 1), add)))
    parts = F.aggregate(in_parts(items), F.array(F.array(first)), add_part)
    return F.flatten(F.transform(parts, lambda states: F.slice(states, F.lit(2), F.size(states))))


def find_spans(text: Column, pattern: str | Column) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` as ``array<struct<start, end, hit>>``.

    The pieces between the matches and the matches themselves, laid end to end,
    give the positions.  ``pattern`` must not match an empty string.  A null
    text has no matches.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    first = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("hit"))

    def place(before: Column, pair: Column) -> Column:
        start = before["end"] + F.char_length(pair["gap"])
        return F.struct(start.alias("start"), (start + F.char_length(pair["hit"])).alias("end"), pair["hit"].alias("hit"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    return F.when(F.rlike(text, pattern), running(pairs, first, place).cast(SPANS)).otherwise(F.array().cast(SPANS))


def named(spans: Column, kind: str, rank: int) -> Column:
    """Label spans with their kind; ``rank`` orders kinds that start at the same place."""
    return F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")),
    ).cast(NAMED_SPANS)


def joined(spans: Column) -> Column:
    """Named spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """Number of named spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def near(parts: Column, others: Column, distance: int) -> Column:
    """The spans of ``parts`` that have a span of ``others`` within ``distance`` characters, by start.

    An interval join by one pass in order of position: of the others that start
    before a part's reach ends, the one that ends last must touch that reach.
    """
    event = lambda at, wanted, s: F.struct(at.alias("at"), F.lit(wanted).alias("wanted"), s["start"].alias("start"), s["end"].alias("end"), s["hit"].alias("hit"))
    events = F.sort_array(
        F.concat(F.transform(others, lambda o: event(o["start"], 0, o)), F.transform(parts, lambda p: event(p["end"] + distance, 1, p)))
    )
    first = F.struct(F.lit(-distance - 1).alias("furthest"), F.lit(False).alias("near"), F.lit(None).cast(SPANS[6:-1]).alias("span"))

    def meet(before: Column, e: Column) -> Column:
        furthest = F.when(e["wanted"] == 0, F.greatest(before["furthest"], e["end"])).otherwise(before["furthest"])
        touches = (e["wanted"] == 1) & (before["furthest"] >= e["start"] - distance)
        return F.struct(furthest.alias("furthest"), touches.alias("near"), F.struct(e["start"], e["end"], e["hit"]).alias("span"))

    met = F.filter(running(events, first, meet), lambda state: state["near"])
    found = F.sort_array(F.transform(met, lambda state: state["span"]).cast(SPANS))
    return F.when((F.size(parts) > 0) & (F.size(others) > 0), found).otherwise(F.array().cast(SPANS))


def replace_spans(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """Replace each named span of ``text`` by its label; ``spans`` are sorted by start, overlapping ones merge."""
    first = F.struct(F.lit(0).alias("since"), F.lit(0).alias("until"), F.lit(None).cast(NAMED_SPAN).alias("span"))
    follow = lambda before, span: F.struct(before["until"].alias("since"), F.greatest(before["until"], span["end"]).alias("until"), span.alias("span"))

    def replaced(part: Column) -> Column:
        # Finding a position in a text takes time in proportion to it, so each part looks into its own stretch only.
        base, end = part[0]["since"], F.element_at(part, -1)["span"]["start"]
        between = lambda stretch, s: F.substring(stretch, s["since"] - base + 1, s["span"]["start"] - s["since"])
        join = lambda stretch: F.array_join(F.transform(part, lambda s: F.concat(between(stretch, s), label(s["span"]))), "")
        return once(F.substring(text, base + 1, end - base), join)

    def whole(states: Column) -> Column:
        shown = F.filter(states, lambda state: state["span"]["start"] >= state["since"])
        rest = F.substring(text, F.element_at(states, -1)["until"] + 1, F.char_length(text))
        return F.concat(F.array_join(F.transform(in_parts(shown), replaced), ""), rest)

    return F.when(F.size(spans) > 0, once(running(spans, first, follow), whole)).otherwise(text)
