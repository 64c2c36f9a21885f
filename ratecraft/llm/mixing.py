"""Mixing documents of overlapping sources to target weights.

Documents are aggregated by which sources they belong to.  A flow from these
patterns to the sources then decides how many words each pattern supplies, with
each further repetition of a document dearer than the one before, and seeded
documents are picked to supply them.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.sources.store import materialize

BUCKETS = 1024
LAST_DOCUMENTS = 1000


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 where it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: Sequence[int], weights: Sequence[float], max_copies: int) -> list[float]:
    """Share the sum of ``sizes`` by weight, at most ``max_copies`` times its size for each.

    What a capped source can't take is shared again among the others by weight.
    """
    targets, still = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while still:
        unit = left / sum(weights[i] for i in still)
        full = {i for i in still if unit * weights[i] > max_copies * sizes[i]}
        for i in full or still:
            targets[i] = float(max_copies * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        still = still - full if full else set()
    return targets


def route_words(patterns: dict[frozenset, int], targets: dict, max_copies: int) -> dict[frozenset, int]:
    """Words each pattern supplies, so that sources come nearest their targets at least cost.

    ``patterns`` maps a set of sources to the words of the documents in exactly
    those; ``targets`` maps a source to its words.  The n-th copy of a word
    costs more than the one before, so the flow is augmented over all first
    copies before any second copy: with costs on the supplying side only, taking
    the cheapest supply first is a minimum-cost flow.
    """
    flow = {pattern: dict.fromkeys(pattern, 0) for pattern in patterns}
    room = dict(targets)
    members: dict = {source: [p for p in patterns if source in p] for source in targets}
    for copy in range(1, max_copies + 1):
        for pattern, words in patterns.items():
            spare = copy * words - sum(flow[pattern].values())
            while spare > 0 and (path := _path_to_room(pattern, flow, room, members)):
                # A path alternates pattern, source, pattern, ...: words move from each source to the next.
                moved = min([spare, room[path[-1]], *(flow[p][s] for s, p in zip(path[1::2], path[2::2]))])
                for p, s in zip(path[::2], path[1::2]):
                    flow[p][s] += moved
                for s, p in zip(path[1::2], path[2::2]):
                    flow[p][s] -= moved
                room[path[-1]] -= moved
                spare -= moved
    return {pattern: sum(to.values()) for pattern, to in flow.items()}


def _path_to_room(pattern: frozenset, flow: dict, room: dict, members: dict) -> list | None:
    """Shortest chain from a pattern to a source with room, through patterns that can switch source."""
    seen, waiting = set(), deque([[pattern]])
    while waiting:
        path = waiting.popleft()
        for source in path[-1]:
            if source in seen or source not in room:
                continue
            seen.add(source)
            if room[source] > 0:
                return [*path, source]
            waiting.extend([*path, source, p] for p in members[source] if flow[p][source] > 0 and len(p) > 1)
    return None


def mix_documents(docs: DataFrame, size: Column, sources: Column, targets: dict, max_copies: int, seed: int) -> DataFrame:
    """Decide how often the mix takes each document: ``row, size, copies``.

    ``sources`` is an array column of the sources a row belongs to (null counts
    as a source), ``targets`` maps sources to the words wanted of each, and no
    row is taken more than ``max_copies`` times.  Every document of a pattern
    gets the whole copies its words allow; the remainder goes to documents in a
    seeded order, passing over those too large for what is left.  Reruns agree.
    To find them, documents are hashed into places.  Whole places are taken while
    they fit, then single documents of the next places, ``LAST_DOCUMENTS`` or more.

    The driver holds one row per set of sources that occurs; all else is joins
    and aggregates.  Empty documents and empty tables give no words.
    """
    key = F.to_json(F.array_sort(F.array_distinct(sources)))
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    place = F.pmod(order, F.lit(BUCKETS))
    keyed = docs.select(F.struct("*").alias("row"), size.alias("size"), key.alias("pattern"), place.alias("place"), order.alias("order"), sources.alias("sources"))
    per_place = keyed.groupBy("pattern", "place").agg(F.sum("size").alias("words"), F.count("*").alias("documents"), F.first("sources").alias("sources"))
    found = per_place.groupBy("pattern").agg(F.sum("words").alias("words"), F.first("sources").alias("sources")).orderBy("pattern").collect()
    patterns = {frozenset(row["sources"]): row["words"] for row in found}
    supplied = route_words(patterns, {s: round(words) for s, words in targets.items()}, max_copies)
    wanted = {row["pattern"]: (row["words"], supplied[frozenset(row["sources"])]) for row in found}

    def choose(places: pd.DataFrame) -> pd.DataFrame:
        have, want = wanted[places["pattern"].iloc[0]]
        whole, left = divmod(want, have) if have else (0, 0)
        copies, rest, single = [], [], 0
        places = places.sort_values("place")
        for words, documents in zip(places["words"], places["documents"]):
            extra = not single and 0 < words <= left
            left -= words * extra
            split = not extra and words > 0 and left > 0 and single < LAST_DOCUMENTS
            single += documents * split
            copies.append(whole + extra)
            rest.append(left * split)
        return places[["pattern", "place"]].assign(copies=copies, rest=rest)

    def fill(documents: pd.DataFrame) -> pd.DataFrame:
        left, taken = documents["rest"].iloc[0], []
        documents = documents.sort_values(["place", "order"])
        for words in documents["words"]:
            taken.append(0 < words <= left)
            left -= words * taken[-1]
        return documents.loc[taken, ["pattern", "order"]].assign(extra=1)

    by_pattern = per_place.select("pattern", "place", "words", "documents").groupBy("pattern")
    chosen = materialize(by_pattern.applyInPandas(choose, "pattern string, place long, copies int, rest long"))
    split = keyed.select("pattern", "place", "order", "size").join(F.broadcast(chosen.where("rest > 0")), ["pattern", "place"])
    last = split.groupBy("pattern", "place", "order").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    singles = materialize(last.groupBy("pattern").applyInPandas(fill, "pattern string, order long, extra int"))
    copies = F.col("copies") + F.coalesce("extra", F.lit(0))
    return keyed.join(chosen, ["pattern", "place"]).join(F.broadcast(singles), ["pattern", "order"], "left").select("row", "size", copies.alias("copies"))


def source_targets(docs: DataFrame, size: Column, weights: Sequence[float], max_copies: int) -> dict[str | None, tuple[int, float]]:
    """Size and target of each source, in code-point order with null last; ``weights`` repeat along that order."""
    found = docs.groupBy("source").agg(F.sum(size).alias("words")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [row["words"] for row in found]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], max_copies)
    return {row["source"]: (words, target) for row, words, target in zip(found, sizes, targets)}
