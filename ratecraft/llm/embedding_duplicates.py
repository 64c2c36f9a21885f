"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors are projected on many random lines.  Two vectors that are close lie
close on most lines; how many lines they must share follows from the recall
wanted at the limit of similarity.  Pairs that share enough are verified.
"""

from __future__ import annotations

from functools import partial
from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.components import connected_components
from ratecraft.llm.vectors import as_matrix, usable
from ratecraft.sources.store import materialize

LINES = 24
WINDOW_DEVIATIONS = 1.5
RECALL = 0.99999
BLOCK = 1024


def least_collisions(lines: int, window: float, recall: float) -> int:
    """Largest count that pairs at the limit of similarity reach with probability ``recall``.

    On a random line their distance is normal, so they fall within ``window``
    deviations with the same chance on every line.
    """
    chance, missed = erf(window / sqrt(2)), 0.0
    for count in range(lines + 1):
        missed += comb(lines, count) * chance**count * (1 - chance) ** (lines - count)
        if missed > 1 - recall:
            return count
    return lines


def link_block(similarity: float, block: pd.DataFrame) -> pd.DataFrame:
    """Links between two sides of a block: per vector its number of linked rows and one vector it hangs on.

    Side 0 holds the queries, side 1 the rows; in a block of one side, pairs
    count once.  The second column joins everything linked within the block.
    """
    block = block.sort_values(["side", "class"])
    vectors = as_matrix(block["vector"])
    units = vectors / np.sqrt((vectors**2).sum(axis=1))[:, None]
    side, rows, ids = block["side"].to_numpy(), block["rows"].to_numpy(), block["class"].to_numpy()
    alone = block["low"].iloc[0] == block["high"].iloc[0]
    queries = np.nonzero(side == 0)[0]
    others = queries if alone else np.nonzero(side == 1)[0]
    lines = np.random.default_rng(0).normal(size=(units.shape[1], LINES))
    places = units @ lines
    reach = WINDOW_DEVIATIONS * sqrt(2 - 2 * similarity)
    shared = np.zeros((len(queries), len(others)), dtype=np.int8)
    for line in places.T:
        order = np.argsort(line[others])
        at = line[others][order]
        first, last = np.searchsorted(at, line[queries] - reach), np.searchsorted(at, line[queries] + reach, side="right")
        for query, (low, high) in enumerate(zip(first, last)):
            shared[query, order[low:high]] += 1
    a, b = np.nonzero(shared >= least_collisions(LINES, WINDOW_DEVIATIONS, RECALL))
    a, b = queries[a], others[b]
    if alone:
        a, b = a[a < b], b[a < b]
    close = np.concatenate([(units[x] * units[y]).sum(axis=1) >= similarity for x, y in zip(np.array_split(a, len(a) // 50_000 + 1), np.array_split(b, len(a) // 50_000 + 1))])
    a, b = a[close], b[close]
    links = np.bincount(a, rows[b], len(ids)) + np.bincount(b, rows[a], len(ids))
    root, before = np.arange(len(ids)), None
    while before is None or (before != root).any():
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
    found = links > 0
    return pd.DataFrame({"class": ids[found], "n_links": links[found].astype(np.int64), "joined": ids[root[found]]})


def near_duplicate_vectors(vectors: DataFrame, similarity: float) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``similarity``: ``vec_id, n_links, component_id``.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable.  Vectors that are null, zero, empty or hold
    null or non-finite components link with nothing, nor do rows without a
    label; vectors of different lengths are never compared.  Equal vectors are
    compared as one.

    The vectors of a label are dealt into blocks of bounded size and every pair
    of blocks is a task of its own, so a frequent label is spread out.  Blocks
    return a row per linked vector, never the pairs.
    """
    ready = usable(F.col("embedding")) & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
    rows = materialize(vectors.select("vec_id", "label", "embedding", F.when(ready, F.xxhash64("label", "embedding")).alias("class")))
    classes = materialize(
        rows.where("class is not null")
        .groupBy("class", "label", "embedding")
        .agg(F.count("*").alias("rows"), F.min("vec_id").alias("id"))
    )
    sizes = classes.groupBy("label", F.size("embedding").alias("length")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = classes.withColumn("length", F.size("embedding")).join(sizes, ["label", "length"])
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64(F.lit(1), "class"), "blocks").cast("int"))
    tiles = dealt.select(
        "label", "length", "class", "rows", F.col("embedding").alias("vector"), "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")
    )
    tiles = tiles.select("*", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"), (F.col("own") > F.col("with")).cast("int").alias("side"))
    found = materialize(
        tiles.drop("own", "with").groupBy("label", "length", "low", "high").applyInPandas(partial(link_block, similarity), "class long, n_links long, joined long")
    )
    links = found.groupBy("class").agg(F.sum("n_links").alias("linked"))
    roots = connected_components(found.select(F.col("class").alias("a"), F.col("joined").alias("b")))
    known = classes.select("class", "rows", "id").join(links, "class", "left").join(roots.withColumnRenamed("node", "class"), "class", "left")
    known = known.withColumn("root", F.coalesce("root", "class"))
    smallest = known.groupBy("root").agg(F.min("id").alias("component"))
    known = known.join(smallest, "root").select("class", (F.col("rows") - 1 + F.coalesce("linked", F.lit(0))).alias("links"), "component")
    return rows.join(known, "class", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
