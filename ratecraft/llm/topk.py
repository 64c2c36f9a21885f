"""Exact top-k search by inner product, with segment statistics to rule candidates out.

A vector's segments are summed up by their means and deviations.  For two
vectors these bound the inner product from above (and so their distance from
below): within a segment of n components it is at most
``n * (mean * mean + deviation * deviation)``.  Few long segments are tried
first, then many short ones; what may still reach the best k is computed exactly.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.llm.vectors import as_matrix, block_of, usable
from ratecraft.sources.store import materialize

SEGMENTS = (4, 16)
QUERY_BLOCK = 1024
ROW_BLOCK = 16_384


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations per segment, scaled so that the bound is one inner product."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    root = np.sqrt([part.shape[1] for part in parts])
    return np.hstack([np.stack([part.mean(axis=1) for part in parts], axis=1) * root, np.stack([part.std(axis=1) for part in parts], axis=1) * root])


def search_block(k: int, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """The best ``k`` of ``rows`` for each of ``queries``, ties to the smaller id, a query's own row left out."""
    rows = rows.sort_values(["vec_id", "row"])
    if not len(queries) or not len(rows):
        return pd.DataFrame(columns=["query", "query_id", "vec_id", "score"], dtype="int64")
    wanted, found = as_matrix(queries["vector"]), []
    vectors, ids, numbers = as_matrix(rows["vector"]), rows["vec_id"].to_numpy(), rows["row"].to_numpy()
    statistics = [(segment_statistics(wanted, n), segment_statistics(vectors, n)) for n in SEGMENTS]
    bounds = statistics[0][0] @ statistics[0][1].T
    for at, (number, query_id) in enumerate(zip(queries["row"], queries["vec_id"])):
        others = np.nonzero(numbers != number)[0]
        coarse = bounds[at][others]
        likely = others[np.argpartition(-coarse, k - 1)[:k]] if len(others) > k else others
        least = (vectors[likely] @ wanted[at]).min(initial=np.inf) if len(others) > k else -np.inf
        others = others[coarse >= least - 0.5]
        for asked, known in statistics[1:]:
            others = others[known[others] @ asked[at] >= least - 0.5]
        score = vectors[others] @ wanted[at]
        best = np.argsort(-score, kind="stable")[:k]
        found.append(pd.DataFrame({"query": number, "query_id": query_id, "vec_id": ids[others[best]], "score": score[best].astype(np.int64)}))
    return pd.concat(found)


def top_k(vectors: DataFrame, every: int, scale: int, k: int) -> DataFrame:
    """The ``k`` best rows for each query: ``query_id, rank, vec_id, score``.

    Components count as ``floor(scale * x)``; the score is the integer inner
    product.  Rows whose ``vec_id`` is divisible by ``every`` are the queries,
    all rows but the query's own its candidates; ties go to the smaller
    ``vec_id``.  Vectors that are null, empty or hold null or non-finite
    components take no part, nor do rows without an id; vectors of different
    lengths are never compared.  Repeated rows are separate rows.

    Queries and rows are dealt into blocks of bounded size, and each pair of
    blocks is one task's work that hands on ``k`` rows a query.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", whole.alias("vector"))
    rows = materialize(rows.select("*", F.size("vector").alias("length"), F.monotonically_increasing_id().alias("row")))
    # A table of their own: Spark mixes up the columns of two sides that read the same one.
    queries = materialize(rows.where(F.col("vec_id") % every == 0))
    n_rows, n_queries = rows.count(), queries.count()
    of_rows, of_queries = -(-n_rows // ROW_BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt_rows = rows.select("*", block_of(n_rows, ROW_BLOCK, "row").alias("of_rows"), each(of_queries).alias("of_queries"))
    dealt_queries = queries.select("*", block_of(n_queries, QUERY_BLOCK, "row").alias("of_queries"), each(of_rows).alias("of_rows"))
    keys = ["length", "of_rows", "of_queries"]
    best = dealt_queries.groupBy(*keys).cogroup(dealt_rows.groupBy(*keys)).applyInPandas(
        partial(search_block, k), "query long, query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
