"""Packing tokenised documents into training sequences of a fixed capacity.

A document's ids are cut into pieces no longer than the capacity.  Piece
lengths are whole numbers up to the capacity, so the packing is planned on the
table of how many pieces have each length, whose size does not depend on the
corpus; the pieces then find their places by their rank within their length.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.llm.batches import small_batches
from ratecraft.sources.store import materialize

RANK_BUCKETS = 1024
# The word pattern of byte-level BPE: contractions, letters, digits and signs with the blank before them, and runs of blanks.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@lru_cache(maxsize=2)
def byte_encoder(definition: str) -> tiktoken.Encoding:
    """Read a byte-level BPE tokenizer's JSON definition into tiktoken, which gives the same ids in a tenth of the time.

    The definition writes each byte of a token as one character: printable
    bytes as themselves, the others as the characters from 256 on.
    """
    stated = json.loads(definition)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}
    special = {token["content"]: token["id"] for token in stated["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): n for token, n in stated["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise whole texts, append ``end_id`` and cut what exceeds ``capacity``.

    Returns ``doc_id, piece, start, length, ids``: ``ids`` holds the piece's
    token ids as little-endian unsigned 32-bit numbers.  Only documents longer
    than the capacity are cut; their first piece takes the remainder, all
    others are full.  A null or empty text is one piece holding ``end_id``.
    Only ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(definition.value)
        for batch in small_batches(batches):
            rows, pieces, starts, lengths, ids = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                found = encoder.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes() + end
                total = len(found) // 4
                edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for piece, (low, high) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(low)
                    lengths.append(high - low)
                    ids.append(found[4 * low : 4 * high])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Plan the packing of ``counts[length]`` pieces per length.

    Pieces above a third of the capacity fit at most two to a bin: the longest
    is paired with the longest partner that still fits, which leaves the fewest
    bins.  Shorter pieces then go, longest first, into the smallest gap that
    takes them, and into new bins when none does.  Returns slots
    ``(length, first_rank, ranks, per_bin, first_bin, offset)``: the pieces of
    that length from ``first_rank`` on fill ``per_bin`` places from ``offset``
    in each of consecutive bins.
    """
    left = {length: n for length, n in counts.items() if n}
    bins: list[tuple[int, int, list[tuple[int, int]]]] = []  # gap, how many alike, (length, per bin)
    for length in sorted((x for x in left if 3 * x > capacity), reverse=True):
        while left[length]:
            fitting = range(min(length, capacity - length), capacity // 3, -1)
            partner = next((x for x in fitting if left.get(x, 0) > (x == length)), None)
            if partner is None:
                bins.append((capacity - length, left[length], [(length, 1)]))
                left[length] = 0
                continue
            pairs = left[length] // 2 if partner == length else min(left[length], left[partner])
            held = [(length, 2)] if partner == length else [(length, 1), (partner, 1)]
            bins.append((capacity - length - partner, pairs, held))
            left[length] -= pairs
            left[partner] -= pairs
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        n, bins = left[length], sorted(bins, key=lambda one: one[0])
        after = []
        for gap, alike, held in bins:
            fit = gap // length
            if not n or not fit:
                after.append((gap, alike, held))
                continue
            full = min(alike, n // fit)
            n -= full * fit
            rest = n if full < alike else 0
            if full:
                after.append((gap - fit * length, full, [*held, (length, fit)]))
            if rest:
                after.append((gap - rest * length, 1, [*held, (length, rest)]))
                n = 0
            if alike - full - bool(rest):
                after.append((gap, alike - full - bool(rest), held))
        fit = capacity // length
        if n // fit:
            after.append((capacity - fit * length, n // fit, [(length, fit)]))
        if n % fit:
            after.append((capacity - n % fit * length, 1, [(length, n % fit)]))
        bins = after
    slots, ranks, first = [], dict.fromkeys(left, 0), 0
    for _, alike, held in bins:
        offset = 0
        for length, per_bin in held:
            slots.append((length, ranks[length], alike * per_bin, per_bin, first, offset))
            ranks[length] += alike * per_bin
            offset += length * per_bin
        first += alike
    return slots


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place every row of ``pieces`` in a sequence: its columns plus ``sequence_id`` and ``offset``.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``);
    all other columns are carried.  Each sequence is filled without gaps from
    offset 0.  An empty table gives an empty result.
    """
    kept = materialize(pieces.select(F.struct("*").alias("row"), "length", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS)).alias("bucket")))
    per_bucket = kept.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    counts = {row["length"]: row["n"] for row in kept.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = sorted(plan_bins(counts, capacity))
    table = np.array(slots, dtype=np.int64).reshape(-1, 6)
    wide = max(counts.values(), default=0) + 1
    keys = table[:, 0].astype(object) * wide + table[:, 1].astype(object)
    # Lengths and ranks share one sorted key; exact while capacity * pieces stays below 2**63.
    keys = np.array(keys, dtype=np.int64)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        slot = table[np.searchsorted(keys, length.to_numpy() * wide + rank.to_numpy(), side="right") - 1]
        within = rank.to_numpy() - slot[:, 1]
        return pd.DataFrame(
            {"sequence_id": slot[:, 4] + within // slot[:, 3], "offset": slot[:, 5] + within % slot[:, 3] * slot[:, 0]}
        )

    before = F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")
    in_bucket = Window.partitionBy("length", "bucket").orderBy("row.doc_id", "row.piece")
    ranked = (
        kept.withColumn("at", F.row_number().over(in_bucket) - 1)
        .join(per_bucket.select("length", "bucket", before.alias("before")), ["length", "bucket"])
        .select("row", place("length", F.col("before") + F.col("at")).alias("placed"))
    )
    return ranked.select("row.*", "placed.sequence_id", "placed.offset")
