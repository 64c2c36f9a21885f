"""Phrases whose words stand together far more often than chance would have it.

Tasks read the documents as shards of about a million words.  A first pass sums
the pairs of neighbouring words over all shards in a fixed number of buckets;
a pair in a bucket of too few cannot be frequent, and the second pass cuts the
texts there.  Of what is left each shard builds an FM-index over word numbers:
the sorted order of its suffixes, and the word before each (their
Burrows-Wheeler transform).  All phrases of one length, each an interval of
that order, are extended to the left at once.  Spark sums the counts of all
shards and scores the frequent phrases exactly.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.llm.batches import small_batches
from ratecraft.sources.store import materialize

SHARD_WORDS = 1 << 20
PAIR_BUCKETS = 1 << 27
BITMAP_BITS = 1 << 15
LONGEST = 5
LEAST_COUNT = 100
# Full stops, commas, other marks and line ends part the pieces; a tab is a blank.
PIECES = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
ROWS_OUT = 1 << 16


def read_shards(batches: Iterator[pa.RecordBatch], shard_words: int) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Language, words and text of every shard and language; a text is word numbers from 1, with 0 between pieces."""
    held, size = {}, 0
    for batch in small_batches(batches):
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            if lang not in held:
                numbers = defaultdict(None, {b"\n": 0, b"": 1})
                numbers.default_factory = numbers.__len__
                held[lang] = numbers, []
            numbers, texts = held[lang]
            words = (text or "").encode().lower().translate(PIECES).replace(b"\n", b" \n ").split(b" ")
            found = np.fromiter(map(numbers.__getitem__, words), dtype=np.int32, count=len(words))
            texts += [np.maximum(found[found != 1] - 1, 0), np.zeros(1, dtype=np.int32)]
            size += len(found)
        if size >= shard_words:
            yield from close_shards(held)
            held, size = {}, 0
    yield from close_shards(held)


def close_shards(held: dict) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    for lang, (numbers, texts) in held.items():
        yield lang, list(numbers)[2:], np.concatenate(texts)


def pair_buckets(lang: str, words: list[bytes], text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two words are neighbours (the index of the first), and the bucket of each such pair."""
    known = np.array([0, *map(zlib.crc32, words)], dtype=np.uint64)
    at = np.nonzero((text[:-1] > 0) & (text[1:] > 0))[0]
    mixed = (known[text[at]] * np.uint64(0x9E3779B97F4A7C15) + known[text[at + 1]]) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ np.uint64(zlib.crc32(lang.encode()))) * np.uint64(0xD6E8FEB86659FD93)
    return at, (mixed >> np.uint64(64 - PAIR_BUCKETS.bit_length() + 1)).astype(np.int64)


def frequent_buckets(docs: DataFrame, least: int, shard_words: int) -> np.ndarray:
    """One bit per bucket, set where its pairs occur ``least`` times or more; 16 MB for any corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in read_shards(batches, shard_words):
            buckets, counts = np.unique(pair_buckets(*shard)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(counts)], names=["bucket", "n"])

    full = docs.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    place = F.bitmap_construct_agg(F.col("bucket") % BITMAP_BITS).alias("bits")
    bits = np.zeros((PAIR_BUCKETS // BITMAP_BITS, BITMAP_BITS // 8), dtype=np.uint8)
    for row in full.groupBy(F.floor(F.col("bucket") / BITMAP_BITS).alias("part")).agg(place).toLocalIterator():
        bits[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.reshape(-1)


def keep_linked(text: np.ndarray, links: np.ndarray) -> np.ndarray:
    """The words that have a link to a neighbour, parted where there is none; ``links`` are the indexes of first words."""
    linked = np.zeros(len(text) + 1, dtype=bool)
    linked[links + 1] = True
    kept = np.nonzero(linked[1:] | linked[:-1])[0]
    return np.insert(text[kept], np.nonzero(~linked[1:][kept])[0] + 1, 0)


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` symbols; the text must end in ``depth`` zeros."""
    names, width = text.astype(np.int64), 1
    while width < depth:
        step = min(width, depth - width)
        following = np.append(names[step:], np.zeros(step, dtype=np.int64))
        names, width = np.unique(names << 32 | following, return_inverse=True)[1], width + step
    return np.argsort(names, kind="stable")


def count_phrases(text: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per length from 2 to ``longest``: the length, where each different phrase stands once, and its count.

    A phrase is an interval of the sorted suffixes.  In the interval of ``P``,
    the words before the suffixes are the left extensions ``cP``; their
    intervals start at the first suffix with ``c``, after as many as there are
    ``c`` before the interval of ``P``.
    """
    text = np.concatenate([np.zeros(1, dtype=np.int64), text, np.zeros(longest, dtype=np.int64)])
    order = sort_suffixes(text, longest)
    before = text[order - 1]
    first = np.concatenate([[0], np.cumsum(np.bincount(text))])
    by_word = np.argsort(before, kind="stable")
    earlier = np.empty(len(text), dtype=np.int64)
    earlier[by_word] = np.arange(len(text)) - first[before[by_word]]

    low, count = first[1:-1], np.diff(first)[1:]
    for length in range(2, longest + 1):
        owner = np.repeat(np.arange(len(low)), count)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + low[owner]
        owner, inside = owner[before[inside] > 0], inside[before[inside] > 0]
        _, leader, count = np.unique(before[inside] * len(low) + owner, return_index=True, return_counts=True)
        low = first[before[inside[leader]]] + earlier[inside[leader]]
        yield length, order[low] - 1, count


def phrase_counts(docs: DataFrame, least: int, longest: int, shard_words: int) -> DataFrame:
    """``lang, phrase, length, n`` of all phrases that occur ``least`` times; the empty phrase counts the language's words."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_buckets(docs, least, shard_words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, text in read_shards(batches, shard_words):
            at, bucket = pair_buckets(lang, words, text)
            linked = keep_linked(text, at[frequent.value[bucket >> 3] >> (bucket & 7).astype(np.uint8) & 1 > 0])
            yield rows(lang, pa.array([""]), 0, np.array([np.count_nonzero(text)]))
            named = pa.array(words, pa.binary()).cast(pa.string())
            yield from pieces(lang, named, 1, np.bincount(text, minlength=len(words) + 1)[1:])
            for length, start, counts in count_phrases(linked, longest):
                parts = [named.take(pa.array(linked[start + k] - 1)) for k in range(length)]
                yield from pieces(lang, pc.binary_join_element_wise(*parts, " "), length, counts)

    def pieces(lang: str, phrases: pa.Array, length: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(counts), ROWS_OUT):
            yield rows(lang, phrases[at : at + ROWS_OUT], length, counts[at : at + ROWS_OUT])

    def rows(lang: str, phrases: pa.Array, length: int, counts: np.ndarray) -> pa.RecordBatch:
        columns = [pa.repeat(lang, len(counts)), phrases, pa.repeat(pa.scalar(length, pa.int32()), len(counts)), pa.array(counts, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "length", "n"])

    found = docs.mapInArrow(count, "lang string, phrase string, length int, n long")
    summed = found.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n"))
    return materialize(summed.where((F.col("n") >= least) | (F.col("length") == 0)))


def find_collocations(docs: DataFrame, best: int, least: int = LEAST_COUNT, longest: int = LONGEST, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``n`` the language's words.  Cutting the phrase in
    two gives the counts ``l`` and ``r`` of its parts and the score
    ``floor(1000 * a * n / (l * r))``; the lowest-scoring cut counts, ties to
    the shortest first part.  Phrases that occur only inside one longer
    frequent phrase are left out.  A-Z count as lower case, punctuation and
    line ends are never inside a phrase, documents without language are ``und``,
    and null texts are empty.  Repeated rows count again.  Only ``text`` and
    ``lang`` are read; an empty table gives an empty result.
    """
    counted = phrase_counts(docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")), least, longest, shard_words)
    phrases = counted.where("length > 1").withColumnRenamed("n", "a")
    totals = counted.where("length = 0").select("lang", F.col("n"))
    head = lambda words: F.expr(f"substring_index(phrase, ' ', {words})")

    # Whatever holds a phrase holds it within one word more, at least as often.
    shorter = F.explode(F.array(head("length - 1"), head("1 - length"))).alias("phrase")
    covered = phrases.where("length > 2").select("lang", shorter, "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = phrases.join(covered, ["lang", "phrase"], "left").where("longer is null or longer < a").drop("longer")

    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumns({"first": head("k"), "rest": head("k - length")})
    cuts = cuts.join(counted.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counted.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    # The products can pass 64 bits.
    score = F.expr("(cast(1000 as decimal(38, 0)) * a * n) div (cast(l as decimal(38, 0)) * r)")
    cuts = cuts.join(totals, "lang").withColumn("score", score)
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    ranks = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = lowest.withColumn("rank", ranks).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
