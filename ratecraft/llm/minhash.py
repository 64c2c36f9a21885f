"""Near-duplicate texts by MinHash bands, odd sketches and exact confirmation.

Each text is its set of word shingles.  Equal sets become one class, so a group
of copies costs one row from there on.  Classes whose MinHash samples agree on
a whole band are candidates; odd sketches, which fold the samples into parity
bits, rule out most false ones by counting the bits in which two sketches
differ; what is left is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.llm.batches import small_batches
from ratecraft.llm.components import connected_components
from ratecraft.sources.store import materialize

BANDS = 24
ROWS = 6
SKETCH_BITS = 256
HUB_ORDERS = 8
SIMILAR_PERCENT = 80
BASE = 0x9E3779B97F4A7C15 | 1
BLANKS = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    values = (values ^ values >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ values >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ values >> np.uint64(33)


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    factors = np.full(count, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
POWERS, INVERSES = powers(BASE, 1 << 17), powers(pow(BASE, -1, 1 << 64), 1 << 17)


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``words`` words.

    A-Z count as lower case.  A text with fewer words is one shingle; one
    without words has none.  Word hashes are polynomials in the word's bytes,
    taken from running sums over the text.
    """
    global POWERS, INVERSES
    data = np.frombuffer(text.encode().lower(), dtype=np.uint8)
    if len(data) > len(POWERS):
        POWERS, INVERSES = powers(BASE, 2 * len(data)), powers(pow(BASE, -1, 1 << 64), 2 * len(data))
    edges = np.diff(np.concatenate([[True], BLANKS[data], [True]]).astype(np.int8))
    starts, ends = np.nonzero(edges == -1)[0], np.nonzero(edges == 1)[0]
    if not len(starts):
        return np.array([], dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * POWERS[: len(data)], out=sums[1:])
    word = mix((sums[ends] - sums[starts]) * INVERSES[starts])
    width = min(words, len(word))
    shingle = np.zeros(len(word) - width + 1, dtype=np.uint64)
    for k in range(width):
        shingle = mix(shingle * np.uint64(3) + word[k : k + len(shingle)])
    return np.unique(shingle)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash samples: the smallest scrambled shingle under each seed."""
    smallest = np.full(len(SEEDS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096, None] ^ SEEDS
        part *= np.uint64(0xD6E8FEB86659FD93)
        part ^= part >> np.uint64(32)
        part *= np.uint64(0xD6E8FEB86659FD93)
        smallest = np.minimum(smallest, part.min(axis=0))
    return smallest


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Fold samples into a bitmap: each flips one bit, so equal samples of two texts cancel in their XOR."""
    bit = (mix(samples ^ SEEDS) >> np.uint64(56)).astype(np.int64)
    odd = (np.bincount(bit, minlength=SKETCH_BITS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64)


def most_different_bits(percent: int) -> int:
    """Bits in which the sketches of two texts at the limit of similarity differ, with four deviations to spare."""
    share, samples = 1 - percent / 100, BANDS * ROWS
    flips = 2 * (samples * share + 4 * (samples * share * (1 - share)) ** 0.5)
    expected = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips)
    return int(expected + 2 * (SKETCH_BITS / 4) ** 0.5)


def summarise(docs: DataFrame, words: int) -> DataFrame:
    """Per row of ``docs(doc_id, key, text)``: ``doc_id, key, class, n_shingles, bands, sketch``.

    The class is a hash of the whole shingle set, null where the set is empty.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [describe(shingle_set(text or "", words)) for text in batch.column("text").to_pylist()]
            classes, sizes, bands, sketches = zip(*rows) if rows else ([], [], [], [])
            columns = [
                batch.column("doc_id"),
                batch.column("key"),
                pa.array(classes, pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array(sketches, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "key", "class", "n_shingles", "bands", "sketch"])

    schema = T.StructType([docs.schema["doc_id"], docs.schema["key"], T.StructField("class", T.LongType()), T.StructField("n_shingles", T.LongType())])
    schema.add("bands", T.ArrayType(T.LongType())).add("sketch", T.ArrayType(T.LongType()))
    return docs.select("doc_id", "key", "text").mapInArrow(read, schema)


def describe(shingles: np.ndarray) -> tuple[int | None, int, np.ndarray | None, np.ndarray | None]:
    """Class, size, band hashes and odd sketch of a shingle set."""
    if not len(shingles):
        return None, 0, None, None
    samples = signature(shingles)
    whole = mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))
    bands = np.arange(BANDS, dtype=np.uint64)
    for row in samples.reshape(ROWS, BANDS):
        bands = mix(bands * np.uint64(3) + row)
    return int(whole.view(np.int64)[0]), len(shingles), bands.view(np.int64), odd_sketch(samples)


def confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Keep the pairs ``(a, b)`` of classes whose full shingle sets are similar enough; ``texts`` has one text a class."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            similar = []
            for a, text_a, text_b in zip(*(batch.column(c).to_pylist() for c in ("a", "text_a", "text_b"))):
                if a != last:
                    last, known = a, shingle_set(text_a, words)
                other = shingle_set(text_b, words)
                both = len(np.intersect1d(known, other, assume_unique=True))
                similar.append(100 * both >= percent * (len(known) + len(other) - both))
            found = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"])
            yield found.filter(pa.array(similar, pa.bool_()))

    sides = pairs.join(texts.select(F.col("class").alias("b"), F.col("text").alias("text_b")), "b")
    sides = sides.join(texts.select(F.col("class").alias("a"), F.col("text").alias("text_a")), "a")
    return sides.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def different_bits(a: str, b: str) -> Column:
    """Number of bits in which two sketches differ."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)


def pairs_by_rare_shingles(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of a stray and a class with another root that can be similar enough; no such pair is left out.

    ``members`` holds ``class, root, stray, text``.  Two sets of given sizes must
    share so many shingles that, with each sorted from rare to frequent, they
    share one among the few that remain before that number.  Those of a stray
    are mostly its own, so copies that lie just below the limit rarely meet.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_set(text, words).view(np.int64) for text in batch.column("text").to_pylist()]
            columns = [*(batch.column(name) for name in ("class", "root", "stray")), pa.array(sets, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["class", "root", "stray", "shingles"])

    listed = materialize(members.select("class", "root", "stray", "text").mapInArrow(read, "class long, root long, stray boolean, shingles array<long>"))
    each = listed.select("class", "root", "stray", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "shingle")))
    ordered = each.join(each.groupBy("shingle").count(), "shingle").groupBy("class", "root", "stray", "size").agg(by_rarity.alias("ordered"))
    first = F.slice("ordered", 1, F.expr(f"size - ({percent} * size + 99) div 100 + 1").cast("int"))
    rare = ordered.select("class", "root", "stray", "size", F.posexplode(first).alias("place", "one")).withColumn("shingle", F.col("one.shingle")).drop("one")
    rare = materialize(rare)

    other = rare.select("shingle", *[F.col(name).alias(f"other_{name}") for name in ("class", "root", "size", "place")])
    common = F.expr(f"({percent} * (size + other_size) + {99 + percent}) div {100 + percent}")
    possible = (F.col("place") <= F.col("size") - common) & (F.col("other_place") <= F.col("other_size") - common)
    met = rare.where("stray").join(other, "shingle").where((F.col("root") != F.col("other_root")) & possible)
    return met.select(F.least("class", "other_class").alias("a"), F.greatest("class", "other_class").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group near-duplicate texts: ``doc_id, key, n_shingles, component_id`` per row of ``docs``.

    Two texts are linked when their shingle sets share ``percent`` of their
    union.  ``component_id`` is the smallest ``doc_id`` reachable by links, the
    row's own included; ``key`` is a hash of the text.  Texts without words
    (null ones too) are linked with nothing.  Null ids are passed over in the
    minimum; repeated rows are repeated in the result.  Only ``doc_id`` and
    ``text`` are read.

    Every candidate is first compared with two classes of its bucket, the
    smallest and one that differs between bands, so a large group costs a few
    comparisons a member.  Members of a bucket that are still in different
    groups are then compared wherever their rare shingles allow a link, so no
    link between groups is lost.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("key"), "text")
    read = materialize(summarise(texts, words))
    classes = materialize(read.where("class is not null").select("class", "key", "bands", "sketch").dropDuplicates(["class"]))
    entries = classes.select("class", F.explode("bands").alias("band"))
    varied = F.xxhash64("class", F.pmod("band", F.lit(HUB_ORDERS)))
    buckets = entries.groupBy("band").agg(F.min("class").alias("low"), F.max_by("class", varied).alias("high"), F.count("*").alias("n"))
    shared = materialize(entries.join(buckets.where("n > 1"), "band"))

    ends = F.explode(F.array("low", "high")).alias("end")
    stars = shared.select("class", ends).where("class <> end").select(F.least("class", "end").alias("a"), F.greatest("class", "end").alias("b"))
    sketches = classes.select("class", "sketch")
    alike = (
        stars.distinct()
        .join(sketches.toDF("a", "sketch_a"), "a")
        .join(sketches.toDF("b", "sketch_b"), "b")
        .where(different_bits("sketch_a", "sketch_b") <= most_different_bits(percent))
    )
    pairs = materialize(alike.select("a", "b"))
    # Every text that a later comparison can need shares a bucket of three or more, or is in a pair.
    needed = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).union(shared.where("n > 2").select("class")).distinct()
    wanted = needed.join(classes.select("class", "key"), "class")
    candidates = materialize(texts.select("key", "text").join(wanted, "key").dropDuplicates(["class"]).select("class", "text"))
    links = materialize(confirm(pairs, candidates, words, percent))
    roots = materialize(connected_components(links))

    # A bucket of two has been compared in full.
    placed = shared.where("n > 2").join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    split = placed.groupBy("band").agg(F.mode("root").alias("main"), F.min("root").alias("first"), F.max("root").alias("last")).where("first < last")
    members = placed.join(split, "band").groupBy("class", "root").agg(F.max(F.col("root") != F.col("main")).alias("stray"))
    missed = pairs_by_rare_shingles(members.join(candidates, "class"), words, percent)
    more = materialize(confirm(missed, candidates, words, percent))
    if not more.isEmpty():
        roots = materialize(connected_components(links.union(more)))

    ids = read.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("id"))
    grouped = ids.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    smallest = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    known = grouped.join(smallest, "root").select("class", "component_id")
    return read.join(known, "class", "left").select("doc_id", "key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Keep one row of each near-duplicate group, that of the smallest ``doc_id``, with its columns unchanged.

    Of repeated rows with words one stays.  Texts without words all stay.  A
    group without any id keeps one row per different text.
    """
    groups = near_duplicate_groups(docs, words, percent)
    kept = groups.where("n_shingles > 0 and doc_id <=> component_id").select(F.col("doc_id").alias("id"), "key").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    worded = F.coalesce(F.col("row.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    same = rows["id"].eqNullSafe(kept["id"]) & (rows["key"] == kept["key"])
    once = rows.where(worded).join(kept, same, "left_semi")
    return once.dropDuplicates(["id", "key"]).union(rows.where(~worded)).select("row.*")
