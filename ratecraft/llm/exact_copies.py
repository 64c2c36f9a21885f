"""Exact copies of texts, found by comparing short recipes instead of the texts.

Each text is cut into chunks where its own words say so, so equal passages give
equal chunks wherever they stand.  A chunk is known by a 64-bit identifier that
is verified by the chunk's SHA-256 digest.  A text's recipe is the ordered list
of its chunk identifiers; texts are equal exactly when their recipes are.  The
texts themselves are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.sources.store import materialize

WORDS_PER_CHUNK = 64
LONGEST_WORD = 4096


def normalised(text: Column) -> Column:
    """The text with every run of blanks as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def cut_chunks(text: Column) -> Column:
    """Cut a normalised text after each word whose hash is a multiple of ``WORDS_PER_CHUNK``.

    Stretches of ``LONGEST_WORD`` characters without a space end a chunk too.
    A line feed marks the cuts, as a normalised text has none.
    """
    words = F.regexp_extract_all(text, F.lit(f"[^ ]{{1,{LONGEST_WORD}}} ?| "), F.lit(0))
    ends = lambda word: (F.pmod(F.xxhash64(word), F.lit(WORDS_PER_CHUNK)) == 0) | (F.length(word) >= LONGEST_WORD)
    return F.split(F.array_join(F.transform(words, lambda word: F.when(ends(word), F.concat(word, F.lit("\n"))).otherwise(word)), ""), "\n")


def write_recipes(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """Per row of ``docs``: ``row`` (a number), ``doc_id``, ``text_sha256`` and ``recipe``, its chunks' identifiers and digests."""
    text = normalised(F.col("text"))
    chunk = lambda part: F.struct(F.shiftrightunsigned(F.xxhash64(part), 64 - id_bits).alias("id"), F.unhex(F.sha2(part, 256)).alias("digest"))
    recipe = F.transform(cut_chunks(text), chunk).alias("recipe")
    return materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2(text, 256).alias("text_sha256"), recipe))


def shared_identifiers(recipes: DataFrame) -> DataFrame:
    """Identifiers that different chunks share by chance, ``(id, digests)``; as good as always none."""
    chunks = recipes.select(F.explode("recipe").alias("chunk")).select("chunk.*").distinct()
    return materialize(chunks.groupBy("id").agg(F.sort_array(F.collect_list("digest")).alias("digests")).where(F.size("digests") > 1))


def find_copies(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """Group rows with equal texts: ``doc_id, keep_id, group_size, kept, text_sha256`` per row of ``docs``.

    Texts are equal when they are after replacing each run of blanks by one
    space; null counts as empty.  Of each group one row stays, that of the
    smallest ``doc_id``, which is every row's ``keep_id``; rows without an id
    come last, and of repeated rows one stays.  Only ``doc_id`` and ``text``
    are read; an empty table gives an empty result.

    Fewer ``id_bits`` make chunks share identifiers more often, which costs
    time and never changes the result.
    """
    recipes = write_recipes(docs, id_bits)
    # Where chunks share an identifier, the place of a chunk's digest among theirs completes it.
    chunks = recipes.select("row", F.posexplode("recipe").alias("position", "chunk")).select("row", "position", "chunk.*")
    told_apart = F.struct("position", F.array_position("digests", F.col("digest")).alias("number"))
    completed = chunks.join(shared_identifiers(recipes), "id").groupBy("row").agg(F.sort_array(F.collect_list(told_apart)).alias("numbers"))

    none = F.array().cast("array<struct<position:int,number:long>>")
    listed = recipes.join(materialize(completed), "row", "left").select("row", "doc_id", "text_sha256", F.col("recipe.id").alias("ids"), F.coalesce("numbers", none).alias("numbers"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    # Written first, so that the join can split the rows of a very large group.
    groups = materialize(listed.groupBy("ids", "numbers").agg(first, F.count("*").alias("group_size")))
    kept = (F.col("row") == F.col("first.row")).alias("kept")
    return listed.join(groups, ["ids", "numbers"]).select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", kept, "text_sha256")
