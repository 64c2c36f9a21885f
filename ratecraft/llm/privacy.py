"""Removal of personal data, and of the terms that give it away.

Addresses, card and phone numbers are found by their form.  A term can reveal
them too: a nickname that mostly occurs beside one e-mail address tells who is
meant.  How much a term reveals is measured over the corpus, as the share of the
documents with the term that name the entity next to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.spans import SPANS, find_spans, named, replace_spans
from ratecraft.sources.store import materialize

# Possessive repeats match what plain ones do here, without backtracking or deep recursion on long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
WORD_START, WORD_END = r"(?iu)(?<![\p{L}0-9_])(?:", r")(?![\p{L}0-9_])"
TERM = r"\p{L}[\p{L}0-9_]{3,}"
CUT_WORDS = r"^[\p{L}0-9_]+|[\p{L}0-9_]+$"

NEARBY = 60
LEAST_EVIDENCE = 1
DISCLOSED = 0.5
REMOVED = 0.9
KINDS = ("email", "ip", "card", "phone")


def digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Check digit of a card number: every second digit from the right counts double, less 9 if above 9."""
    places = F.sequence(F.lit(1), F.char_length(number))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(number), place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def personal_data(text: Column) -> dict[str, Column]:
    """Spans of each kind of personal data in a text."""
    return {
        "email": find_spans(text, EMAIL),
        "ip": F.filter(find_spans(text, IP), lambda s: s["hit"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        "card": F.filter(
            find_spans(text, CARD),
            lambda s: F.when(F.char_length(digits(s["hit"])).between(16, 19), passes_luhn(digits(s["hit"]))).otherwise(F.lit(False)),
        ),
        "phone": F.filter(find_spans(text, PHONE), lambda s: F.char_length(digits(s["hit"])).between(8, 15)),
    }


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """Terms of the corpus that reveal an entity: ``key, term, disclosed`` per text with such a term.

    ``docs`` has a text's ``key``, its ``text`` and its ``entities`` (spans).  A
    term reveals an entity when at least a ``DISCLOSED`` share of the texts with
    the term are contexts of the entity, different ones within ``NEARBY``
    characters of it, and the number of contexts times that share is above
    ``LEAST_EVIDENCE``: two contexts are enough for a term found nowhere else,
    and one never is, as most words that occur once would pass.  Copies of a context
    count once.  That share can't exceed the one among the texts where the term
    stands beside any entity, so few terms need counting over the whole corpus.
    """
    padded = F.concat(F.lit(" "), "text", F.lit(" "))
    first = F.greatest(F.col("entity.start") + 1 - NEARBY, F.lit(1))
    # Each side reaches one character into the entity and one beyond its other end, to tell cut words from whole ones.
    before = F.lower(F.substring("text", first, F.col("entity.start") + 3 - first))
    after = F.lower(F.substring("text", F.col("entity.end") + 1, F.lit(NEARBY + 2)))
    contexts = materialize(
        docs.where(F.size("entities") > 0)
        .select("key", padded.alias("text"), F.explode("entities").alias("entity"))
        .select("key", F.col("entity.hit").alias("entity"), F.array(before, after).alias("context"))
        .distinct()
    )
    whole = F.array_join(F.transform("context", lambda side: F.regexp_replace(side, CUT_WORDS, "")), " ")
    terms = F.explode(F.array_distinct(F.regexp_extract_all(whole, F.lit(TERM), F.lit(0)))).alias("term")
    joint = contexts.select("entity", "context").distinct().select("entity", terms).groupBy("entity", "term").agg(F.count("*").alias("together"))
    most = joint.groupBy("term").agg(F.max("together").alias("together")).where(F.col("together") > LEAST_EVIDENCE)
    beside = contexts.select("key", terms).distinct().groupBy("term").agg(F.count("*").alias("beside"))
    likely = materialize(most.join(beside, "term").where(F.col("together") >= DISCLOSED * F.col("beside")))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    found = materialize(docs.select("key", F.explode(words).alias("term")).join(likely.select("term", "together"), "term").distinct())
    share = F.least(F.first("together") / F.count("*"), F.lit(1.0))
    spread = found.groupBy("term").agg(share.alias("disclosed"), (F.first("together") * share).alias("evidence"))
    revealing = spread.where((F.col("disclosed") >= DISCLOSED) & (F.col("evidence") > LEAST_EVIDENCE))
    return found.join(revealing, "term").select("key", "term", "disclosed")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data and disclosing terms in every row of ``docs``: ``row, base, terms``.

    ``row`` is the input row as a struct.  ``base`` holds the kinds ``email``,
    ``ip``, ``card`` and ``phone``, by kind and start; ``terms`` the kinds
    ``remove`` (at least a ``REMOVED`` share of the term's texts name the
    entity) and ``generalise``.  Spans are ``struct<start, rank, kind, end>``.
    A null or empty text has none.  Texts are known by a hash, so repeated rows
    and repeated or null ids need no care.
    """
    text = F.col("row.text")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("key"))
    spans = personal_data(text)
    base = rows.select("row", "key", *(column.alias(kind) for kind, column in spans.items()))
    revealed = disclosing_terms(base.select("key", text.alias("text"), F.concat(*KINDS).alias("entities")))
    one_of = lambda rule: F.concat(F.lit(WORD_START), F.array_join(F.sort_array(F.collect_set(F.when(rule, F.col("term")))), "|"), F.lit(WORD_END))
    patterns = revealed.groupBy("key").agg(
        one_of(F.col("disclosed") >= REMOVED).alias("remove"), one_of(F.col("disclosed") < REMOVED).alias("generalise")
    )
    # Once stored, the patterns' real size decides whether the texts must be shuffled to meet them.
    joined = base.join(materialize(patterns), "key", "left")
    terms = F.concat(*(_term_spans(text, kind, rank) for rank, kind in enumerate(("remove", "generalise"), start=len(KINDS))))
    kinds = F.concat(*(named(F.col(kind), kind, rank) for rank, kind in enumerate(KINDS)))
    return joined.select("row", kinds.alias("base"), terms.alias("terms"))


def _term_spans(text: Column, kind: str, rank: int) -> Column:
    nothing = WORD_START + WORD_END
    found = F.when(F.col(kind).isNotNull() & (F.col(kind) != nothing), find_spans(text, F.col(kind)))
    return named(F.coalesce(found, F.array().cast(SPANS)), kind, rank)


def sanitise(docs: DataFrame) -> DataFrame:
    """Replace personal data by its kind, and disclosing terms by ``[TERM]`` or nothing; all rows and columns stay."""
    found = find_personal_data(docs).select("row", F.array_sort(F.concat("base", "terms")).alias("spans"))
    label = lambda s: F.when(s["kind"] == "remove", "").when(s["kind"] == "generalise", "[TERM]").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
    clean = replace_spans(F.col("row.text"), F.col("spans"), label)
    return found.select(*(clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
