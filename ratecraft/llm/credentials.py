"""Scan of whole texts for credentials, including ones that only their parts together give away.

Strong evidence stands alone: a value assigned to a password-like name, an
access key id, a long hexadecimal run.  Weak evidence (an account name, an
endpoint, a bare random-looking string) is common in clean text, so it is
reported only where a complementary part lies within the same scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.spans import SPANS, find_spans, named, near, replace_spans

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
ACCOUNT = r"""(?i:(?<![a-z0-9])(?:user(?:name)?|login|account|client_id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}"""
ENDPOINT = r"(?<![A-Za-z0-9+.-])[a-z][a-z0-9+.-]{1,15}://[A-Za-z0-9.-]+(?::[0-9]{1,5})?"
BARE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{20,}={0,2}"
SCOPE = 200


def scan_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Find credentials in every row of ``docs``: ``row, strong, linked``.

    ``row`` is the input row as a struct, so no column name can clash.
    ``strong`` holds the kinds ``assign`` (a value of 8 characters or more),
    ``access`` and ``hex``; ``linked`` the weak kinds ``account``, ``endpoint``
    and ``bare``.  A weak span is joined to the spans whose interval lies within
    ``scope`` characters: accounts and endpoints need a secret there (assigned,
    hexadecimal or bare), bare strings an access key id, account or endpoint.
    Both sides of that join lie in one document, so it runs inside the row and
    nothing is shuffled.  Spans are ``struct<start, rank, kind, end>``, sorted.
    A null or empty text has none; repeated rows each get their own result row.
    """
    text = F.col("row.text")
    found = docs.select(F.struct("*").alias("row")).select(
        "row",
        F.filter(find_spans(text, ASSIGN), _long_value).alias("assign"),
        find_spans(text, ACCESS).alias("access"),
        find_spans(text, HEX).alias("hex"),
        find_spans(text, ACCOUNT).alias("account"),
        F.when(F.contains(text, F.lit("://")), find_spans(text, ENDPOINT)).otherwise(F.array().cast(SPANS)).alias("endpoint"),
    )
    places = found.select("*", F.concat("access", "account", "endpoint").alias("places"))
    # Bare strings matter only beside a place to use them, so most texts are never searched for them.
    bare = F.when(F.size("places") > 0, find_spans(text, BARE)).otherwise(F.array().cast(SPANS))
    parts = places.select("*", bare.alias("candidates")).select("*", near(F.col("candidates"), F.col("places"), scope).alias("bare"))
    parts = parts.select("*", F.concat("assign", "hex", "bare").alias("secrets"))
    strong = F.concat(named(F.col("assign"), "assign", 0), named(F.col("access"), "access", 1), named(F.col("hex"), "hex", 2))
    linked = F.concat(
        named(near(F.col("account"), F.col("secrets"), scope), "account", 3),
        named(near(F.col("endpoint"), F.col("secrets"), scope), "endpoint", 4),
        named(F.col("bare"), "bare", 5),
    )
    return parts.select("row", F.array_sort(strong).alias("strong"), F.array_sort(linked).alias("linked"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Replace every found credential part in ``text`` by ``[SECRET]``; all rows and columns stay."""
    found = scan_secrets(docs).select("row", F.array_sort(F.concat("strong", "linked")).alias("spans"))
    clean = replace_spans(F.col("row.text"), F.col("spans"), lambda _: F.lit("[SECRET]"))
    return found.select(*(clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def _long_value(span: Column) -> Column:
    return F.char_length(F.regexp_extract(span["hit"], ASSIGN, 1)) >= 8
