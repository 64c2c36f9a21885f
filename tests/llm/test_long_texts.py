"""Span search and token counts on texts with very many matches or no blanks, against plain Python."""

from __future__ import annotations

import os
import random
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F

from ratecraft.llm import credentials, privacy
from ratecraft.llm.spans import NAMED_SPANS, find_spans, near, replace_spans
from ratecraft.llm.token_counts import TokenCounter

DRAW = random.Random(5)
TEXTS = [None, "", "é" * 9, *("".join(DRAW.choices(["12", "a", "é漢", " ", "xy", "...."], k=k)) for k in (5, 60, 700, 3000))]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string")


def spans_of(pattern, text):
    return [(m.start(), m.end(), m[0]) for m in re.finditer(pattern, text or "")]


def test_spans_equal_a_plain_search(texts):
    for r in texts.select("text", find_spans(F.col("text"), "[0-9]+").alias("spans")).collect():
        assert [tuple(s) for s in r["spans"]] == spans_of("[0-9]+", r["text"])


def test_neighbours_equal_brute_force(texts):
    found = texts.select("text", find_spans(F.col("text"), "[0-9]+").alias("a"), F.concat(find_spans(F.col("text"), "xy"), find_spans(F.col("text"), "é[^x]*")).alias("b"))
    for distance in (0, 3, 20):
        for r in found.select("text", near(F.col("a"), F.col("b"), distance).alias("near")).collect():
            others = spans_of("xy", r["text"]) + spans_of("é[^x]*", r["text"])
            want = [s for s in spans_of("[0-9]+", r["text"]) if any(o[0] <= s[1] + distance and o[1] >= s[0] - distance for o in others)]
            assert [tuple(s) for s in r["near"]] == want


def test_replacing_merges_overlapping_spans(spark):
    rows = []
    for text in TEXTS[1:]:
        cuts = sorted((start, start + DRAW.randrange(1, 5)) for start in DRAW.choices(range(len(text)), k=len(text) // 3)) if text else []
        rows.append((text, [(start, 0, "k", min(end, len(text))) for start, end in cuts]))
    table = spark.createDataFrame(rows, f"text string, spans {NAMED_SPANS}")
    for r in table.select("text", "spans", replace_spans(F.col("text"), F.col("spans"), lambda s: F.concat(F.lit("<"), s["kind"], F.lit(">"))).alias("clean")).collect():
        want, at = "", 0
        for s in r["spans"]:
            if s["start"] >= at:
                want += r["text"][at : s["start"]] + "<k>"
            at = max(at, s["end"])
        assert r["clean"] == want + r["text"][at:]


def test_a_text_with_very_many_secrets_is_scanned_and_cleaned_whole(spark):
    # Made-up credentials and addresses.
    many = 50_000
    text = "login: maria password=hunter2hunter2 a@example.com\n" * many
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = credentials.scan_secrets(table).select(F.size("strong").alias("strong"), F.size("linked").alias("linked")).first()
    assert (row["strong"], row["linked"]) == (many, many)
    assert credentials.redact_secrets(table).first()["text"] == "[SECRET] [SECRET] a@example.com\n" * many
    assert table.select(F.size(privacy.personal_data(F.col("text"))["email"])).first()[0] == many


def test_token_counts_need_no_blank_to_stay_linear():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    small, usual = TokenCounter(model, 100, 8), TokenCounter(model, 32_768, 256)
    for _ in range(300):
        text = "".join(DRAW.choices(["a", "bc", " ", "  ", "é", "漢", "\n", " ", "　", "the ", "xyz" * DRAW.randrange(1, 60)], k=DRAW.randrange(1, 250)))
        assert small.count(text) == len(whole.encode(text))
    encoded = []
    encode = usual.starts
    usual.starts = lambda data, low, high: encoded.append(high - low) or encode(data, low, high)
    text = "a b " * 1000 + "".join(DRAW.choices("abcdefghijklmnop", k=1_000_000))
    assert usual.count(text) == len(whole.encode(text)) and sum(encoded) < 5 * len(text)
