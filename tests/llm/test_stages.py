"""The stages from raw documents to packed sequences, on a small corpus whose every flaw is planted."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
import tokenizers

import corpus_pipeline
from ratecraft.llm import queries

# Invented texts: the insults and the credential are made up for these tests.
INSULTS = ("blockhead", "nitwit")
SECRET = "password=hunter2hunter2"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, size long, copies int"


@pytest.fixture(scope="module")
def corpus(spark, scratch):
    """A folder with 400 documents, of which every fourth is toxic, and planted copies, credentials and gaps."""
    draw = random.Random(5)
    words = ["".join(draw.choices(["ri", "ver", "sto", "ne", "wal", "gre", "lam", "ta"], k=3)) for _ in range(800)]
    texts = {i: " ".join(draw.choices(words, k=60)) for i in range(400)}
    for i in range(0, 400, 4):
        texts[i] = f"{texts[i]} {draw.choice(INSULTS)} {texts[i]}"
    for i in (5, 9, 13):
        texts[i] = texts[1] + " " * (i == 9) + " extra" * (i == 13)
    texts |= {17: f"{texts[17]} {SECRET} {texts[18]}", 21: None, 22: "", 25: texts[25] * 40}
    sources = {i: (None, "a", "b", "c")[i % 7 % 4] for i in texts}
    rows = [(i, text, "en", sources[i], len(text or ""), "clash", -1, 7) for i, text in texts.items()]
    folder = os.path.join(scratch, "stage-corpus")
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in texts], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, sources


@pytest.fixture(scope="module")
def results(spark, corpus):
    """What each stage returned, each applied to all that the one before it kept."""
    docs, found = queries.read(spark, corpus[0], "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = found[name] = corpus_pipeline.materialize(stage(spark, docs, corpus[0]))
    return found


def test_all_but_the_last_stage_keep_the_columns(spark, corpus, results):
    columns = queries.read(spark, corpus[0], "documents").columns
    assert all(found.columns == columns for found in list(results.values())[:-1])


def test_toxic_documents_go_and_clean_ones_stay(corpus, results):
    kept = {row["doc_id"] for row in results["toxicity"].select("doc_id").collect()}
    assert kept == {i for i in corpus[1] if i % 4}


def test_one_document_of_each_group_stays(results):
    before, after = ({row["doc_id"] for row in results[name].select("doc_id").collect()} for name in ("toxicity", "near duplicates"))
    assert before - after == {5, 9, 13}


def test_only_credentials_change(results):
    before, after = (dict(results[name].select("doc_id", "text").collect()) for name in ("near duplicates", "secrets"))
    assert before.keys() == after.keys() and [i for i in before if before[i] != after[i]] == [17]
    assert after[17] == before[17].replace(SECRET, "[SECRET]")


def test_sources_come_near_their_targets(corpus, results):
    words = lambda rows: sum(len((row["text"] or "").split()) for row in rows)
    before, after = defaultdict(list), defaultdict(list)
    for name, groups in (("secrets", before), ("source mix", after)):
        for row in results[name].collect():
            groups[row["source"]].append(row)
    sizes = {source: words(rows) for source, rows in before.items()}
    # By weight, c would get three sevenths of all words, which is more than three copies of it: the others share the rest 1 to 2 to 1.
    assert sum(sizes.values()) * 3 / 7 > 3 * sizes["c"] == words(after["c"])
    rest = sum(sizes.values()) - 3 * sizes["c"]
    for source, share in (("a", 0.25), ("b", 0.5), (None, 0.25)):
        assert rest * share - 60 < words(after[source]) <= rest * share + 1
    assert max(Counter(row["doc_id"] for rows in after.values() for row in rows).values()) <= 3


def test_sequences_hold_every_token_of_the_mix(results):
    tokenizer = tokenizers.Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    expected = Counter()
    for row in results["source mix"].collect():
        expected.update([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, queries.END_ID])
    filled, found = defaultdict(list), Counter()
    for row in results["packing"].collect():
        filled[row["sequence_id"]].append((row["offset"], row["length"]))
        found.update(memoryview(row["ids"]).cast("I") if isinstance(row["ids"], (bytes, bytearray)) else row["ids"])
    assert found == expected
    for pieces in filled.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= queries.SEQUENCE_TOKENS


def test_no_stage_needs_rows(spark, corpus):
    docs = queries.read(spark, corpus[0], "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus[0]).collect() == []
