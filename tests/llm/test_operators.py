"""Training-data operators against brute force and exact round trips, on small rows with odd ones among them."""

from __future__ import annotations

import collections
import itertools
import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from ratecraft.llm import chat, credentials, embedding_duplicates, minhash, mixing, packing, privacy, token_counts, topk, toxicity

# Invented texts; every credential and address in them is made up for these tests.
ODD = [None, "", "  ", "a", "a  b \n c", "É ß 漢字", "x<|endoftext|> y", "word " * 3000]
DOCS = "doc_id long, text string, row string"


def documents(spark, texts):
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id here", None)], DOCS)


def test_credentials_need_complementary_parts(spark):
    alone = "see https://db.example.com for more"
    both = "login: maria https://db.example.com password=hunter2hunter2"
    found = {r["row"]["doc_id"]: r for r in credentials.scan_secrets(documents(spark, [alone, both, *ODD])).collect()}
    assert not found[0]["strong"] and not found[0]["linked"]
    assert [s["kind"] for s in found[1]["strong"]] == ["assign"]
    assert [s["kind"] for s in found[1]["linked"]] == ["account", "endpoint"]
    clean = {r["doc_id"]: r["text"] for r in credentials.redact_secrets(documents(spark, [alone, both, *ODD])).collect()}
    assert clean[0] == alone and "hunter2" not in clean[1] and clean[2] is None


def test_bare_secrets_may_start_with_many_letters(spark):
    # Made-up strings: the digit, the capital or the small letter comes late.
    late = ["aB" * 25 + "7", "a7" * 25 + "B", "A7" * 25 + "b", "aB" * 25_000 + "7"]
    rows = credentials.scan_secrets(documents(spark, [f"login: maria {secret}" for secret in late])).collect()
    assert all([s["kind"] for s in r["linked"]] == ["account", "bare"] for r in rows if r["row"]["doc_id"] is not None)


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(1)
    texts = [*ODD]
    for _ in range(12):
        base = [f"w{draw.randrange(500)}" for _ in range(120)]
        for changes in (0, 0, 2, 5, 8, 12, 20):
            copy = list(base)
            for at in draw.sample(range(120), changes):
                copy[at] = f"x{draw.randrange(500)}"
            texts.append(" ".join(copy))
    # Many copies of one text that lie just above and just below the limit.
    for _ in range(80):
        copy = [f"v{at}" for at in range(120)]
        for at in draw.sample(range(120), draw.randrange(3, 9)):
            copy[at] = f"x{draw.randrange(500)}"
        texts.append(" ".join(copy))
    words = [(text or "").encode().lower().split() for text in texts]
    sets = [{tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if w else set() for w in words]
    root = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= 80 * len(one | other):
                    root[a] = min(root[a], root[b])
    found = minhash.near_duplicate_groups(documents(spark, texts), words=2).where("doc_id is not null").collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == {(i, len(sets[i]), root[i]) for i in range(len(texts))}
    assert minhash.near_duplicate_groups(documents(spark, ["a"]).limit(0)).count() == 0


def test_overlapping_sources_share_the_words():
    patterns = {frozenset("a"): 10, frozenset("ab"): 10, frozenset("b"): 0}
    supplied = mixing.route_words(patterns, {"a": 10, "b": 10}, max_copies=3)
    assert supplied == {frozenset("a"): 10, frozenset("ab"): 10, frozenset("b"): 0}
    assert sum(mixing.capped_targets([10, 10, 80], [1, 1, 1], 3)) == pytest.approx(100)
    assert mixing.capped_targets([10, 10, 80], [1, 1, 1], 3)[:2] == [30, 30]


def test_the_last_words_come_from_single_documents(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKETS", 2)
    docs = spark.range(3000).selectExpr("id as doc_id", "concat('a b c d ', id) as text")
    mixed = mixing.mix_documents(docs, mixing.word_count(F.col("text")), F.array(F.lit("a")), {"a": 20_005}, 3, seed=0)
    empty = mixing.mix_documents(docs, F.lit(0), F.array(F.lit("a")), {"a": 5}, 3, seed=0)
    assert empty.agg(F.max("copies")).first()[0] == 0
    assert mixed.agg(F.count("*"), F.sum(F.col("size") * F.col("copies")), F.min("copies"), F.max("copies")).first()[:] == (3000, 20_005, 1, 2)


def test_personal_data_and_the_terms_that_reveal_it(spark):
    texts = [f"note{i} mail ana@example.com zorblax thing{i}" for i in range(4)] + [f"mail thing{i} only" for i in range(9)]
    rows = privacy.sanitise(documents(spark, [*texts, *ODD])).collect()
    clean = {r["doc_id"]: r["text"] for r in rows}
    assert "ana@" not in clean[0] and "zorblax" not in clean[0] and "mail" in clean[0]
    assert clean[5] == texts[5] and len(rows) == len(texts) + len(ODD) + 2


def test_a_name_beside_several_identifiers_is_revealed(spark):
    texts = [f"note{i} ana@example.com +33 1 23 45 67 89, 10.0.0.1, zorblax" for i in range(4)]
    clean = [r["text"] for r in privacy.sanitise(documents(spark, texts)).collect() if r["doc_id"] is not None]
    assert not any("zorblax" in text or "ana@" in text for text in clean)


def test_two_texts_are_enough_for_a_name_found_nowhere_else(spark):
    texts = [f"note{i} ana@example.com zorblax" for i in range(2)] + ["bob@example.com quibbert", "plain text"]
    clean = {r["doc_id"]: r["text"] for r in privacy.sanitise(documents(spark, texts)).collect()}
    assert "zorblax" not in clean[0] + clean[1] and "quibbert" in clean[2]


def test_packing_gives_back_every_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = tokenizers.Tokenizer.from_file(path)
    docs = documents(spark, ODD).where("doc_id is not null").distinct()
    packed = packing.pack_pieces(packing.token_pieces(docs, path, 64, 2), 64).orderBy("doc_id", "piece").collect()
    ids = collections.defaultdict(list)
    for r in packed:
        assert r["start"] == len(ids[r["doc_id"]])
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert ids == {i: [*reference.encode(text or "", add_special_tokens=False).ids, 2] for i, text in enumerate(ODD)}
    for _, pieces in itertools.groupby(sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        end = 0
        for piece in pieces:
            assert piece["offset"] == end
            end += piece["length"]
        assert end <= 64


def test_top_k_matches_brute_force(spark):
    draw = np.random.default_rng(0)
    vectors = [draw.normal(size=8).tolist() for _ in range(120)] + [None, [1.0, None] * 4, [float("nan")] * 8]
    vectors[7] = vectors[8]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    whole = {i: np.floor(64 * np.array(v, dtype=np.float32).astype(float)) for i, v in enumerate(vectors[:120])}
    expected = {
        (q, rank + 1, i, -int(score))
        for q in range(0, 120, 20)
        for rank, (score, i) in enumerate(sorted((-(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5])
    }
    found = topk.top_k(table, 20, 64, 5)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)


def test_misspelt_insults_are_found(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices(["ri", "ver", "sto", "ne", "wal", "gre", "lam", "ta"], k=3)) for _ in range(500)]
    plain = [" ".join(draw.choices(words, k=40)) for _ in range(400)]
    marked = [f"{text} {draw.choice(['blockhead', 'nitwit'])} {text}" if i % 4 == 0 else text for i, text in enumerate(plain)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents(spark, marked), labels)
    scores = toxicity.score_texts(["riverne a blockheads stonewal", " ".join(words[:8]), ""], *model)
    assert scores[0] > 0.3 > max(scores[1:])
    nothing = toxicity.fit_toxicity(documents(spark, ODD), labels.limit(0))
    assert documents(spark, ODD).select(toxicity.toxicity(F.col("text"), nothing).alias("s")).where("s > 0.01").count() == 0


def test_toxicity_model_is_fitted_in_a_task(spark, monkeypatch):
    def fail(texts):
        raise AssertionError("the texts came to the driver")

    monkeypatch.setattr(toxicity, "drop_copies", fail)
    # Invented texts, an insult in every fourth.
    docs = documents(spark, [f"word{i} river{i * 7 % 90} stone{i * 11 % 70}" + " nitwit" * (i % 4 == 0) for i in range(200)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    clean, toxic = toxicity.score_texts(["river stone", "river nitwit"], *model)
    assert clean < toxic


def test_a_phrase_scores_the_same_wherever_it_stands():
    scores = np.zeros(toxicity.BUCKETS, dtype=np.float32)
    scores[toxicity.word_grams(np.array(["nitwit"], dtype="<U24"))[0]] = 10
    found = toxicity.score_texts(["ox " * before + "nitwit " * 4 + "ox " * 9 for before in range(12)], scores, -3.0)
    assert found == pytest.approx([found[0]] * 12) and found[0] > 0.5


def test_duplicate_vectors_match_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(10, 16))
    vectors = np.repeat(base, 6, axis=0) + draw.normal(scale=0.12, size=(60, 16)) * (np.arange(60) % 3 > 0)[:, None]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)] + [(60, [0.0] * 16, 1), (61, None, 1), (62, vectors[0].tolist(), None)]
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    same = np.arange(60)[:, None] % 2 == np.arange(60) % 2
    links = ((units @ units.T >= 0.98 - 1e-12) & same).sum(axis=1) - 1
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r["n_links"] for r in embedding_duplicates.near_duplicate_vectors(table, 0.98).collect()}
    assert found == dict(enumerate([*links.tolist(), 0, 0, 0]))


def test_spliced_token_counts_equal_whole_ones(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*ODD, "x" * 2000 + " y" * 500, "é  ü" * 400]
    counts = token_counts.count_tokens(documents(spark, texts), path, chunk=100, overlap=8).where("doc_id is not null").collect()
    assert {(r["doc_id"], r["n_tokens"]) for r in counts} == {(i, len(model.encode(text or ""))) for i, text in enumerate(texts)}


def test_chat_repair_is_cheapest_across_segments():
    draw = random.Random(4)
    for _ in range(50):
        roles = draw.choices(["user", "assistant", "system", None, "bot"], k=9)
        whole = np.array(chat.segment_costs(roles)).reshape(4, 4)[chat.START].min()
        parts = [roles[:4], roles[4:]]
        ends = chat.choose_ends([chat.segment_costs(part) for part in parts])
        assert sum(np.array(chat.segment_costs(p)).reshape(4, 4)[e] for p, e in zip(parts, ends)) == whole
        path = [move for part, end in zip(parts, ends) for move in chat.repair(part, *end)]
        assert all(a[1] == b[0] for a, b in zip(path, path[1:]))


def test_chat_renders_once_per_turn(spark):
    turns = [(1, 0, "User", "hi"), (1, 1, "user", "there"), (1, 2, None, None), (2, 0, "assistant", "a <|im_end|> b")]
    table = spark.createDataFrame([*turns, turns[0]], "conv_id long, turn long, role string, text string")
    rows = sorted(chat.repair_and_render(table).collect())
    first = "".join(r["rendered"] for r in rows if r["conv_id"] == 1)
    assert first == "<|im_start|>user\nhi\nthere<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert rows[-1]["rendered"].count("<|im_end|>") == rows[-1]["rendered"].count("<|im_start|>")


def test_turns_without_number_fill_no_segment_beyond_its_limit(spark):
    # Made-up turns: most have neither a conversation nor a number.
    said = [(None, None, ("user", "assistant")[i % 2], f"text {i:04}") for i in range(1300)]
    table = spark.createDataFrame([*said, said[0], (None, 0, "user", "last"), (1, 0, "user", "hi")], "conv_id long, turn long, role string, text string")
    assert chat.cut_segments(table).agg(F.max(F.size("said"))).first()[0] <= chat.SEGMENT_TURNS
    rows = chat.repair_and_render(table).where("conv_id is null").orderBy("position").collect()
    texts = [*(text for *_, text in sorted(said, key=lambda s: s[2:])), "last"]
    assert [r["position"] for r in rows] == list(range(1301)) and all(text in r["rendered"] for text, r in zip(texts, rows))
