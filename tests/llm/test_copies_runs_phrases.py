"""Exact copies, periodic runs and phrases against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from ratecraft.llm import collocations, exact_copies, periodic_runs
from ratecraft.llm.batches import small_batches

ODD = [None, "", " ", "\n\t ", "a", "a  b \n c", "a b c", "É ß 漢字", "word " * 3000, "x" * 20_000, "x" * 20_001]


def table(spark, texts):
    """Texts with ids, a repeated row, one without id and a column whose name clashes with the operators' own."""
    rows = [(i, text, ("en", "de", None)[i % 3], "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "a b c", "en", None)], "doc_id long, text string, lang string, row string")


@pytest.mark.parametrize("id_bits", [64, 3])
def test_copies_match_brute_force_even_when_chunks_share_identifiers(spark, id_bits):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(200)]
    long = [" ".join(draw.choices(words, k=400)) for _ in range(6)]
    texts = [*ODD, *long, *(text.replace(" ", "\n \t") for text in long), *(f"{text}." for text in long), *long[:2] * 20]
    docs = table(spark, texts)
    same = collections.defaultdict(list)
    for i, text in [(r["doc_id"], r["text"]) for r in docs.collect()]:
        same[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = collections.Counter()
    for text, ids in same.items():
        first = min(i for i in ids if i is not None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update((i, first, len(ids), n == ids.index(first), digest) for n, i in enumerate(ids))
    found = exact_copies.find_copies(docs, id_bits).collect()
    assert collections.Counter(map(tuple, found)) == expected


def test_copies_of_nothing(spark):
    assert exact_copies.find_copies(table(spark, ODD).limit(0)).count() == 0


def all_runs(words):
    """Every run, found by comparing the text with itself at each lag."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        agree = [words[i] == words[i + period] for i in range(n - period)] + [False]
        start = 0
        for i, same in enumerate(agree):
            if not same:
                length = i - start + period
                part = words[start : start + length]
                smallest = not any(part[d:] == part[:-d] for d in range(1, period))
                if i > start and length >= max(6, 4 * period) and smallest:
                    found.append((start, length, period))
                start = i + 1
    return sorted(found)


def test_runs_match_brute_force():
    draw = random.Random(6)
    for _ in range(1500):
        words = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randrange(90))]
        for _ in range(draw.randrange(3) if len(words) > 8 else 0):
            start = draw.randrange(len(words) - 1)
            period = draw.randrange(1, min(12, len(words) - start) + 1)
            for i in range(start, draw.randrange(start, len(words))):
                words[i] = words[start + (i - start) % period]
        assert periodic_runs.find_runs(np.array(words, dtype=np.int64)) == all_runs(words)


def test_runs_of_a_table(spark):
    rows = periodic_runs.find_periodic_runs(table(spark, [*ODD, "so it was was was was was was then"])).collect()
    found = {r["doc_id"]: ([tuple(run) for run in r["runs"]], r["collapsed"]) for r in rows}
    assert found[0] == ([], "") and found[5] == ([], "a b c") and found[8] == ([(0, 3000, 1)], "word")
    assert found[len(ODD)] == ([(2, 6, 1)], "so it was then") and len(rows) == len(ODD) + 3
    assert periodic_runs.summarise_runs(table(spark, ODD)).where("n_runs = 1").select("doc_id", "start", "length", "period", "exponent_milli").first()[:] == (8, 0, 3000, 1, 3_000_000)
    assert periodic_runs.summarise_runs(table(spark, ODD).limit(0)).count() == 0


def best_phrases(rows, least, best):
    counts = collections.defaultdict(collections.Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").lower()):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = set()
    for lang, count in counts.items():
        n = sum(c for phrase, c in count.items() if len(phrase) == 1)
        often = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        inside = {phrase[i : i + k] for phrase, a in often.items() for k in range(2, len(phrase)) for i in range(len(phrase) - k + 1) if a >= often[phrase[i : i + k]]}
        scored = []
        for phrase in often.keys() - inside:
            a = often[phrase]
            score, k = min((1000 * a * n // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase), count[phrase[:k]], count[phrase[k:]]))
        found |= {(lang, rank, phrase, -a, l, r, n, -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1)}
    return found


@pytest.mark.parametrize("shard_words", [50, 1 << 20])
def test_phrases_match_brute_force(spark, shard_words):
    draw = random.Random(7)
    fixed = ["in spite of all that", "New York", "by and large;"]
    texts = [" ".join(draw.choices([*fixed, "one", "two,", "three", "four.", "five\tsix"], k=30)) for _ in range(60)]
    docs = table(spark, [*ODD[:8], *texts])
    expected = best_phrases([(r["lang"], r["text"]) for r in docs.collect()], 4, 40)
    assert {tuple(r) for r in collocations.find_collocations(docs, 40, least=4, shard_words=shard_words).collect()} == expected
    assert collocations.find_collocations(docs.limit(0), 40).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    counts = [("en", "", 0, 10**13), ("en", "a", 1, 10**12 + 1), ("en", "b", 1, 10**12 + 3), ("en", "a b", 2, 10**12)]
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: spark.createDataFrame(counts, "lang string, phrase string, length int, n long"))
    found = collocations.find_collocations(table(spark, ODD), 5).first()
    assert found["score"] == 1000 * 10**12 * 10**13 // ((10**12 + 1) * (10**12 + 3))


def test_slices_hold_every_row_once_and_little_text():
    import pyarrow as pa

    texts = ["a" * 10, None, "b" * 95, "", "c" * 300, "d"] * 5
    slices = list(small_batches([pa.RecordBatch.from_pydict({"text": texts})], most_bytes=100))
    assert [text for part in slices for text in part.column("text").to_pylist()] == texts
    assert all(part.num_rows == 1 or sum(len(text or "") for text in part.column("text").to_pylist()) <= 100 for part in slices)
