"""Toxicity scores from character n-grams, robust to misspelt and inflected words.

Every word is the bag of its character n-grams, so a misspelling shares most of
its vector with the word it hides.  A passage is the average of its words'
vectors, put through a linear softmax; a document is as toxic as its worst
passage, so a few insults in a long text are not averaged away.  Passages
overlap by half, so a short phrase lies whole in one wherever it stands.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCUMENTS = 7000
SAMPLE_CHARACTERS = 20_000
BUCKETS = 1 << 18
DIMENSIONS = 8
STEPS = 300
GRAM_STEP = 40.0
SHARPNESS = 1.0
LEAST_DOCUMENTS = 6
LEAST_SURPRISE = 6.0
PASSAGE_WORDS = 8
HALF = PASSAGE_WORDS // 2
WORD_LETTERS = 24
GRAM_SIZES = (3, 4, 5)
WORD = re.compile(rf"\w{{1,{WORD_LETTERS}}}")


def word_grams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of each word between its end marks, and the word itself: a matrix of buckets and which cells are filled."""
    width = words.dtype.itemsize // 4
    letters = np.zeros((len(words), width + 2), dtype=np.uint32)
    letters[:, 1:-1] = words.view(np.uint32).reshape(len(words), width)
    sizes = (letters != 0).sum(axis=1)
    letters[:, 0] = letters[np.arange(len(words)), sizes + 1] = ord("|")
    grams, filled = [], []
    for n in GRAM_SIZES:
        code = np.zeros((len(words), letters.shape[1] - n + 1), dtype=np.uint32)
        for k in range(n):
            code = code * np.uint32(0x01000193) ^ letters[:, k : k + code.shape[1]]
        code = (code ^ np.uint32(n)) * np.uint32(0x9E3779B1)
        grams.append(code >> np.uint32(33 - BUCKETS.bit_length()))
        filled.append(np.arange(code.shape[1]) < (sizes + 3 - n)[:, None])
    whole = np.zeros(len(words), dtype=np.uint32)
    for column in letters.T:
        whole = np.where(column, (whole ^ column) * np.uint32(0x85EBCA6B) ^ whole >> np.uint32(15), whole)
    grams.append((whole >> np.uint32(33 - BUCKETS.bit_length()))[:, None])
    filled.append((sizes > 0)[:, None])
    return np.hstack(grams), np.hstack(filled)


def passages(words: int) -> np.ndarray:
    """First words of a document's passages, each the middle of the one before."""
    return np.arange(0, max(words, 1), HALF)


def join_halves(halves: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Sum over each passage, given the sums from its first word to the next passage's and each passage's document."""
    whole = halves.copy()
    whole[:-1] += halves[1:] * (document[1:] == document[:-1])
    return whole


def drop_copies(texts: list[str]) -> list[int]:
    """Places of the texts to learn from, one of each group of near copies.

    Copies repeat the rare words of one text and would pass as evidence from
    many.  Near copies nearly always share one of two smallest word-pair
    hashes, so a text is left out when an earlier one has the same.
    """
    seen, kept = set(), []
    for place, text in enumerate(texts):
        words = text.lower().encode().split() or [b""]
        pairs = [zlib.crc32(first + b" " + second) for first, second in zip(words, words[1:] or [b""])]
        keys = {(0, min(pairs)), (1, max(pairs))}
        if not keys & seen:
            kept.append(place)
        seen |= keys
    return kept


def telling_grams(document: np.ndarray, word: np.ndarray, grams: np.ndarray, filled: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Mark the n-grams found more often in toxic documents, or less often, than chance explains.

    The rest would only let the model learn single documents by heart.
    """
    words = len(grams)
    document, word = np.divmod(np.unique(document * words + word), words)
    by_word = [np.bincount(word, toxic[document] == label, words) for label in (0, 1)]
    cells = filled.sum(axis=1)
    clean, found = (np.bincount(grams[filled], np.repeat(n, cells), BUCKETS) for n in by_word)
    share = toxic.mean()
    expected = share * (clean + found)
    surprise = np.abs(found - expected) / np.sqrt(np.maximum(expected * (1 - share), 1e-9))
    return (clean + found >= LEAST_DOCUMENTS) & (surprise >= LEAST_SURPRISE)


def fit_gram_scores(texts: list[str], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Train n-gram embeddings and the softmax together; return each n-gram's share of the score, and the bias.

    Both layers are linear, so the difference of the two classes' outputs is a
    sum over n-grams, and scoring needs one number per bucket.  A document's
    output is a smooth maximum over its passages, through which the gradient
    finds the passages that make it toxic.  N-grams that tell
    nothing keep score 0, and steps have a fixed total length, so what many
    documents share is learned before what marks out one.  Reruns agree.
    """
    kept = drop_copies(texts)
    texts, toxic = [texts[place] for place in kept], toxic[kept]
    numbers: dict[str, int] = {}
    numbered = [np.array([numbers.setdefault(word, len(numbers)) for word in WORD.findall(text.lower()) or [""]]) for text in texts]
    counts, word, known = np.array([len(words) for words in numbered]), np.concatenate(numbered), np.array(list(numbers), dtype=f"<U{WORD_LETTERS}")
    grams, filled = word_grams(known)
    per_word = 1.0 / np.maximum(filled.sum(axis=1), 1)
    filled &= telling_grams(np.repeat(np.arange(len(texts)), counts), word, grams, filled, toxic)[grams]
    rows, (used, gram) = np.nonzero(filled)[0], np.unique(grams[filled], return_inverse=True)
    offset = np.cumsum(counts) - counts
    first = np.concatenate([passages(n) + at for n, at in zip(counts, offset)])
    length = np.diff(np.append(first, len(word)))
    document = np.repeat(np.arange(len(texts)), [len(passages(n)) for n in counts])
    first_passage = np.searchsorted(document, np.arange(len(texts)))
    passage = np.repeat(np.arange(len(first)), length)

    random = np.random.default_rng(0)
    weights = {
        "grams": random.normal(0, 0.01, (len(used), DIMENSIONS)),
        "classes": random.normal(0, 1, (DIMENSIONS, 2)),
        "bias": np.zeros(2),
    }
    momentum = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(STEPS):
        direction = weights["classes"][:, 1] - weights["classes"][:, 0]
        per_gram = weights["grams"] @ direction
        word_score = np.bincount(rows, per_gram[gram], len(known)) * per_word
        score = join_halves(np.bincount(passage, word_score[word], len(first)), document) / PASSAGE_WORDS
        top = np.maximum.reduceat(score, first_passage)
        weight = np.exp(SHARPNESS * (score - top[document]))
        weight /= np.bincount(document, weight)[document]
        output = np.bincount(document, weight * score) + weights["bias"][1] - weights["bias"][0]
        error = (1 / (1 + np.exp(-np.clip(output, -50, 50))) - toxic) / len(texts)
        # A word counts in the passage that starts last before it and in the one before that.
        to_half = join_halves((error[document] * weight / PASSAGE_WORDS)[::-1], document[::-1])[::-1]
        to_word = np.bincount(word, to_half[passage], len(known)) * per_word
        to_gram = np.bincount(gram, to_word[rows], len(used))
        to_direction = weights["grams"].T @ to_gram
        gradients = {
            "grams": to_gram[:, None] * direction,
            "classes": np.stack([-to_direction, to_direction], axis=1),
            "bias": np.array([-error.sum(), error.sum()]),
        }
        for name, size in (("grams", GRAM_STEP), ("classes", 0.05), ("bias", 0.1)):
            norm = np.sqrt((gradients[name] ** 2).sum()) + 1e-12
            momentum[name] = 0.8 * momentum[name] + 0.2 * gradients[name] / norm
            weights[name] -= size * (1 - step / STEPS) * momentum[name]
    scores = np.zeros(BUCKETS, dtype=np.float32)
    scores[used] = weights["grams"] @ (weights["classes"][:, 1] - weights["classes"][:, 0])
    return scores, float(weights["bias"][1] - weights["bias"][0])


def score_words(words: list[str], gram_scores: np.ndarray) -> np.ndarray:
    """Score of each word, the mean over its n-grams; short words are done apart, with narrower matrices."""
    words, scores = np.array(words, dtype=f"<U{WORD_LETTERS}"), np.zeros(len(words), dtype=np.float32)
    sizes = np.char.str_len(words)
    for low, high in ((0, 6), (7, 12), (13, WORD_LETTERS)):
        rows = np.nonzero((sizes >= low) & (sizes <= high))[0]
        for at in range(0, len(rows), 20_000):
            part = rows[at : at + 20_000]
            grams, filled = word_grams(words[part].astype(f"<U{high}"))
            scores[part] = (gram_scores[grams] * filled).sum(axis=1) / np.maximum(filled.sum(axis=1), 1)
    return scores


def score_texts(texts: list[str], gram_scores: np.ndarray, bias: float) -> np.ndarray:
    """Probability that each text is toxic: that of its most toxic passage."""
    split = [WORD.findall(text.lower()) or [""] for text in texts]
    counts = np.array([len(words) for words in split], dtype=np.int64)
    per_word = score_words([word for words in split for word in words], gram_scores)
    starts = np.cumsum(counts) - counts
    passage_starts = np.concatenate([passages(n) + at for n, at in zip(counts, starts)])
    sizes = (counts + HALF - 1) // HALF
    score = join_halves(np.add.reduceat(per_word, passage_starts), np.repeat(np.arange(len(texts)), sizes)) / PASSAGE_WORDS
    worst = np.maximum.reduceat(score, np.cumsum(sizes) - sizes)
    return 1 / (1 + np.exp(-np.clip(worst + bias, -50, 50)))


class ToxicityModel(NamedTuple):
    """What scoring needs of a trained model: a number per n-gram bucket, and the bias."""

    gram_scores: np.ndarray
    bias: float


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a seeded sample of ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``.

    At most ``SAMPLE_DOCUMENTS`` whole documents of up to ``SAMPLE_CHARACTERS``
    characters are gathered in one task; the fit doesn't grow with the corpus,
    and only the finished model comes to Spark's driver.  Rows with a
    null text, id or label teach nothing; a document with several labels is
    toxic if one says so, and of several texts under one id one is taken.  Without examples of both classes every text scores 0.
    """
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    rows = (
        docs.select("doc_id", "text")
        .where(F.char_length("text") <= SAMPLE_CHARACTERS)
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
        .select("text", F.col("toxic").cast("long").alias("toxic"))
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            toxic += batch.column("toxic").to_pylist()
        if len(set(toxic)) > 1:
            gram_scores, bias = fit_gram_scores(texts, np.array(toxic, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([pa.array([gram_scores.tobytes()]), pa.array([bias])], names=["gram_scores", "bias"])

    fitted = rows.mapInArrow(fit, "gram_scores binary, bias double").collect()
    if not fitted:
        return ToxicityModel(np.zeros(BUCKETS, dtype=np.float32), -50.0)
    return ToxicityModel(np.frombuffer(fitted[0]["gram_scores"], dtype=np.float32), fitted[0]["bias"])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each whole text from 0 to 1; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        filled = texts.fillna("").tolist()
        parts = [score_texts(filled[at : at + 100], *model) for at in range(0, len(filled), 100)]
        return pd.Series(np.concatenate(parts) if parts else np.array([], dtype=float))

    return score(text)
