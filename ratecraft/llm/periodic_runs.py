"""Periodic runs: stretches of a text that repeat the same words over and over.

A run of period ``q`` is at least four periods and six words long, so along the
diagonal of lag ``q`` (each word against the one ``q`` places on) it agrees for
three periods or more.  For all periods from ``w`` to ``2 * w - 1`` these
agreements share a minimum of ``3 * w`` words.  The grams of that length are
indexed, and each is paired with its next occurrence: inside a run that is
always exactly one period away.  The pairs are the seeds, and the seeds of one
lag that lie in what earlier ones cover extend the same run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.batches import small_batches

LEAST_PERIODS = 4
LEAST_WORDS = 6
FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def word_numbers(words: list[bytes]) -> np.ndarray:
    """Number a text's words so that equal words have equal numbers."""
    numbers = {word: number for number, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a numbered text, by start and period; work grows as n log n."""
    found, names, width = [], words, 1
    while max(LEAST_PERIODS * width, LEAST_WORDS) <= len(words):
        # Names of the grams of width words are paired up to those of twice and three times as many.
        doubled = np.unique(names[:-width] << 32 | names[width:], return_inverse=True)[1]
        grams = doubled[:-width] << 32 | names[2 * width :]
        order = np.argsort(grams, kind="stable")
        again = np.nonzero(grams[order[1:]] == grams[order[:-1]])[0]
        if not len(again):
            break
        seeds = order[again]
        lags = order[again + 1] - seeds
        fits = (lags >= width) & (lags < 2 * width)
        found += extend_seeds(seeds[fits], lags[fits], 3 * width)
        names, width = doubled, 2 * width
    return sorted(found)


def extend_seeds(seeds: np.ndarray, lags: np.ndarray, gram: int) -> list[tuple[int, int, int]]:
    """Join the seeds of each lag that touch what the lag has covered so far; returns those long enough for a run."""
    if not len(seeds):
        return []
    order = np.lexsort((seeds, lags))
    seeds, lags = seeds[order], lags[order]
    covered = seeds + gram
    fresh = np.concatenate([[True], (lags[1:] != lags[:-1]) | (seeds[1:] > covered[:-1])])
    first = np.nonzero(fresh)[0]
    last = np.append(first[1:], len(seeds)) - 1
    starts, periods = seeds[first], lags[first]
    lengths = covered[last] + periods - starts
    long = lengths >= np.maximum(LEAST_PERIODS * periods, LEAST_WORDS)
    return list(zip(starts[long].tolist(), lengths[long].tolist(), periods[long].tolist()))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The text with only the first period of every run, words joined by one space."""
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(words if kept.all() else [word for word, keep in zip(words, kept) if keep]).decode()


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its ``runs`` by start and period, and the ``collapsed`` text.

    Words are what stands between ASCII blanks.  A run is a stretch with
    smallest period ``q`` of at least ``max(6, 4 * q)`` words that neither
    neighbouring word continues.  Null and empty texts have no runs and collapse
    to an empty text; repeated rows are repeated in the result.  Only ``doc_id``
    and ``text`` are read.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            runs, texts = [], []
            for text in batch.column("text").to_pylist():
                words = (text or "").encode().split()
                runs.append(find_runs(word_numbers(words)))
                texts.append(collapse(words, runs[-1]))
            kind = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
            each = [dict(zip(("start", "length", "period"), run)) for found in runs for run in found]
            ends = np.cumsum([0, *map(len, runs)])
            found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(each, kind))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found, pa.array(texts, pa.string())], names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {FOUND}")


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: how many runs it has, its longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of smallest period; the
    four columns of the longest run are null where there is none.
    """
    found = find_periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-longest["before"]).alias("start"),
        longest["length"].alias("length"),
        (-longest["shorter"]).alias("period"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).withColumn("exponent_milli", F.expr("1000 * length div period"))
